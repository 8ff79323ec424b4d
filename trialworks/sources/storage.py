"""Where jobs keep what they write, and how a written layer is committed.

Stored layers live under one shared root.  The root is the folder the cluster
names in ``spark.checkpoint.dir``, or else the checkpoint folder set on the
session.  A cluster that names neither is an error, because its executors share
no other folder.  A session in local mode gets a new temporary folder.

Every write goes to a new folder and never deletes anything: a table
``namespace.table`` is replaced in full by writing a fresh ``run=...`` folder
and then pointing its catalog entry, a view, at it.  A folder counts as complete only
once Spark's commit marker (``_SUCCESS``) is present; ``read_layer`` refuses a
folder without it, so a reader never takes a half-written layer for a finished
one.  Earlier runs' folders stay until the operator's retention removes them.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialworks.sources.filesystem import exists

_ROOT_SUBFOLDER = "trialworks"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored layers and checkpoints of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = f"file://{tempfile.mkdtemp(prefix='trialworks-')}"
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{_ROOT_SUBFOLDER}"


def layer_path(root: str, namespace: str, table: str) -> str:
    """Path of ``namespace.table`` under a storage root (one folder per layer)."""
    return f"{root.rstrip('/')}/{namespace}/{table}"


def new_run_folder(base: str) -> str:
    """A fresh, never-used folder under ``base`` for one write (time-ordered name)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to the new folder ``path`` (an existing path is an error)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when Spark finished writing the layer at ``path`` (its commit marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored layer; fails when the layer was never completely written."""
    if not is_committed(spark, path):
        raise RuntimeError(f"layer at {path} is missing or was not completely written")
    return spark.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to the growing table at ``path``; equal rows stay, and earlier ones aren't touched."""
    df.write.mode("append").parquet(path)


def appended_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of the growing table at ``path`` so far; none before the first ones were added."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _point_at(spark: SparkSession, namespace: str, table: str, rows: str) -> None:
    """Make ``namespace.table`` a view of a query; replacing one is a single change in the catalog."""
    qualified, change = f"`{namespace}`.`{table}`", "CREATE"
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        kind, change = spark.catalog.getTable(f"{namespace}.{table}").tableType, "ALTER"
        if kind != "VIEW":
            raise RuntimeError(f"{qualified} exists as a {kind} table; refusing to replace it")
    spark.sql(f"{change} VIEW {qualified} AS {rows}")


def register_table(spark: SparkSession, namespace: str, table: str, path: str) -> str:
    """Make the layer at ``path`` readable as ``namespace.table`` in the session catalog.

    The namespace (database) is created if missing.  A reader always finds either the earlier layer
    or the new one.  A table of the same name that is no view is left alone and reported.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    _point_at(spark, namespace, table, f"SELECT * FROM parquet.`{path}`")
    return f"{namespace}.{table}"


def write_table(spark: SparkSession, df: DataFrame, root: str, namespace: str, table: str) -> DataFrame:
    """Replace ``namespace.table`` in full: write a new folder under ``root``, then point
    the catalog entry at it.  Returns the table as stored."""
    path = write_layer(df, new_run_folder(layer_path(root, namespace, table)))
    if not is_committed(spark, path):
        raise RuntimeError(f"{namespace}.{table} was not completely written")
    register_table(spark, namespace, table, path)
    return read_layer(spark, path)


def write_organised(spark: SparkSession, df: DataFrame, root: str, namespace: str, table: str, key: str, buckets: int | None = None) -> DataFrame:
    """Like ``write_table``, with the rows dealt into buckets by ``key`` and sorted by it there.

    Joins and groupings by ``key`` read such tables bucket by bucket and rearrange nothing, if both
    sides have the same number of ``buckets`` (by default the session's shuffle partitions).  Rows
    without a key all belong to one bucket; they are spread over the writing tasks.  Spark keeps
    buckets only for catalog tables, so each write is one of its own, and ``namespace.table`` is
    pointed at the latest.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_folder(layer_path(root, namespace, table))
    name = f"`{namespace}`.`{table}_{path.rsplit('-', 1)[1]}`"
    dealt = df.repartition(buckets, F.coalesce(F.col(key).cast("string"), F.xxhash64(*df.columns).cast("string")))
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    _point_at(spark, namespace, table, f"SELECT * FROM {name}")
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a layer to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df
