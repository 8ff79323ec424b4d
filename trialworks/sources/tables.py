"""Readers for the input tables and the lender's CSV loan file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.schemas import TAPE_NEEDED_COLUMNS
from trialworks.sources.csv_records import parsed_records


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` kept in ``folder`` (one ``<name>.parquet`` each)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = TAPE_NEEDED_COLUMNS,
) -> DataFrame:
    """Read a (gzip) CSV file with a header, keeping ``columns`` by header name, as text.

    Every column is read as a string with nothing parsed and no space trimmed.
    Quoted fields may hold commas, doubled double quotes and line breaks; a
    quoted line break does not start a new record.  Columns are bound by name,
    so the file's column order does not matter.  A gzip file cannot be split, so one
    task unpacks it and sends its records to all others, which parse them: convert to
    Parquet once and read that afterwards.
    """
    options = {"multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    raw = spark.read.options(**options, header=True, inferSchema=False, enforceSchema=False).csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV file lacks columns {missing}")
    if all(file.endswith(".gz") for file in raw.inputFiles()):
        raw = parsed_records(spark, path, raw.columns, options)
    return raw.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def convert_csv_to_parquet(
    spark: SparkSession,
    csv_path: str,
    parquet_path: str,
    columns: Sequence[str] = TAPE_NEEDED_COLUMNS,
    output_partitions: int | None = None,
) -> DataFrame:
    """Read the needed text columns of a CSV file and store them as Parquet.

    ``output_partitions`` spreads the Parquet write over that many tasks
    (a round-robin shuffle); leave it unset to write one file per parsing task.
    ``parquet_path`` must not exist yet (nothing is overwritten).  Returns the
    stored table, read back from ``parquet_path``.
    """
    df = read_csv_columns(spark, csv_path, columns)
    if output_partitions:
        df = df.repartition(output_partitions)
    df.write.mode("errorifexists").parquet(parquet_path)
    return spark.read.parquet(parquet_path)
