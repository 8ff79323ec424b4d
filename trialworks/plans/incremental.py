"""Incremental staging: merge batches of raw experiment rows into the staged table.

The staged table always equals staging over every row received so far.  Each merged batch adds
only its own latest row per borrower to a growing table; the staged table is the latest row per
borrower over all of it, validated.  That reduction ignores the order of batches and repeated
rows, so merging a batch again, also after a stop halfway, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.plans.experiment import raw_events
from trialworks.schemas import RAW_EVENT_COLUMNS
from trialworks.sources.storage import layer_path, new_run_folder, storage_root
from trialworks.streaming.jobs import add_latest_rows, latest_rows, staged_from_latest


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, number: int) -> None:
    """Merge one batch, the ``number``-th, into the staged table at ``root``."""
    add_latest_rows(f"{root}/latest_rows", batch, number)


def staged_table(spark: SparkSession, root: str) -> DataFrame:
    """The staged table over every merged batch (empty before the first)."""
    return staged_from_latest(latest_rows(spark, f"{root}/latest_rows"))


def batch_of_row(batches: int) -> F.Column:
    """A batch number from a hash of all columns, so copies of a row share a batch."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in RAW_EVENT_COLUMNS]), F.lit(int(batches)))


def merge_in_batches(spark: SparkSession, raw: DataFrame, root: str, batches: int = 4) -> DataFrame:
    """Cut ``raw`` into batches by a row hash and merge them one after another."""
    number = batch_of_row(batches)
    for i in range(batches):
        merge_batch(spark, root, raw.where(number == i), i)
    return staged_table(spark, root)


def incremental_stage_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the staged table from the raw experiment table in four merged batches.

    Every call starts a table of its own.  To go on with an earlier one, call
    ``merge_batch`` with its folder.
    """
    return merge_in_batches(spark, raw_events(spark, folder), new_run_folder(layer_path(storage_root(spark), "incremental", "staged")), batches=4)
