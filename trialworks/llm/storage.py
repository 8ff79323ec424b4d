"""Intermediate tables and files in the folder that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialworks.sources.storage import layer_path, new_run_folder, storage_root, write_layer


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder of this name under the shared root; nothing is in it yet."""
    return new_run_folder(layer_path(storage_root(spark), "llm", name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the table as stored.

    What follows reads the stored rows, so a lost executor costs no recomputation of
    what came before.
    """
    path = write_layer(df, shared_folder(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)
