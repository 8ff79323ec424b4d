"""Correction jobs: patch the raw experiment table and keep the audit trail."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.operators import corrections
from trialworks.operators.clean import stage_events
from trialworks.operators.features import enrich_events
from trialworks.operators.readout import ab_results
from trialworks.operators.repair import with_repaired_labels
from trialworks.plans.experiment import raw_events
from trialworks.sources.storage import storage_root, write_table
from trialworks.sources.tables import read_table


def event_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The manual corrections table."""
    return read_table(spark, folder, "event_corrections")


def apply_event_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Raw experiment rows with the corrections in force applied; the patched table is stored."""
    patched = corrections.patch_rows(raw_events(spark, folder), event_corrections(spark, folder))
    return write_table(spark, patched, storage_root(spark), "raw", "raw_experiment_events_corrected")


def correction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each correction with its version in its cell, the value it replaced and whether it is in force."""
    return corrections.correction_history(event_corrections(spark, folder))


def verdict_under_data_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """The whole readout on the raw table as loaded, corrected, with repaired labels, and with both."""
    loaded = raw_events(spark, folder)
    corrected = corrections.patch_rows(loaded, event_corrections(spark, folder))
    versions = {"as_loaded": loaded, "corrected": corrected, "labels_repaired": with_repaired_labels(loaded), "both": with_repaired_labels(corrected)}
    readouts = [ab_results(enrich_events(stage_events(raw))).select(F.lit(name).alias("scenario"), "*") for name, raw in versions.items()]
    return reduce(DataFrame.unionByName, readouts)
