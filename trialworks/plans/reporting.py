"""Whole runs that store every layer once and build all reports from what is stored."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.operators.quality import assert_no_failures, data_test_failures
from trialworks.operators.readout import arm_stat_aggregates, readout_columns
from trialworks.plans import experiment
from trialworks.plans.loans import prepare_experiment_cohort
from trialworks.sources.storage import storage_root, write_table


def as_measures(report: DataFrame, number: int, labels: Sequence[str]) -> DataFrame:
    """A report as one row per measure; ``labels`` are the columns that name its rows."""
    cells = []
    for field in report.schema.fields:
        if field.name not in labels:
            is_text = field.dataType.typeName() == "string"
            none, value = F.lit(None), F.col(field.name)
            cells.append(
                F.struct(
                    F.lit(field.name).alias("measure"),
                    (none if is_text else value).cast("double").alias("value"),
                    (value if is_text else none).cast("string").alias("text_value"),
                )
            )
    row_label = F.concat_ws(" / ", *labels) if labels else F.lit("all")
    return report.select(F.lit(number).alias("report"), row_label.alias("row_label"), F.inline(F.array(*cells)))


def write_reports(spark: SparkSession, enriched: DataFrame, readout: DataFrame, root: str) -> DataFrame:
    """Write the four reports as tables, from the stored layers, and return them together as measures."""
    reports = {
        "arm_summary": (experiment.arm_summary(readout), ["group_name"]),
        "statistical_evidence": (experiment.statistical_evidence(readout), []),
        "economic_impact": (experiment.economic_impact(readout), []),
        "credit_tiers": (experiment.fico_segment_breakdown(enriched), ["fico_tier", "experiment_group"]),
    }
    measures = [
        as_measures(write_table(spark, report, root, "reports", name), number, labels)
        for number, (name, (report, labels)) in enumerate(reports.items(), 1)
    ]
    return reduce(DataFrame.unionByName, measures)


def publish_stored_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Store the enriched layer and the readout, then write all four reports from them."""
    root = storage_root(spark)
    staged = experiment.store_staged(spark, experiment.raw_events(spark, folder), root)
    return write_reports(spark, *experiment.store_readout(spark, staged, root), root)


def run_full_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """From the loan file to the verdict: cohort, staging, data tests, enrichment, readout and reports.

    Every layer is stored and the next one reads it.  A failing data test ends the run before
    the readout is replaced.  Returns one row: the borrowers, payers and severe borrowers, and
    the readout.
    """
    root = storage_root(spark)
    staged = experiment.store_staged(spark, prepare_experiment_cohort(spark, folder), root)
    assert_no_failures(data_test_failures(staged), "staging data tests")
    enriched, readout = experiment.store_readout(spark, staged, root)
    write_reports(spark, enriched, readout, root)
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("payment_made_flag", "payers"), ("rolled_to_severe", "severe_borrowers"))]
    return enriched.agg(F.count(F.lit(1)).alias("borrowers"), *totals, *arm_stat_aggregates()).select(
        "borrowers", "payers", "severe_borrowers", *readout_columns()
    )
