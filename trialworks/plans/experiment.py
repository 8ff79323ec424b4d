"""The experiment pipeline: staging, enrichment, readout, the four reports, the refresh.

Each job takes the Spark session and the folder holding the input tables and
returns a lazy DataFrame.  Staging, enrichment and the readout form one plan
that Catalyst optimises as a whole: one shuffle by borrower for deduplication
and a partial aggregate down to a single readout row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.operators.clean import dedupe_events, stage_events, version_history
from trialworks.operators.features import enrich_events
from trialworks.operators.quality import assert_no_failures, data_test_failures
from trialworks.operators.readout import ab_results, segment_stats
from trialworks.sources.storage import publish_view, storage_root, write_table
from trialworks.sources.tables import read_table

STAGED = "staged_borrowers"
ENRICHED = "borrower_metrics"
READOUT = "experiment_readout"


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """The raw experiment table."""
    return read_table(spark, folder, "experiment_events")


def staged_events(spark: SparkSession, folder: str) -> DataFrame:
    """The staged experiment rows (lazy)."""
    return stage_events(raw_events(spark, folder))


def enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched experiment rows (lazy)."""
    return enrich_events(staged_events(spark, folder))


# Reports over the one-row readout -------------------------------------------


def arm_summary(results: DataFrame) -> DataFrame:
    """Report 1: the readout as one row per arm (size, payment rate, severe rate, average recovery)."""
    rows = F.array(
        F.struct(
            F.lit("CONTROL").alias("group_name"),
            F.col("n_ctrl").alias("sample_size"),
            F.col("payment_rate_control").alias("payment_rate"),
            F.col("severe_rate_control").alias("severe_delinquency_rate"),
            F.col("avg_recovery_ctrl").alias("avg_recovery_dollars"),
        ),
        F.struct(
            F.lit("TREATMENT").alias("group_name"),
            F.col("n_trt").alias("sample_size"),
            F.col("payment_rate_treatment").alias("payment_rate"),
            F.col("severe_rate_treatment").alias("severe_delinquency_rate"),
            F.col("avg_recovery_trt").alias("avg_recovery_dollars"),
        ),
    )
    return results.select(F.inline(rows))


def statistical_evidence(results: DataFrame) -> DataFrame:
    """Report 2: lift, relative lift (a fraction), z, significance, interval and verdict."""
    return results.select(
        "absolute_lift",
        "relative_lift_pct",
        "z_score",
        "statistically_significant",
        "ci_lower",
        "ci_upper",
        "verdict",
    )


def economic_impact(results: DataFrame) -> DataFrame:
    """Report 3: treatment minus control of the rounded recovery totals and averages.

    Both differences use the already rounded values and ignore unequal arm sizes.
    """
    return results.select(
        (F.col("total_recovery_trt") - F.col("total_recovery_ctrl")).alias("incremental_dollars_recovered"),
        (F.col("avg_recovery_trt") - F.col("avg_recovery_ctrl")).alias("avg_incremental_recovery_per_borrower"),
    )


def fico_segment_breakdown(enriched: DataFrame) -> DataFrame:
    """Report 4: size, payment rate and severe rate per (credit tier, arm), sorted by both."""
    return segment_stats(enriched, ["fico_tier"])


# Stored layers -----------------------------------------------------------------


def store_staged(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Stage ``raw``, store it in full and publish it; later steps read the stored rows."""
    return publish_view(write_table(spark, stage_events(raw), root, "staging", STAGED), STAGED)


def store_readout(spark: SparkSession, staged: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Store and publish the enriched layer and the readout built from it; returns both as stored."""
    enriched = publish_view(write_table(spark, enrich_events(staged), root, "intermediate", ENRICHED), ENRICHED)
    return enriched, publish_view(write_table(spark, ab_results(enriched).coalesce(1), root, "marts", READOUT), READOUT)


# Jobs ------------------------------------------------------------------------


def stage_experiment_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and clean the raw experiment table, publish it and test it.

    The latest row per borrower is kept first, then validated (key, balance,
    score, arm label).  The staged layer is stored and published as a view, and
    its three data tests (unique and not-null key, accepted arm values) must pass.
    """
    staged = store_staged(spark, raw_events(spark, folder), storage_root(spark))
    assert_no_failures(data_test_failures(staged), "staging data tests")
    return staged


def enrich_experiment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Staged borrowers with credit tier, balance tier, effective recovery and risk flag."""
    enriched = enriched_events(spark, folder)
    publish_view(enriched, ENRICHED)
    return enriched


def build_ab_test_results(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row readout; stored in full as the results table under the shared root."""
    results = ab_results(enriched_events(spark, folder))
    return write_table(spark, results.coalesce(1), storage_root(spark), "marts", READOUT)


def run_staging_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Offending values of the staged layer's data tests; empty when staging is sound.

    Staging enforces all three rules itself, so any offending row is a staging
    defect: the run fails with a sample of the offending values.
    """
    failures = data_test_failures(store_staged(spark, raw_events(spark, folder), storage_root(spark)))
    assert_no_failures(failures, "staging data tests")
    return failures


def report_arm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1: one row per arm with size, payment rate, severe rate and average recovery."""
    return arm_summary(ab_results(enriched_events(spark, folder)))


def report_statistical_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Report 2: lift, relative lift, z, significance, interval bounds and verdict."""
    return statistical_evidence(ab_results(enriched_events(spark, folder)))


def report_economic_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report 3: incremental recovered dollars of treatment over control, in total and per borrower."""
    return economic_impact(ab_results(enriched_events(spark, folder)))


def report_fico_segment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Report 4: size, payment rate and severe rate per credit tier and arm, sorted."""
    return fico_segment_breakdown(enriched_events(spark, folder))


def refresh_models(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Rebuild staging, enrichment and the readout in order, storing each layer in full.

    Each layer is built from the stored layer before it, so a rerun, also after
    a stop at any point, rebuilds identical layers.  A layer only counts once
    Spark has committed it.  The staging data tests run on the stored staged
    layer after the build, and a failure fails the run.  Returns the stored
    readout row.
    """
    staged = store_staged(spark, raw, root)
    _, results = store_readout(spark, staged, root)
    assert_no_failures(data_test_failures(staged), "staging data tests")
    return results


def refresh_experiment_models(spark: SparkSession, folder: str) -> DataFrame:
    """One entry point for the whole model build over the raw experiment table."""
    return refresh_models(spark, raw_events(spark, folder), storage_root(spark))


def latest_row_per_borrower_text_order(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per borrower, latest by cohort date compared as plain text, unvalidated."""
    return dedupe_events(raw_events(spark, folder), chronological=False)


def borrower_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each borrower's rows across loads as dated versions, to look up any earlier state; stored."""
    return write_table(spark, version_history(raw_events(spark, folder)), storage_root(spark), "history", "borrower_versions")
