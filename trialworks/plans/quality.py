"""Data-quality jobs over the raw experiment table, where the checks can fail."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.operators import quality
from trialworks.operators.clean import dedupe_events, filter_population, valid_event
from trialworks.operators.data_tests import DataTest, run_data_tests
from trialworks.operators.repair import label_repairs
from trialworks.operators.tape import distinct_with_copies
from trialworks.plans.experiment import raw_events
from trialworks.plans.loans import loan_tape
from trialworks.schemas import ARMS
from trialworks.sources.storage import storage_root, write_table
from trialworks.sources.tables import read_table

#: What the input tables should satisfy.
INPUT_TESTS = (
    DataTest("experiment_events", "borrower_id", "unique"),
    DataTest("experiment_events", "borrower_id", "not_null"),
    DataTest("experiment_events", "experiment_group", "accepted_values", accepted=ARMS),
    DataTest("loan_tape", "id", "unique"),
    DataTest("loan_tape", "id", "not_null"),
    DataTest("loan_tape", "addr_state", "not_null"),
    DataTest("servicing_events", "event_type", "accepted_values", accepted=("payment", "dpd_update", "contact")),
    DataTest("servicing_events", "loan_id", "relationships", parent=("loan_tape", "id")),
    DataTest("event_corrections", "borrower_id", "relationships", parent=("experiment_events", "borrower_id")),
)


def raw_data_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Unique and not-null on the borrower id, accepted values on the arm label, on raw rows."""
    return quality.data_test_failures(raw_events(spark, folder))


def defect_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of missing keys, copies, repeated borrowers, missing fields and malformed labels."""
    return quality.defect_profile(raw_events(spark, folder))


def label_normalisation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw arm label with its count, normalised form and acceptance."""
    return quality.label_audit(raw_events(spark, folder))


def arm_label_repair_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The arm that each rejected label was likely meant to be, and the borrowers that the repair would bring back."""
    return label_repairs(raw_events(spark, folder))


def quarantine_rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row staging drops, unchanged, with its reason; stored for follow-up."""
    rejected = quality.quarantine(raw_events(spark, folder))
    return write_table(spark, rejected, storage_root(spark), "quality", "quarantined_experiment_events")


def row_funnel(tape: DataFrame, raw: DataFrame) -> DataFrame:
    """Row counts per stage from the loan file to the staged borrowers.

    Each table is read once for its contents; the counts of all rows come from
    the files' footers.  Late rows are grouped once, which counts them with and
    without copies.
    """
    rows = F.count(F.lit(1))
    late = distinct_with_copies(filter_population(tape))
    complete = F.col("borrower_id").isNotNull() & F.col("loan_balance").isNotNull() & F.col("credit_score").isNotNull()
    counts = [
        tape.agg(rows.alias("tape_rows")),
        late.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("late_rows"), rows.alias("late_loans")),
        raw.agg(rows.alias("raw_rows")),
        dedupe_events(raw).agg(
            rows.alias("borrower_groups"),
            F.count_if(complete).alias("complete_rows"),
            F.count_if(F.coalesce(valid_event(), F.lit(False))).alias("staged"),
        ),
    ]
    steps = [name for table in counts for name in table.columns]
    stages = [
        table.select(F.inline(F.array(*[F.struct(F.lit(c).alias("stage"), F.lit(steps.index(c) + 1).alias("step"), F.col(c).alias("n")) for c in table.columns])))
        for table in counts
    ]
    return reduce(DataFrame.unionByName, stages)


def cohort_row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per stage from the loan file to the staged borrowers."""
    return row_funnel(loan_tape(spark, folder), raw_events(spark, folder))


def run_declared_data_tests(spark: SparkSession, folder: str, tests: Sequence[DataTest] = INPUT_TESTS) -> DataFrame:
    """Every declared test of the input tables with its failing rows and values, passed or not."""
    return run_data_tests(spark, tests, lambda table: read_table(spark, folder, table))
