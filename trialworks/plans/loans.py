"""Loan-file and servicing jobs: population, parsing, assignment, cohort, outcomes.

The loan file (``loan_tape``) is the lender's extract as text; the servicing
stream (``servicing_events``) records payments, delinquency updates and
contacts.  Together they build the experiment cohort: late loans, parsed,
randomised within credit strata, with outcomes observed in the window.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialworks.functions.columns import fico_bucket, parse_month, parse_number
from trialworks.operators import servicing, tape
from trialworks.operators.assign import assign_stratified, stratum_sizes as stratum_sizes_of, with_fico_bucket
from trialworks.operators.clean import filter_population
from trialworks.operators.survival import survival_by_group, whole_days
from trialworks.schemas import RAW_EVENT_COLUMNS, WINDOW_DAYS, WINDOW_END
from trialworks.sources.storage import append_rows, appended_rows, layer_path, new_run_folder, read_layer, storage_root, write_layer, write_table
from trialworks.sources.tables import read_table

RAW_TABLE = "raw_experiment_events"

WAVE_ASSIGNMENT_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("fico_bucket", T.StringType()),
        T.StructField("wave", T.IntegerType()),
        T.StructField("experiment_group", T.StringType()),
    ]
)


def loan_tape(spark: SparkSession, folder: str) -> DataFrame:
    """The lender's loan file, every field as text."""
    return read_table(spark, folder, "loan_tape")


def repeated_loan_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The loan ids that stand in more than one row of the loan file, stored."""
    path = new_run_folder(layer_path(storage_root(spark), "loans", "repeated_loan_ids"))
    return read_layer(spark, write_layer(tape.repeated_ids(loan_tape(spark, folder)), path))


def servicing_events(spark: SparkSession, folder: str) -> DataFrame:
    """The servicing event stream as stored."""
    return read_table(spark, folder, "servicing_events")


def latest_servicing(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every servicing event, type normalised."""
    return servicing.latest_versions(servicing_events(spark, folder))


def population_with_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Late loans (exact duplicates once, one row per loan id) with their parsed score and stratum."""
    # One top-1 per loan id also removes exact duplicate rows, so no separate distinct is needed.
    late = tape.one_row_per_loan(filter_population(loan_tape(spark, folder)))
    return with_fico_bucket(late.withColumn("_score", parse_number("fico_range_low")), "_score")


# Loan file ---------------------------------------------------------------------


def filter_late_population(spark: SparkSession, folder: str) -> DataFrame:
    """Loan-file rows with an early-delinquency status, matched exactly, all columns unchanged."""
    return filter_population(loan_tape(spark, folder))


def coerce_tape_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """Every loan-file row with its numeric text parsed strictly into doubles."""
    return tape.coerce_tape(loan_tape(spark, folder))


def tape_parse_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, unparseable and parsed counts with the parsed range, per numeric loan-file column."""
    return tape.parse_quality_profile(loan_tape(spark, folder))


def validate_loan_tape(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loan-file rows with copies and status; clean rows stored typed, the rest quarantined."""
    root = storage_root(spark)
    rows = tape.validate_tape(loan_tape(spark, folder), repeated_loan_ids(spark, folder))
    validated = write_table(spark, rows, root, "loans", "validated_loan_tape")
    clean = validated.where(F.col("status") == "clean").drop("status")
    write_table(spark, tape.typed_tape(clean), root, "loans", "clean_loan_tape")
    write_table(spark, validated.where(F.col("status") != "clean"), root, "loans", "quarantined_loan_tape")
    return validated


def late_rate_by_vintage_and_state(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct loans in early delinquency per origination year and state."""
    return tape.late_rate_by_vintage(loan_tape(spark, folder), repeated=repeated_loan_ids(spark, folder))


# Assignment --------------------------------------------------------------------


def stratum_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Late loans per score stratum and the exact arm sizes the split must produce."""
    return stratum_sizes_of(population_with_buckets(spark, folder), ["fico_bucket"])


def stratified_assignment_multi_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Exact seeded half split inside every (score bucket, state) stratum; the assignment is stored."""
    pop = population_with_buckets(spark, folder)
    assigned = assign_stratified(pop, "id", ["fico_bucket", "addr_state"], seed=42).select(
        F.col("id").alias("loan_id"), "fico_bucket", "addr_state", "experiment_group"
    )
    return write_table(spark, assigned, storage_root(spark), "assignment", "score_state_strata")


def wave_of(issue_d: str = "issue_d", last_first_wave_year: int = 2016) -> F.Column:
    """Wave 1: loans issued in ``last_first_wave_year`` or earlier; wave 2: the rest (unreadable dates too)."""
    year = F.year(parse_month(issue_d))
    return F.when(year <= last_first_wave_year, F.lit(1)).otherwise(F.lit(2))


def extend_assignment(spark: SparkSession, population: DataFrame, assignment: str) -> DataFrame:
    """Assign every loan that has no arm yet, within (wave, score bucket) strata, and add it to the table at ``assignment``.

    Stored arms never change.  New loans of a stratum get as many controls as make half of all
    its loans, rounded down, so the split stays exact as the population grows.  Calling it again
    finds no new loans.  Returns the whole assignment.
    """
    strata = ["wave", "fico_bucket"]
    stored = appended_rows(spark, assignment, WAVE_ASSIGNMENT_SCHEMA)
    new = population.join(stored.select(F.col("loan_id").alias("id")), "id", "left_anti")
    assigned = assign_stratified(new, "id", strata, seed=42, stored=stored)
    append_rows(assigned.select(F.col("id").alias("loan_id"), "fico_bucket", F.col("wave").cast("int").alias("wave"), "experiment_group"), assignment)
    return appended_rows(spark, assignment, WAVE_ASSIGNMENT_SCHEMA)


def extend_assignment_for_new_units(spark: SparkSession, folder: str) -> DataFrame:
    """Assign wave 1, store it, then assign and add wave 2 without moving wave 1.

    Every call starts an assignment of its own.  To go on with an earlier one, call
    ``extend_assignment`` with its folder.
    """
    root = storage_root(spark)
    loans = population_with_buckets(spark, folder).select("id", "fico_bucket", wave_of().alias("wave"))
    loans = write_table(spark, loans, root, "assignment", "wave_population")  # read by both waves
    assignment = new_run_folder(layer_path(root, "assignment", "waves"))
    extend_assignment(spark, loans.where("wave = 1"), assignment)
    return extend_assignment(spark, loans, assignment)


# Cohort ------------------------------------------------------------------------


def derive_outcome_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per-loan outcomes in the observation window from the servicing events."""
    return servicing.outcome_flags(latest_servicing(spark, folder))


def assigned_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Late population with parsed numbers and arms split exactly within score strata."""
    pop = population_with_buckets(spark, folder)
    parsed = tape.typed_tape(pop)
    return assign_stratified(parsed, "id", ["fico_bucket"], seed=42)


def build_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort as 14-column raw experiment rows, outcomes attached from servicing.

    Loans without servicing events get 0 for both outcomes.
    """
    cohort = assigned_cohort(spark, folder)
    flags = servicing.outcome_flags(latest_servicing(spark, folder)).select(
        F.col("loan_id").alias("id"), "payment_made_flag", "rolled_to_severe"
    )
    with_outcomes = cohort.join(flags, "id", "left").fillna(0, ["payment_made_flag", "rolled_to_severe"])
    return tape.conform_cohort(with_outcomes)


def prepare_experiment_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cohort, replace the raw experiment table in full and store the assignment.

    The assignment is read back from the stored raw table, so both always agree.
    """
    root = storage_root(spark)
    raw = write_table(spark, build_cohort(spark, folder).select(*RAW_EVENT_COLUMNS), root, "raw", RAW_TABLE)
    assignment = raw.select("borrower_id", fico_bucket("credit_score").alias("fico_bucket"), "experiment_group")
    write_table(spark, assignment, root, "raw", "cohort_assignment")
    return raw


# Servicing reports ---------------------------------------------------------------


def dpd_roll_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """How often loans move between days-past-due buckets between consecutive updates."""
    return servicing.roll_rate_matrix(latest_servicing(spark, folder))


def cure_curve_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cumulative share of late loans with a first payment since the window opened."""
    loans = tape.late_population(loan_tape(spark, folder)).select(F.col("id").alias("loan_id"), "loan_status")
    firsts = servicing.first_payments(latest_servicing(spark, folder))
    return servicing.cure_curve(loans, firsts)


def treatment_delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Contact coverage and intensity per arm of the assigned cohort in the window."""
    cohort = assigned_cohort(spark, folder).select(F.col("id").alias("loan_id"), "experiment_group")
    exposure = servicing.contact_exposure(latest_servicing(spark, folder))
    return servicing.delivery_by_arm(cohort, exposure)


def time_to_first_payment_by_arm(spark: SparkSession, folder: str) -> DataFrame:
    """How soon loans pay after their first contact, per arm; loans unpaid when the window closed are censored."""
    cohort = assigned_cohort(spark, folder).select(F.col("id").alias("loan_id"), "experiment_group")
    responses = cohort.join(servicing.first_responses(latest_servicing(spark, folder)), "loan_id")
    last_seen = F.coalesce("paid_at", servicing.ts(WINDOW_END))
    units = responses.select("experiment_group", whole_days("contacted_at", last_seen).alias("day"), F.col("paid_at").isNotNull().alias("ended"))
    return survival_by_group(units, WINDOW_DAYS)


def delinquency_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each loan's episodes of being behind, with start, peak and cure."""
    return servicing.delinquency_episodes(latest_servicing(spark, folder))


def late_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How late servicing events arrive, per lateness band."""
    return servicing.lateness_audit(servicing_events(spark, folder))


def payment_attribution_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, amounts and waiting times by the channel of the last contact before each payment."""
    return servicing.payment_attribution(latest_servicing(spark, folder))


def next_wave_contact_list(spark: SparkSession, folder: str) -> DataFrame:
    """Late loans still unpaid when the window closed, with their latest delinquency, payment and contacts; stored."""
    loans = population_with_buckets(spark, folder).select(
        F.col("id").alias("loan_id"), "loan_status", parse_number("loan_amnt").alias("loan_balance"), "fico_bucket"
    )
    history = servicing.loan_history(latest_servicing(spark, folder))
    unpaid = loans.join(history, "loan_id", "left").where(~F.coalesce("paid_in_window", F.lit(False)))
    columns = ["days_past_due", "last_payment_at", "contacts", "last_contact_at", "last_channel"]
    contacts = unpaid.fillna(0, ["contacts"]).select(*loans.columns, *columns)
    return write_table(spark, contacts, storage_root(spark), "outreach", "next_wave_contacts")
