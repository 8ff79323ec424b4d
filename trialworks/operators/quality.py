"""Data-quality operators: declared data tests, defect counts, label audit, quarantine.

Each test returns the offending values; an empty result means the test passes.
All tests of a table run in one scan: every row emits the candidate
(test, column, value) tuples it could offend, and one aggregation counts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialworks.functions.columns import normalise_label
from trialworks.operators.clean import latest_order, valid_event
from trialworks.schemas import ARMS, RAW_EVENT_COLUMNS

DATA_TEST_SCHEMA = "test_name string, column_name string, bad_value string, failures bigint"


def data_test_failures(
    df: DataFrame,
    key: str = "borrower_id",
    label: str = "experiment_group",
    accepted: tuple[str, ...] = ARMS,
) -> DataFrame:
    """Run 'unique' and 'not_null' on ``key`` and 'accepted_values' on ``label``.

    One row per test and offending value with the number of rows holding it:
    non-NULL keys seen more than once, NULL keys (bad_value NULL), and non-NULL
    labels other than exactly one of ``accepted`` (case, spaces and Unicode matter).
    """
    k = F.col(key)
    lab = F.col(label)
    candidates = F.array(
        F.when(k.isNotNull(), F.struct(F.lit("unique").alias("t"), F.lit(key).alias("c"), k.cast("string").alias("v"))),
        F.when(k.isNull(), F.struct(F.lit("not_null").alias("t"), F.lit(key).alias("c"), F.lit(None).cast("string").alias("v"))),
        F.when(
            lab.isNotNull() & ~lab.isin(list(accepted)),
            F.struct(F.lit("accepted_values").alias("t"), F.lit(label).alias("c"), lab.alias("v")),
        ),
    )
    hits = df.select(F.explode(F.filter(candidates, lambda x: x.isNotNull())).alias("h")).select("h.*")
    counted = hits.groupBy("t", "c", "v").agg(F.count(F.lit(1)).alias("failures"))
    return counted.where((F.col("t") != "unique") | (F.col("failures") > 1)).select(
        F.col("t").alias("test_name"),
        F.col("c").alias("column_name"),
        F.col("v").alias("bad_value"),
        "failures",
    )


def assert_no_failures(failures: DataFrame, what: str = "data tests") -> None:
    """Raise when a data-test result holds any row (only a few are fetched for the message)."""
    sample = failures.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r.test_name}({r.column_name})={r.bad_value!r} x{r.failures}" for r in sample)
        raise AssertionError(f"{what} failed: {shown}")


def label_audit(raw: DataFrame, label: str = "experiment_group") -> DataFrame:
    """Every distinct raw label with its row count, normalised form and acceptance."""
    normalised = normalise_label(F.col("raw_label"))
    return (
        raw.groupBy(F.col(label).alias("raw_label"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            "raw_label",
            "row_count",
            normalised.alias("normalised"),
            F.coalesce(normalised.isin(list(ARMS)), F.lit(False)).alias("accepted"),
        )
    )


def defect_profile(raw: DataFrame) -> DataFrame:
    """One row of dirt counts over the raw experiment table.

    Three aggregation levels, each with map-side partial aggregation so a hot
    key never reaches one task whole: distinct rows with their multiplicity,
    then per borrower (copies and repeats), then the global totals.
    """
    label = F.col("experiment_group")
    conditions = {
        "missing_score_rows": F.col("credit_score").isNull(),
        "missing_balance_rows": F.col("loan_balance").isNull(),
        "missing_income_rows": F.col("annual_income").isNull(),
        "all_three_missing_rows": F.col("credit_score").isNull()
        & F.col("loan_balance").isNull()
        & F.col("annual_income").isNull(),
        "null_label_rows": label.isNull(),
        "malformed_label_rows": label.isNotNull() & ~label.isin(list(ARMS)),
        "fixable_label_rows": label.isNotNull() & ~label.isin(list(ARMS)) & normalise_label(label).isin(list(ARMS)),
    }
    distinct_rows = raw.groupBy(*RAW_EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_key = distinct_rows.groupBy("borrower_id").agg(
        F.sum("c").alias("rows"),
        F.sum(F.col("c") - 1).alias("copies"),
        *[F.sum(F.when(cond, F.col("c")).otherwise(F.lit(0))).alias(name) for name, cond in conditions.items()],
    )
    key_null = F.col("borrower_id").isNull()
    totals = per_key.agg(
        F.sum("rows").alias("raw_rows"),
        F.sum(F.when(key_null, F.col("rows")).otherwise(F.lit(0))).alias("null_key_rows"),
        F.sum("copies").alias("exact_copy_rows"),
        F.sum(F.when(key_null, F.lit(0)).otherwise(F.col("rows") - 1)).alias("repeated_key_rows"),
        *[F.sum(name).alias(name) for name in conditions],
    )
    order = [
        "raw_rows",
        "null_key_rows",
        "exact_copy_rows",
        "repeated_key_rows",
        *conditions,
    ]
    return totals.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in order])


def _null_safe_equal(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    cond = None
    for c in columns:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def quarantine(raw: DataFrame, chronological: bool = True) -> DataFrame:
    """Every raw row that staging does not return, unchanged, with the first reason that applies.

    Reasons: 'null_key'; 'superseded' (another row of the borrower was chosen by
    deduplication; of n exact copies of the chosen row, n-1 are superseded);
    'null_balance'; 'null_score'; 'bad_label'.  Staged plus quarantined rows
    account for each raw row exactly once.

    The raw rows are first collapsed into distinct rows with their multiplicity,
    and matched to each borrower's chosen row on all 14 columns, so a borrower
    with very many rows is spread over many join keys.  Copies are then
    restored with an array of the right length and ``explode``.
    """
    cols = RAW_EVENT_COLUMNS
    distinct_rows = raw.where(F.col("borrower_id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    order = latest_order(chronological=chronological)
    chosen = (
        raw.where(F.col("borrower_id").isNotNull())
        .withColumn("_rank", F.row_number().over(Window.partitionBy("borrower_id").orderBy(*order)))
        .where(F.col("_rank") == 1)
        .select(*cols)
        .withColumn("_chosen", F.lit(True))
    )
    d = distinct_rows.alias("d")
    c = chosen.alias("c")
    matched = d.join(c, _null_safe_equal(d, c, cols), "left").select(
        *[F.col(f"d.{x}").alias(x) for x in cols], F.col("d._copies").alias("_copies"), F.coalesce(F.col("c._chosen"), F.lit(False)).alias("_chosen")
    )
    own_reason = (
        F.when(F.col("loan_balance").isNull(), F.lit("null_balance"))
        .when(F.col("credit_score").isNull(), F.lit("null_score"))
        .when(~normalise_label("experiment_group").isin(list(ARMS)) | F.col("experiment_group").isNull(), F.lit("bad_label"))
    )
    # The chosen row keeps one copy for its own verdict; the other copies are superseded.
    groups = F.array(
        F.struct(
            F.when(F.col("_chosen"), F.col("_copies") - 1).otherwise(F.col("_copies")).alias("n"),
            F.lit("superseded").alias("reason"),
        ),
        F.struct(F.when(F.col("_chosen") & ~F.coalesce(valid_event(), F.lit(False)), F.lit(1)).otherwise(F.lit(0)).alias("n"), own_reason.alias("reason")),
    )
    keyed = (
        matched.select(*cols, F.explode(groups).alias("g"))
        .where(F.col("g.n") > 0)
        .select(*cols, F.col("g.reason").alias("reason"), F.explode(F.array_repeat(F.lit(0), F.col("g.n").cast("int"))).alias("_"))
        .drop("_")
    )
    null_keys = raw.where(F.col("borrower_id").isNull()).select(*cols, F.lit("null_key").alias("reason"))
    return null_keys.unionByName(keyed)
