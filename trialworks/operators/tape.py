"""Loan-file operators: validation, parse profiling, population and vintage views.

The loan file arrives as text.  Numbers are parsed by one strict rule (see
``functions.parse_number``); rows are deduplicated as whole rows; summary
lines (an id that is not all digits) are set apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialworks.functions.columns import is_unparseable, parse_month, parse_number, parse_percent
from trialworks.operators.clean import coerce_numeric, conform, filter_population, latest_per_key
from trialworks.schemas import LATE_STATUSES, LOAN_TAPE_COLUMNS, RAW_EVENT_SCHEMA, TAPE_NUMERIC_COLUMNS, TAPE_TO_RAW

PERCENT_COLUMNS = ("int_rate",)


def is_summary_line(id_column: str = "id") -> F.Column:
    """True when the id, trimmed of spaces, is not all digits (NULL counts as not digits)."""
    return ~F.coalesce(F.trim(F.col(id_column), F.lit(" ")).rlike(r"^[0-9]+\z"), F.lit(False))


def distinct_with_copies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows (NULLs equal) with how often each occurs, as ``copies``."""
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def repeated_ids(tape: DataFrame) -> DataFrame:
    """The ids that stand in more than one row, as ``repeated_id``."""
    return tape.groupBy(F.col("id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("repeated_id")


def split_by_id_use(tape: DataFrame, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows whose id stands nowhere else, and the other rows.

    Only the others can be copies or conflict, so that most of a loan file needs no comparison as
    whole rows.  Pass ``repeated``, the ``repeated_ids`` of the file, as a stored table: Spark then
    knows its size, and if it is small, no row of the file has to move for the split.
    """
    repeated = repeated_ids(tape) if repeated is None else repeated
    same = F.col("id").eqNullSafe(F.col("repeated_id"))
    return tape.join(repeated, same, "left_anti"), tape.join(repeated, same, "left_semi")


def late_population(tape: DataFrame, statuses: Sequence[str] = LATE_STATUSES) -> DataFrame:
    """The experiment population: late loans, exact duplicate rows once."""
    return filter_population(tape, "loan_status", statuses).distinct()


def one_row_per_loan(rows: DataFrame, key: str = "id") -> DataFrame:
    """One row per loan id: where distinct rows conflict on the id, the one smallest in
    column order (NULLs last) stands for the loan, so the choice is the same on every run."""
    order = [F.col(c).asc_nulls_last() for c in rows.columns if c != key]
    return latest_per_key(rows, key, order)


def coerce_tape(tape: DataFrame) -> DataFrame:
    """Id plus the numeric columns as doubles; missing recoveries become 0."""
    return coerce_numeric(tape.select("id", *TAPE_NUMERIC_COLUMNS), TAPE_NUMERIC_COLUMNS, PERCENT_COLUMNS, ("recoveries",))


def any_unparseable(columns: Sequence[str] = TAPE_NUMERIC_COLUMNS) -> F.Column:
    """True when any numeric text column holds text that does not parse."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | is_unparseable(c, percent=c in PERCENT_COLUMNS)
    return cond


def validate_tape(tape: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per distinct loan-file row with ``copies`` and a status.

    Status, the first that applies: 'summary_line', 'conflicting_id' (another
    distinct row shares the id), 'unparseable_number', 'clean'.  Rows are compared
    with each other only where their id is repeated (see ``split_by_id_use``).  The
    number of distinct rows per id is an aggregate joined back on the id; the join's
    skew is split by adaptive execution if one id is very frequent.
    """
    single, several = split_by_id_use(tape.select(*LOAN_TAPE_COLUMNS), repeated)
    rows = distinct_with_copies(several)
    per_id = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_versions"))
    one = F.lit(1).cast("long")
    joined = single.withColumns({"copies": one, "_versions": one}).unionByName(rows.join(per_id, "id", "left"))
    status = (
        F.when(is_summary_line("id"), F.lit("summary_line"))
        .when(F.col("_versions") > 1, F.lit("conflicting_id"))
        .when(any_unparseable(), F.lit("unparseable_number"))
        .otherwise(F.lit("clean"))
    )
    return joined.select(*LOAN_TAPE_COLUMNS, "copies", status.alias("status"))


def typed_tape(rows: DataFrame) -> DataFrame:
    """Clean loan-file rows with numeric text parsed (recoveries defaulted to 0)."""
    return coerce_numeric(rows, TAPE_NUMERIC_COLUMNS, PERCENT_COLUMNS, ("recoveries",))


def parse_quality_profile(tape: DataFrame, columns: Sequence[str] = TAPE_NUMERIC_COLUMNS) -> DataFrame:
    """Missing, unparseable and parsed counts with the parsed range, per numeric column.

    One aggregation computes every column's counters; the single result row is
    then turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in columns:
        parsed = parse_percent(c) if c in PERCENT_COLUMNS else parse_number(c)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}__bad"),
            F.count(parsed).alias(f"{c}__ok"),
            F.min(parsed).alias(f"{c}__min"),
            F.max(parsed).alias(f"{c}__max"),
        ]
    stats = tape.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("total_rows").alias("total_rows"),
                F.col(f"{c}__null").alias("null_rows"),
                F.col(f"{c}__bad").alias("unparseable_rows"),
                F.col(f"{c}__ok").alias("parsed_rows"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in columns
        ]
    )
    return stats.select(F.inline(rows))


def late_rate_by_vintage(tape: DataFrame, statuses: Sequence[str] = LATE_STATUSES, repeated: DataFrame | None = None) -> DataFrame:
    """Share of distinct loans in early delinquency per (origination year, state).

    Rows are compared with each other only where their id is repeated (see ``split_by_id_use``).
    """
    single, several = split_by_id_use(tape.where(~is_summary_line("id")), repeated)
    loans = single.union(several.distinct())
    return (
        loans.groupBy(F.year(parse_month("issue_d")).alias("issue_year"), F.col("addr_state"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(F.col("loan_status").isin(list(statuses))).alias("late_loans"),
        )
        .withColumn("late_share", F.col("late_loans") / F.col("loans"))
    )


def conform_cohort(cohort: DataFrame) -> DataFrame:
    """Loan-file columns (numbers parsed) renamed and typed to the 14-column raw table."""
    return conform(cohort, TAPE_TO_RAW, RAW_EVENT_SCHEMA)
