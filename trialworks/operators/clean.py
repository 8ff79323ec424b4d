"""Cleaning operators: population filter, number coercion, deduplication, staging.

Staging keeps the latest row per borrower first and validates only the kept
row, so an invalid newest row removes the borrower even when an older row was
valid.  The top-1 window is planned by Spark as a partial ``WindowGroupLimit``
before the shuffle, so each map task forwards at most one row per key: a key
holding a large share of the rows does not overload the task that owns it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialworks.functions.columns import normalise_label, parse_month, parse_number, parse_percent
from trialworks.schemas import ARMS, LATE_STATUSES, RAW_EVENT_COLUMNS, TAPE_NUMERIC_COLUMNS


def filter_population(df: DataFrame, column: str = "loan_status", values: Iterable[str] = LATE_STATUSES) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly; NULL never matches."""
    return df.where(F.col(column).isin(list(values)))


def coerce_numeric(
    df: DataFrame,
    columns: Sequence[str] = TAPE_NUMERIC_COLUMNS,
    percent_columns: Sequence[str] = ("int_rate",),
    zero_if_missing: Sequence[str] = ("recoveries",),
) -> DataFrame:
    """Parse text columns into doubles in place.

    Text that is not a plain decimal number becomes NULL; in ``percent_columns``
    every '%' is removed first (the value stays in percent); NULLs of
    ``zero_if_missing`` columns become 0.
    """
    replaced = {}
    for c in columns:
        parsed = parse_percent(c) if c in percent_columns else parse_number(c)
        if c in zero_if_missing:
            parsed = F.coalesce(parsed, F.lit(0.0))
        replaced[c] = parsed
    return df.withColumns(replaced)


def latest_order(
    date_column: str = "cohort_date",
    columns: Sequence[str] = RAW_EVENT_COLUMNS,
    key: str = "borrower_id",
    chronological: bool = True,
) -> list[Column]:
    """Sort order that puts a key's latest row first.

    Chronological order reads the date as an English 'MMM-yyyy' month (unreadable
    or NULL last), then prefers the greater date text; text order compares the
    date as plain text only.  Remaining ties go to the row that is smallest in
    the other columns, taken in table order, NULLs last, so the choice is the
    same under any partitioning.
    """
    order = []
    if chronological:
        order.append(parse_month(date_column).desc_nulls_last())
    order.append(F.col(date_column).desc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in columns if c not in (key, date_column)]
    return order


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key value (all NULL keys form one group): the first in ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedupe_events(raw: DataFrame, chronological: bool = True) -> DataFrame:
    """The raw row kept per borrower before validation (NULL ids form one group)."""
    return latest_per_key(raw, "borrower_id", latest_order(chronological=chronological))


def version_history(raw: DataFrame) -> DataFrame:
    """Dated versions of each borrower: one row per borrower and month, valid until the next one.

    ``valid_to`` is exclusive and NULL for the current version.  Rows without a borrower or a
    readable month are left out.  Several rows of a month are settled as staging does.
    """
    dated = raw.where(F.col("borrower_id").isNotNull()).withColumn("valid_from", parse_month("cohort_date"))
    versions = latest_per_key(dated.where(F.col("valid_from").isNotNull()), ["borrower_id", "valid_from"], latest_order())
    following = F.lead("valid_from").over(Window.partitionBy("borrower_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", following).select(
        *RAW_EVENT_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def valid_event(
    balance: str = "loan_balance", score: str = "credit_score", key: str = "borrower_id", label: str = "experiment_group"
) -> Column:
    """Staging's keep rule for a deduplicated row."""
    return (
        F.col(key).isNotNull()
        & F.col(balance).isNotNull()
        & F.col(score).isNotNull()
        & normalise_label(label).isin(list(ARMS))
    )


def conform_staged(df: DataFrame) -> DataFrame:
    """Project kept rows onto the 14 staged columns, label normalised, recovery defaulted."""
    return df.select(
        *[
            normalise_label(c).alias(c)
            if c == "experiment_group"
            else F.coalesce(F.col(c), F.lit(0.0)).alias(c)
            if c == "recovery_amount"
            else F.col(c)
            for c in RAW_EVENT_COLUMNS
        ]
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """Staged experiment table: latest row per borrower, then validated and cleaned.

    Output: one row per surviving borrower with the 14 raw columns,
    ``experiment_group`` lower-cased and space-trimmed, NULL recovery as 0.
    Applying it to its own output changes nothing.
    """
    return conform_staged(dedupe_events(raw).where(valid_event()))


def conform(df: DataFrame, mapping: Mapping[str, str], schema: T.StructType) -> DataFrame:
    """Rename and type columns onto ``schema``: each target field takes ``mapping[field]``
    (default: the column of the same name) cast to the field's type; other columns are dropped."""
    return df.select(*[F.col(mapping.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])
