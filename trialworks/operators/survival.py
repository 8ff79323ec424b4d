"""Time until an event, with units that never had it counted as censored, and a test between two groups.

Every statistic comes from the numbers of events and censored units per group and day, one small
table however many units there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialworks.functions.columns import chi_square_1df_p
from trialworks.schemas import ARMS


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Full days of 86,400 seconds between two timestamps without time zone."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return F.extract(F.lit("DAY"), end - start).cast("int")


def with_log_rank_p(by_day: DataFrame, group: str, first: str, event: str) -> DataFrame:
    """Adds ``log_rank_p``, the same on all rows: whether two groups have their events at the same rate.

    Takes one row per group and day with the number ``at_risk``.  Each day compares the ``first``
    group's events with its share of those at risk; the variance is the hypergeometric one.  NULL
    without any variance.
    """
    day, table = Window.partitionBy("day"), Window.partitionBy()  # the table has two rows for each day
    rows = by_day.withColumns({"_events": F.sum(event).over(day).cast("double"), "_all": F.sum("at_risk").over(day).cast("double")})
    share = F.try_divide("at_risk", "_all")
    variance = F.col("_events") * share * (1 - share) * F.try_divide(F.col("_all") - F.col("_events"), F.col("_all") - 1)
    here = lambda c: F.sum(F.when(F.col(group) == first, c)).over(table)
    rows = rows.withColumns({"_gap": here(F.col(event) - F.col("_events") * share), "_variance": here(variance)})
    p = F.when(F.col("_variance") > 0, chi_square_1df_p(F.col("_gap") * F.col("_gap") / F.col("_variance")))
    return rows.withColumn("log_rank_p", p).drop("_events", "_all", "_gap", "_variance")


def survival_by_group(
    units: DataFrame, days: int, group: str = "experiment_group", groups: Sequence[str] = ARMS, event: str = "payments", share: str = "unpaid_share"
) -> DataFrame:
    """One row per group and day from 0 to ``days``: who is at risk, who had the event, who was censored.

    ``units`` has one row per unit: its group, ``day`` (when it had the event or was last seen)
    and ``ended`` (whether it had the event).  ``share`` is the estimated part that has not had
    the event by the end of the day.  ``log_rank_p`` is the same on all rows.
    """
    counts = units.groupBy(group, "day").agg(F.count_if("ended").alias(event), F.count_if(~F.col("ended")).alias("censored"))
    grid = units.sparkSession.createDataFrame([(g,) for g in groups], f"{group} string").withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days))))
    rows = grid.join(counts, [group, "day"], "left").fillna(0, [event, "censored"])
    onwards = Window.partitionBy(group).orderBy(F.col("day").desc())
    rows = rows.withColumn("at_risk", F.sum(F.col(event) + F.col("censored")).over(onwards))
    factor = 1 - F.coalesce(F.try_divide(event, "at_risk"), F.lit(0.0))
    rows = rows.withColumn(share, F.product(factor).over(Window.partitionBy(group).orderBy("day")))
    return with_log_rank_p(rows, group, groups[0], event).select(group, "day", "at_risk", event, "censored", share, "log_rank_p")
