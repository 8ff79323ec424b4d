"""Daily summaries of contacted borrowers that add up to any range of days.

A borrower contacted on several days counts once in a range, so daily counts and quantiles can't
just be added.  Each summary therefore holds sketches that merge: two for the numbers of distinct
borrowers and payers, and a sample of those borrowers whose hashed ids are smallest.  The smallest
hashes of a range are among those of its days, so merged samples stay random samples of borrowers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialworks.schemas import ARMS

SAMPLE = 4096
SKETCH_BITS = 14


def _smallest_draws(rows: DataFrame, by: Sequence[str], sample: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy("draw"))
    return rows.withColumn("_rank", rank).where(F.col("_rank") <= sample).drop("_rank")


def daily_summaries(enriched: DataFrame, contacts: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """One row per day and arm: the contacts sent, and mergeable sketches of the borrowers they went to."""
    sent = contacts.dropDuplicates(["contact_id"]).select("borrower_id", F.to_date("sent_at").alias("day"))
    metrics = enriched.select("borrower_id", "experiment_group", F.col("payment_made_flag") == 1, "effective_recovery").toDF("borrower_id", "experiment_group", "paid", "recovery")
    by = ["day", "experiment_group"]
    daily = sent.groupBy("borrower_id", "day").agg(F.count("*").alias("contacts")).join(metrics, "borrower_id")
    counts = daily.groupBy(*by).agg(
        F.sum("contacts").alias("contacts"),
        F.hll_sketch_agg("borrower_id", SKETCH_BITS).alias("borrowers"),
        F.hll_sketch_agg(F.when(F.col("paid"), F.col("borrower_id")), SKETCH_BITS).alias("payers"),
    )
    drawn = _smallest_draws(daily.select(*by, F.xxhash64("borrower_id").alias("draw"), "recovery"), by, sample)
    return counts.join(drawn.groupBy(*by).agg(F.collect_list(F.struct("draw", "recovery")).alias("sample")), by)


def readout_for_ranges(summaries: DataFrame, ranges: Sequence[tuple[date, date]], sample: int = SAMPLE) -> DataFrame:
    """One row per range of days (both ends included) and arm, from daily summaries alone.

    ``borrowers`` and ``payers`` are estimates, within about 1% for large numbers and exact for
    small ones.  ``p90_recovery`` is the recovery of a sampled borrower.
    """
    by = ["range_start", "range_end", "experiment_group"]
    grid = summaries.sparkSession.createDataFrame([(*r, arm) for r in ranges for arm in ARMS], "range_start date, range_end date, experiment_group string")
    days = grid.withColumn("day", F.explode(F.sequence("range_start", "range_end")))
    found = days.join(summaries, ["day", "experiment_group"])
    counts = found.groupBy(*by).agg(
        F.sum("contacts").alias("contacts"),
        F.hll_sketch_estimate(F.hll_union_agg("borrowers")).alias("borrowers"),
        F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("payers"),
    )
    drawn = _smallest_draws(found.select(*by, F.inline("sample")).distinct(), by, sample)
    quantiles = drawn.groupBy(*by).agg(F.percentile_approx("recovery", 0.9, 10 * sample).alias("p90_recovery"))
    rows = grid.join(counts, by, "left").join(quantiles, by, "left").fillna(0, ["contacts", "borrowers", "payers"])
    return rows.select(*by, "contacts", "borrowers", "payers", F.try_divide("payers", "borrowers").alias("payment_rate"), "p90_recovery")
