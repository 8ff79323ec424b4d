"""Readouts by the contacts that reached a borrower: by channel, by sequence, and against similar
borrowers whom none reached."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialworks.functions.columns import normalise_label
from trialworks.operators.matching import with_nearest
from trialworks.operators.models import reach_scores
from trialworks.operators.readout import arm_sufficient_stats, readout_columns

CHANNELS = ("email", "sms", "call")
UNREACHED = "none"


def lift_by_channel(enriched: DataFrame, contacts: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """The readout among the borrowers that each channel reached, and among those that none did.

    A delivered contact reaches its borrower.  A borrower reached by several channels counts
    in each.  This describes; it is no treatment effect, because who is reached is not random.
    """
    channel = normalise_label("channel")
    delivered = contacts.where((normalise_label("delivery_status") == "delivered") & channel.isin(list(channels)))
    reached = delivered.groupBy("borrower_id").agg(F.collect_set(channel).alias("_channels"))  # at most one entry for each channel
    rows = enriched.join(reached, "borrower_id", "left").withColumn("channel", F.explode(F.coalesce("_channels", F.array(F.lit(UNREACHED)))))
    every = enriched.sparkSession.createDataFrame([(c,) for c in (*channels, UNREACHED)], "channel string")
    return every.join(arm_sufficient_stats(rows, ["channel"]), "channel", "left").fillna(0).select("channel", *readout_columns())


def sequence_outcomes(enriched: DataFrame, contacts: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Outcomes per arm and sequence of delivered contacts, such as 'email>sms>sms'.

    Contacts are ordered by the time they were sent, then by id, and repeated rows count once.  A
    borrower without delivered contacts has an empty sequence.  This describes; it is no effect
    of the sequence, because who is reached is not random.
    """
    channel = normalise_label("channel")
    delivered = contacts.where((normalise_label("delivery_status") == "delivered") & channel.isin(list(channels)))
    ordered = F.array_sort(F.collect_set(F.struct("sent_at", "contact_id", channel.alias("channel"))))  # as long as the sequence itself
    sequences = delivered.groupBy("borrower_id").agg(F.array_join(ordered["channel"], ">").alias("contact_sequence"))
    rows = enriched.join(sequences, "borrower_id", "left").fillna("", ["contact_sequence"])
    return rows.groupBy("contact_sequence", "experiment_group").agg(
        F.count("*").alias("borrowers"),
        F.avg("payment_made_flag").alias("payment_rate"),
        F.avg("rolled_to_severe").alias("severe_rate"),
        F.avg("effective_recovery").alias("avg_recovery"),
    )


def matched_reach(enriched: DataFrame, contacts: DataFrame, limit: float = 0.2) -> DataFrame:
    """Each borrower with whether outreach reached them, and a similar reached one for those it didn't.

    The match is the reached borrower of the same arm with the nearest chance of being reached, if
    the scores differ by at most ``limit`` standard deviations.  ``payment_gap`` is the match's
    payment minus the borrower's own.
    """
    delivered = contacts.where(normalise_label("delivery_status") == "delivered").select("borrower_id", F.lit(True).alias("reached")).distinct()
    borrowers = reach_scores(enriched.join(delivered, "borrower_id", "left").fillna(False, ["reached"]))
    borrowers = borrowers.select("borrower_id", "experiment_group", "reached", "reach_score", "payment_made_flag")
    partner = F.struct("reach_score", "borrower_id", "payment_made_flag")
    rows = with_nearest(borrowers, "experiment_group", "reach_score", "borrower_id", F.col("reached"), partner)
    spread = rows.agg(F.stddev_samp("reach_score")).first()[0] or 0.0
    near = ~F.col("reached") & (F.abs(F.col("nearest.reach_score") - F.col("reach_score")) <= limit * spread)
    rows = rows.withColumn("match", F.when(near, F.col("nearest")))
    gap = (F.col("match.payment_made_flag") - F.col("payment_made_flag")).cast("int").alias("payment_gap")
    return rows.select("borrower_id", "experiment_group", "reached", "reach_score", F.col("match.borrower_id").alias("match_id"), gap)
