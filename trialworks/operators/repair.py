"""Suggested repairs of labels that staging rejects, such as 'ctrl' for 'control'."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.functions.columns import normalise_label
from trialworks.operators.clean import dedupe_events
from trialworks.schemas import ARMS


def nearest_label(label: str = "experiment_group", accepted: Sequence[str] = ARMS) -> tuple[Column, Column]:
    """The accepted label that a label was most likely meant to be, and its edit distance.

    A label is compared after normalisation, character by character.  No label is suggested if
    several are equally near, or if more than half of the nearest one would have to change.
    """
    distances = F.array(*(F.struct(F.levenshtein(normalise_label(label), F.lit(a)).alias("distance"), F.lit(a).alias("label")) for a in accepted))
    distance = F.array_min(distances)["distance"]
    nearest = F.filter(distances, lambda d: d["distance"] == distance)
    clear = (F.size(nearest) == 1) & (2 * distance <= F.length(nearest[0]["label"]))
    return F.when(clear, nearest[0]["label"]), distance


def is_accepted(label: str = "experiment_group", accepted: Sequence[str] = ARMS) -> Column:
    """Whether staging accepts a label; never NULL."""
    return F.coalesce(normalise_label(label).isin(list(accepted)), F.lit(False))


def label_repairs(raw: DataFrame, label: str = "experiment_group", accepted: Sequence[str] = ARMS) -> DataFrame:
    """One row per rejected label: its rows, the suggested label and the borrowers that it would bring back.

    A borrower comes back if deduplication keeps a row with this label and nothing else is wrong
    with that row.
    """
    rejected = raw.where(~is_accepted(label, accepted)).groupBy(label).agg(F.count("*").alias("row_count"))
    sound = F.col("borrower_id").isNotNull() & F.col("loan_balance").isNotNull() & F.col("credit_score").isNotNull()
    lost = dedupe_events(raw).where(sound & ~is_accepted(label, accepted)).groupBy(F.col(label).alias("lost_label")).agg(F.count("*").alias("borrowers"))
    suggested, distance = nearest_label(label, accepted)
    rows = rejected.join(lost, F.col(label).eqNullSafe(F.col("lost_label")), "left").withColumns({"suggested_label": suggested, "distance": distance})
    regained = F.when(F.col("suggested_label").isNotNull(), F.coalesce("borrowers", F.lit(0))).otherwise(0).cast("long")
    return rows.select(F.col(label).alias("raw_label"), "row_count", "suggested_label", "distance", regained.alias("borrowers_regained"))


def with_repaired_labels(raw: DataFrame, label: str = "experiment_group", accepted: Sequence[str] = ARMS) -> DataFrame:
    """The same rows, with each rejected label replaced where there is a suggestion."""
    suggested, _ = nearest_label(label, accepted)
    return raw.withColumn(label, F.when(is_accepted(label, accepted), F.col(label)).otherwise(F.coalesce(suggested, F.col(label))))
