"""What is known of each borrower, from the three tables that name borrowers, stored by borrower."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.columns import normalise_label
from trialworks.operators.clean import stage_events
from trialworks.sources.storage import storage_root, write_organised
from trialworks.sources.tables import read_table

BORROWER_TABLES = ("experiment_events", "outreach_contacts", "event_corrections")


def borrower_records(events: DataFrame, contacts: DataFrame, corrections: DataFrame) -> DataFrame:
    """One row per borrower in any of the tables: loads, contacts and corrections, and whether staging keeps them.

    Each table is first counted per borrower, which rearranges nothing if it is stored by borrower.
    """
    known = F.col("borrower_id").isNotNull()
    loads = events.where(known).groupBy("borrower_id").agg(F.count("*").alias("loads"))
    staged = stage_events(events).select("borrower_id", F.lit(True).alias("staged"))
    delivered = normalise_label("delivery_status") == "delivered"
    sent = contacts.where(known).groupBy("borrower_id", "contact_id").agg(F.max(delivered).alias("delivered"), F.min("sent_at").alias("sent_at"))
    sent = sent.groupBy("borrower_id").agg(
        F.count("*").alias("contacts"), F.count_if("delivered").alias("delivered"), F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at")
    )
    corrected = corrections.where(known).groupBy("borrower_id").agg(F.count("*").alias("corrections"), F.max("corrected_at").alias("last_corrected_at"))

    parts = [loads.join(staged, "borrower_id", "left"), sent, corrected]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("borrower_id")
    columns = ["loads", "staged", "contacts", "delivered", "first_sent_at", "last_sent_at", "corrections", "last_corrected_at"]
    return together.agg(*(F.max(c).alias(c) for c in columns)).fillna(0, ["loads", "contacts", "delivered", "corrections"]).fillna(False, ["staged"])


def link_borrower_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the three borrower tables by borrower and returns what each borrower has in them."""
    root = storage_root(spark)
    return borrower_records(*(write_organised(spark, read_table(spark, folder, t), root, "borrowers", t, "borrower_id") for t in BORROWER_TABLES))
