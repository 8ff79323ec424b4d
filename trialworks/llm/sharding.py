"""Proportional stratified interleaving: shards that all hold the mixture of the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialworks.llm.ordering import numbered


def interleaved_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``documents``.

    The rows of each source are shuffled by a seeded hash of their text and ranked; rank over
    number of rows is a row's place in the mixture.  Sorted by that place and cut into ``shards``
    equal parts (row counts differ by one at most), every part has its share of every
    source.  ``slot`` counts a shard's rows from 0.  ``size`` is the text's length in UTF-8
    bytes plus 16.  Equal texts of a source lie next to each other, so they share a shard unless
    a cut falls between them.

    A null text counts as empty and rows without a source form a source of their own.
    Repeated rows are separate rows.  With fewer rows than shards some shards stay empty.
    Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), text).alias("draw"),
    )
    rows = numbered(rows, [F.col(c) for c in ("source", "draw", "doc_id", "text_crc32")], "rows_by_source")
    sources = rows.groupBy(F.col("source").alias("name")).agg(F.min("position").alias("first"), F.count("*").alias("rows"))
    share = (F.col("position") - F.col("first") + 0.5) / F.col("rows")
    mixed = rows.join(sources, rows["source"].eqNullSafe(sources["name"])).select("doc_id", "source", "size", "text_crc32", "draw", share.alias("share"))
    mixed = numbered(mixed, [F.col(c) for c in ("share", "draw", "doc_id", "text_crc32")], "rows_by_share")
    total = mixed.count()
    shard = F.floor(F.col("position") * shards / F.lit(max(total, 1))).cast("int")
    begin = F.ceil(F.col("shard") * F.lit(total) / shards)
    return mixed.withColumn("shard", shard).select("doc_id", "source", "size", "text_crc32", "shard", (F.col("position") - begin).alias("slot"))
