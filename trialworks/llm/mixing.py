"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialworks.llm.ordering import in_pieces

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds ``target``: how many words the mix should take from each source.

    ``sources`` has ``source`` and ``source_size``.  The ``weights`` go to the sources in
    code point order, null last, over and over, and together they share ``share`` times all
    words.  No target exceeds ``most`` times its source; what is above goes to the others by
    weight.  Once the sources are sorted by how soon they fill up, that comes to one common
    level: the highest one that any source sees after all earlier ones have filled up.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.lit(list(weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    sources = sources.withColumn("limit", most * F.col("source_size"))
    whole = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    left = share * F.sum("source_size").over(whole) - F.sum("limit").over(filling) + F.col("limit")
    level = left / (F.sum("weight").over(whole) - F.sum("weight").over(filling) + F.col("weight"))
    sources = sources.withColumn("level", level)
    return sources.withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(whole))).drop("limit", "level", "weight")


def shard_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Adds ``ends``: the blocks each source has given once each shard in turn is full.

    Blocks go one by one to the source with the highest quotient, target / (2 * blocks so far
    + 1), and every shard takes the next equal number of blocks.  A source's blocks after any
    number of rounds lie within half the number of sources of its share, so only the few
    quotients around that share are ranked.
    """
    whole = Window.partitionBy()
    rows = targets.withColumns({"all": F.sum("target").over(whole), "half": F.count("*").over(whole) / 2}).withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    rows = rows.withColumn("blocks", F.floor(F.round(F.col("all") / block_words) * F.col("shard") / shards))
    portion = lambda blocks: F.when(F.col("all") > 0, F.col("target") / F.col("all") * blocks).otherwise(0.0)
    sure = F.greatest(F.lit(0), F.floor(portion(F.col("blocks") - F.col("half")) - 0.5))
    rows = rows.withColumns({"sure": sure, "next": F.explode(F.sequence(sure + 1, F.floor(portion(F.col("blocks") + F.col("half")) + 0.5) + 1))})
    shard = Window.partitionBy("shard")
    first = F.when(F.col("next") == F.col("sure") + 1, F.col("sure")).otherwise(0)
    rank = F.row_number().over(shard.orderBy((F.col("target") / (2 * F.col("next") - 1)).desc(), F.col("source").asc_nulls_last()))
    rows = rows.withColumns({"rank": rank, "open": F.col("blocks") - F.sum(first).over(shard)})
    ends = rows.groupBy("source", "source_size", "target", "shard").agg(F.max(F.col("sure") + F.when(F.col("rank") <= F.col("open"), F.col("next") - F.col("sure")).otherwise(0)).alias("end"))
    ends = ends.groupBy("source", "source_size", "target").agg(F.sort_array(F.collect_list(F.struct("shard", "end"))).alias("ends"))
    return ends.withColumn("ends", F.col("ends")["end"])


def mixed_sources(
    documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block_words: int = 100, shards: int = 16, seed: int = 0
) -> DataFrame:
    """How much of every document a mix with the wanted source weights takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of its
    source), ``taken`` (words the mix takes, repeats counted), ``passes`` (whole copies),
    ``rest`` (first words of a further copy: all, none, or some for one document of a
    source) and ``shard`` (from 0, where the document first appears; null if not taken).

    Each source is put in a seeded order and cut into blocks of ``block_words`` words.  Its
    quota of blocks for each shard comes from ``shard_quotas``; they are taken in order, starting
    over at the end, until the source has given its target.  The last block is cut there, so small
    sources, too, give their share, and no document is taken more than ``most`` times.  Reruns
    with the same seed agree.

    A null or blank text has no words and is not taken.  Rows without a source form a source
    of their own.  Repeated rows are separate rows.  Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = documents.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    rows = in_pieces(rows, [F.col("source").asc_nulls_last(), F.col("draw"), F.col("doc_id"), F.col("size")], "rows_by_source")
    pieces = rows.groupBy("piece", "source").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)  # one row for each piece
    pieces = pieces.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    quotas = shard_quotas(source_targets(pieces.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most), block_words, shards)
    plan = pieces.join(quotas.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name", "words")
    plan = plan.withColumnsRenamed({"piece": "in_piece", "source": "name"})
    rows = rows.join(plan, (rows["piece"] == plan["in_piece"]) & rows["source"].eqNullSafe(plan["name"]))

    begin = F.col("before") + F.sum("size").over(Window.partitionBy("piece", "source").orderBy("place")) - F.col("size")
    wanted = F.least(F.round("target"), F.floor(most * F.col("source_size"))).cast("long")
    rows = rows.withColumns({"begin": begin, "wanted": wanted})
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("wanted") / F.col("source_size"))).otherwise(0)
    rest = F.least("size", F.greatest(F.lit(0), F.col("wanted") - F.col("passes") * F.col("source_size") - F.col("begin")))
    rows = rows.withColumn("passes", passes).withColumn("rest", rest).withColumn("taken", F.col("passes") * F.col("size") + F.col("rest"))
    full = F.size(F.filter("ends", lambda end: end * block_words <= F.col("begin")))
    shard = F.when(F.col("taken") > 0, F.least(full, F.lit(shards - 1)))
    return rows.select("doc_id", "source", "size", "source_size", "target", "taken", "passes", "rest", shard.alias("shard"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The rows of the mix that ``mixed_sources`` plans, with the columns of ``documents``.

    A document appears as often as the mix takes it, always as a whole: where the plan takes a
    part of it, one more copy is taken if the part is at least half of it.  Documents without words
    have nothing to take and stay once.  Rows that repeat a doc_id are taken alike.
    """
    plan = mixed_sources(documents, **options).groupBy(F.col("doc_id").alias("of")).agg(*(F.max(c).alias(f"plan_{c}") for c in ("passes", "rest", "size")))
    passes, rest, size = (plan[f"plan_{c}"] for c in ("passes", "rest", "size"))
    copies = F.when(size == 0, 1).otherwise(passes + F.when(2 * rest >= size, 1).otherwise(0)).cast("int")
    rows = documents.join(plan, documents["doc_id"].eqNullSafe(plan["of"])).select(*(documents[c] for c in documents.columns), F.explode(F.array_repeat(F.lit(1), copies)).alias("copy of the mix"))
    return rows.select(*documents.columns)
