"""Near-duplicate documents by MinHash signatures, exact confirmation and connected components.

1. Every text becomes a set of hashed word shingles and a signature of universal hash
   minima.  Documents with equal sets form a class, which goes on as one document.
2. Bands of the signature put similar documents in common buckets.  Each bucket's hub, the
   member that shares most buckets with others, is compared with the rest of the bucket:
   first by signature, then on the full sets.  That is one pair per member, not all pairs.
3. Buckets whose members still lie in several components may hide links between members.
   These documents are joined exactly on their rarest shingles: two sets can only be as
   similar as asked if they share one early enough in that order.
4. Links are joined to components by alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialworks.llm.components import components
from trialworks.llm.storage import stored
from trialworks.llm.word_hashes import mix, ngrams, slices, words

BANDS, ROWS = 20, 5


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for piece in slices(batches):
        yield piece, *ngrams(*words(piece["text"], lower=True), width)


def _lists(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(flat))


def _signatures(width: int) -> Callable:
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 2**64, BANDS * ROWS, np.uint64) | np.uint64(1)
    terms = rng.integers(0, 2**64, BANDS * ROWS, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, hashes, counts in _sets(batches, width):
            begins = np.cumsum(counts) - counts
            sets = [np.unique(hashes[b : b + n]) for b, n in zip(begins, counts)]
            some = counts > 0
            minima = np.empty((int(some.sum()), BANDS * ROWS), np.uint32)
            for k in range(BANDS * ROWS) if some.any() else ():
                minima[:, k] = np.minimum.reduceat(((hashes * factors[k] + terms[k]) >> np.uint64(32)).astype(np.uint32), begins[some])
            bands = np.zeros((len(minima), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for r in range(ROWS):
                bands = mix(bands + minima[:, r::ROWS])
            keys = [xxhash.xxh3_128_digest(s.tobytes() if len(s) else f"no words: {i}") for s, i in zip(sets, piece["doc_id"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [
                    piece["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                    _lists(bands.view(np.int64).ravel(), some * BANDS), _lists(minima.view(np.int32).ravel(), some * BANDS * ROWS),
                ],
                ["doc_id", "n_shingles", "set_key", "bands", "signature"],
            )

    return run


def _shingles(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, hashes, counts in _sets(batches, width):
            sets = [np.unique(x) for x in np.split(hashes, np.cumsum(counts)[:-1])]
            flat = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays([piece["doc_id"], _lists(flat, np.array([len(s) for s in sets]))], ["doc_id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures come near the asked similarity and whose full sets reach it."""
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("signature").alias(f"signature_{x}"), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    agree = F.size(F.filter(F.arrays_zip("signature_a", "signature_b"), lambda x: x["signature_a"] == x["signature_b"]))
    near = agree >= BANDS * ROWS * (percent / 100 - 0.18)  # five standard errors of the estimate
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(a, "a").join(b, "b").filter(near).filter(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _hidden_pairs(members: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that may still be links, among the members of buckets with several components."""
    placed = members.join(roots, members["doc_id"] == roots["node"], "left").select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    split = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    open_documents = placed.join(split, "bucket", "left_semi").select("doc_id", "root").distinct()
    items = stored(sets.join(open_documents, "doc_id").select("doc_id", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")), "open_shingles")
    common = items.groupBy("shingle").agg(F.count("*").alias("found"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("found", "shingle"))
    least = F.ceil(F.col("n") * percent / 100)
    early = stored(items.join(common, "shingle").withColumn("place", place).filter((F.col("place") <= F.col("n") - least + 1) & (F.col("found") > 1)).drop("found"), "rare_shingles")
    # Two sets of sizes n and m share at least percent / (100 + percent) * (n + m) shingles if
    # they are linked; from their first common one on, no more than the shorter rest is left.
    x, y = (early.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "root", "n", "place"))) for s in "xy")
    x = x.filter((100 + percent) * (F.col("n_x") - F.col("place_x") + 1) >= 2 * percent * F.col("n_x"))
    rest = F.least(F.col("n_x") - F.col("place_x"), F.col("n_y") - F.col("place_y")) + 1
    may = (F.struct("n_x", "doc_id_x") < F.struct("n_y", "doc_id_y")) & (F.col("root_x") != F.col("root_y")) & ((100 + percent) * rest >= percent * (F.col("n_x") + F.col("n_y")))
    return x.join(y, (x["shingle"] == y["shingle"]) & may).select(F.col("doc_id_x").alias("a"), F.col("doc_id_y").alias("b")).distinct()


def near_duplicates(documents: DataFrame, percent: int = 85, width: int = 3) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    Texts are compared as sets of ``width``-word shingles with A to Z in lower case; a text
    with fewer words is one shingle.  Two documents are linked if their sets' intersection is
    at least ``percent`` % of their union.  ``component_id`` is the smallest doc_id reachable
    over links, and ``kept`` marks that document.

    A null or blank text has no shingles and no links, so it is kept.  So is a row without
    doc_id, whose component is null.  Rows that repeat a doc_id count as one document with
    the links of all of them.  Other columns are ignored.
    """
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    signed = stored(documents.mapInArrow(_signatures(width), "doc_id long, n_shingles long, set_key binary, bands array<long>, signature array<int>"), "signatures")
    classes = signed.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    firsts = signed.join(classes.select("set_key", F.col("first_id").alias("doc_id")), ["set_key", "doc_id"], "left_semi")

    places = firsts.select(F.explode("bands").alias("bucket"), "doc_id").distinct()
    sizes = places.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = stored(places.join(sizes, "bucket"), "bucket_members")
    weights = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    hubs = members.join(weights, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("a"))
    pairs = members.join(hubs, "bucket").filter("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct()

    texts = documents.join(weights, "doc_id", "left_semi")
    sets = texts.mapInArrow(_shingles(width), "doc_id long, shingles array<long>")
    sets = stored(sets.join(firsts.select("doc_id", "signature"), "doc_id"), "shingle_sets")
    links = stored(_confirmed(pairs, sets, percent), "links")
    hidden = stored(_confirmed(_hidden_pairs(members, sets, components(links), percent), sets, percent), "links")
    roots = components(links.union(hidden))

    copies = classes.filter("copies > 1").select("set_key", "first_id")
    found = signed.select("doc_id", "n_shingles", "set_key").join(copies, "set_key", "left").withColumn("node", F.coalesce("first_id", "doc_id"))
    component = F.coalesce("root", "node")
    return found.join(roots, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
