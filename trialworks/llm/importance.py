"""Importance resampling of documents towards text that was labelled good.

Two generative models of hashed n-grams are compared: one of the target text and one of the
whole raw table.  A document's log importance weight is the mean log ratio of the two over
its n-grams, times a reference length, so that long and short texts compare.  The documents
are then sampled without replacement by Gumbel top-k: each weight gets its own Gumbel noise
and the largest ones are taken.  The reference length says how much the weights count: with the
default of 100, clearly good and bad texts are settled by their weight, and chance decides among
those in between.

The n-grams are runs of four bytes, which suit any language.  Two further kinds of token
complete the description of a text: for each word whether it repeats one of the three words
before it, and the order of magnitude of the number of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialworks.llm.ordering import numbered
from trialworks.llm.storage import stored
from trialworks.llm.word_hashes import mix, slices, words

BUCKETS = 1 << 18


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every token, and the row of the text that it stands in."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    hashes, counts = words(texts)
    word_of = np.repeat(np.arange(len(texts)), counts)
    repeats = np.zeros(len(hashes), np.uint64)
    for back in (1, 2, 3):
        repeats[back:][(hashes[back:] == hashes[:-back]) & (word_of[back:] == word_of[:-back])] = back
    four = sum(data[k : len(data) - 3 + k] << np.uint64(8 * k) for k in range(4)) if len(data) > 3 else data[:0]
    whole = text_of[: len(four)] == text_of[len(data) - len(four) :]
    size = np.log2(np.maximum(counts, 0.5)) + 1
    kinds = [(four[whole], text_of[: len(four)][whole]), (repeats + np.uint64(1 << 40), word_of), (size.astype(np.uint64) + np.uint64(1 << 41), np.arange(len(texts)))]
    return np.concatenate([mix(k) % np.uint64(BUCKETS) for k, _ in kinds]).astype(np.int64), np.concatenate([rows for _, rows in kinds])


def _counts(target: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, wanted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for piece in slices(batches):
            tokens, rows = _tokens(piece["text"])
            raw += np.bincount(tokens, minlength=BUCKETS)
            chosen = np.isin(pc.fill_null(piece["doc_id"], -1).to_numpy(zero_copy_only=False), target)
            wanted += np.bincount(tokens[chosen[rows]], minlength=BUCKETS)
        there = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(raw[there]), pa.array(wanted[there])], ["bucket", "raw", "target"])

    return run


def _weights(log_ratio: np.ndarray, length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            tokens, rows = _tokens(piece["text"])
            total = np.bincount(rows, log_ratio[tokens], minlength=piece.num_rows)
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(length * total / np.bincount(rows, minlength=piece.num_rows))], ["doc_id", "log_weight"])

    return run


def importance_sample(documents: DataFrame, labels: DataFrame, loss: float = 0.01, sample: int = 50_000, length: int = 100, seed: int = 0) -> DataFrame:
    """``doc_id``, ``log_weight``, ``sample_key`` and ``kept`` for every row of ``documents``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; rows of quality 1 that are not toxic
    are the target.  At most ``sample`` of them are used, drawn by a hash of their id: 60 % to
    fit the target model, the rest to see how held-out target text is weighed.  The raw model
    counts all documents.  The number of documents to draw, k, is the number of rows that weigh
    no less than all but ``loss`` of the held-out rows, so it follows the data.  ``sample_key``
    is the weight plus seeded Gumbel noise, and ``kept`` marks the k largest keys.

    A null or empty text is described by its length alone.  Rows without doc_id are weighed
    like others.  Rows that repeat a doc_id with the same text share its key.  Without target
    labels every document is kept.  Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    draw = F.xxhash64(F.lit(seed), "doc_id")
    target = labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    drawn = np.array([r["doc_id"] for r in target.orderBy(draw, "doc_id").limit(sample).collect()], np.int64)
    fitted = np.random.default_rng(seed).random(len(drawn)) < 0.6

    counts = documents.mapInArrow(_counts(drawn[fitted]), "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    found = counts.toPandas()  # one row for each bucket at most
    expected = found["raw"] * (found["target"].sum() / max(found["raw"].sum(), 1))
    log_ratio = np.zeros(BUCKETS)
    log_ratio[found["bucket"]] = np.log((found["target"] + 0.5) / (expected + 0.5))

    weighed = stored(documents.mapInArrow(_weights(log_ratio, length), "doc_id long, log_weight double"), "importance_weights")
    held_out = documents.sparkSession.createDataFrame(pd.DataFrame({"doc_id": drawn[~fitted]}, dtype="int64"), "doc_id long")
    level = weighed.join(F.broadcast(held_out), "doc_id", "left_semi").agg(F.percentile("log_weight", F.lit(loss))).first()[0]
    k = weighed.filter(F.col("log_weight") >= F.lit(-np.inf if level is None else level)).count()
    uniform = (F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    ranked = numbered(weighed.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))), [F.col("sample_key").desc(), F.col("doc_id")], "importance_keys")
    return ranked.select("doc_id", "log_weight", "sample_key", (F.col("position") < k).alias("kept"))
