"""Exact top-k search by inner product over a bit-sliced index.

The index keeps whole-number vectors by blocks of rows.  For each component it holds one
bitmap per binary digit, with a bit for every row.  A query's scores are built for a whole
block at once, by adding the components' bitmaps with bitwise arithmetic.  The sums are
bitmaps again, and the best rows are picked from the most significant one downward.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialworks.llm.storage import stored

BLOCK_ROWS, FEWEST_QUERIES, MOST_QUERIES = 65_536, 256, 4096
_IDS = -1  # in place of a component: the row that holds the block's vec_ids


def _index_block(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    width = rows["vector"].map(len).max()
    values = np.zeros((int(width), len(rows)), np.int64)
    for i, vector in enumerate(rows["vector"]):
        values[: len(vector), i] = vector
    low = values.min(1)
    out = [(key[0], _IDS, 0, [rows["vec_id"].to_numpy(np.int64).tobytes()])]
    for d, column in enumerate(values - low[:, None]):
        digits = (column >> np.arange(int(column.max()).bit_length())[:, None]) & 1
        out.append((key[0], d, low[d], [x.tobytes() for x in np.packbits(digits.astype(np.uint8), 1, "little")]))
    return pd.DataFrame(out, columns=["block", "component", "low", "slices"])


def bit_sliced_index(vectors: DataFrame) -> DataFrame:
    """Stores and returns the index of ``vectors`` (``vec_id`` and ``vector``, an array of longs).

    One row for each block and component: the smallest value, and a bitmap for every digit of
    the difference from it.  Rows are spread over the blocks by a hash.  Shorter vectors count as
    filled up with zeros.
    """
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    spread = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)))
    return stored(spread.groupBy("block").applyInPandas(_index_block, "block long, component int, low long, slices array<binary>"), "bit_sliced_index")


def _sum(parts: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Bitmaps of the sum of all parts, smallest digit first; ``parts`` lists bitmaps by digit."""
    out, digit = [], 0
    while parts:
        here = parts.pop(digit, [])
        while len(here) > 1:
            a, b = here.pop(), here.pop()
            odd, carry = a ^ b, a & b
            if here:
                c = here.pop()
                carry |= odd & c
                odd ^= c
            here.insert(0, odd)
            parts.setdefault(digit + 1, []).append(carry)
        out.append(here[0] if here else None)
        digit += 1
    return out


def _best(total: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the ``k`` rows with the largest totals among those set in ``rows``; of equal ones the first."""
    sure, open_rows = np.zeros_like(rows), rows
    for digit in reversed(total):
        if digit is None:
            continue
        ones = open_rows & digit
        if int(np.bitwise_count(sure | ones).sum()) > k:
            open_rows = ones
        else:
            sure, open_rows = sure | ones, open_rows & ~digit
    numbers = lambda bits: np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    chosen = numbers(sure)
    return np.concatenate([chosen, numbers(open_rows)[: k - len(chosen)]])


def _padded(bitmap: bytes, words: int) -> np.ndarray:
    return np.frombuffer(bitmap.ljust(8 * words, b"\0"), np.uint64)


def _search(k: int):
    def run(key: tuple[int, int], index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index) and len(queries):
            ids = np.frombuffer(index.loc[index["component"] == _IDS, "slices"].iloc[0][0], np.int64)
            words = -(-len(ids) // 64)
            every = _padded(np.packbits(np.ones(len(ids), np.uint8), bitorder="little").tobytes(), words)
            slices = {r.component: (r.low, [_padded(x, words) for x in r.slices]) for r in index.itertuples() if r.component != _IDS}
            slices = {d: (int(low), up, [~x for x in up]) for d, (low, up) in slices.items()}
            for query in queries.itertuples():
                parts, base = {}, 0
                for d, factor in enumerate(map(int, query.vector)):
                    if not factor or d not in slices:
                        continue
                    low, up, down = slices[d]
                    base += factor * low + (factor * ((1 << len(up)) - 1) if factor < 0 else 0)
                    for digit in range(abs(factor).bit_length()):
                        if abs(factor) >> digit & 1:
                            for s, bits in enumerate(up if factor > 0 else down):
                                parts.setdefault(digit + s, []).append(bits)
                total, rows = _sum(parts), every.copy()
                for own in range(*np.searchsorted(ids, [query.query_id, query.query_id + 1])):
                    rows[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
                for i in map(int, _best(total, rows, k)):
                    score = base + sum(int(bits[i // 64] >> np.uint64(i % 64) & np.uint64(1)) << w for w, bits in enumerate(total) if bits is not None)
                    out.append((query.query_id, ids[i], score))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    return run


def top_matches(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` indexed vectors with the largest inner product with each query, its own id left out.

    ``index`` comes from ``bit_sliced_index``; ``queries`` has ``vec_id`` and ``vector``.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; of equal scores the smaller vec_id
    comes first.  A query with fewer candidates gets all of them.  Every block of queries meets
    every block of the index in a task of its own, which returns ``k`` rows for each query.
    """
    blocks = [r[0] for r in index.select("block").distinct().collect()]  # one for every 65,536 rows
    asked, partitions = queries.count(), int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The index is read once for each part of the queries: few large ones, unless that leaves too few tasks.
    parts = max(1, math.ceil(asked / MOST_QUERIES), min(math.ceil(asked / FEWEST_QUERIES), math.ceil(partitions / max(1, len(blocks)))))
    left = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    right = queries.select(F.col("vec_id").alias("query_id"), "vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
    right = right.withColumn("block", F.explode(F.array(*map(F.lit, blocks)).cast("array<long>")))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, every component times ``scale`` and rounded down.

    Rows without vec_id or embedding, and those with a null, infinite or NaN component, are
    left out.  Rows that repeat another one count once.  Other columns are ignored.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter("vec_id is not null and embedding is not null").filter(sound).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).distinct()
