"""Harmonic packing of tokenised documents into sequences of fixed length.

A document whose length goes k times into a sequence belongs to class k, and k documents of that
class fill a sequence.  Every worker packs on its own.  What the classes leave free goes to
documents that fit there as a whole, and only when much is free is one cut to fill it.  Documents
longer than a sequence fill whole ones first, and their rest is placed like a short document.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialworks.llm.storage import stored
from trialworks.llm.tokens import TextEncoder, encoder
from trialworks.llm.word_hashes import slices

_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence", "offset", "worker"]
_SPARE = 8  # so few tokens are left free
#: How many sequences' worth may be free before the rest of a long document is cut to fill it; for short ones, a share of all.
_FREE_FOR_RESTS, _FREE_FOR_WHOLE = 2, 0.01


@dataclass(slots=True)
class Piece:
    """Some token ids of a document, as little-endian unsigned 32-bit integers."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    def __len__(self) -> int:
        return len(self.ids) // 4

    def split(self, tokens: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[: 4 * tokens]), replace(self, start=self.start + tokens, ids=self.ids[4 * tokens :])


class Sequences:
    """The sequences of one worker; ``rows`` lists the pieces placed since it was last emptied."""

    def __init__(self, capacity: int):
        self.capacity, self.count, self.rows = capacity, 0, []
        self._gaps: list[tuple[int, int, int]] = []  # size, sequence and offset, by size
        self._free = 0  # tokens in all gaps
        self._waiting: defaultdict[int, list[Piece]] = defaultdict(list)  # by class

    def _put(self, pieces: list[Piece], size: int, sequence: int, offset: int) -> None:
        """Places pieces one after another where ``size`` tokens are free, and notes what stays free."""
        for piece in pieces:
            self.rows.append((piece.doc_id, piece.start, len(piece), zlib.crc32(piece.ids), piece.doc_tokens, sequence, offset))
            size, offset = size - len(piece), offset + len(piece)
        if size >= _SPARE:
            insort(self._gaps, (size, sequence, offset))
            self._free += size

    def _begin(self, pieces: list[Piece]) -> None:
        self.count += 1
        self._put(pieces, self.capacity, self.count - 1, 0)

    def _fill(self, piece: Piece, most_free: int) -> Piece | None:
        """Puts a piece where it just fits, or cuts it while more than ``most_free`` tokens are free; returns what is left."""
        while self._gaps:
            at = bisect_left(self._gaps, (len(piece),))
            if at == len(self._gaps) and self._free <= most_free:
                return piece
            gap = self._gaps.pop(min(at, len(self._gaps) - 1))
            self._free -= gap[0]
            if len(piece) <= gap[0]:
                return self._put([piece], *gap)
            part, piece = piece.split(gap[0])
            self._put([part], *gap)
        return piece

    def add(self, piece: Piece) -> None:
        while len(piece) >= self.capacity:
            part, piece = piece.split(self.capacity)
            self._begin([part])
        most_free = (_FREE_FOR_RESTS if piece.start else max(_FREE_FOR_RESTS, _FREE_FOR_WHOLE * self.count)) * self.capacity
        if len(piece) and (piece := self._fill(piece, most_free)):
            many = self.capacity // len(piece)
            self._waiting[many].append(piece)
            if len(self._waiting[many]) == many:
                self._begin(self._waiting.pop(many))

    def finish(self) -> None:
        """Places what still waits for others of its class, the longest first."""
        for piece in sorted((p for pieces in self._waiting.values() for p in pieces), key=len, reverse=True):
            if piece := self._fill(piece, 0):
                self._begin([piece])
        self._waiting.clear()


def _packed(path: str, end_id: int, capacity: int) -> Callable:
    def pieces(encode: TextEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, last, worker = Sequences(capacity), int(end_id).to_bytes(4, "little"), 0

        def placed() -> pa.RecordBatch:
            rows = [(*row, worker) for row in sequences.rows]
            sequences.rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(_COLUMNS))], _COLUMNS)

        for batch in slices(batches):
            worker = batch["worker"][0].as_py()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode.ids(text) + last
                sequences.add(Piece(doc_id, len(ids) // 4, 0, memoryview(ids)))
            yield placed()
        sequences.finish()
        yield placed()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(path) as encode:
            yield from pieces(encode, batches)

    return run


def packed_sequences(documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """Where the tokens of every document go in sequences of ``capacity`` tokens.

    Returns one row for each piece of a document: ``doc_id``, ``start`` (its place in the
    document), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    integers), ``doc_tokens`` (of the document), ``sequence_id`` and ``offset`` (its place in
    the sequence).  ``end_id`` closes each document.  Every token lies in exactly one piece.

    Nothing is moved between workers: each numbers its sequences from 0, and the numbers of all
    workers before it are added.  Each leaves one sequence partly free at most, besides a few
    tokens here and there.

    A null or empty text has its end id only.  Repeated rows are packed each on their own, also
    without doc_id.  An empty table gives no rows.  Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.spark_partition_id().cast("long").alias("worker"))
    pieces = stored(rows.mapInArrow(_packed(tokenizer, end_id, capacity), ", ".join(f"{c} long" for c in _COLUMNS)), "pieces")
    earlier = Window.orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)  # one row for each worker
    counts = pieces.groupBy("worker").agg((F.max("sequence") + 1).alias("sequences"))
    bases = counts.select("worker", F.coalesce(F.sum("sequences").over(earlier), F.lit(0)).alias("base"))
    sequence_id = (F.col("base") + F.col("sequence")).alias("sequence_id")
    return pieces.join(bases, "worker").select("doc_id", "start", "length", "ids_crc32", "doc_tokens", sequence_id, "offset")
