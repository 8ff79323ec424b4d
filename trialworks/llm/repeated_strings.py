"""Removal of long byte strings that stand more than once in the whole table, by run-length indexes.

Every stretch of ``length`` bytes is a window.  Equal windows have equal anchors: the smallest
hash of a few consecutive bytes inside.  Neighbouring windows mostly share theirs and together
form a fragment, so fragments with one anchor are all that must be compared with each other.

1. Fragments that stand in several places as a whole are found by their digest alone.
2. Different fragments with one anchor go to one index: their suffixes are sorted, and the bytes
   before them, the Burrows-Wheeler transform, are compressed into runs.  Only at the two ends of
   a run is a suffix compared with its neighbour.  Inside a run both neighbours have the same byte
   before them, so the match is one byte longer one place earlier; matching statistics are
   therefore read off in one pass over the text, and long ones mark what repeats.
3. An anchor with very many different fragments, as in forms that differ by a number, would not
   fit one task.  Its windows are compared by their own digests, which Spark counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialworks.llm.storage import stored
from trialworks.llm.word_hashes import RollingHashes

_SPANS = "spans of repeated bytes"
_PLACE_BITS = 18
_STEP = (1 << _PLACE_BITS) - (1 << 14)
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)
_INDEX_BYTES, _MOST_BYTES = 1 << 18, 1 << 20
_WHERE = ["doc_id", "text_key"]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in each stretch of ``width``, from running minima over blocks."""
    blocks = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _fragments(length: int, step: int = _STEP) -> Callable:
    """One row for each fragment: its place, number of windows, anchor, digest, and whether the anchor stands in it twice."""
    gram = max(1, length // 10)

    def rows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """``starts`` and ``ends`` of the texts that ``data`` was cut from; returns text, begin, windows, anchor, digest, twice."""
        grams = RollingHashes(data).all(gram)
        chosen = _least((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
        text = np.searchsorted(starts, np.arange(len(chosen)), "right") - 1
        windows = np.flatnonzero(np.arange(len(chosen)) + length <= ends[text])
        if not len(windows):
            return (windows,) * 6
        chosen, text = chosen[windows], text[windows]
        new = np.diff(chosen >> np.uint64(_PLACE_BITS), prepend=~chosen[0] >> np.uint64(_PLACE_BITS)) != 0
        new |= np.diff(text, prepend=-1) != 0
        first = np.flatnonzero(new)
        many = np.diff(first, append=len(windows))
        parts = -(-many // length)  # a text of one repeated letter has one anchor throughout
        first = np.repeat(first, parts) + length * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        last = np.append(first[1:], len(windows)) - 1
        view = memoryview(np.ascontiguousarray(data))
        digest = [xxhash.xxh3_64_intdigest(view[a : b + length]) for a, b in zip(windows[first].tolist(), windows[last].tolist())]
        anchor = grams[(chosen[first] & _PLACE).astype(np.int64)]
        return text[first], windows[first], last - first + 1, anchor.view(np.int64), np.array(digest, np.uint64).view(np.int64), chosen[first] != chosen[last]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_string())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            for begin in range(offsets[0], offsets[-1], step):
                piece = data[begin : min(begin + step + length - 1, offsets[-1])]
                if len(piece) < length:
                    continue
                text, at, windows, anchor, digest, twice = rows(piece, offsets[:-1] - begin, offsets[1:] - begin)
                columns = [*(batch[c].take(pa.array(text)) for c in _WHERE), *map(pa.array, (at + begin - offsets[text], windows, anchor, digest, twice))]
                yield pa.RecordBatch.from_arrays(columns, [*_WHERE, "begin", "windows", "anchor", "digest", "twice"])

    return run


def repeated_places(fragments: list[bytes], windows: list[int], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the first ``windows`` places of each fragment begin a string of ``length`` bytes that begins at another one too.

    Returns the fragment and the place in it.
    """
    text = b"".join(fragments)
    data = np.frombuffer(text, np.uint8)
    sizes, many = np.array([len(f) for f in fragments]), np.array(windows)
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(fragments)), many)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    places, ends = starts[owner] + inside, (starts + sizes)[owner]
    suffixes = [text[a:b] for a, b in zip(places.tolist(), ends.tolist())]
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)
    del suffixes

    before = np.where(inside > 0, data[places - 1], 256 + owner)[order]  # nothing stands before a fragment
    run_ends = np.flatnonzero(np.diff(before) | (before[1:] > 255))
    upper, lower = order[run_ends], order[run_ends + 1]
    common = RollingHashes(data).common(places[upper], places[lower], np.minimum(ends[upper] - places[upper], ends[lower] - places[lower]))
    sampled = np.zeros(len(places), np.int64)
    sampled[upper] = common
    sampled[lower] = np.maximum(sampled[lower], common)
    matched = np.maximum.accumulate(sampled + places) - places
    found = np.flatnonzero(matched >= length)
    return owner[found], inside[found]


def _spans(owner: np.ndarray, begin: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins neighbouring places to spans: owner, begin and end."""
    first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(begin, prepend=-2) != 1))
    last = np.append(first[1:], len(owner))[: len(first)] - 1
    return owner[first], begin[first], begin[last] + length


def _indexed(length: int) -> Callable:
    """Compares the fragments of one anchor after another; takes rows sorted by anchor and digest."""

    def compared(rows: list[dict]) -> pa.RecordBatch:
        owner, begin, end = _spans(*repeated_places([r["bytes"] for r in rows], [r["windows"] for r in rows], length), length)
        keys = [pa.array([rows[i][c] for i in owner.tolist()], pa.int64()) for c in ("anchor", "digest")]
        return pa.RecordBatch.from_arrays([*keys, pa.array(begin), pa.array(end)], ["anchor", "digest", "from", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > _INDEX_BYTES and row["anchor"] != rows[-1]["anchor"]:
                    yield compared(rows)
                    rows, size = [], 0
                if not rows or (row["anchor"], row["digest"]) != (rows[-1]["anchor"], rows[-1]["digest"]):
                    rows.append(row)
                    size += len(row["bytes"])
        if rows:
            yield compared(rows)

    return run


def _cut_fragments(length: int) -> Callable:
    """The bytes of the fragments that are listed in ``open``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["open"].to_pylist()):
                data = memoryview(text.as_buffer())
                columns = {c: pa.array([w[c] for w in wanted]) for c in ("anchor", "digest", "windows", "hot")}
                columns["bytes"] = pa.array([bytes(data[w["begin"] : w["begin"] + w["windows"] + length - 1]) for w in wanted], pa.binary())
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _single_windows(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                digests = RollingHashes(np.frombuffer(row["bytes"], np.uint8)).all(length)
                columns = [pa.array(np.full(len(digests), row[c])) for c in ("anchor", "digest")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.arange(len(digests))), pa.array(digests.view(np.int64))], ["anchor", "digest", "from", "window"])

    return run


def _repeated_fragments(keyed: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """``anchor`` and ``digest`` of fragments with ``from`` and ``to``, the bytes in them that repeat."""
    place = F.min(F.struct(*_WHERE, "begin")).alias("place")
    fragments = found.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), place, F.first("windows").alias("windows"), F.max("twice").alias("twice"))
    fragments = stored(fragments, "fragments")
    whole = fragments.filter("copies > 1").select("anchor", "digest", F.lit(0).cast("long").alias("from"), (F.col("windows") + length - 1).alias("to"))

    size = F.sum(F.col("windows") + length - 1)
    shared = fragments.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("twice").alias("again"), (size > _MOST_BYTES).alias("hot")).filter("kinds > 1 or again")
    shared = stored(shared.select("anchor", "hot"), "shared_anchors")
    wanted = fragments.join(shared, "anchor").groupBy(*(F.col(f"place.{c}").alias(f"of_{c}") for c in _WHERE))
    wanted = wanted.agg(F.collect_list(F.struct("place.begin", "windows", "anchor", "digest", "hot")).alias("open"))
    same = (keyed["doc_id"] == wanted["of_doc_id"]) & (keyed["text_key"] == wanted["of_text_key"])
    cut = stored(keyed.join(wanted, same).select("text", "open").mapInArrow(_cut_fragments(length), "anchor long, digest long, windows long, hot boolean, bytes binary"), "cut_fragments")
    spans = "anchor long, digest long, from long, to long"
    cold = cut.filter("not hot").drop("hot").repartition("anchor").sortWithinPartitions("anchor", "digest").mapInArrow(_indexed(length), spans)

    single = stored(cut.filter("hot").mapInArrow(_single_windows(length), "anchor long, digest long, from long, window long"), "single_windows")
    common = stored(single.groupBy("anchor", "window").agg(F.count("*").alias("rows")).filter("rows > 1").select("anchor", "window"), "common_windows")
    hot = single.join(common, ["anchor", "window"]).select("anchor", "digest", "from", (F.col("from") + length).alias("to"))
    return whole.union(cold).union(hot)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, removed = [], []
        for text, found in zip(batch["text"], batch[_SPANS].to_pylist()):
            data, spans = memoryview(text.as_buffer() or b""), []
            for begin, end in sorted((s["begin"], s["end"]) for s in found or []):
                if spans and begin <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": begin, "end": end})
            kept.append(b"".join(data[a:b] for a, b in zip([0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(data)])))
            removed.append(spans)
        columns = {c: batch[c] for c in batch.schema.names if c != _SPANS} | {"kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, kind)}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def without_repeated_strings(documents: DataFrame, length: int = 400) -> DataFrame:
    """``documents`` with ``kept``, the bytes of ``text`` in UTF-8 without strings that repeat, and ``removed``.

    A byte goes if a string of ``length`` bytes that covers it begins at any other place too, in
    the same text or another one.  No occurrence stays, and what repeats is judged on the texts as
    they came.  ``removed`` lists the start and end of every removed stretch, in bytes.  Strings
    never reach across texts.  ``kept`` is binary, because a cut can fall inside a character.

    Every row stays.  A null text counts as empty.  Repeated rows are texts of their own, so long
    ones remove each other, also without doc_id.  Other columns are kept, and ones called ``kept``
    or ``removed`` are replaced.
    """
    documents = documents.drop("kept", "removed")
    doc_id, text_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.xxhash64("text")
    keyed = documents.filter(F.octet_length("text") >= length).select(doc_id.alias("doc_id"), text_key.alias("text_key"), "text")
    found = stored(keyed.mapInArrow(_fragments(length), "doc_id long, text_key long, begin long, windows long, anchor long, digest long, twice boolean"), "fragments_by_place")
    repeated = stored(_repeated_fragments(keyed, found, length), "repeated_fragments")  # the join can then split a very common one
    spans = found.join(repeated, ["anchor", "digest"]).select(*_WHERE, F.struct((F.col("begin") + F.col("from")).alias("begin"), (F.col("begin") + F.col("to")).alias("end")).alias("span"))
    spans = spans.groupBy(*_WHERE).agg(F.collect_set("span").alias(_SPANS)).toDF("of_doc_id", "of_text_key", _SPANS)

    columns = documents.columns
    joined = documents.join(spans, (doc_id == spans["of_doc_id"]) & (text_key == spans["of_text_key"]), "left")
    joined = joined.select(*(F.coalesce(documents[c], F.lit("")).alias(c) if c == "text" else documents[c] for c in columns), spans[_SPANS])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return joined.mapInArrow(_cut_out, f"{schema}, kept binary, removed array<struct<start: long, end: long>>")
