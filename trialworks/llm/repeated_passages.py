"""Removal of passages that repeat across documents, found word by word.

A passage is any stretch of ``least_words`` words (a window) that stands in one piece in an
earlier place.  Comparing all windows would make a row of every word, so it is done in two steps:

1. The smallest hash of a few consecutive words in a window is its anchor.  Equal windows have
   equal anchors, and neighbouring windows mostly share theirs; together they form a stretch.
   Whole stretches are compared first, which settles the inside of long passages.
2. Stretches that differ around an anchor they share are where passages begin or end.  Only
   their windows are compared one by one.

The occurrence in the smallest doc_id, and there the first one, stays.  Whole lines, and so
paragraphs, of that length are compared first, by one digest each.  Shorter lines go only as part
of a passage, together with the lines around them.

Chinese, Japanese, Thai, Lao, Tibetan, Burmese and Khmer put no spaces between words.  There each
character is compared as a word of its own and counts as the part of a word that it usually is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialworks.llm.storage import stored
from trialworks.llm.word_hashes import mix, slices

_SPANS = "spans of repeated words"
_BASE = 0x9E3779B97F4A7C15
#: Tenths of a word that a character counts in scripts without spaces, by code points (first, last).
_WORD, _PARTS = 10, {(0x0E00, 0x109F): 2, (0x1780, 0x17FF): 2, (0x3001, 0x30FF): 5, (0x31F0, 0x31FF): 5, (0x3400, 0x4DBF): 5, (0x4E00, 0x9FFF): 5, (0xF900, 0xFAFF): 5, (0x20000, 0x323AF): 5}
_FOUND = "doc_id long, text_key long, begin long, end long, anchor long, digest long"


@cache
def _letters() -> np.ndarray:
    """For each code point its lower case, or 0 for white space."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[0] = 0x110000
    for code in range(1, 0x20000):
        low = chr(code).lower()
        table[code] = 0 if low.isspace() else ord(low) if len(low) == 1 else code
    return table


@cache
def _parts() -> np.ndarray:
    """For each code point the tenths of a word that it counts, or 0 if spaces part its words."""
    table = np.zeros(0x110000, np.uint8)
    for (first, last), tenths in _PARTS.items():
        table[first : last + 1] = tenths
    return table


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


class _Windows:
    """All windows of some texts: ``text`` (its number), ``begin``, ``end`` (characters), ``anchor`` and ``stretch`` (its number)."""

    def __init__(self, texts: list[str], least_words: int):
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(t) for t in texts], np.int64)
        origins = np.cumsum(lengths + 1) - lengths - 1
        letters = _letters()[codes]
        parts = _parts()[codes]
        starts = letters > 0
        starts[1:] &= (letters[:-1] == 0) | (parts[1:] > 0) | (parts[:-1] > 0)
        begins = np.flatnonzero(starts)
        n = len(begins)
        words = np.zeros(0, np.uint64)
        if n:
            letters, at = letters[begins[0] :], begins - begins[0]
            place = np.arange(len(letters)) - np.repeat(at, np.diff(at, append=len(letters)))
            words = mix(np.add.reduceat(letters * _powers(_BASE, int(place.max()))[place], at))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, n)[:n])])
        self._back = _powers(pow(_BASE, -1, 1 << 64), n)

        text = np.searchsorted(origins, begins, "right") - 1
        stops = np.searchsorted(begins, origins + lengths)[text]
        counted = np.cumsum(np.append(0, np.where(parts[begins] > 0, parts[begins], _WORD).astype(np.int64)))
        last = np.searchsorted(counted, counted[:-1] + _WORD * least_words)
        first = np.flatnonzero(last <= stops)
        last = last[first]
        self.text, self._first, self._last = text[first], first, last
        self.begin = begins[first] - origins[self.text]
        self.end = np.where(last < stops[first], np.append(begins, 0)[last] - origins[self.text], lengths[self.text])
        few = max(1, least_words // 3)
        if not len(first):
            self.anchor, self.stretch = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            return
        grams = self._hash(np.arange(n - few + 1), np.arange(few, n + 1))
        at = first + np.lib.stride_tricks.sliding_window_view(grams, least_words - few + 1).argmin(axis=1)[first]
        self.anchor, self.stretch = grams[at], np.cumsum(np.diff(at, prepend=at[0]) != 0)

    def _hash(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``first`` up to ``last``."""
        return mix((self._sums[last] - self._sums[first]) * self._back[first])

    def rows(self, keys: list[pa.Array], low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
        """One row for the words from each window in ``low`` to the one in ``high``."""
        digest = self._hash(self._first[low], self._last[high])
        columns = [*(k.take(pa.array(self.text[low])) for k in keys), *map(pa.array, (self.begin[low], self.end[high], self.anchor[low].view(np.int64), digest.view(np.int64)))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "begin", "end", "anchor", "digest"])


def _stretches(least_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            windows = _Windows(piece["text"].to_pylist(), least_words)
            low = np.flatnonzero(np.diff(windows.stretch, prepend=-1))
            yield windows.rows([piece["doc_id"], piece["text_key"]], low, np.append(low[1:], len(windows.stretch))[: len(low)] - 1)

    return run


def _single_windows(least_words: int) -> Callable:
    """The windows of those stretches that begin at a character in ``open``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            windows = _Windows(piece["text"].to_pylist(), least_words)
            low = np.flatnonzero(np.diff(windows.stretch, prepend=-1))
            wanted = {(i, begin) for i, begins in enumerate(piece["open"].to_pylist()) for begin in begins}
            asked = np.array([x in wanted for x in zip(windows.text[low].tolist(), windows.begin[low].tolist())], bool)
            at = np.flatnonzero(asked[windows.stretch])
            yield windows.rows([piece["doc_id"], piece["text_key"]], at, at)

    return run


def _lines(least_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            rows = []
            for doc_id, text_key, text in zip(*(piece[c].to_pylist() for c in ("doc_id", "text_key", "text"))):
                begin = 0
                for line in text.split("\n"):
                    end = min(begin + len(line) + 1, len(text))
                    if len(words := line.lower().split()) >= least_words:
                        digest = xxhash.xxh3_128_digest(" ".join(words))
                        rows.append((doc_id, text_key, begin, end, *(int.from_bytes(half, "big", signed=True) for half in (digest[:8], digest[8:]))))
                    begin = end
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 6)], ["doc_id", "text_key", "begin", "end", "anchor", "digest"])

    return run


def _compared(found: DataFrame, name: str) -> DataFrame:
    """``found`` with ``again``: whether the same words stand in an earlier place that doesn't overlap this one."""
    firsts = found.groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "text_key", "begin")).alias("first"))
    firsts = stored(firsts, f"first_{name}")  # the join then deals out its rows anew and can split a very common one
    elsewhere = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("text_key") != F.col("first.text_key"))
    again = elsewhere | (F.col("begin") >= F.col("first.begin") + F.col("end") - F.col("begin"))
    return stored(found.join(firsts, ["anchor", "digest"]).select("doc_id", "text_key", "begin", "end", "anchor", again.alias("again")), f"compared_{name}")


def _shared(found: DataFrame) -> DataFrame:
    """The rows whose anchor others have too."""
    anchors = stored(found.groupBy("anchor").agg(F.count("*").alias("rows")).filter("rows > 1").select("anchor"), "shared_anchors")
    return found.join(anchors, "anchor", "left_semi")


def _repeated_words(keyed: DataFrame, least_words: int) -> DataFrame:
    """Spans of ``least_words`` words or more that stand in one piece in an earlier place; they may overlap."""
    found = stored(keyed.mapInArrow(_stretches(least_words), _FOUND), "stretches")
    stretches = _compared(stored(_shared(found), "shared_stretches"), "stretches")
    ends = _shared(stretches.filter("not again")).groupBy("doc_id", "text_key").agg(F.collect_set("begin").alias("open"))
    windows = stored(keyed.join(ends, ["doc_id", "text_key"]).mapInArrow(_single_windows(least_words), _FOUND), "windows")
    return stretches.union(_compared(windows, "windows")).filter("again").select("doc_id", "text_key", "begin", "end")


def _repeated_lines(keyed: DataFrame, least_words: int) -> DataFrame:
    found = stored(keyed.mapInArrow(_lines(least_words), _FOUND), "lines")
    return _compared(stored(_shared(found), "shared_lines"), "lines").filter("again").select("doc_id", "text_key", "begin", "end")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts, removed = [], []
        for text, found in zip(batch["text"].to_pylist(), batch[_SPANS].to_pylist()):
            spans: list[dict] = []
            for begin, end in sorted((s["begin"], s["end"]) for s in found or []):
                if spans and begin <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": begin, "end": end})
            if spans:
                text = "".join(text[a:b] for a, b in zip([0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(text)]))
            texts.append(text)
            removed.append(spans)
        columns = {c: batch[c] for c in batch.schema.names if c != _SPANS} | {"text": pa.array(texts, pa.string()), "removed": pa.array(removed, kind)}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def without_repeated_passages(documents: DataFrame, least_words: int = 30) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``, and what was cut in ``removed``.

    ``removed`` lists the start and end of every removed passage in the original text, in
    characters.  Words are compared in lower case, whatever white space parts them.  A word
    goes if it lies in a run of ``least_words`` words that stands in one piece in an earlier
    place, so common short lines stay.

    Every row stays, also if nothing is left of its text.  Null and empty texts stay as they
    are, and so do rows without doc_id, which don't count as occurrences.  Rows that repeat
    doc_id and text are one document and are treated alike.  Other columns are kept; one
    called ``removed`` is replaced.
    """
    documents = documents.drop("removed")
    keyed = documents.filter("doc_id is not null and text != ''").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    spans = _repeated_lines(keyed, least_words).union(_repeated_words(keyed, least_words))
    spans = spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("begin", "end")).alias(_SPANS)).toDF("of_doc_id", "of_text_key", _SPANS)

    same = (documents["doc_id"] == spans["of_doc_id"]) & (F.xxhash64(documents["text"]) == spans["of_text_key"])
    columns = documents.columns
    joined = documents.join(spans, same, "left").select(*(documents[c] for c in columns), spans[_SPANS])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return joined.mapInArrow(_cut_out, f"{schema}, removed array<struct<start: long, end: long>>")
