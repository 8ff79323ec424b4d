"""Detection and collapse of periodic runs: stretches of words that repeat themselves over and over.

A run is a stretch of consecutive words in which every word equals the one a period further on,
and which can't be made longer on either side.  Two places where the same words begin form a
maximal pair if the words before them differ and the words after the common part differ.  If the
places lie close together, compared with what they have in common, the pair spans exactly a run,
so no run has to be extended word by word.

Maximal pairs come from the tree of LCP intervals: groups of suffixes that have their first words
in common, from the longest common part to the shortest.  Each interval lists its places by the
word before them, and when two intervals join, only lists of different words are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trialworks.llm.word_hashes import RollingHashes, mix, slices, words


def _order(ids: np.ndarray) -> np.ndarray:
    """The rank of every suffix of ``ids``, by comparing twice as many words each time."""
    ranks, compared = np.unique(ids, return_inverse=True)[1].astype(np.int64), 1
    while compared < len(ids) and ranks.max() < len(ids) - 1:
        further = np.zeros(len(ids), np.int64)
        further[:-compared] = ranks[compared:] + 1
        ranks = np.unique(ranks * (len(ids) + 1) + further, return_inverse=True)[1].astype(np.int64)
        compared *= 2
    return ranks


class _Interval:
    """Places that have their first words in common, each with the word before it.

    To join others they are listed by that word, in sections about as long as the distance at
    which pairs count, so that places far apart are never compared.
    """

    __slots__ = ("places", "bits", "sections")

    def __init__(self, place: int, left: int):
        self.places, self.bits, self.sections = [(place, left)], -1, {}

    def divide(self, bits: int) -> None:
        if bits != self.bits:
            self.bits, self.sections = bits, {}
            self._list(self.places)

    def add(self, places: list[tuple[int, int]]) -> None:
        self.places += places
        self._list(places)

    def _list(self, places: list[tuple[int, int]]) -> None:
        for place, left in places:
            self.sections.setdefault(place >> self.bits, {}).setdefault(left, []).append(place)


def _joined(one: _Interval, other: _Interval, common: int, least_words: int, least_periods: int, runs: dict) -> _Interval:
    """Joins two intervals whose places have ``common`` words in common, and notes the runs that their maximal pairs span."""
    small, large = (one, other) if len(one.places) < len(other.places) else (other, one)
    reach = common // (least_periods - 1)
    large.divide(reach.bit_length())
    for place, left in small.places:
        section = place >> large.bits
        for near in (section - 1, section, section + 1):
            for other_left, places in large.sections.get(near, {}).items():
                if other_left != left:
                    for there in places:
                        period = abs(place - there)
                        if period <= reach and period + common >= least_words:
                            span = min(place, there), period + common
                            runs[span] = min(period, runs.get(span, period))
    large.add(small.places)
    return large


def _repeated_places(hashes: RollingHashes, length: int) -> np.ndarray:
    """Where ``length`` words begin that begin elsewhere too."""
    kinds, counts = np.unique(hashes.all(length), return_inverse=True, return_counts=True)[1:]
    return np.flatnonzero(counts[kinds] > 1)


def periodic_runs(ids: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in ``ids``, in order.

    Only runs of ``least_words`` words and ``least_periods`` periods count.
    """
    shortest = least_words - least_words // least_periods  # the least that the places of such a pair have in common
    hashes = RollingHashes(ids)
    places = _repeated_places(hashes, shortest)
    places = places[np.argsort(_order(ids)[places])]
    common = hashes.common(places[:-1], places[1:], len(ids) - np.maximum(places[:-1], places[1:]))
    following = np.append(np.where(common < shortest, 0, common), 0)[: len(places)]
    lefts = np.where(places > 0, np.unique(ids, return_inverse=True)[1][places - 1], -1)

    runs: dict[tuple[int, int], int] = {}
    intervals: list[tuple[int, _Interval]] = []  # those still open, each within the one before it
    for place, left, shared in zip(places.tolist(), lefts.tolist(), following.tolist()):
        interval = _Interval(place, left)
        while intervals and intervals[-1][0] >= shared:
            length, outer = intervals.pop()
            interval = _joined(outer, interval, length, least_words, least_periods, runs)
        if shared:
            intervals.append((shared, interval))
    return sorted((start, length, period) for (start, length), period in runs.items())


def _collapsed(least_words: int, least_periods: int) -> Callable:
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
    shortest = least_words - least_words // least_periods

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            hashes, counts = words(piece["text"])
            text = np.repeat(np.arange(len(counts)), counts)
            ids = mix(hashes ^ mix(text.astype(np.uint64)))  # a word has another id in every text
            busy = np.zeros(len(counts), bool)
            busy[text[_repeated_places(RollingHashes(ids), shortest)]] = True
            chosen = np.flatnonzero(busy[text])
            found: list[list[dict]] = [[] for _ in counts]
            first = np.cumsum(counts) - counts
            for start, length, period in periodic_runs(ids[chosen], least_words, least_periods):
                place = chosen[start]
                found[text[place]].append({"start": int(place - first[text[place]]), "length": length, "period": period})
            collapsed = []
            for value, runs in zip(piece["text"].to_pylist(), found):
                kept = (value or "").encode().split()
                if runs:
                    ends = np.zeros(len(kept) + 1, np.int64)
                    for r in runs:
                        ends[r["start"] + r["period"]] += 1
                        ends[r["start"] + r["length"]] -= 1
                    kept = [word for word, inside in zip(kept, np.cumsum(ends).tolist()) if not inside]
                collapsed.append(b" ".join(kept).decode())
            columns = dict(zip(piece.schema.names, piece.columns)) | {"collapsed": pa.array(collapsed, pa.string()), "runs": pa.array(found, kind)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def without_periodic_runs(documents: DataFrame, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """``documents`` with their periodic ``runs``, and ``collapsed``, the text with only the first period of each.

    ``runs`` lists start, length and period, in words from 0, in that order.  A run has at least
    ``least_words`` words (4 or more) and ``least_periods`` periods (2 or more).  A word is
    dropped if it lies in any run after that run's first period; single spaces part the words that
    stay.  Words are what ASCII white space parts.

    Every row stays and is judged on its own.  A null or blank text has no runs and collapses to an
    empty one.  Other columns are kept, and ones called ``runs`` or ``collapsed`` are replaced.
    """
    if least_words < 4 or least_periods < 2:
        raise ValueError("runs need at least 4 words and 2 periods")
    documents = documents.drop("runs", "collapsed")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(_collapsed(least_words, least_periods), f"{schema}, collapsed string, runs array<struct<start: long, length: long, period: long>>")
