"""Grouping of words that differ by one letter, as misspellings do, across a whole corpus.

Words are compared by pivotal bigrams.  A word's prefix is its three rarest bigrams, and its
pivots are two of them that don't overlap.  One edit can break one pivot only, so of two similar
words the one whose prefix ends earlier, in the order of rarity, has a pivot in the prefix of the
other.  A pivot that survives also keeps its position: the first one if the edit comes after it,
the second one, counted from the end, if the edit comes before it.  Everything on its far side is
then equal too and is part of what pivots are looked up by, so few pairs are left to verify.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialworks.llm.storage import stored

_LETTERS = "[A-Za-zÀ-ÿ]"
_MOST_COUNTED = 200_000
_PREFIX = 3


def _counted(least_length: int) -> Callable:
    """Words with their numbers, added up over as many texts as fit ``_MOST_COUNTED`` words."""
    long_run = re.compile(f"{_LETTERS}{{{least_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(long_run.findall((text or "").encode().lower().decode()))  # bytes have A to Z lower-cased only
                if len(counts) > _MOST_COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys()), pa.array(counts.values())], ["word", "n"])
                    counts = Counter()
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys()), pa.array(counts.values())], ["word", "n"])

    return run


def pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two of some bigrams, in order of place, that don't overlap and cost least together."""
    best, cheapest, behind = (float("inf"), 0, 0), (float("inf"), 0), 0
    for place, cost in zip(places, costs):
        while places[behind] + 2 <= place:  # those that end before this one begins
            cheapest = min(cheapest, (costs[behind], places[behind]))
            behind += 1
        best = min(best, (cheapest[0] + cost, cheapest[1], place))
    return best[1:]


def _grams(counts: dict[str, int]) -> Callable:
    """What each word is looked up by (``pivot``) and found under: the part of it up to a bigram, or from it on."""
    ranks = {gram: rank for rank, gram in enumerate(sorted(counts, key=lambda gram: (counts[gram], gram)))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                grams = [word[i : i + 2] for i in range(len(word) - 1)]
                end = sorted(map(ranks.__getitem__, grams))[_PREFIX - 1]
                places = [i for i, gram in enumerate(grams) if ranks[gram] <= end]
                first, second = pivots(places, [counts[grams[i]] for i in places])
                rows += [(word[: first + 2] + ">", True, word, n, end), ("<" + word[second:], True, word, n, end)]
                rows += [(part, False, word, n, end) for i in places for part in (word[: i + 2] + ">", "<" + word[i:])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "pivot", "word", "n", "end"])

    return run


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair of words that one inserted, deleted or replaced character turns into each other, both ways round."""
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    counts = {r["gram"]: r["count"] for r in vocabulary.select(gram.alias("gram")).groupBy("gram").count().collect()}  # one row for each pair of letters
    parts = stored(vocabulary.mapInArrow(_grams(counts), "part string, pivot boolean, word string, n long, end long"), "word_parts")
    one = parts.filter("pivot").drop("pivot")
    other = parts.filter("not pivot").select("part", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("end").alias("near_end"))
    similar = (one["part"] == other["part"]) & (F.col("end") <= F.col("near_end")) & (F.col("word") != F.col("near"))
    similar &= (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    pairs = stored(one.join(other, similar).select("word", "n", "near", "near_n"), "near_words")
    return pairs.union(pairs.select("near", "near_n", "word", "n")).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead to; every step doubles how many are followed."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onwards = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onwards, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts, each with the more common word that it is likely a variant of.

    Words are whole runs of Latin letters, with A to Z in lower case, of ``least_length`` letters
    (4 or more) that stand ``least_count`` times in the corpus.  Returns one row for each:
    ``word``, ``n`` (how often it stands there), ``n_near`` (how many other words are one letter
    away), ``form`` (the most common of them, the first in code point order if tied, if it is
    ``ratio`` times as common as the word; else null), ``form_n`` and ``root`` (the word that
    following the forms ends at, or the word itself).

    Null and empty texts have no words.  Repeated rows count each.  Other columns are ignored.
    """
    if least_length < _PREFIX + 1 or ratio < 2:
        raise ValueError("words need at least 4 letters, and forms must be at least twice as common")
    texts = documents.select(F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(_counted(least_length), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = stored(counts.filter(F.col("n") >= least_count), "vocabulary")

    near = _near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    near = stored(near.select("word", "n_near", F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("best")), "likely_forms")
    roots = _last_forms(near.filter("best is not null").select("word", "best.form"))
    rows = vocabulary.join(near, "word", "left").join(roots, "word", "left")
    return rows.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "best.form", "best.form_n", F.coalesce("root", "word").alias("root"))
