"""Periodic runs against a search of every period, and the text that is left."""

from __future__ import annotations

import random

import numpy as np
import pytest

from trialworks.llm.periodic_runs import periodic_runs, without_periodic_runs


def _expected(words, least_words, least_periods):
    """Every maximal stretch with each period in turn; equal stretches keep the smallest period."""
    runs = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if i > start and length >= max(least_words, least_periods * period):
                    runs.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def _repetitive_words(draw):
    words = []
    for _ in range(draw.randint(0, 5)):
        stretch = [draw.randint(1, draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(1, 9))]
        words += (stretch * 9)[: draw.randint(1, 70)]
    return words * draw.randint(1, 3)


@pytest.mark.parametrize("least", [(24, 3), (8, 2), (4, 2), (12, 4)])
def test_equals_a_search_of_every_period(least):
    draw = random.Random(5)
    for _ in range(300):
        words = _repetitive_words(draw)
        assert periodic_runs(np.array(words, np.uint64), *least) == _expected(words, *least)


def test_documents_keep_the_first_period(documents):
    draw = random.Random(6)
    texts = [None, "", " \n", "one word", "la " * 30, "x " + "a b\tc\n" * 12 + "y", "a b c " * 7]
    texts += [" ".join(f"w{w}" for w in _repetitive_words(draw)) for _ in range(60)]
    for row in without_periodic_runs(documents(texts, columns=["runs", "period"])).collect():
        words = (row.text or "").split()
        runs = [tuple(r) for r in row.runs]
        assert runs == _expected(words, 24, 3)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_tables(documents):
    rows = [(None, "no " * 40, None), (None, "no " * 40, None), (1, "no " * 40, "a")]
    found = without_periodic_runs(documents(rows))
    assert [r.collapsed for r in found.collect()] == ["no"] * 3
    assert without_periodic_runs(documents(rows).limit(0)).count() == 0


def test_very_long_runs():
    words = np.tile(np.arange(50, dtype=np.uint64), 2000)
    assert periodic_runs(words, 24, 3) == [(0, 100_000, 50)]
