"""Removal of repeated byte strings, against a count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trialworks.llm import repeated_strings
from trialworks.llm.repeated_strings import repeated_places, without_repeated_strings


def _expected(texts, length):
    """What stays of each text, and how many stretches go."""
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    left = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        left.append((bytes(b for b, g in zip(text, gone) if not g), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))))
    return left


def _texts():
    """Made-up texts that share passages, repeat letters, or differ from each other by a few characters."""
    draw = random.Random(1)
    letters = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    passages = [letters(300) for _ in range(5)]
    texts = [None, "", "short", "x" * 500, "ab" * 60, passages[0], passages[0]]
    for _ in range(120):
        passage = draw.choice(passages)
        begin = draw.randrange(200)
        parts = [letters(draw.randrange(80)), passage[begin : begin + draw.randrange(20, 100)], passage[:50] + letters(2) + passage[52:], draw.choice("ab") * draw.randrange(90)]
        texts.append("".join(draw.sample(parts, draw.randint(1, 4))))
    return texts


@pytest.mark.parametrize("most_bytes", [1 << 20, 500])
def test_equals_a_count_of_all_strings(documents, monkeypatch, most_bytes):
    """Also when anchors with more than a few fragments have their windows compared one by one."""
    monkeypatch.setattr(repeated_strings, "_MOST_BYTES", most_bytes)
    texts = _texts()
    got = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in without_repeated_strings(documents(texts, columns=["kept", "anchor", "open"]), 40).collect()}
    assert [got[i] for i in range(len(texts))] == _expected(texts, 40)


def test_long_texts_are_read_in_steps():
    text = "".join(random.Random(2).choices("abcdefgh", k=1000))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text_key": [1, 2], "text": [text, text[300:]]})
    for step in (70, 1 << 17):
        rows = [r for found in repeated_strings._fragments(40, step)([batch]) for r in found.to_pylist()]
        starts = sorted((r["doc_id"], r["begin"] + i) for r in rows for i in range(r["windows"]))
        assert starts == [(1, i) for i in range(961)] + [(2, i) for i in range(661)]


def test_matches_of_an_index():
    owner, place = repeated_places([b"abcdeXabcde", b"zabcdez"], [7, 3], 5)
    assert sorted(zip(owner.tolist(), place.tolist())) == [(0, 0), (0, 6), (1, 1)]


def test_odd_tables(documents, spark):
    long = "no other text says these very words "
    rows = [(None, long, "a"), (None, long, "a"), (3, long, None), (3, "unique " + "".join(map(str, range(90))), "a")]
    found = without_repeated_strings(documents(rows), 30)
    assert sorted(len(r.kept) for r in found.collect()) == [0, 0, 0, 177]
    assert without_repeated_strings(documents(rows).limit(0), 30).count() == 0
    assert found.filter(F.col("extra") == "x").count() == 4
