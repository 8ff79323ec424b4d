"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from trialworks.llm.spelling_variants import pivots, spelling_variants


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _expected(texts, least_count=5, ratio=5):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= least_count}
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if _one_edit(word, o))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        rows[word] = [n, len(near), form, form and counts[form]]
    for word, row in rows.items():
        root = word
        while rows[root][2]:
            root = rows[root][2]
        row.append(root)
    return rows


def _misspelt_texts():
    """Made-up words with a few letters changed, some of them far more common than others."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcé", k=draw.randint(5, 9))) for _ in range(25)] + ["banana" * 2, "aaaaaa", "aaaaaaa"]
    for word in list(words):
        for _ in range(6):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "b", "éa", "c"]) + word[at + draw.randint(0, 1) :]
            words.append(word)
    texts = [f" {draw.choice('.,-1')} ".join([word.upper()] * draw.choice([1, 5, 6, 30, 160, 900])) for word in words]
    return [None, "", "ÀÉ " * 9, *texts]


def test_equals_a_comparison_of_all_words(documents):
    texts = _misspelt_texts()
    found = spelling_variants(documents(texts, columns=["word", "n", "near"]))
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    expected = _expected(texts)
    assert {r[0]: list(r[1:]) for r in found.collect()} == expected
    assert max(row[1] for row in expected.values()) >= 3 and sum(row[4] != row[2] and row[2] is not None for row in expected.values()) > 0


def test_pivots_do_not_overlap():
    assert pivots([0, 1, 2], [5, 1, 5]) == (0, 2)
    assert pivots([0, 2, 3, 7], [9, 1, 1, 3]) == (2, 7)


def test_odd_tables(documents):
    rows = [(None, "letters " * 3, None), (None, "letters " * 3, None)]
    assert [tuple(r) for r in spelling_variants(documents(rows)).collect()] == [("letters", 6, 0, None, None, "letters")]
    assert spelling_variants(documents(rows).limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(documents(rows), least_length=3)
