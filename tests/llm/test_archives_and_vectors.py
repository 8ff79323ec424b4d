"""Web archives, vector search and components against plain versions on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np

from trialworks.llm.bit_sliced_search import bit_sliced_index, top_matches, whole_vectors
from trialworks.llm.components import components
from trialworks.llm.storage import shared_folder
from trialworks.llm.web_archives import read_archives, write_archives


def test_archives_round_trip_with_magic_in_payloads(spark):
    fake = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a/ü\r\nX: y", fake), (2, None, ""), (3, "u", None), (4, "u", fake * 40), (5, "u", fake), (6, "u", "WARC/1.1\r\n"), (7, "u", "é" * 5000), (-8, "u", "é" * 5000)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, path string")
    found = read_archives(write_archives(table, shared_folder(spark, "test_archives")), range_bytes=700).collect()
    largest = {}
    for page_id, _, html in pages:
        largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    want = []
    for page_id, _, html in pages:
        payload, last = (html or "").encode(), largest[html or ""]
        kind = ("response", None) if last == page_id else ("revisit", last)
        want.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind))
    assert sorted(map(tuple, found)) == sorted(want)
    assert read_archives(write_archives(table.limit(0), shared_folder(spark, "test_archives"))).count() == 0


def test_search_equals_all_inner_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8]) for i in range(130)]
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, [1.0] * 6), rows[5], (204, [0.0] * 6), (205, [0.3] * 6)]
    vectors = whole_vectors(spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, vector string"))
    values = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows + odd[-2:]}
    want = []
    for query in (i for i in values if i % 17 == 0):
        scores = sorted((-int(values[query] @ v), i) for i, v in values.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, top_matches(bit_sliced_index(vectors), vectors.filter("vec_id % 17 = 0"), 5).collect())) == want
    few = vectors.filter("vec_id < 3")
    assert top_matches(bit_sliced_index(few), few, 5).count() == 6
    none = vectors.filter("vec_id < 0")
    assert top_matches(bit_sliced_index(none), none, 5).count() == 0


def test_components_of_chains_stars_and_repeated_edges(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (200, 201), (7, 7), (None, 3)]
    rng.shuffle(edges)
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
