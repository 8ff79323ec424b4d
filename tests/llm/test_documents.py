"""The document operators against brute-force versions on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trialworks.llm.importance import importance_sample
from trialworks.llm.mixing import mixed_documents, mixed_sources, shard_quotas, source_targets
from trialworks.llm.near_duplicates import near_duplicates
from trialworks.llm.packing import packed_sequences
from trialworks.llm.quality_outliers import quality_verdicts
from trialworks.llm.queries import tokenizer_file
from trialworks.llm.repeated_passages import without_repeated_passages
from trialworks.llm.sharding import interleaved_shards
from trialworks.llm.storage import shared_folder
from trialworks.llm.token_files import read_token_files, write_token_files
from trialworks.llm.tokens import TextEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", "  ", "one", "two words", "É ß x\x85y  z \n\n a ", "word " * 30_000, "<|endoftext|> it's,  no!\t?"]


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(words)]


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"new{rng.randint(0, 10**6)}"
    return words


def shingles(text: str | None) -> frozenset:
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(documents):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for group in range(12):
        base = prose(rng, 120)
        texts += [" ".join(edited(rng, base, rng.randint(0, 7))) for _ in range(rng.choice([1, 2, 30]))]
    texts += [texts[-1]] * 20 + [texts[-1].upper()]
    sets = [shingles(t) for t in texts]
    roots = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and roots[a] != roots[b]:
                low, high = sorted((roots[a], roots[b]))
                roots = [low if r == high else r for r in roots]
    found = near_duplicates(documents(texts, ["node", "root", "bucket", "kept"])).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [(i, len(sets[i]), roots[i], roots[i] == i) for i in range(len(texts))]


def test_text_statistics_equal_plain_counting(documents):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *(" ".join(rng.choices("ab c# d\n e <f>".split(" "), k=n)) for n in (3, 4, 5, 20, 60, 400))]
    found = {r.doc_id: r for r in quality_verdicts(documents(texts, ["words", "distance"])).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][1:6]) == want
        assert found[i].base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (found[i].base_failed and found[i].kept)


def test_outliers_are_rejected_and_usual_texts_stay(documents):
    rng = random.Random(6)
    texts = [" ".join(prose(rng, 200)) for _ in range(60)] + [" ".join(w + "###" for w in prose(rng, 200)) for _ in range(3)]
    found = {r.doc_id: r.kept for r in quality_verdicts(documents(texts)).collect()}
    assert all(found[i] for i in range(60)) and not any(found[i] for i in range(60, 63))


def test_mix_reaches_its_targets(documents):
    rng = random.Random(7)
    rows = [(i, " ".join(prose(rng, rng.randint(1, 900))), f"s{i % 5}" if i % 11 else None) for i in range(300)] + [(300, None, "s1"), (301, "", "zero")]
    table = documents(rows, ["passes", "target"])
    found = mixed_sources(table, block_words=10).collect()
    assert sorted(r.doc_id for r in found) == list(range(302)) and all(r.taken <= 2 * r.size for r in found)
    by_source = {r.source: r for r in found}
    assert sum(r.target for r in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in found))
    for source, r in by_source.items():
        assert sum(x.taken for x in found if x.source == source) == pytest.approx(r.target, abs=1)
    mixed, texts = mixed_documents(table, block_words=10), {i: text for i, text, _ in rows}
    taken = Counter()
    for r in mixed.collect():
        assert r.text == texts[r.doc_id]
        taken[r.source] += len(WORD.findall(r.text or ""))
    assert mixed.columns == table.columns
    for source, r in by_source.items():
        assert taken[source] == pytest.approx(r.target, abs=max(x.size for x in found if x.source == source) / 2 + 1)


def test_targets_and_quotas_equal_plain_versions(spark):
    """Targets by giving the excess away again and again, quotas by one quotient after another."""
    sizes, weights, most, shards = {"a": 900, "b": 40, "c": 3_000, "d": 7, "e": 800, None: 2_000}, (3, 1, 2), 2.0, 4
    weight = {s: weights[i % 3] for i, s in enumerate(sizes)}
    targets, left, free = {}, 1.5 * sum(sizes.values()), set(sizes)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] >= most * sizes[s]} or free
        targets |= {s: min(share[s], most * sizes[s]) for s in full}
        left, free = left - sum(targets[s] for s in full), free - full
    table = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), weights, 1.5, most)
    assert {r.source: r.target for r in table.collect()} == pytest.approx(targets)

    blocks, ends, total = dict.fromkeys(sizes, 0), {s: [] for s in sizes}, round(sum(targets.values()) / 50)
    for number in range(1, total + 1):
        blocks[max(sizes, key=lambda s: targets[s] / (2 * blocks[s] + 1))] += 1
        for s in sizes:
            ends[s] += [blocks[s]] * sum(total * shard // shards == number for shard in range(1, shards + 1))
    assert {r.source: r.ends for r in shard_quotas(table, 50, shards).collect()} == ends


def test_shards_hold_the_mixture(documents):
    rows = [(i, "é" * (i % 7), "big" if i % 3 else f"s{i % 4}") for i in range(500)] + [(500, None, None)]
    found = interleaved_shards(documents(rows, ["position", "share"]), 8).collect()
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    big = Counter(r.shard for r in found if r.source == "big")
    assert max(big.values()) - min(big.values()) <= 6  # each of the six sources can shift a cut by one row
    text = {i: (t or "").encode() for i, t, _ in rows}
    assert all((r.size, r.text_crc32) == (len(text[r.doc_id]) + 16, zlib.crc32(text[r.doc_id])) for r in found)


def test_encoder_equals_the_tokenizer():
    encoder, plain = TextEncoder(tokenizer_file(), most=50), Tokenizer.from_file(tokenizer_file())
    rng = random.Random(8)
    for text in [*ODD_TEXTS, *("".join(rng.choices(["a", "B", " ", "  ", "\n", "\x1c", " ", "'s", ",", "7", "ü"], k=40)) for _ in range(300))]:
        assert encoder.ids(text) == np.array(plain.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.fixture
def token_texts():
    rng = random.Random(9)
    return [*ODD_TEXTS, *(" ".join(prose(rng, n)) for n in (1, 5, 300, 2000, 40, 77, 900))]


def test_token_files_round_trip(spark, documents, token_texts):
    plain, start, want = Tokenizer.from_file(tokenizer_file()), 0, []
    for i, text in enumerate(token_texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    parts = write_token_files(documents(token_texts, ["part"]), shared_folder(spark, "test_ids"), tokenizer_file(), 2)
    assert sorted(map(tuple, read_token_files(parts).collect())) == want


def test_packing_places_every_token_once_and_keeps_short_documents_whole(documents, token_texts):
    rng = random.Random(15)
    texts = [*token_texts, *(" ".join(prose(rng, rng.choice([5, 30, 90, 200, 300, 700]))) for _ in range(400))]
    plain, capacity = Tokenizer.from_file(tokenizer_file()), 1024
    ids = [np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4") for text in texts]
    found = packed_sequences(documents(texts, ["worker", "length"]).coalesce(2), tokenizer_file()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    ends = {}
    for key, parts in [*pieces.items(), *((("sequence", k), v) for k, v in sequences.items())]:
        ends[key] = 0
        for start, length in sorted(parts):
            assert start == ends[key] and length > 0
            ends[key] += length
    assert all(ends[i] == len(ids[i]) for i in range(len(texts))) and sorted(sequences) == list(range(len(sequences)))
    used = [ends["sequence", k] for k in sequences]
    assert max(used) <= capacity and sum(used) >= 0.98 * capacity * len(used)
    short = [i for i in range(len(texts)) if len(ids[i]) <= capacity]
    assert sum(len(pieces[i]) == 1 for i in short) >= 0.85 * len(short)


def test_repeated_passages_go_and_clean_text_stays(documents):
    rng = random.Random(10)
    sentence = lambda: " ".join(prose(rng, 9)).capitalize() + "."
    passage = " ".join(sentence() for _ in range(7))
    texts = [" ".join(sentence() for _ in range(12)) for _ in range(8)]
    pasted = [f"{a[:200]} {passage} {a[200:]}" for a in texts[:4]]
    clean = texts[4:] + ["Short line.\nA", "Short line.\nB", None, ""]
    found = {r.doc_id: r for r in without_repeated_passages(documents(pasted + clean, ["removed", "runs", "place"])).collect()}
    assert found[0].text == pasted[0]
    for i in (1, 2, 3):
        assert passage[:60] not in found[i].text and passage[-60:] not in found[i].text
        cut, at = "", 0
        for span in found[i].removed:
            cut, at = cut + pasted[i][at : span.start], span.end
        assert cut + pasted[i][at:] == found[i].text and len(found[i].text) >= len(texts[i]) - 5
    assert all(found[4 + k].text == text for k, text in enumerate(clean))


def cut_by_hand(texts: list[str], least: int) -> list[str]:
    """Each word goes if it is in a window of ``least`` words whose first occurrence lies apart from it."""
    first, kept = {}, []
    for i, text in enumerate(texts):
        words = text.lower().split()
        gone = set()
        for k in range(len(words) - least + 1):
            of, at = first.setdefault(tuple(words[k : k + least]), (i, k))
            if of != i or k >= at + least:
                gone.update(range(k, k + least))
        kept.append(" ".join(w for k, w in enumerate(text.split()) if k not in gone))
    return kept


def test_only_words_repeated_in_one_piece_go(documents):
    rng = random.Random(12)
    names = [" ".join(prose(rng, 2)).title() for _ in range(40)]
    lists = [" ".join(rng.sample(names, 40)) for _ in range(6)]  # the same names in another order are new text
    base = prose(rng, 300)
    copies = [" ".join([*prose(rng, rng.randint(0, 40)), *base[a : a + n], *prose(rng, 20)]) for a, n in ((0, 300), (50, 29), (50, 30), (51, 31), (120, 100), (90, 64), (200, 100))]
    texts = [*lists, *copies, copies[0].upper(), "Word " * 200, "a b c " * 50, "word " * 90, " ".join([*base[:60], "x", *base[:60]])]
    found = {r.doc_id: r.text for r in without_repeated_passages(documents(texts)).collect()}
    assert [found[i] for i in range(6)] == lists
    assert [" ".join(found[i].split()) for i in range(len(texts))] == cut_by_hand(texts, 30)


def test_long_repeated_lines_go_and_so_do_passages_without_spaces(documents):
    rng = random.Random(13)
    signs = lambda low, high, n: "".join(chr(rng.randint(low, high)) for _ in range(n))
    han, thai = signs(0x4E00, 0x9FFF, 70), signs(0x0E01, 0x0E2E, 160)  # made up for this test, without meaning
    ends = [signs(0x4E00, 0x9FFF, 50) for _ in range(4)]
    long = " ".join(prose(rng, 31))
    texts = [f"Short line.\n{long}\n\nshort  LINE.\nC", f"Short line.\nD\n  {long.upper()}\nE", f"{ends[0]}{han}{ends[1]}", f"{ends[2]}{han}{ends[3]}", f"F {thai}", f"G {thai}", f"H {han[:59]}", f"I {thai[:149]}"]
    found = {r.doc_id: r.text for r in without_repeated_passages(documents(texts)).collect()}
    assert [found[i] for i in range(8)] == [texts[0], "Short line.\nD\nE", texts[2], ends[2] + ends[3], texts[4], "G ", *texts[6:]]


def test_importance_finds_held_out_good_text(spark, documents):
    rng = random.Random(11)
    good, bad = ([" ".join(prose(rng, 80)) for _ in range(300)], [" ".join(prose(rng, 80)).upper() + "!!" for _ in range(60)])
    table = documents([*good, *bad, None], ["kept", "log_weight"])
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 360, 2)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in importance_sample(table, labels).collect() if r.kept}
    assert len(kept & set(range(300))) >= 290 and not kept & set(range(300, 360))


def _plain_tokens(text):
    """What the weights count: runs of four bytes, repetitions within three words, and the order of magnitude of the length."""
    data, words = (text or "").encode(), WORD.findall(text or "")
    yield from (data[i : i + 4] for i in range(len(data) - 3))
    for i, word in enumerate(words):
        yield "repeats", max((back for back in (1, 2, 3) if i >= back and words[i - back] == word), default=0)
    yield "size", int(np.log2(max(len(words), 0.5)) + 1)


def test_importance_weights_and_draw_equal_plain_versions(spark, documents):
    rng = random.Random(14)
    few = prose(rng, 12)  # so that hardly any two tokens share a bucket
    texts = [None, "", "a a b a", *(" ".join(rng.choices(few, k=rng.randint(1, 60))) for _ in range(80))]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(83)], "doc_id long, quality int, toxic int")
    drawn = [r.doc_id for r in labels.filter("quality = 1").orderBy(F.xxhash64(F.lit(5), "doc_id")).collect()]
    fitted = {i for i, draw in zip(drawn, np.random.default_rng(5).random(len(drawn))) if draw < 0.6}
    raw = Counter(t for text in texts for t in _plain_tokens(text))
    target = Counter(t for i in fitted for t in _plain_tokens(texts[i]))
    share = target.total() / raw.total()
    ratio = {t: np.log((target[t] + 0.5) / (n * share + 0.5)) for t, n in raw.items()}
    found = {r.doc_id: r for r in importance_sample(documents(texts), labels, loss=0.4, seed=5).collect()}
    close = [found[i].log_weight == pytest.approx(100 * np.mean([ratio[t] for t in _plain_tokens(text)]), abs=1e-6) for i, text in enumerate(texts)]
    assert sum(close) >= 0.9 * len(texts)
    kept = [r for r in found.values() if r.kept]
    assert 0 < len(kept) < len(texts) and min(r.sample_key for r in kept) > max(r.sample_key for r in found.values() if not r.kept)
    noise = [r.sample_key - r.log_weight for r in found.values()]
    assert 0.1 < np.mean(noise) < 1.1 and 0.9 < np.std(noise) < 1.7  # a Gumbel variable has 0.58 and 1.28
    assert {r.doc_id for r in kept} != {r.doc_id for r in sorted(found.values(), key=lambda r: -r.log_weight)[: len(kept)]}


def test_empty_tables_give_no_rows(spark, documents):
    empty = documents([("0", "", "")][:0])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (
        near_duplicates(empty), quality_verdicts(empty), mixed_sources(empty), interleaved_shards(empty, 4), without_repeated_passages(empty),
        packed_sequences(empty, tokenizer_file()), importance_sample(empty, labels),
        read_token_files(write_token_files(empty, shared_folder(spark, "test_ids"), tokenizer_file(), 2)),
    ):
        assert result.count() == 0
