"""Operators on documents against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from stockwave.llm import language, near_dedup, quality
from stockwave.llm.decontamination import benchmark_matches
from stockwave.llm.near_dedup import (
    BANDS, BINS, MARGIN, SET_BITS, _stray_links, near_duplicates, signatures)
from stockwave.llm.packing import pack
from stockwave.llm.queries import repeated_passages
from stockwave.llm.repeats import repeated_spans, without_spans
from stockwave.llm.samples import balanced_sample
from stockwave.llm.sharding import shard_by_size

DOCS = "doc_id long, text string, source string, n_chars long, component long"


def words(pick, n):
    return " ".join("".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, and null, empty, blank and one-word texts."""
    pick = random.Random(3)
    texts = [words(pick, pick.randint(1, 150)) for _ in range(40)]
    shared = words(pick, 60)
    texts += [texts[0], texts[0].upper(), None, "", " \n", "one", "one", "one two", "ab " * 300]
    texts += [f"{words(pick, 20)} {shared} {words(pick, 20)}" for _ in range(5)]
    for base in texts[:8]:
        for _ in range(3):
            changed = base.split()
            changed[pick.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    return [(i + 1, t, f"s{i % 3}" if i % 7 else None, None, 9) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(docs, rows, width):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").replace("É", "é").lower().split() if text and "É" not in text else (
            "".join(c.lower() if c.isascii() else c for c in text or "")).split()
        sets[i] = {tuple(w[j:j + width]) for j in range(max(len(w) - width + 1, 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("width", [40, 120])
def test_repeated_spans_match_every_substring(docs, rows, width):
    data = {i: (text or "").encode() for i, text, *_ in rows}
    seen = Counter(b[j:j + width] for b in data.values() for j in range(len(b) - width + 1))
    expected = {}
    for i, b in data.items():
        gone = {k for j in range(len(b) - width + 1) if seen[b[j:j + width]] > 1 for k in range(j, j + width)}
        expected[i] = (len(gone), hashlib.sha256(bytes(c for k, c in enumerate(b) if k not in gone)).hexdigest())
    found = repeated_spans(docs, width).withColumn("kept", without_spans("text", "removed")).collect()
    assert {r.doc_id: (sum(s.end - s.start for s in r.removed), hashlib.sha256(r.kept or b"").hexdigest())
            for r in found} == expected


def test_packing_is_an_exact_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = sorted(pack(docs, length=64, window=2).collect(), key=lambda r: (r.sequence_id, r.offset))
    place = [(r.sequence_id * 64 + r.offset, r.length) for r in pieces]
    assert place[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(place, place[1:]))
    ids = {}
    for r in sorted(pieces, key=lambda r: r.start):
        ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
    for i, text, *_ in rows:
        own = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert ids[i] == b"".join(x.to_bytes(4, "little") for x in own)


def test_packing_keeps_target_shares_while_sources_last(spark):
    docs = spark.createDataFrame([(i, "a b c d e f g", "xy"[i % 2], None, 0) for i in range(400)], DOCS)
    source = {i: "xy"[i % 2] for i in range(400)}
    tokens = Counter()
    for r in pack(docs, length=64, window=2, shares={"x": 3.0, "y": 1.0}).collect():
        if r.sequence_id < 20:
            tokens[source[r.doc_id]] += r.length
    assert 0.7 < tokens["x"] / sum(tokens.values()) < 0.8


def test_benchmark_items_are_found_with_edits(spark):
    pick = random.Random(4)
    item, other = words(pick, 40), words(pick, 40)
    edited = item[:30] + "xx" + item[32:90] + item[92:]
    texts = [f"{other} {item.upper().replace('É', 'é')}\n{other}", f"{words(pick, 30)} {edited}", other, item[:60], None, ""]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "of")], "item_id long, text string")
    found = {r.doc_id: [m.item_id for m in r.leaks] for r in benchmark_matches(docs, items).collect()}
    assert found == {0: [7], 1: [7], 2: [], 3: [], 4: [], 5: []}


def test_shards_hold_their_limit_and_do_not_overlap(spark):
    # One key holds most rows, one row is above the limit, and some have no size.
    rows = [(1 if i % 3 else i, 5000 if i == 30 else None if i % 50 == 1 else 10) for i in range(900)]
    found = shard_by_size(spark.createDataFrame(rows, "k long, size long"), "k", "size", 400).collect()
    assert Counter((r.k, r["size"]) for r in found) == Counter(rows)
    sizes, counts = Counter(), Counter(r.shard for r in found)
    for r in found:
        sizes[r.shard] += r["size"] or 0
    assert all(n <= 400 or counts[s] == 1 for s, n in sizes.items())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_language_and_quality_learn_from_labels(spark):
    pick = random.Random(5)
    letters = {"xx": "abcdefg ", "yy": "stuvwéü "}
    rows = [(i, "".join(pick.choices(letters[lang], k=pick.randint(20, 400))), lang)
            for i in range(200) for lang in letters]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 150"))
    odd = spark.createDataFrame([(900, None, "xx"), (901, "12 !", "xx")], docs.schema)
    found = language.identify(docs.where("doc_id >= 150").unionByName(odd), model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") for r in found)
    assert all(r.lang_rejected for r in found if r.doc_id >= 900)
    labelled = docs.selectExpr("doc_id", "text", "cast(null as long) n_chars", "int(lang = 'xx') quality")
    machine = quality.train(labelled.where("doc_id < 150"))
    scores = quality.score_quality(labelled.where("doc_id >= 150"), machine).join(labelled, "doc_id").collect()
    assert len(scores) == 200 and all(0 <= r.score <= 1 for r in scores)


def test_short_texts_in_unknown_scripts_are_rejected(spark):
    # All texts are made up: random syllables for two known languages and two unknown scripts.
    pick = random.Random(6)
    known = {"xx": "the an of ing ter ou sh ck ly", "yy": "que ão lh nh es ar ção ido um"}
    unknown = ["ка ро ст ни ть ло ве", "κα το σι μη ρα νε λο"]

    def text(syllables, n):
        return " ".join("".join(pick.choices(syllables.split(), k=pick.randint(1, 4))) for _ in range(n))

    rows = [(i, text(known[lang], pick.choice([2, 10, 40, 200, 900])), lang) for i in range(300) for lang in known]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1000 + n, text(x, n), None) for x in unknown for n in (5, 10, 40, 150, 600)],
                                docs.schema)
    model = language.train(docs.where("doc_id < 200"))
    found = language.identify(docs.where("doc_id >= 200").unionByName(odd), model).collect()
    assert all(r.lang_rejected for r in found if r.lang is None)
    assert not any(r.lang_rejected for r in found if r.lang)


def test_samples_are_bounded_with_null_texts_and_copies(spark):
    docs = spark.range(20000).selectExpr("id doc_id", "if(id % 2 = 0, null, 'one text') text", "'xx' lang")
    for table in (docs, docs.drop("doc_id")):
        chosen = balanced_sample(table, "lang", 400).collect()
        assert 300 < len(chosen) < 500 and all(r.text for r in chosen)


def test_stray_links_survive_a_band_that_agrees_in_low_bytes_only(spark):
    # Members 2 and 3 share band 1; their bins of band 0 differ only above the lowest byte.
    keys = {i: [100 * i + b for b in range(BANDS)] for i in (1, 2, 3)}
    for i in keys:
        keys[i][1] = 7
    entries = spark.createDataFrame([(1, 7, i, i) for i in keys], "band int, key long, member long, component long")
    signs = {1: bytes(BINS), 2: bytes([5] * BINS), 3: bytes([5] * BINS)}
    sketches = spark.createDataFrame([(i, 3, keys[i], bytearray(signs[i])) for i in keys],
                                     "member long, n_shingles long, bands array<long>, signature binary")
    texts = spark.createDataFrame([(1, "x y z"), (2, "a b c"), (3, "C b a")], "member long, text string")
    assert [tuple(r) for r in _stray_links(entries, sketches, texts, 1, 80).collect()] == [(2, 3)]


def test_group_in_which_only_some_pairs_are_links(spark, monkeypatch):
    """Changed copies of one text: most pairs lie just below the limit, and chains join some of them."""
    pick = random.Random(6)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(240):
        own = base[:]
        for at in pick.sample(range(100), pick.choice([4, 7, 9, 11])):
            own[at] = f"n{pick.randrange(400)}"
        rows.append((i, " ".join(own), None, None, None))
    monkeypatch.setattr(near_dedup, "STRAY_BLOCK", 20)
    monkeypatch.setattr(near_dedup, "MEMBER_BLOCK", 90)
    sets = {i: set(text.split()) for i, text, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    assert 2 < len(set(group.values())) < 200
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, DOCS), 1).collect()}
    assert found == group


def test_repeats_keep_the_columns_of_the_caller(spark):
    rows = spark.createDataFrame([("a", "x" * 50, 7, 1), ("b", "y" + "x" * 45, 8, 1), ("c", None, 9, 1)],
                                 "doc_id string, text string, text_key int, removed int")
    found = repeated_spans(rows, 40)
    assert found.columns == ["doc_id", "text", "text_key", "removed"]
    assert sorted((r.doc_id, r.text_key, [tuple(x) for x in r.removed]) for r in found.collect()) == [
        ("a", 7, [(0, 50)]), ("b", 8, [(1, 46)]), ("c", 9, [])]


def test_repeated_passages_of_a_folder(spark, scratch):
    pick = random.Random(9)
    shared = words(pick, 200)
    texts = {1: f"12é{shared}xyz", 2: f"{shared}é", 3: f"1{shared}2{shared}3", 4: "short", 5: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    kept = {1: "12éxyz", 2: "é", 3: "123", 4: "short", 5: ""}
    for r in repeated_passages(spark, scratch).collect():
        n_bytes = len((texts[r.doc_id] or "").encode())
        assert (r.text, r.n_bytes, r.n_removed) == (kept[r.doc_id], n_bytes, n_bytes - len(kept[r.doc_id].encode()))
        assert r.kept_sha256 == hashlib.sha256(kept[r.doc_id].encode()).hexdigest()


def test_rare_sources_and_special_tokens_are_packed_whole(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rare = "two words"
    rows = [(i, "word " * 3000, "common", 0, 0) for i in range(60)] + [(100 + i, rare, "rare", 0, 0) for i in range(5)]
    rows += [(200, "a<|endoftext|>b <|endoftext|>", "common", 0, 0)]
    pieces = pack(spark.createDataFrame(rows, DOCS), length=64, window=64).collect()
    assert min(r.length for r in pieces) > 0
    assert len([r for r in pieces if 100 <= r.doc_id < 200]) <= 6
    own = sorted((r.start, bytes(r.ids)) for r in pieces if r.doc_id == 200)
    ids = np.frombuffer(b"".join(x for _, x in own), "<u4").tolist()
    assert ids == [*tokenizer.encode(rows[-1][1], add_special_tokens=False).ids, 1]
    places = sorted((r.sequence_id * 64 + r.offset, r.length) for r in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))


def test_similar_sets_stay_within_the_margin():
    pick, size, pairs = np.random.default_rng(8), 10, 2000
    unions = pick.integers(0, 1 << SET_BITS, (pairs, size), dtype=np.uint64)
    sets = np.sort(np.stack([unions[:, 1:], unions[:, :-1]], axis=1), axis=2)
    found = signatures(np.repeat(np.arange(2 * pairs), size - 1), sets.ravel(), 2 * pairs).astype(np.uint8)
    assert (found[::2] == found[1::2]).mean(axis=1).min() >= 0.8 - MARGIN


def test_empty_tables(none, spark):
    assert near_duplicates(none).count() == 0
    assert repeated_spans(none).count() == 0
    assert pack(none).count() == 0
    assert shard_by_size(none, "doc_id", "n_chars", 10).count() == 0
    assert language.identify(none, language.train(none.selectExpr("text", "source lang"))).count() == 0
    assert benchmark_matches(none, none.selectExpr("doc_id item_id", "text")).count() == 0
