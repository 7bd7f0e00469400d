"""Each stage of the corpus pipeline on small documents, all made up for the tests."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline as stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string, leaks long"
SYLLABLES = {"xx": "the an of ing ter ou sh ck ly", "yy": "que ão lh nh es ar ção ido um"}


def prose(pick, lang, n):
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(pick.choices(syllables, k=pick.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    pick = random.Random(9)
    items = [(i, prose(pick, "xx", 12)) for i in range(20)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, items


def documents(spark, texts, lang="xx"):
    """Documents numbered from 0, with columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, lang, f"s{i % 3}" if i % 5 else None, None if t is None else len(t), "mine", 7)
         for i, t in enumerate(texts)], SCHEMA)


def texts_of(found):
    return {r.doc_id: r.text for r in found.collect()}


def test_language_stage_drops_unknown_languages_only(spark, tables):
    pick = random.Random(1)
    known = [(i, prose(pick, lang, pick.choice([10, 60, 300])), lang) for i in range(150) for lang in SYLLABLES]
    foreign = ["".join(pick.choices("каростниь ", k=400)) for _ in range(5)]
    rows = [(n, t, lang, "s", len(t), "mine", 7) for n, (_, t, lang) in enumerate(known)]
    rows += [(1000 + i, t, None, "s", 400, "mine", 7) for i, t in enumerate(foreign)]
    found = stages.known_languages(spark, spark.createDataFrame(rows, SCHEMA), tables[0])
    kept = {r.doc_id for r in found.collect()}
    assert found.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert not any(i >= 1000 for i in kept) and len(kept) >= 0.99 * len(known)
    odd = stages.known_languages(spark, spark.createDataFrame(
        rows + [(2000, None, "xx", "s", None, "mine", 7), (2001, "", "xx", "s", 0, "mine", 7)], SCHEMA), tables[0])
    assert {r.doc_id for r in odd.where("doc_id >= 1000").collect()} == set()


def test_near_duplicate_stage_keeps_one_of_each_group(spark, tables):
    pick = random.Random(2)
    texts = [prose(pick, "xx", 80) for _ in range(6)]
    near = texts[0].split()
    near[40] = "changed"
    docs = documents(spark, [*texts, texts[0], " ".join(near), texts[1].upper(), None, None, "", ""])
    found = stages.one_of_each_group(spark, docs, tables[0])
    assert sorted(texts_of(found)) == [0, 1, 2, 3, 4, 5, 9, 10, 11, 12]
    assert found.columns == docs.columns


def test_repeated_passages_are_cut_out(spark, tables):
    pick = random.Random(3)
    shared = prose(pick, "yy", 70)
    own = [prose(pick, "xx", 30) for _ in range(6)]
    docs = documents(spark, [f"{own[0]}#{shared}#{own[1]}", f"{own[2]}!{shared}!{own[3]}", own[4], shared, None, ""])
    found = stages.without_repeated_passages(spark, docs, tables[0])
    assert texts_of(found) == {0: f"{own[0]}##{own[1]}", 1: f"{own[2]}!!{own[3]}", 2: own[4], 3: "", 4: None, 5: ""}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and r.removed == "mine" for r in found.collect())
    assert found.columns == docs.columns


def test_documents_with_benchmark_items_go(spark, tables):
    folder, items = tables
    pick = random.Random(4)
    own = prose(pick, "yy", 60)
    docs = documents(spark, [own, f"{own} {items[3][1]} {own}", items[5][1].upper(), items[6][1][:30], None, ""])
    found = stages.without_benchmarks(spark, docs, folder)
    assert sorted(texts_of(found)) == [0, 3, 4, 5]
    assert found.columns == docs.columns and all(r.leaks == 7 for r in found.collect())


def test_packing_holds_every_token_once(spark, tables):
    pick = random.Random(5)
    docs = documents(spark, [prose(pick, "xx", pick.choice([1, 50, 3000])) for _ in range(30)] + [None, ""])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in stages.packed(spark, docs, tables[0]).collect():
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(pieces) == list(range(32))
    for found in pieces.values():
        at = 0
        for start, length, _ in sorted(found):
            assert start == at
            at += length
        assert at == found[0][2]
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 2048


def test_all_stages_take_an_empty_table(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in stages.STAGES:
        assert stage(spark, docs, tables[0]).count() == 0
