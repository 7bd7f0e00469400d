"""The secret scan and its ledger.  All credentials here are made up for the tests."""

import hashlib
import re
from dataclasses import replace

from stockwave.llm.queries import document_secrets
from stockwave.llm.secret_ledger import RULES, scan_versions

SCHEMA = "path string, version int, text string, findings int"
KEY = "AKIA" + "Q" * 16
FIRST = [("a", 1, f"Password: 'hunter22' and é {KEY} x", 5), ("b", 1, f"Password: 'hunter22' and é {KEY} x", 5),
         ("a", 2, "token=abc secret = 0123456789abcdef01234567", 5), ("a", 2, None, 5), (None, None, "", 5)]


def spans(df):
    return sorted((r.path or "", r.version or 0, [tuple(f) for f in r.findings]) for r in df.collect())


def test_findings_reach_every_path(spark, scratch):
    found = scan_versions(spark.createDataFrame(FIRST, SCHEMA), ["path", "version"], f"{scratch}/ledger", RULES[:3])
    assert found.columns == ["path", "version", "findings"]
    first = [("assign", 0, 19), ("access", 27, 47)]
    text = FIRST[2][2]
    long = [("assign", 10, len(text)), ("hex", 19, len(text))]
    assert text[10:16] == "secret" and text[19] == "0"
    assert spans(found) == [("", 0, []), ("a", 1, first), ("a", 2, []), ("a", 2, long), ("b", 1, first)]


def test_only_unseen_pairs_are_scanned(spark, scratch):
    ledger = f"{scratch}/ledger"
    rules = RULES[:2]
    scan_versions(spark.createDataFrame(FIRST, SCHEMA), ["path", "version"], ledger, rules)
    more = [*FIRST, ("c", 1, FIRST[0][2], 5), ("c", 2, f"new {KEY}", 5)]
    found = scan_versions(spark.createDataFrame(more, SCHEMA), ["path", "version"], ledger, rules)
    assert [f for p, v, f in spans(found) if p == "c"] == [[("assign", 0, 19), ("access", 27, 47)], [("access", 4, 24)]]
    entries = spark.read.parquet(ledger)
    assert entries.count() == 4 and entries.select("blob").distinct().count() == 4  # null and "" are one blob
    changed = (rules[0], replace(rules[1], version=2, least=21))
    found = scan_versions(spark.createDataFrame(more, SCHEMA), ["path", "version"], ledger, changed)
    assert [f for p, v, f in spans(found) if p == "c"] == [[("assign", 0, 19)], []]
    again = [tuple(r.rules) for r in spark.read.parquet(ledger).collect()]
    assert again.count(("access@2",)) == 4 and len(again) == 8
    none = scan_versions(spark.createDataFrame([], SCHEMA), ["path", "version"], f"{scratch}/other")
    assert none.count() == 0


def test_matches_are_leftmost_and_whole(spark, scratch):
    texts = ["api_key: x1 APIKEY:abcdefg", "AKIA" + "Z" * 15 + " AKIAAKIA" + "9" * 20, "f" * 23 + "g" + "0" * 500,
             "ſecret=abcdefgh toKen=abcdefgh", "secret=secret=secret=x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: [tuple(f) for f in r.findings] for r in scan_versions(rows, ["id"], f"{scratch}/ledger").collect()}
    assign = re.compile(RULES[0].pattern, re.A)
    for i, text in enumerate(texts):
        wanted = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        wanted += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]{16,}", text)]
        wanted += [("hex", *m.span()) for m in re.finditer("[0-9a-f]{24,}", text)]
        assert found[i] == sorted(wanted, key=lambda x: (x[1], ["assign", "access", "hex"].index(x[0])))
    assert found[3] == []


def test_secrets_of_a_folder_of_documents(spark, scratch):
    docs = [(i, text) for i, (_, _, text, _) in enumerate(FIRST * 2)] + [(20, f"{KEY}\ntoken: {'0a' * 20}")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in document_secrets(spark, scratch).collect()}
    assert len(found) == len(docs)
    total = 0
    for doc_id, text in docs:
        spans = []
        for place, rule in enumerate(RULES[:3]):
            hits = [m for m in re.finditer(rule.pattern, text or "", re.A) if len(m[rule.group]) >= rule.least]
            spans += [(m.start(), place, f"{rule.kind}:{m.start()}:{m.end()}") for m in hits]
            assert found[doc_id][f"n_{rule.kind}"] == len(hits)
        total += len(spans)
        listed = ",".join(s for _, _, s in sorted(spans))
        assert found[doc_id].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert total > 0
