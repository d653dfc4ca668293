"""Figures of every filter order against filters that are really applied one after another."""

import re
from itertools import permutations

from pyspark.sql import functions as F

from posrecon.llm.filter_audit import audit_documents, audit_filters, filter_interactions, removal_ranges
from tests.llm.corpus import words

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
SCHEMA = "doc_id long, text string, source string, good string"


def fails(text, doc_id, first):
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and first.get(text, doc_id) < doc_id}


def applied(docs, labels):
    """The audit's rows by filtering: docs (doc_id, text, source), labels {doc_id: (quality, toxic)}."""
    docs = [(i, t or "", s or "") for i, t, s in docs]
    first, out = {}, []
    for i, t, _ in docs:
        if i is not None:
            first[t] = min(i, first.get(t, i))
    for part in {s for _, _, s in docs}:
        rows = [(fails(t, i, first), labels.get(i, (0, 0))) for i, t, s in docs if s == part]
        shapley, of_part = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, failing = [r for r in left if r[0][f]], sum(r[0][f] for r in rows)
                left = [r for r in left if not r[0][f]]
                shapley[f] += len(gone)
                of_part.append((part, "".join(order), step, len(left), len(gone), failing - len(gone),
                                sum(r[0][f] and sum(r[0].values()) == 1 for r in rows),
                                sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone)))
        out += [(*r, shapley[r[1][r[2] - 1]]) for r in of_part]
    return sorted(out)


def test_equals_filters_applied_in_turn(spark):
    long = " ".join(f"{w}{i}" for i, w in enumerate(words(220, 5)))
    texts = [None, "", "short", "SHORT & loud", long, long, long + " #", long.upper(), "same " * 250, "Same* " * 250, long, "\x0b".join(long.split()), "é" * 9]
    docs = [(i * 7 % 41, t, ["web", "books", None, ""][i % 4]) for i, t in enumerate(texts * 3)]
    docs += [docs[4], (None, long, "web"), (None, "short", "web")]
    labels = {i: (i % 3 % 2, i % 2) for i in range(0, 41, 2)}
    table = spark.createDataFrame([(*d, "x") for d in docs], SCHEMA)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(99, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = audit_documents(table, marks)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == applied(docs, labels)
    assert audit_documents(table.limit(0), marks).collect() == []


def test_query_on_whole_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    assert sorted(map(tuple, filter_interactions(spark, sf0001).collect())) == applied(map(tuple, docs), labels)


def test_other_filters_and_parts(spark):
    rows = audit_filters(spark.range(12), F.lit("all"), {"x": F.col("id") < 6, "y": F.col("id") % 2 == 0}, {}).orderBy("filter_order", "step").collect()
    assert [(r["filter_order"], r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["shapley"]) for r in rows] == [
        ("xy", 6, 6, 0, 3, 9), ("xy", 3, 3, 3, 3, 9), ("yx", 6, 6, 0, 3, 9), ("yx", 3, 3, 3, 3, 9)]


def test_ranges_cover_every_order_once():
    for failed in range(1, 32):
        covered = [r for f, _, a, b in removal_ranges(5) if f == failed for r in range(a, b)]
        assert sorted(covered) == list(range(120))
