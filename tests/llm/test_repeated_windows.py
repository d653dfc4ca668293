"""Removed words against a plain scan over all windows."""

import hashlib
import re

import pytest

from posrecon.llm.repeated_windows import deduplicated_documents, remove_repeated_windows
from tests.llm.corpus import frame, words


def by_scan(rows, size):
    """(doc_id, kept words, n_words, n_removed) of every row."""
    first, out = {}, []
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    windows = lambda w: [tuple(w[j:j + size]) for j in range(len(w) - size + 1)]
    for i, w in texts:
        for x in windows(w) if i is not None else []:
            first[x] = min(first.get(x, i), i)
    for i, w in texts:
        gone = set()
        for j, x in enumerate(windows(w) if i is not None else []):
            if first[x] < i:
                gone.update(range(j, j + size))
        out.append((i, " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return sorted(out, key=str)


def made_up(n=60):
    """Texts with copies, shared passages, odd white space and repeats inside one text."""
    passage, texts = words(40, 1), []
    for i in range(n):
        own = words(5 + i * 3, 100 + i)
        if i % 3 == 0:
            own[4:4] = passage[i % 20:i % 20 + 10 + i % 17]
        if i % 7 == 0:
            own += own[:30]
        texts.append(["\n", " \t ", "\x0b"][i % 3].join(own))
    texts += [texts[10], texts[50].upper(), texts[50] + " ", None, "", " \n ", "é " * 30, "é " * 40, texts[3]]
    ids = [i * 37 % 101 for i in range(len(texts))]
    return texts, ids


@pytest.mark.parametrize("size", [13, 3])
def test_equals_a_plain_scan(spark, size):
    texts, ids = made_up()
    texts, ids = texts + [texts[12], texts[12], texts[20]], ids + [ids[12], None, ids[21]]  # one row twice, one without id, one id for two texts
    docs = frame(spark, texts, ids).drop("n_chars").withColumnRenamed("source", "n_words")
    got = remove_repeated_windows(docs, words=size).collect()
    assert sorted([(r["doc_id"], r["text"] or "", r["n_words"], r["n_removed"]) for r in got], key=str) == by_scan(zip(ids, texts), size)
    assert sum(r["text"] is None for r in got) == 1 and sum(r["n_removed"] for r in got) > 100


def test_empty_table(spark):
    assert remove_repeated_windows(frame(spark, ["a"]).limit(0)).collect() == []


def test_query_returns_digests_of_whole_texts(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    got = deduplicated_documents(spark, sf0001)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    want = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, kept, n, gone in by_scan([tuple(r) for r in rows], 13)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
