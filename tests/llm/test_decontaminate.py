"""Benchmark overlaps against a search for every window in every text."""

import hashlib
import random
import re

from posrecon.llm.decontaminate import benchmark_overlaps, find_overlaps, remove_overlaps
from tests.llm.corpus import frame, words

PLAIN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split(text):
    return re.findall(PLAIN, "".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_overlaps(text, items, window):
    doc, hit, found = split(text), set(), set()
    for item, t in items:
        w = split(t)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(doc) - size + 1):
                if doc[j:j + size] == w[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(doc), hit, sorted(found)


def test_overlaps_equal_a_plain_search(spark):
    pick = random.Random(3)
    few = ["aa", "b", "cé", "d1"]
    items = [(i, " ".join(pick.choices(few, k=pick.randint(1, 9)))) for i in range(12)] + [(20, None), (21, "?!"), (3, "aa b aa b aa b")]
    texts = ["-".join(pick.choices(few + ["zz"], k=pick.randint(0, 60))).upper() for _ in range(40)] + [None, "", "..."]
    docs, bench = frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    for item_words in (10 ** 6, 30):  # one automaton, several automata
        got = {r["doc_id"]: r for r in find_overlaps(docs, bench, 5, item_words).collect()}
        for i, t in enumerate(texts):
            n, hit, found = plain_overlaps(t, items, 5)
            assert got[i]["n_words"] == n and got[i]["items"] == found
            assert {k for s in got[i]["hits"] for k in range(s["start"], s["end"])} == hit


def test_spans_are_cut_and_mostly_copied_documents_go(spark):
    item = words(20, 1)
    clean = " ".join(words(60, 2))
    texts = [clean, clean + "\n" + " ".join(item) + ".\nend", " ".join(item), None, ""]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r["doc_id"]: r for r in remove_overlaps(frame(spark, texts), bench).collect()}
    assert set(got) == {0, 1, 3, 4}
    assert got[0]["text"] == clean and got[3]["text"] is None
    assert got[1]["text"] == clean + "\n.\nend" and got[1]["n_chars"] == len(clean) + 6
    assert remove_overlaps(frame(spark, texts), bench.limit(0)).count() == 5


def test_items_without_an_id_are_found_and_cut(spark):
    own, item = words(30, 2), words(20, 1)
    docs, bench = frame(spark, [" ".join(own + item)]), spark.createDataFrame([(None, " ".join(item))], "item_id long, text string")
    found = find_overlaps(docs, bench).first()
    assert [tuple(s) for s in found["hits"]] == [(30, 50)] and found["items"] == []
    assert remove_overlaps(docs, bench).first()["text"].split() == own


def test_report_equals_a_plain_scan(spark, workdir):
    pick, vocabulary = random.Random(11), words(30, 4)
    some = lambda n: " ".join(pick.choices(vocabulary, k=n))
    items = [("b", some(14)), ("a", some(25)), ("10", "Só três palavras"), ("9", vocabulary[0]), ("empty", ""), ("none", None), ("long", some(10))]
    texts = [None, "", " ... ", "SÓ TRÊS; palavras!"]
    for _ in range(60):
        _, text = pick.choice(items[:2])
        start = pick.randint(0, 10)
        texts.append(f"{some(pick.randint(0, 8))}, {' '.join(text.upper().split()[start:start + pick.randint(5, 15)])}. {some(pick.randint(0, 8))}")
    frame(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    want = {}
    for i, text in enumerate(texts):
        n_words, hit, found = plain_overlaps(text, items, 10)
        want[i] = (i, n_words, len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit))
    got = {r["doc_id"]: tuple(r)[:6] for r in benchmark_overlaps(spark, workdir).collect()}
    assert got == want and any(w[3] > 1 for w in want.values())


def plain_cut(text, hit):
    places = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    gone = {k for i in hit for k in range(places[i - 1][1] if i - 1 in hit else places[i][0], places[i][1])}
    return "".join(c for k, c in enumerate(text) if k not in gone)


def test_cut_texts_equal_a_plain_cut(spark):
    few = ["aa", "b", "Cé", "d1", "zz", "語😀"]
    pick = random.Random(5)
    items = [(i, " ".join(pick.choices(few[:4], k=10))) for i in range(9)]
    texts = [None, "", "?!"]
    for _ in range(40):
        parts = [pick.choice(items)[1] if pick.random() < 0.4 else " ".join(pick.choices(few, k=pick.randint(1, 9))) for _ in range(6)]
        texts.append("".join(w + pick.choice([" ", "\n", ", ", " - "]) for p in parts for w in p.split())[:pick.choice([-1, None])])
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {}
    for i, text in enumerate(texts):
        n, hit, _ = plain_overlaps(text, items, 10)
        if len(hit) <= 0.5 * n:
            want[i] = text and plain_cut(text, hit)
    assert {r["doc_id"]: r["text"] for r in remove_overlaps(frame(spark, texts), bench).collect()} == want
    assert sum(texts[i] != t for i, t in want.items()) > 5


def test_texts_pass_through_python_once(spark):
    bench = spark.createDataFrame([(1, " ".join(words(20, 1)))], "item_id long, text string")
    plan = remove_overlaps(frame(spark, ["a b"]), bench)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("EvalPython") == 1
