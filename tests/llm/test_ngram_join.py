"""Near duplicates against the exact similarity of all pairs."""

import random
from itertools import combinations

from posrecon.llm import ngram_join
from posrecon.llm.ngram_join import keep_one_of_each, near_duplicates, runs_for
from tests.llm.corpus import frame, words


def grams(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def plain_classes(texts):
    sets, links, label = [grams(t) for t in texts], [0] * len(texts), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return list(zip(label, links))


def made_up():
    pick, texts = random.Random(4), []
    for g in range(12):
        base = words(80, g)
        for _ in range(pick.choice([1, 2, 3, 40])):
            near = list(base)
            for _ in range(pick.randint(0, 3)):
                near[pick.randrange(80)] = "changed"
            texts.append(" ".join(near))
    return texts + texts[:9] + [None, "", " ", "one two", "ONE two", "one two three four five", "x " * 3000]


def same(spark, texts):
    got = {r["doc_id"]: (r["class_id"], r["links"]) for r in near_duplicates(frame(spark, texts), recall=0.9999).collect()}
    return [got[i] for i in range(len(texts))] == plain_classes(texts)


def test_classes_and_links_equal_all_pairs(spark):
    assert same(spark, made_up())


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LEAF", 8)
    assert same(spark, made_up())


def test_real_texts(spark, sf0001):
    assert same(spark, [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()])


def test_one_document_of_each_group_stays(spark):
    texts = made_up()
    kept = keep_one_of_each(frame(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for c, _ in plain_classes(texts)})
    odd = frame(spark, ["a b", "a b", "a b", "c"], ids=[3, 3, None, None])
    assert sorted((r["doc_id"] or 0, r["text"]) for r in keep_one_of_each(odd).collect()) == [(0, "a b"), (0, "c"), (3, "a b")]
    assert keep_one_of_each(frame(spark, [])).count() == 0


def test_different_texts_with_one_id_stay(spark):
    docs = frame(spark, ["a b", "a b", "c d", "e f", "c d"], ids=[3, 3, 3, 3, 4])
    assert sorted((r["doc_id"], r["text"]) for r in keep_one_of_each(docs).collect()) == [(3, "a b"), (3, "c d"), (3, "e f")]


def test_runs_grow_with_the_recall():
    assert runs_for(0.5) < runs_for(0.9) < runs_for(0.999)
