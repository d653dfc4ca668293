"""The n-gram model against the same formulas over plain counters."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from posrecon.llm.language_model import Block, score_texts
from tests.llm.corpus import frame, words

COMMON = words(12, 1)
TEXTS = [" ".join(COMMON[(i * j) % 12] for j in range(1, 30)) for i in range(1, 9)] + [
    "The CAT sat", "the cat  sat\non É", None, "", " \t ", "x" * 5000 + " the", "the cat sat"]


def plain_scores(texts, learned, order):
    """Scores from plain counters of all n-grams, the probability of a word by recursion over its history."""
    tokens = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").split() + ["\n"]

    def grams(t, n):
        row = ["\n"] + tokens(t)  # the end of another text comes first
        return [tuple(row[i - n + 1:i + 1]) for i in range(max(1, n - 1), len(row))]

    seen = [Counter(g for t in learned for g in grams(t, n)) for n in range(1, order + 1)]
    size, kinds, times = sum(seen[0].values()), len(seen[0]), Counter(seen[0].values())
    discount = min(times[1] / (times[1] + 2 * times[2]), 0.999)
    growth = [math.log(len(c)) / math.log(sum(c.values())) for c in seen]

    def chance(gram):
        n = len(gram)
        if n == 1:
            return (seen[0][gram] - discount if seen[0][gram] else discount * kinds) / size
        before, shorter = seen[n - 2][gram[:-1]], chance(gram[1:])
        follow = before ** growth[n - 1]
        return (seen[n - 1][gram] + follow * shorter) / (before + follow) if before else shorter

    for t in texts:
        row = ["\n"] + tokens(t)
        words = row[1:]
        base = sum(math.log10((seen[0][w,] + 1) / (size + kinds + 1)) for w in words)
        total = sum(math.log10(chance(tuple(row[max(0, i - order + 1):i + 1]))) for i in range(1, len(row)))
        yield len(words), sum(seen[0][w,] > 0 for w in words), size, round(base, 6), round(total, 6)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_plain_counts(spark, order):
    docs = frame(spark, TEXTS).withColumn("block", F.lit("x")).withColumn("learn", F.lit(7))
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 3 != 1, order=order).collect()}
    want = plain_scores(TEXTS, [t for i, t in enumerate(TEXTS) if i % 3 != 1], order)
    for i, w in enumerate(want):
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6), round(r["score"], 6)) == w
        assert r["held_out"] == (i % 3 == 1)


def test_nothing_learned_and_no_rows(spark):
    rows = score_texts(frame(spark, ["a b", None]), F.lit(None).cast("boolean")).collect()
    assert [(r["held_out"], r["n_known"], r["train_tokens"], r["score"]) for r in rows] == [(True, 0, 0, 0.0)] * 2
    assert score_texts(frame(spark, []), F.lit(True)).count() == 0


def test_repeated_rows_each_get_a_score(spark):
    rows = score_texts(frame(spark, ["a b"] * 3, ids=[4, 4, 4]), F.lit(True)).collect()
    assert len(rows) == 3 and len({r["score"] for r in rows}) == 1


def test_a_block_does_not_depend_on_the_order_of_its_texts():
    there, back = (Block(pa.chunked_array([pa.array([t.encode() for t in texts if t])]), 4) for texts in (TEXTS, TEXTS[::-1]))
    assert all((a == b).all() for a, b in zip(there.keys, back.keys))
