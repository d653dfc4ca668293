"""Fitted shares against their targets."""

from collections import Counter

from pyspark.sql import functions as F

from posrecon.llm.mixing import mixture, sample_mixture
from tests.llm.corpus import frame

TOPICS = ["plain words here", "a | b", "mail me@example.com", "license text"]


def corpus(spark):
    docs = frame(spark, [TOPICS[i * i % 7 % 4] for i in range(3000)])
    return (docs.withColumn("source", F.when(F.col("doc_id") % 3 > 0, "big").otherwise(F.concat(F.lit("s"), F.col("doc_id") % 5)))
            .withColumn("lang", F.when(F.col("doc_id") % 11 > 3, "en").when(F.col("doc_id") % 11 > 0, "fr")))


def test_chances_reach_all_target_shares(spark):
    evening = {"source": 0.5, "lang": 0.7, "topic": 0.7}
    rows = mixture(corpus(spark), evening, fraction=0.2).collect()
    size = sum(r["tokens"] for r in rows)
    assert len(rows) == 3000 and abs(sum(r["tokens"] * r["chance"] for r in rows) / size - 0.2) < 1e-6
    for name, power in evening.items():
        had, gets = Counter(), Counter()
        for r in rows:
            had[r[name]] += r["tokens"] / size
            gets[r[name]] += r["tokens"] * r["chance"] / size / 0.2
        total = sum(v ** power for v in had.values())
        assert all(abs(gets[k] - v ** power / total) < 1e-4 for k, v in had.items())
    assert abs(sum(r["tokens"] for r in rows if r["taken"]) / size - 0.2) < 0.04


def test_whole_cells_and_odd_rows(spark):
    assert all(r["chance"] == 1 and r["taken"] for r in mixture(corpus(spark), fraction=1.0).collect())
    odd = frame(spark, [None, "", "a b", "a b"], ids=[1, 2, 3, 3]).withColumn("source", F.lit(None).cast("string"))
    assert mixture(odd).count() == 4
    assert mixture(odd.limit(0)).count() == 0 and sample_mixture(odd.limit(0)).count() == 0
    taken = sample_mixture(corpus(spark))
    assert taken.columns == ["doc_id", "text", "lang", "source", "n_chars"] and 1000 < taken.count() < 2000
    assert taken.exceptAll(corpus(spark)).count() == 0
    same = mixture(corpus(spark)).where("taken").select("doc_id").exceptAll(taken.select("doc_id"))
    assert same.count() == 0


def shares(rows, name):
    out = Counter()
    for r in rows:
        out[r[name]] += r["tokens"] * r["chance"]
    return {k: v / out.total() for k, v in out.items()}


def test_wanted_shares(spark):
    rows = mixture(corpus(spark), fraction=0.05, targets={"source": {"big": 0.2, "nobody": 0.5}, "lang": {"fr": 0.6, "": 0.1}}).collect()
    assert abs(shares(rows, "source")["big"] - 0.2) < 1e-4 and abs(shares(rows, "lang")["fr"] - 0.6) < 1e-4
    assert abs(shares(rows, "lang")[""] - 0.1) < 1e-4 and max(r["off_target"] for r in rows) < 1e-5


def test_conflicting_targets_are_told(spark, caplog):
    docs = corpus(spark).withColumn("lang", F.when(F.col("source") == "big", "fr").otherwise("en"))
    rows = mixture(docs, fraction=0.05, targets={"source": {"big": 0.5}, "lang": {"fr": 0.2}}).collect()
    assert min(r["off_target"] for r in rows) > 0.3 and "conflict" in caplog.text
