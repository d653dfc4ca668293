"""Sketch accuracy, sampling and top-k results against exact computations."""

from pyspark.sql import functions as F
from pyspark.sql import Window

from posrecon.plans import analytics, daily, quality
from posrecon.sources import feeds
from posrecon.sources.tables import FeedTables
from tests.helpers import bag


def holder_rows(spark, d):
    rows, _ = feeds.parse_holder(FeedTables.from_parquet(spark, d).holder_lines, prefixes=["47310"])
    return rows


def test_approx_holders_within_bounds(spark, sf001):
    got = {r["instrument"]: (r["approx_holders"], r["lines"]) for r in
           analytics.approx_holders_per_instrument(spark, sf001).collect()}
    exact = {r["instrument"]: (r["h"], r["n"]) for r in
             holder_rows(spark, sf001).where(F.col("tax_id").isNotNull() & F.col("instrument").isNotNull())
             .groupBy("instrument").agg(F.countDistinct("tax_id").alias("h"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for k, (h, n) in exact.items():
        assert got[k][1] == n
        assert abs(got[k][0] - h) <= 0.1 * h


def test_heavy_instruments(spark, sf001):
    got = {r["instrument"]: r["approx_lines"] for r in analytics.approx_heavy_instruments(spark, sf001).collect()}
    rows = holder_rows(spark, sf001).where(F.col("instrument").isNotNull())
    n = rows.count()
    counts = {r["instrument"]: r["c"] for r in rows.groupBy("instrument").agg(F.count(F.lit(1)).alias("c")).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got and abs(got[k] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert k not in got


def test_quantiles_occur_and_rank(spark, sf001):
    inp = daily.inputs_for_day(spark, sf001, daily.DEFAULT_AS_OF)
    pos = inp.ledger_positions.join(inp.ledger_tables.security_types, "type_id", "left")
    groups = {}
    for x in pos.select(F.trim("type_name").alias("t"), "quantity").collect():
        groups.setdefault(x["t"], []).append(float(x["quantity"]))
    for r in analytics.approx_position_size_quantiles(spark, sf001).collect():
        vals = sorted(groups[r["type_name"]])
        assert r["positions"] == len(vals)
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            lo = sum(1 for x in vals if x < v) / len(vals)
            hi = sum(1 for x in vals if x <= v) / len(vals)
            assert lo - 0.01 <= p <= hi + 0.01


def test_sample_is_reproducible_subset(spark, sf001):
    a = analytics.sampled_break_audit(spark, sf001, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = analytics.sampled_break_audit(spark, sf001, seed=7)
        assert bag(a.collect()) == bag(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    full = daily.managed_breaks(spark, sf001).select(*a.columns)
    sample, everything = bag(a.collect()), bag(full.collect())
    assert not (sample - everything)
    n, k = full.count(), a.count()
    assert abs(k - 0.05 * n) <= 4 * (n * 0.05 * 0.95) ** 0.5


def test_top_holders_match_exact_ranking(spark, sf001):
    got = analytics.top_holders_by_instrument(spark, sf001)
    inp = daily.inputs_for_day(spark, sf001, daily.DEFAULT_AS_OF)
    q = analytics._holder_quantities(inp).collect()
    by_inst = {}
    for r in q:
        by_inst.setdefault(r["instrument"], []).append((r["quantity"], r["tax_id"]))
    want = []
    for inst, hs in by_inst.items():
        hs.sort(key=lambda x: (-x[0], x[1]))
        for i, (qty, tax) in enumerate(hs[:5]):
            want.append((inst, i + 1, tax, qty))
    assert bag(got.select("instrument", "holder_rank", "tax_id", "quantity").collect()) == bag(want)


def test_exclusion_audit_kept_equals_ledger(spark, sf001):
    audit = {r["reason"]: r["quantity"] for r in quality.ledger_exclusion_audit(spark, sf001).collect()}
    total = daily.ledger_positions(spark, sf001).agg(F.sum("quantity")).collect()[0][0]
    assert audit["kept"] == total
    lots = spark.read.parquet(f"{sf001}/position_history.parquet").where(F.col("position_date") == "2026-11-18").count()
    assert sum(r["lots"] for r in quality.ledger_exclusion_audit(spark, sf001).collect()) == lots
