"""Hints at the reasons of breaks: renamed codes, covered lots, netting breaks, mistyped tax ids."""

import random
from decimal import Decimal
from itertools import combinations


import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from posrecon.operators.running import nulls_last, running
from posrecon.plans import allocation, daily, gaps, netting, successions, tax_ids
from tests.helpers import TABLES, bag, duck

QUERIES = {
    "code_successions": (successions.code_successions, successions.CODE_SUCCESSIONS_SQL),
    "ledger_history_gaps": (gaps.ledger_history_gaps, gaps.LEDGER_HISTORY_GAPS_SQL),
    "lot_allocation": (allocation.lot_allocation, allocation.LOT_ALLOCATION_SQL),
    "netting_breaks": (lambda *a: netting.netting_breaks(*a).drop("others"), netting.NETTING_BREAKS_SQL),
    "tax_id_corrections": (tax_ids.tax_id_corrections, tax_ids.TAX_ID_CORRECTIONS_SQL),
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_equals_reference_sql(spark, tables, name, request):
    folder = request.getfixturevalue(tables)
    query, sql = QUERIES[name]
    got, want = query(spark, folder), duck(folder).execute(sql)
    assert got.columns == [c[0] for c in want.description]
    assert bag(got.collect()) == bag(want.fetchall())


def test_renamed_code_is_found(spark, sf0001, workdir):
    agreeing = (daily.instrument_reconciliation(spark, sf0001).where("diff = 0 AND ledger_qty > 0")
                .join(daily.managed_breaks(spark, sf0001), "instrument", "left_anti")
                .join(daily.fund_breaks(spark, sf0001), "instrument", "left_anti"))
    held = (daily.ledger_positions(spark, sf0001).where("tax_id != '' AND quantity > 0")
            .groupBy("instrument").agg(F.countDistinct("tax_id").alias("n")))
    code, holders = agreeing.join(held, "instrument").orderBy(F.desc("n"), "instrument").select("instrument", "n").first()
    for table in TABLES:  # the custodian's files with another code in place of this one
        rows = pq.read_table(f"{sf0001}/{table}.parquet")
        if table in ("custody_lines", "holder_lines"):
            renamed = pc.replace_substring_regex(rows["line"], f";{code} *;", ";RENAMED;")
            rows = rows.set_column(rows.column_names.index("line"), "line", renamed)
        pq.write_table(rows, f"{workdir}/{table}.parquet")
    found = successions.code_successions(spark, workdir).where(F.col("old_instrument") == code).collect()
    assert ("RENAMED", holders, holders, holders) in [tuple(r)[1:] for r in found]


@pytest.mark.parametrize("share", [0.0, 0.5, 0.7, 1.0])
def test_sets_equal_all_pairs(spark, share):
    pick = random.Random(4)
    rows = {(side, code): {t: pick.choice([1, 1, 1, 2]) for t in pick.sample("abcdefgh", pick.randint(1, 6))}
            for side in ("old", "new") for code in range(25)}
    table = spark.createDataFrame([(s, str(c), t, Decimal(q)) for (s, c), h in rows.items() for t, q in h.items()],
                                  "side string, instrument string, tax_id string, quantity decimal(24,8)")
    old, new = (table.where(F.col("side") == s).drop("side") for s in ("old", "new"))
    want = []
    for (s, a), x in rows.items():
        for (t, b), y in rows.items():
            n = len(x.items() & y.items())
            if (s, t) == ("old", "new") and n and n >= share * max(len(x), len(y)):
                want.append((str(a), str(b), len(x), len(y), n))
    assert sorted(map(tuple, successions.matching_sets(old, new, share).collect())) == sorted(want)


def test_netting_equals_all_combinations(spark, monkeypatch):
    monkeypatch.setattr(netting, "BLOCK", 7)
    pick, groups = random.Random(2), {}
    for report, instrument, top in (("fund", "X", 400), ("managed", "X", 3000), ("managed", "Y", 5), ("fund", "Y", 10 ** 6)):
        groups[report, instrument] = {f"t{i:02}": pick.choice([-1, 1]) * pick.randint(1, top) for i in range(24)}
    groups["fund", "Z"] = {f"t{i:02}": [6, 6, 6, 6, 6, 6, -2, -2, -2, -4, -7][i] for i in range(11)}
    breaks = spark.createDataFrame([(r, t, i, Decimal(d)) for (r, i), g in groups.items() for t, d in g.items()],
                                   "report string, tax_id string, instrument string, diff decimal(25,8)")
    for sign in (1, -1):
        got = {(r["report"], r["instrument"], r["tax_id"]): r for r in netting.netting_groups(breaks.withColumn("diff", F.col("diff") * sign)).collect()}
        want = {}
        for key, group in groups.items():
            for size in (2, 3, 4):
                for chosen in combinations(group, size):
                    if sum(group[t] for t in chosen) == 0:
                        for t in chosen:
                            want.setdefault((*key, t), size)
        assert {k: r["group_size"] for k, r in got.items()} == want and set(want.values()) == {2, 3, 4}
        for (report, instrument, tax_id), r in got.items():
            chosen = [tax_id, *r["others"]]
            assert len(set(chosen)) == r["group_size"] and r["others"] == sorted(r["others"])
            assert sum(groups[report, instrument][t] for t in chosen) == 0


def one_error(a, b):
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    if a == b:
        return "equal"
    if len(a) == len(b):
        return "replaced" if sum(x != y for x, y in zip(a, b)) == 1 else "swapped" if b in swaps else None
    if abs(len(a) - len(b)) > 1:
        return None
    short, long = sorted((a, b), key=len)
    return (("missing" if a == short else "extra") if short in {long[:i] + long[i + 1:] for i in range(len(long))} else None)


def test_typing_errors_equal_all_pairs(spark):
    pick = random.Random(8)
    ids = sorted({"".join(pick.choices("012", k=pick.randint(1, 6))) for _ in range(300)})
    unknown, known = ids[::2], ids[1::3] + ids[:20:2]
    frame = lambda name, values: spark.createDataFrame([(v,) for v in values], f"{name} string")
    got = tax_ids.one_error_apart(frame("unknown", unknown), frame("known", sorted(set(known)))).collect()
    assert sorted(map(tuple, got)) == sorted((a, b, e) for a in unknown for b in set(known) if (e := one_error(a, b)))


def test_running_sums_of_a_large_group(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 > 0, "large").otherwise(F.concat(F.lit("k"), F.col("id") % 70)).alias("key"),
                                    F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("at"), F.col("id").alias("value"),
                                    F.when(F.col("id") % 40 == 1, F.col("id")).alias("mark"))
    got = running(rows, ["key"], nulls_last("at", "value"), sums=["value"], lasts=["mark"]).collect()
    total, last, key = 0, None, None
    assert len(got) == 5000
    for r in sorted(got, key=lambda r: (r["key"], r["at"] is None, r["at"] or 0, r["value"])):
        total, last = (total, last) if r["key"] == key else (0, None)
        key, total, last = r["key"], total + r["value"], r["mark"] if r["mark"] is not None else last
        assert (r["total_value"], r["last_mark"]) == (total, last)
