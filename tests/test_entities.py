"""Connected components and name matching against brute force."""

import itertools
import random

from pyspark.sql import functions as F

from posrecon.operators.graph import components_with_rounds, connected_components
from posrecon.plans import entities
from tests.helpers import bag


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find_on_long_chain(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    star = [("s0", f"s{i}") for i in range(1, 20)]
    edges = chain + star + [("x1", "x2"), ("x2", "x1"), ("y", "y")]
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    want = union_find(edges)
    assert got == {k: min(n for n in want if want[n] == v) for k, v in want.items()}


def test_long_chains_converge_in_few_rounds(spark):
    n = 1000
    order = list(range(n))
    random.Random(5).shuffle(order)
    ends_first = [i // 2 if i % 2 == 0 else n - 1 - i // 2 for i in range(n)]
    for ids in (order, sorted(range(n), key=ends_first.__getitem__)):
        chain = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
        components, rounds = components_with_rounds(chain)
        assert rounds <= 20
        assert components.where("component = 0").count() == n


def test_entity_resolution_groups(spark, sf001):
    out = entities.holder_entity_resolution(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/portfolios.parquet").count()
    assert out.where(F.col("holder_id") > F.col("client_id")).count() == 0
    shared = out.where(F.col("clients") > 1).count()
    assert shared >= 2


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_similar_names_equals_all_pairs(spark):
    # Made-up names for the test, with shared, rare and common tokens.
    left = ["MARIA DA SILVA", "JOSE CARLOS PEREIRA", "ANA LIMA", "JOÃO REIS", "EMPRESA X LTDA", "DA DA DA"]
    right = ["Maria da Silva", "José Carlos", "Ana Maria Lima", "Joao Reis Neto", "Empresa Y Ltda", "Da Silva"]
    l = spark.createDataFrame([(n, n) for n in left], "id string, name string")
    r = spark.createDataFrame([(n, n) for n in right], "id string, name string")
    got = {(x["left_id"], x["right_id"]): round(x["similarity"], 9)
           for x in entities.similar_names(l, r, 0.5).collect()}
    tok = lambda s: set(spark.range(1).select(entities.name_tokens(F.lit(s)).alias("t")).collect()[0]["t"])
    want = {}
    for a, b in itertools.product(left, right):
        s = jaccard(tok(a), tok(b))
        if s >= 0.5:
            want[(a, b)] = round(s, 9)
    assert got == want


def test_holder_name_matching_equals_all_pairs(spark, sf001):
    from posrecon.functions.scalar import strip_ws
    from posrecon.rules import DEFAULT_RULES
    from posrecon.sources import feeds

    lines = spark.read.parquet(f"{sf001}/holder_lines.parquet")
    rows, _ = feeds.parse_holder(lines, prefixes=[DEFAULT_RULES.manager_prefix])
    persons = spark.read.parquet(f"{sf001}/persons.parquet")
    known = {r[0] for r in persons.select(strip_ws("tax_id")).collect() if r[0] is not None}
    unknown = {r["holder_name"] for r in rows.select("tax_id", "holder_name").collect()
               if r["tax_id"] not in known and r["holder_name"]}
    clients = [(r["client_id"], r["name"]) for r in
               spark.read.parquet(f"{sf001}/portfolios.parquet").select("client_id", "name").collect()
               if r["name"] is not None]
    names = sorted(unknown | {n for _, n in clients})
    tokens = {r["n"]: set(r["t"]) for r in spark.createDataFrame([(n,) for n in names], "n string")
              .select("n", entities.name_tokens(F.col("n")).alias("t")).collect()}
    per_holder = {}
    for h in unknown:
        scored = [(jaccard(tokens[h], tokens[n]), cid, n) for cid, n in clients
                  if tokens[h] and tokens[n] and jaccard(tokens[h], tokens[n]) >= 0.5]
        scored.sort(key=lambda x: (-x[0], x[1]))
        per_holder[h] = scored
    want = {(h, cid, n, round(s, 9), rank) for h, sc in per_holder.items()
            for rank, (s, cid, n) in enumerate(sc, start=1)}
    got = {(r["holder_name"], r["client_id"], r["client_name"], round(r["similarity"], 9), r["match_rank"])
           for r in entities.holder_name_matching(spark, sf001).collect()}
    assert want and got == want
