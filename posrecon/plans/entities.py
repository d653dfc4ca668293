"""Holder identity across the ledger and the custodian.

* Entity resolution links ledger clients through shared tax ids and the
  custodian's client accounts into real-world holders (connected components).
* Name matching proposes ledger clients for custodian holders whose tax id is
  unknown, by token-set (Jaccard) similarity of normalised names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posrecon.functions.scalar import strip_ws
from posrecon.operators.graph import connected_components
from posrecon.rules import DEFAULT_RULES, Rules
from posrecon.sources import feeds
from posrecon.sources.tables import Tables

# Accented Latin letters and their plain forms, for name comparison.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑáàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCNaaaaaeeeeiiiiooooouuuucn"


def holder_entity_resolution(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per ledger client: its holder (smallest client id of its component) and the component's size."""
    t = Tables.from_parquet(spark, data_dir)
    clients = t.ledger.portfolios.select("client_id")
    tax = (clients.join(t.ledger.persons.select(F.col("person_id").alias("client_id"),
                                                strip_ws("tax_id").alias("tax_id")), "client_id")
           .where(F.col("tax_id").isNotNull() & (F.col("tax_id") != "")))
    rows, _ = feeds.parse_holder(t.feeds.holder_lines, prefixes=[rules.manager_prefix])
    acct = rows.where(F.col("tax_id").isNotNull() & F.col("client_account").isNotNull()).select(
        "tax_id", "client_account").distinct()
    c_node = F.concat(F.lit("c:"), F.col("client_id").cast("string"))
    t_node = F.concat(F.lit("t:"), F.col("tax_id"))
    a_node = F.concat(F.lit("a:"), F.col("client_account"))
    edges = (tax.select(c_node.alias("src"), t_node.alias("dst"))
             .unionByName(acct.select(t_node.alias("src"), a_node.alias("dst")))
             .unionByName(clients.select(c_node.alias("src"), c_node.alias("dst"))))
    comp = connected_components(edges)
    kind = F.substring("node", 1, 2)
    members = comp.select("component", kind.alias("_kind"), F.expr("substring(node, 3)").alias("_id"))
    stats = (members.groupBy("component")
             .agg(F.min(F.when(F.col("_kind") == "c:", F.col("_id").cast("bigint"))).alias("holder_id"),
                  F.count_if(F.col("_kind") == "c:").alias("clients"),
                  F.count_if(F.col("_kind") == "t:").alias("tax_ids"),
                  F.count_if(F.col("_kind") == "a:").alias("accounts")))
    client_comp = members.where(F.col("_kind") == "c:").select(F.col("_id").cast("bigint").alias("client_id"),
                                                             "component")
    return client_comp.join(stats, "component").select("client_id", "holder_id", "clients", "tax_ids", "accounts")


def name_tokens(name) -> F.Column:
    """Distinct tokens of a normalised name: upper case, Latin accents and punctuation removed; letters of every script stay."""
    norm = F.regexp_replace(F.upper(F.translate(name, ACCENTED, PLAIN)), r"[^\p{L}\p{M}\p{N} ]", " ")
    return F.array_distinct(F.filter(F.split(F.trim(norm), " +"), lambda x: F.length(x) > 0))


def similar_names(left: DataFrame, right: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs (left_id, right_id, similarity) with token-set Jaccard similarity >= ``threshold``.

    Exact set-similarity join by prefix filtering: tokens are ordered rarest
    first.  Two sets with Jaccard >= t that share two tokens or more hold their
    two rarest common ones among the first ``n - ceil(t * n) + 2`` of their
    ``n`` tokens, so the sides meet on pairs of these.  Only sets of at most
    ``1 / t`` tokens can be similar by a single common one and meet on it too.

    The keys carry the tokens, and a pair counts only where it meets on its
    rarest common tokens.  So it is compared and counted once within the join,
    and candidates are never moved.
    """
    sides = (left.select(F.lit("l").alias("_side"), F.col("id"), name_tokens("name").alias("tokens"))
             .unionByName(right.select(F.lit("r").alias("_side"), F.col("id"), name_tokens("name").alias("tokens")))
             .where(F.size("tokens") > 0))
    freq = sides.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("_df"))
    ordered = (sides.withColumn("token", F.explode("tokens")).join(freq, "token").groupBy("_side", "id", "tokens")
               .agg(F.array_sort(F.collect_set(F.struct("_df", "token")))["token"].alias("_rarest_first"))
               .select("_side", "id", F.col("_rarest_first").alias("tokens"), F.size("tokens").alias("n")))
    first = F.slice("tokens", F.lit(1), (F.col("n") - F.ceil(F.lit(threshold) * F.col("n") - 1e-9) + 2).cast("int"))
    twos = F.flatten(F.transform(first, lambda a, i: F.transform(F.slice(first, i + 2, F.col("n")), lambda b: F.array(a, b))))
    ones = F.when(F.lit(threshold) * F.col("n") <= 1, F.transform("tokens", lambda a: F.array(a))).otherwise(F.array())
    keys = ordered.select("_side", "id", "tokens", "n", F.explode(F.concat(ones, twos)).alias("key"))
    lk = keys.where(F.col("_side") == "l").select("key", F.col("id").alias("left_id"), F.col("tokens").alias("_lt"), F.col("n").alias("_ln"))
    rk = keys.where(F.col("_side") == "r").select("key", F.col("id").alias("right_id"), F.col("tokens").alias("_rt"), F.col("n").alias("_rn"))
    # Sets whose sizes differ too much cannot be similar enough, whatever they share.
    fits = F.least("_ln", "_rn") >= F.lit(threshold) * F.greatest("_ln", "_rn")
    common = F.array_intersect("_lt", "_rt")
    sim = F.size(common) / (F.col("_ln") + F.col("_rn") - F.size(common))
    return (lk.join(rk, "key").where(fits & (F.slice(common, 1, 2) == F.col("key")) & (sim >= threshold))
            .select("left_id", "right_id", sim.alias("similarity")))


def holder_name_matching(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ledger clients proposed for custodian holder names whose tax id matches no ledger person.

    One row per (holder name, client) with similarity at least ``threshold``,
    ranked per holder name (1 = best; ties by client id).
    """
    t = Tables.from_parquet(spark, data_dir)
    rows, _ = feeds.parse_holder(t.feeds.holder_lines, prefixes=[rules.manager_prefix])
    known = t.ledger.persons.select(strip_ws("tax_id").alias("tax_id")).where(F.col("tax_id").isNotNull()).distinct()
    unknown = (rows.join(known, "tax_id", "left_anti")
               .where(F.col("holder_name").isNotNull() & (F.col("holder_name") != ""))
               .select(F.col("holder_name").alias("name")).distinct()
               .withColumn("id", F.col("name")))
    clients = (t.ledger.portfolios.select("client_id", "name")
               .where(F.col("name").isNotNull()).withColumn("id", F.col("client_id").cast("string")))
    pairs = similar_names(unknown, clients.select("id", "name"), threshold)
    w = Window.partitionBy("holder_name").orderBy(F.col("similarity").desc(), F.col("client_id"))
    return (pairs.join(clients.select(F.col("id").alias("right_id"), "client_id", F.col("name").alias("client_name")),
                       "right_id")
            .select(F.col("left_id").alias("holder_name"), "client_id", "client_name", "similarity")
            .withColumn("match_rank", F.row_number().over(w)))
