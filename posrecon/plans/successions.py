"""Instruments that the custodian seems to carry on under another code.

A renamed instrument shows up twice: its old code is missing at the custodian,
and a new code is missing in the ledger, with the same holders and quantities.
Old and new codes are compared as sets of (holder, quantity).

Codes are paired only where they share one of their rarer holdings: two sets
with enough in common cannot differ in all of these.  So a holding that many
instruments have, such as a round quantity of a large holder, does not pair them all.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posrecon.operators.reconcile import totals
from posrecon.plans.daily import shared_inputs_for_day
from posrecon.plans.daily_sql import with_ctes
from posrecon.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from posrecon.session import materialize

HOLDING = ["tax_id", "quantity"]


def matching_sets(old: DataFrame, new: DataFrame, min_share: float) -> DataFrame:
    """Pairs of instruments with equal holdings in at least ``min_share`` of the larger one.

    Both tables are (instrument, tax_id, quantity), with one row per instrument
    and holder.  Returns old_instrument, new_instrument, old_holders,
    new_holders and matching.
    """
    sides = {"old": old, "new": new}
    both = None
    for side, rows in sides.items():
        size = rows.groupBy("instrument").agg(F.count("*").alias("holders"))
        rows = rows.join(size, "instrument").withColumn("side", F.lit(side))
        both = rows if both is None else both.unionByName(rows)
    both = materialize(both, "successions")
    shared = (both.groupBy(*HOLDING).agg(F.count_if(F.col("side") == "old").alias("_old"), F.count_if(F.col("side") == "new").alias("_new"))
              .where("_old > 0 AND _new > 0").select(*HOLDING, (F.col("_old") * F.col("_new")).alias("pairs")))
    both = materialize(both.join(shared, HOLDING), "successions")
    # At least this many holdings must match, so one of all but the commonest ``needed - 1`` does.
    needed = F.greatest(F.lit(1), F.ceil(F.col("holders") * F.lit(min_share) - 1e-9))
    ranks = both.groupBy("side", "instrument", "holders", "pairs").agg(F.count("*").alias("n"))
    group = Window.partitionBy("side", "instrument")
    rarer = group.orderBy("pairs").rowsBetween(Window.unboundedPreceding, -1)
    rare = (ranks.withColumn("_before", F.coalesce(F.sum("n").over(rarer), F.lit(0))).withColumn("_all", F.sum("n").over(group))
            .where(F.col("_before") <= F.col("_all") - needed).select("side", "instrument", "pairs"))
    keys = both.join(rare, ["side", "instrument", "pairs"])
    of = lambda df, side, *more: df.where(F.col("side") == side).select(F.col("instrument").alias(f"{side}_instrument"), *more)
    pairs = (of(keys, "old", *HOLDING, F.col("holders").alias("old_holders"))
             .join(of(keys, "new", *HOLDING, F.col("holders").alias("new_holders")), HOLDING)
             .where(F.least("old_holders", "new_holders") >= F.lit(min_share) * F.greatest("old_holders", "new_holders"))
             .select("old_instrument", "new_instrument", "old_holders", "new_holders").distinct())
    return (pairs.join(of(both, "old", *HOLDING), "old_instrument").join(of(both, "new", *HOLDING), ["new_instrument", *HOLDING])
            .groupBy("old_instrument", "new_instrument", "old_holders", "new_holders").agg(F.count("*").alias("matching"))
            .where(F.col("matching") >= F.lit(min_share) * F.greatest("old_holders", "new_holders")))


def code_successions(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, min_share: float = 0.5,
                     run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Codes missing at the custodian, each with the unknown codes that have the same holders and quantities there."""
    inp = shared_inputs_for_day(spark, data_dir, as_of, run_date, rules)
    held = {side: F.coalesce(f"{side}_qty", F.lit(0)) != 0 for side in ("ledger", "custodian")}
    custody = inp.holder_positions.select("tax_id", "instrument", "quantity").unionByName(
        inp.fund_positions.select("tax_id", "instrument", "quantity"))
    holdings = []
    for rows, here, there in ((inp.ledger_positions, "ledger", "custodian"), (custody, "custodian", "ledger")):
        codes = inp.instrument_recon.where(held[here] & ~held[there]).select("instrument")
        rows = totals(rows.where("tax_id != ''").join(codes, "instrument", "left_semi"), ["instrument", "tax_id"], out="quantity")
        holdings.append(rows.where("quantity != 0"))
    return matching_sets(*holdings, min_share)


CODE_SUCCESSIONS_SQL = with_ctes("""
SELECT o.instrument AS old_instrument, n.instrument AS new_instrument, o.holders AS old_holders, n.holders AS new_holders, count(*) AS matching
FROM old_held o JOIN new_held n USING (tax_id, quantity)
GROUP BY ALL HAVING count(*) >= 0.5 * greatest(o.holders, n.holders)""", {
    "old_held": """SELECT *, count(*) OVER (PARTITION BY instrument) AS holders FROM (
      SELECT instrument, tax_id, sum(quantity) AS quantity FROM ledger_pos WHERE tax_id <> ''
        AND instrument IN (SELECT instrument FROM recon WHERE coalesce(ledger_qty, 0) <> 0 AND coalesce(custodian_qty, 0) = 0)
      GROUP BY ALL HAVING sum(quantity) <> 0)""",
    "new_held": """SELECT *, count(*) OVER (PARTITION BY instrument) AS holders FROM (
      SELECT instrument, tax_id, sum(coalesce(quantity, 0)) AS quantity
      FROM (SELECT instrument, tax_id, quantity FROM holder_pos UNION ALL SELECT instrument, tax_id, quantity FROM fund_pos)
      WHERE tax_id <> ''
        AND instrument IN (SELECT instrument FROM recon WHERE coalesce(ledger_qty, 0) = 0 AND coalesce(custodian_qty, 0) <> 0)
      GROUP BY ALL HAVING sum(coalesce(quantity, 0)) <> 0)"""})
