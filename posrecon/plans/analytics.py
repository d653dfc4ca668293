"""Analytic views over one day's reconciliation and the custodian's holder files.

Concentration and top holders per instrument, valuations at nominal price,
custody coverage per client, approximate distinct holders, quantiles and
heavy hitters, a reproducible audit sample and the largest breaks by value.
Top-k results use ``row_number`` filters, which Spark turns into a group
limit applied before the shuffle, so a hot instrument never ships all its
holders to one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posrecon.functions.scalar import strip_ws
from posrecon.plans import reports
from posrecon.plans.daily import inputs_for_day, shared_inputs_for_day
from posrecon.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from posrecon.schemas import NOTIONAL, QTY, SUM_QTY
from posrecon.sources import feeds
from posrecon.sources.tables import FeedTables

# Relative standard deviation of the distinct-holder sketch (HyperLogLog++).
HOLDER_SKETCH_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10000


def _holder_quantities(inp) -> DataFrame:
    """Custodian quantity per (instrument, tax id) for one day, quotas removed."""
    return (inp.holder_positions.where(F.col("tax_id").isNotNull() & F.col("instrument").isNotNull())
            .groupBy("instrument", "tax_id")
            .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast(SUM_QTY).alias("quantity")))


def instrument_concentration(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Holders, largest share and Herfindahl index of each instrument's custody."""
    q = _holder_quantities(inputs_for_day(spark, data_dir, as_of, rules=rules))
    qd = F.col("quantity").cast("double")
    agg = (q.groupBy("instrument")
           .agg(F.count(F.lit(1)).alias("holders"),
                F.sum("quantity").cast(SUM_QTY).alias("total"),
                F.max(qd).alias("_top"), F.sum(qd * qd).alias("_sq")))
    tot = F.col("total").cast("double")
    return (agg.where(F.col("total") > 0)
            .select("instrument", "holders", "total", (F.col("_top") / tot).alias("top_share"),
                    (F.col("_sq") / (tot * tot)).alias("hhi")))


def top_holders_by_instrument(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                              rules: Rules = DEFAULT_RULES, k: int = 5) -> DataFrame:
    """The ``k`` largest custodian holders of each instrument with their share of its total."""
    q = _holder_quantities(inputs_for_day(spark, data_dir, as_of, rules=rules))
    w = Window.partitionBy("instrument").orderBy(F.col("quantity").desc(), F.col("tax_id").asc())
    top = q.withColumn("holder_rank", F.row_number().over(w)).where(F.col("holder_rank") <= k)
    totals = q.groupBy("instrument").agg(F.sum("quantity").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("quantity").cast("double") / F.col("_total").cast("double"))
    return (top.join(totals, "instrument")
            .select("instrument", "holder_rank", "tax_id", "quantity", share.alias("share")))


def _with_price(ledger_positions: DataFrame, securities: DataFrame) -> DataFrame:
    price = securities.select("security_id", "nominal_price")
    return (ledger_positions.join(price, "security_id", "left")
            .withColumn("_value", (F.col("quantity") * F.col("nominal_price")).cast(NOTIONAL)))


def client_portfolio_valuation(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                               run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each client's ledger portfolio at nominal price: value, unpriced rows, largest holding."""
    inp = inputs_for_day(spark, data_dir, as_of, run_date, rules)
    v = _with_price(inp.ledger_positions, inp.ledger_tables.securities)
    largest = F.max_by("security_id", F.when(F.col("_value").isNotNull(),
                                             F.struct(F.col("_value"), -F.col("security_id"))))
    return (v.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("positions"),
                 F.coalesce(F.sum("_value"), F.lit(0)).cast(NOTIONAL).alias("notional"),
                 F.count_if(F.col("nominal_price").isNull()).alias("unpriced"),
                 largest.alias("largest_security_id")))


def exposure_by_type(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                     run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One day's ledger positions valued by security type (unknown types form one group)."""
    inp = inputs_for_day(spark, data_dir, as_of, run_date, rules)
    types = inp.ledger_tables.security_types.select("type_id", strip_ws("type_name").alias("type_name"))
    v = _with_price(inp.ledger_positions, inp.ledger_tables.securities).join(types, "type_id", "left")
    return (v.groupBy("type_name")
            .agg(F.count(F.lit(1)).alias("positions"), F.countDistinct("client_id").alias("clients"),
                 F.coalesce(F.sum("_value"), F.lit(0)).cast(NOTIONAL).alias("notional"),
                 F.count_if(F.col("nominal_price").isNull()).alias("unpriced")))


def ledger_custody_coverage(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                            run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per managed client, the share of its ledger instruments the custodian confirms exactly."""
    inp = shared_inputs_for_day(spark, data_dir, as_of, run_date, rules)
    held = (inp.ledger_positions.where(F.col("tax_id").isNotNull())
            .join(inp.fund_clients.select("client_id").distinct(), "client_id", "left_anti")
            .select("as_of", "client_id", "tax_id", "instrument").distinct())
    broken = (reports.managed_breaks(inp).select("as_of", "tax_id", "instrument").distinct()
              .withColumn("_broken", F.lit(True)))
    j = held.join(broken, ["as_of", "tax_id", "instrument"], "left")
    return (j.groupBy("client_id", "tax_id")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("_broken").isNull()).alias("confirmed"))
            .withColumn("coverage", F.col("confirmed") / F.col("pairs")))


def _all_manager_holder_rows(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    rows, _ = feeds.parse_holder(FeedTables.from_parquet(spark, data_dir).holder_lines,
                                 prefixes=[rules.manager_prefix])
    return rows


def approx_holders_per_instrument(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct holders per instrument over the whole span, by a HyperLogLog++ sketch."""
    rows = _all_manager_holder_rows(spark, data_dir, rules)
    return (rows.where(F.col("tax_id").isNotNull() & F.col("instrument").isNotNull())
            .groupBy("instrument")
            .agg(F.approx_count_distinct("tax_id", HOLDER_SKETCH_RSD).cast("double").alias("approx_holders"),
                 F.count(F.lit(1)).alias("lines")))


def approx_position_size_quantiles(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                                   run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Median, 90th and 99th percentile of ledger position size per security type."""
    inp = inputs_for_day(spark, data_dir, as_of, run_date, rules)
    types = inp.ledger_tables.security_types.select("type_id", strip_ws("type_name").alias("type_name"))
    pos = inp.ledger_positions.join(types, "type_id", "left")
    q = F.percentile_approx(F.col("quantity").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (pos.groupBy("type_name").agg(F.count(F.lit(1)).alias("positions"), q.alias("_q"))
            .select("type_name", "positions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_heavy_instruments(spark: SparkSession, data_dir: str, share_floor: float = 0.01,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Instruments carrying at least ``share_floor`` of all holder lines.

    Line counts per instrument are summed map-side, so the shuffle carries one
    partial count per instrument and partition; the total is a scalar subquery
    over the same counts.
    """
    rows = _all_manager_holder_rows(spark, data_dir, rules).where(F.col("instrument").isNotNull())
    counts = rows.groupBy("instrument").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return (counts.where(F.col("_n") >= F.lit(share_floor) * total)
            .select("instrument", F.col("_n").cast("double").alias("approx_lines"),
                    F.lit(share_floor).alias("share_floor")))


def sampled_break_audit(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, fraction: float = 0.05,
                        seed: int = 42, run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A reproducible Bernoulli sample of one day's managed breaks.

    Each row is kept when a hash of its key and the seed falls below
    ``fraction``, so the sample does not depend on partitioning.
    """
    mb = reports.managed_breaks(shared_inputs_for_day(spark, data_dir, as_of, run_date, rules))
    h = F.xxhash64(F.lit(seed), "tax_id", "instrument", "client_id")
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    return (mb.where(u < F.lit(fraction))
            .select("tax_id", "instrument", "client_id", "custodian_qty", "ledger_qty", "diff"))


def top_breaks_by_notional(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, k: int = 100,
                           run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One day's managed breaks ranked by the nominal value of the difference; the ``k`` largest."""
    inp = shared_inputs_for_day(spark, data_dir, as_of, run_date, rules)
    pairs = reports.managed_breaks(inp).select("as_of", "tax_id", "instrument", "diff").distinct()
    price = inp.live_types.select("as_of", "instrument", "price")
    valued = (pairs.join(price, ["as_of", "instrument"]).where(F.col("price").isNotNull())
              .withColumn("value", (F.abs("diff").cast(QTY) * F.col("price")).cast(NOTIONAL)))
    order = [F.col("value").desc(), F.col("instrument").asc(), F.col("tax_id").asc()]
    top = valued.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("break_rank"),
                      "tax_id", "instrument", "diff", "price", "value")


def fund_holdings_summary(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                          run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per registered fund: custody and ledger instruments and quantity, and its number of breaks."""
    inp = shared_inputs_for_day(spark, data_dir, as_of, run_date, rules)
    fp = inp.fund_positions.where(F.col("tax_id").isNotNull())
    cust = (fp.groupBy("as_of", "tax_id")
            .agg(F.min_by("fund_name", F.struct("volume", "line_no", "file_name")).alias("fund_name"),
                 F.countDistinct("instrument").alias("custodian_instruments"),
                 F.sum(F.coalesce("quantity", F.lit(0))).cast(SUM_QTY).alias("custodian_qty")))
    led = inp.ledger_positions.groupBy("as_of", "tax_id").agg(F.countDistinct("instrument").alias("_li"))
    brk = reports.fund_breaks(inp).groupBy("as_of", "tax_id").agg(F.count(F.lit(1)).alias("_b"))
    return (cust.join(led, ["as_of", "tax_id"], "left").join(brk, ["as_of", "tax_id"], "left")
            .select("tax_id", "fund_name", "custodian_instruments", "custodian_qty",
                    F.coalesce("_li", F.lit(0)).cast("bigint").alias("ledger_instruments"),
                    F.coalesce("_b", F.lit(0)).cast("bigint").alias("breaks")))
