"""Queries across business days: break history and aging, settlement lags, summaries, changes.

A span is reconciled in one pass: every operator is keyed by ``as_of``, so
ten days cost one plan, not ten.  Rows of a day never depend on another
day's data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrecon.functions.scalar import business_days, is_weekday, next_business_day, previous_business_day
from posrecon.operators import custody, reconcile
from posrecon.plans import reports
from posrecon.plans.inputs import ReconInputs
from posrecon.rules import DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF, DEFAULT_RULES, Rules
from posrecon.schemas import DIFF, QTY, SUM_DIFF, SUM_QTY
from posrecon.scope import Scope
from posrecon.session import job_dir
from posrecon.sinks.tables import DatedTables
from posrecon.sources import feeds
from posrecon.sources.tables import FeedTables, LedgerTables, Tables

HISTORY_SCHEMA = T.StructType([
    T.StructField("as_of", T.DateType()), T.StructField("report", T.StringType()),
    T.StructField("tax_id", T.StringType()), T.StructField("instrument", T.StringType()),
    T.StructField("client_id", T.LongType()), T.StructField("custodian_qty", QTY),
    T.StructField("ledger_qty", QTY), T.StructField("diff", DIFF),
])
HISTORY_COLUMNS = HISTORY_SCHEMA.fieldNames()


def span_inputs(spark: SparkSession, data_dir: str, first: date, last: date, rules: Rules,
                persist: bool | str = True) -> ReconInputs:
    return ReconInputs(Tables.from_parquet(spark, data_dir), Scope.span(first, last), rules, persist)


def holder_breaks(inp: ReconInputs) -> DataFrame:
    """Fund ('fund') and managed ('managed') holder-level breaks of every date in scope."""
    cols = [c for c in HISTORY_COLUMNS if c not in ("report",)]
    fund = reports.fund_breaks(inp).select(*cols).withColumn("report", F.lit("fund"))
    managed = reports.managed_breaks(inp).select(*cols).withColumn("report", F.lit("managed"))
    return fund.unionByName(managed).select(*HISTORY_COLUMNS)


def break_history(spark: SparkSession, data_dir: str, first: date = DEFAULT_FIRST_AS_OF,
                  last: date = DEFAULT_LAST_AS_OF, rules: Rules = DEFAULT_RULES,
                  out_dir: str | None = None) -> DataFrame:
    """Holder-level breaks of every business day of the span, written partitioned by as_of.

    A rerun over some dates rewrites those dates only.
    """
    return history_and_inputs(spark, data_dir, first, last, rules, out_dir)[0]


def history_and_inputs(spark: SparkSession, data_dir: str, first: date, last: date, rules: Rules,
                       out_dir: str | None = None) -> tuple[DataFrame, ReconInputs]:
    """The break history with the inputs it was built from, for queries that look into the ledger as well."""
    inp = span_inputs(spark, data_dir, first, last, rules, persist="checkpoint").prepare()
    store = DatedTables(spark, out_dir or job_dir(spark, "break_history", data_dir, rules))
    dates = business_days(first, last)
    store.publish({"breaks": holder_breaks(inp)}, dates)
    return store.read("breaks", HISTORY_SCHEMA).where(F.col("as_of").isin(dates)), inp


def _day_index(dates: list[date]):
    return F.array_position(F.array(*[F.lit(d) for d in dates]), F.col("as_of"))


def _pair_breaks(history: DataFrame) -> DataFrame:
    """One row per (report, tax id, instrument, as_of): client ids ignored, quantities are per pair."""
    return (history.groupBy("report", "tax_id", "instrument", "as_of")
            .agg(F.min("diff").alias("diff"), F.min("ledger_qty").alias("ledger_qty")))


def break_aging(spark: SparkSession, data_dir: str, first: date = DEFAULT_FIRST_AS_OF,
                last: date = DEFAULT_LAST_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each break open on the last day: consecutive business days open and since when.

    Runs of consecutive days are found with ``day index - row_number`` per
    break; a break has at most one row per day, so each window is bounded by
    the span length.
    """
    dates = business_days(first, last)
    pairs = _pair_breaks(break_history(spark, data_dir, first, last, rules)).withColumn("_i", _day_index(dates))
    key = ["report", "tax_id", "instrument"]
    w = Window.partitionBy(*key).orderBy("_i")
    runs = (pairs.withColumn("_run", F.col("_i") - F.row_number().over(w))
            .groupBy(*key, "_run")
            .agg(F.min("as_of").alias("open_since"), F.count(F.lit(1)).cast("int").alias("days_open"),
                 F.max("_i").alias("_last_i"), F.max_by("diff", "_i").alias("diff")))
    return (runs.where(F.col("_last_i") == len(dates))
            .select(*key, "open_since", "days_open", "diff"))


def settlement_lag_breaks(spark: SparkSession, data_dir: str, first: date = DEFAULT_FIRST_AS_OF,
                          last: date = DEFAULT_LAST_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Managed breaks lasting one day that coincide with a ledger quantity change."""
    dates = business_days(first, last)
    inner = dates[1:-1]
    hist, inp = history_and_inputs(spark, data_dir, first, last, rules)
    b = _pair_breaks(hist.where(F.col("report") == "managed")).drop("report")
    nxt = b.select("tax_id", "instrument", F.col("as_of").alias("_next"))
    once = (b.where(F.col("as_of").isin(inner))
            .withColumn("_next", next_business_day("as_of"))
            .join(nxt, ["tax_id", "instrument", "_next"], "left_anti"))
    # A break holds the ledger's total of its own day; only that of the day before is looked up.
    prev = reconcile.totals(inp.ledger_positions.withColumnRenamed("as_of", "_prev"), ["_prev", "tax_id", "instrument"],
                            out="_prev_qty", dtype=SUM_QTY)
    change = (F.coalesce("ledger_qty", F.lit(0)) - F.coalesce("_prev_qty", F.lit(0))).cast(SUM_DIFF)
    return (once.withColumn("_prev", previous_business_day("as_of"))
            .join(prev, ["_prev", "tax_id", "instrument"], "left")
            .withColumn("ledger_change", change)
            .where(F.col("ledger_change") != 0)
            .select("as_of", "tax_id", "instrument", "diff", "ledger_change"))


BREAK_SUMMARY_REPORTS = ("instrument_breaks", "fund_breaks", "managed_breaks")


def daily_break_summary(spark: SparkSession, data_dir: str, first: date = DEFAULT_FIRST_AS_OF,
                        last: date = DEFAULT_LAST_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per business day and break report: how many breaks, in which direction, and their size."""
    inp = span_inputs(spark, data_dir, first, last, rules, persist="checkpoint").prepare()
    parts = [
        reconcile.nonzero_breaks(inp.instrument_recon).select("as_of", "diff", F.lit("instrument_breaks").alias("report")),
        reports.fund_breaks(inp).select("as_of", "diff", F.lit("fund_breaks").alias("report")),
        reports.managed_breaks(inp).select("as_of", "diff", F.lit("managed_breaks").alias("report")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    agg = (rows.groupBy("as_of", "report")
           .agg(F.count(F.lit(1)).alias("breaks"), F.count_if(F.col("diff") > 0).alias("positive"),
                F.count_if(F.col("diff") < 0).alias("negative"),
                F.sum(F.abs("diff")).cast(SUM_DIFF).alias("abs_diff")))
    calendar = (spark.range(1).select(F.explode(inp.scope.as_of_values()).alias("as_of"))
                .select("as_of", F.explode(F.array(*[F.lit(r) for r in BREAK_SUMMARY_REPORTS])).alias("report")))
    zero = F.lit(0).cast("bigint")
    return (calendar.join(agg, ["as_of", "report"], "left")
            .select("as_of", "report", F.coalesce("breaks", zero).alias("breaks"),
                    F.coalesce("positive", zero).alias("positive"), F.coalesce("negative", zero).alias("negative"),
                    F.coalesce("abs_diff", F.lit(0).cast(SUM_DIFF)).alias("abs_diff")))


def _changes(totals: DataFrame, date_col: str, keys: list[str]) -> DataFrame:
    """Day-over-day change per key between each date and the previous date present.

    The date list is small (one row per day), so numbering it in one window is
    bounded by the calendar; it is broadcast back to the totals.
    """
    days = totals.select(date_col).distinct()
    prev = days.withColumn("_prev", F.lag(date_col).over(Window.orderBy(date_col))).where(F.col("_prev").isNotNull())
    cur = totals.join(F.broadcast(prev), date_col)
    before = (totals.withColumnRenamed(date_col, "_prev").withColumnRenamed("qty", "prev_qty")
              .join(F.broadcast(prev), "_prev").drop("_prev"))
    j = cur.drop("_prev").join(before, [date_col, *keys], "full")
    qty = F.coalesce("qty", F.lit(0)).cast(SUM_QTY)
    prev_qty = F.coalesce("prev_qty", F.lit(0)).cast(SUM_QTY)
    return (j.select(date_col, *keys, prev_qty.alias("prev_qty"), qty.alias("qty"),
                     (qty - prev_qty).cast(SUM_DIFF).alias("change"))
            .where(F.col("change") != 0))


def ledger_position_changes(spark: SparkSession, data_dir: str, first: date = DEFAULT_FIRST_AS_OF,
                            last: date = DEFAULT_LAST_AS_OF) -> DataFrame:
    """Day-over-day change of each client's ledger quantity per security (no exclusions)."""
    ph = LedgerTables.from_parquet(spark, data_dir).position_history
    lots = ph.where(F.col("position_date").between(F.lit(first), F.lit(last)) & is_weekday("position_date"))
    totals = (lots.groupBy("position_date", "client_id", "security_id")
              .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast(SUM_QTY).alias("qty")))
    return _changes(totals, "position_date", ["client_id", "security_id"])


def custody_position_changes(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Day-over-day change of each holder's custodian quantity per instrument."""
    rows, _ = feeds.parse_holder(FeedTables.from_parquet(spark, data_dir).holder_lines,
                                 prefixes=[rules.manager_prefix])
    totals = (rows.where(F.col("tax_id").isNotNull() & F.col("instrument").isNotNull())
              .groupBy("as_of", "tax_id", "instrument")
              .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast(SUM_QTY).alias("qty")))
    return _changes(totals, "as_of", ["tax_id", "instrument"])


def house_account_history(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What sits in the house account on every day, per instrument (fund quotas excluded)."""
    rows, _ = feeds.parse_custody(FeedTables.from_parquet(spark, data_dir).custody_lines,
                                  prefixes=[rules.manager_prefix])
    return (custody.house_account_rows(rows, rules)
            .groupBy("as_of", "instrument")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.coalesce("quantity", F.lit(0))).cast(SUM_QTY).alias("quantity")))
