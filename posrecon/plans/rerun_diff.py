"""What changed in a date's reports between two committed runs, cell by cell."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.plans import reports
from posrecon.plans.daily import text_values
from posrecon.plans.daily_job import run_reconciliation
from posrecon.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from posrecon.session import materialize, run_dir
from posrecon.sinks.report_store import ReportStore
from posrecon.sources.landing import deliveries, read_feed_lines
from posrecon.sources.tables import FeedTables, LedgerTables, Tables

KEY_TYPES = {"tax_id": "string", "instrument": "string", "client_id": "bigint", "security_id": "bigint"}
KEYS = {
    "fund_breaks": ("tax_id", "instrument"),
    "managed_breaks": ("tax_id", "instrument", "client_id"),
    "house_account_positions": ("instrument",),
    "missing_at_custodian": ("instrument", "security_id"),
    "missing_in_ledger": ("instrument",),
}


def report_cells(name: str, rows: DataFrame) -> DataFrame:
    """One row per cell of a report: its row's key, the column's name and the value as text.

    House account positions, whose lines have no lasting key, are summed per instrument.
    """
    if name == "house_account_positions":
        rows = rows.groupBy("instrument").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("quantity"))
    keys = [(F.col(k) if k in KEYS[name] else F.lit(None)).cast(kind).alias(k) for k, kind in KEY_TYPES.items()]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in text_values(rows).items()])
    return rows.select(F.lit(name).alias("report"), *keys, F.inline(cells))


def report_changes(store: ReportStore, as_of: date, before: str, after: str) -> DataFrame:
    """Cells of the five reports of ``as_of`` that differ between the committed runs ``before`` and ``after``."""
    cells = reduce(DataFrame.unionByName, [
        report_cells(name, store.read_run(name, run).where(F.col("as_of") == F.lit(as_of)).drop("as_of")).withColumn("rerun", F.lit(rerun))
        for name in reports.REPORTS for run, rerun in ((before, False), (after, True))])
    value = lambda of_run: F.max(F.when(of_run, F.col("value")))
    change = F.when(F.col("first"), "added").when(~F.col("last"), "removed").otherwise("changed")
    return (cells.groupBy("report", *KEY_TYPES, "column_name")
            .agg(F.bool_and("rerun").alias("first"), F.bool_or("rerun").alias("last"),
                 value(~F.col("rerun")).alias("before"), value(F.col("rerun")).alias("after"))
            .where(~F.col("before").eqNullSafe(F.col("after")))
            .select("report", *KEY_TYPES, "column_name", change.alias("change"), "before", "after"))


def redelivery_changes(spark: SparkSession, landing_root: str, ledger: LedgerTables, as_of: date = DEFAULT_AS_OF,
                       rules: Rules = DEFAULT_RULES, store_root: str | None = None) -> DataFrame:
    """Reconcile ``as_of`` with its files as delivered first, then as delivered last, and compare the two runs."""
    store, runs = ReportStore(spark, store_root or run_dir(spark, "redeliveries")), []
    for choose in (min, max):
        lines = materialize(read_feed_lines(spark, deliveries(spark, landing_root, choose, as_of)), "landing")
        tables = Tables(ledger, FeedTables(lines, lines, lines))
        runs.append(run_reconciliation(spark, tables, store, [as_of], None, rules).first()["run_id"])
    return report_changes(store, as_of, *runs)
