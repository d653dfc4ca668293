"""The daily reconciliation job, its backfill over a date range, and the ledger snapshot.

The daily job reconciles the previous business day: it checks that all four
feeds delivered, parses them once into typed tables (which keep the lines that
cannot be read), builds the shared inputs once from there, runs
the five reports and publishes them atomically in a :class:`ReportStore`.
A backfill runs the same plan for many dates in chunks: one pass per chunk
covers all of its dates, and dates already committed are not rebuilt.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrecon.functions.scalar import business_days, next_business_date, previous_business_date
from posrecon.plans import reports
from posrecon.plans.inputs import ReconInputs
from posrecon.rules import (DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF, DEFAULT_RULES, DEFAULT_RUN_DATE, Rules)
from posrecon.scope import Scope
from posrecon.session import job_dir
from posrecon.sinks.report_store import ReportStore
from posrecon.sinks.tables import DatedTables
from posrecon.sources import feeds
from posrecon.sources.tables import Tables


REJECTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("prefix", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("line", T.StringType()), T.StructField("as_of", T.DateType()),
])


class MissingFeedError(RuntimeError):
    """A feed delivered no file for a date that is to be reconciled."""


def required_feeds(rules: Rules) -> list[tuple[str, feeds.FeedKind, str]]:
    return [
        (f"custody_{rules.manager_prefix}", feeds.CUSTODY, rules.manager_prefix),
        (f"custody_{rules.funds_prefix}", feeds.CUSTODY, rules.funds_prefix),
        (f"registry_{rules.funds_prefix}", feeds.REGISTRY, rules.funds_prefix),
        (f"holder_{rules.manager_prefix}", feeds.HOLDER, rules.manager_prefix),
    ]


def delivered_files(tables: Tables, dates: list[date], rules: Rules) -> DataFrame:
    """Distinct (feed, as_of, file_name) delivered for ``dates``; one small row per file."""
    source = {"custody": tables.feeds.custody_lines, "registry": tables.feeds.registry_lines,
              "holder": tables.feeds.holder_lines}
    parts = []
    for label, kind, prefix in required_feeds(rules):
        names = source[kind.name].select("file_name").distinct()
        files = feeds.feed_files(names, kind, dates, [prefix])
        parts.append(files.select(F.lit(label).alias("feed"), "as_of", "file_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_feeds(tables: Tables, dates: list[date], rules: Rules) -> list[tuple[str, date]]:
    """The (feed, date) pairs among the four feeds and ``dates`` for which no file came."""
    present = {(r["feed"], r["as_of"]) for r in
               delivered_files(tables, dates, rules).select("feed", "as_of").distinct().collect()}
    return [(label, d) for d in dates for label, _, _ in required_feeds(rules) if (label, d) not in present]


def fail_on(missing: list[tuple[str, date]]) -> None:
    if missing:
        listed = ", ".join(f"{label} {d.isoformat()}" for label, d in missing)
        raise MissingFeedError(f"no file delivered for: {listed}")


def ingest_feeds(store: ReportStore, tables: Tables, dates: list[date], rules: Rules) -> dict[str, DataFrame]:
    """Parse the feeds of ``dates`` once into typed tables beside the reports, rejected lines included.

    Returns the readable rows as the inputs of a reconciliation.
    """
    lines, funds, manager = tables.feeds, [rules.funds_prefix], [rules.manager_prefix]
    parsed = {
        "custody_rows": feeds.custody_records(lines.custody_lines, dates, manager + funds),
        "registry_rows": feeds.registry_records(lines.registry_lines, dates),
        "manager_holder_rows": feeds.holder_records(feeds.holder_body(lines.holder_lines, dates, manager)),
    }
    typed = DatedTables(store.spark, f"{store.root}/_feeds")
    typed.publish(parsed, dates)
    return {name: feeds.readable(typed.read(name, df.schema)).where(F.col("as_of").isin(dates))
            for name, df in parsed.items()}


def quarantined_lines(store: ReportStore, as_of: date) -> DataFrame:
    """The feed lines of one date that the last reconciliation of it could not read."""
    typed, parts = DatedTables(store.spark, f"{store.root}/_feeds"), []
    for name, kind in (("custody_rows", feeds.CUSTODY), ("registry_rows", feeds.REGISTRY), ("manager_holder_rows", feeds.HOLDER)):
        rows = typed.read(name, REJECTED_SCHEMA).where(F.col("as_of") == F.lit(as_of))
        parts.append(feeds.rejected(rows, kind).drop("prefix"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def build_reports(inp: ReconInputs) -> dict[str, DataFrame]:
    return {name: fn(inp) for name, fn in reports.REPORTS.items()}


def report_store(spark: SparkSession, data_dir: str, rules: Rules, root: str | None = None) -> ReportStore:
    return ReportStore(spark, root or job_dir(spark, "reports", data_dir, rules))


def run_reconciliation(spark: SparkSession, tables: Tables, store: ReportStore, dates: list[date],
                       run_date: date | None, rules: Rules, published_on: date | None = None) -> DataFrame:
    """Reconcile ``dates`` in one pass and commit their reports; returns the commit records."""
    scope = Scope(tuple(dates), run_date)
    inp = ReconInputs(tables, scope, rules, persist="checkpoint", parsed=ingest_feeds(store, tables, dates, rules)).prepare()
    try:
        run_dates = {d: run_date or next_business_date(d) for d in dates}
        return store.write_run(build_reports(inp), dates, run_dates, published_on)
    finally:
        inp.release()


def _summary(commits: DataFrame) -> DataFrame:
    return commits.select("as_of", "report", "row_count")


def daily_reconciliation(spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE,
                         rules: Rules = DEFAULT_RULES, store_root: str | None = None) -> DataFrame:
    """Reconcile the previous business day of ``run_date``; one row per report with its size.

    Fails with :class:`MissingFeedError` when a feed has no file for that day.
    """
    as_of = previous_business_date(run_date)
    tables = Tables.from_parquet(spark, data_dir)
    store = report_store(spark, data_dir, rules, store_root)
    fail_on(missing_feeds(tables, [as_of], rules))
    committed = run_reconciliation(spark, tables, store, [as_of], run_date, rules)
    return _summary(committed)


def reconciliation_backfill(spark: SparkSession, data_dir: str, first: date = DEFAULT_FIRST_AS_OF,
                            last: date = DEFAULT_LAST_AS_OF, rules: Rules = DEFAULT_RULES,
                            chunk_days: int = 5, store_root: str | None = None) -> DataFrame:
    """Run the daily reconciliation for every business day from ``first`` to ``last``.

    Dates already committed are skipped, so a stopped backfill started again
    resumes at the first incomplete date.  Each chunk of ``chunk_days`` dates
    is one pass over the ledger and the feeds and one commit.  Dates that lack
    a feed are left out and, once all others are committed, reported with a
    :class:`MissingFeedError`; a later run adds them after delivery.
    """
    tables = Tables.from_parquet(spark, data_dir)
    store = report_store(spark, data_dir, rules, store_root)
    wanted = business_days(first, last)
    done = {r["as_of"] for r in store.current().select("as_of").distinct().collect()}
    todo = [d for d in wanted if d not in done]
    missing = missing_feeds(tables, todo, rules) if todo else []
    todo = [d for d in todo if d not in {day for _, day in missing}]
    for i in range(0, len(todo), max(1, chunk_days)):
        run_reconciliation(spark, tables, store, todo[i:i + chunk_days], None, rules)
    fail_on(missing)
    cur = store.current()
    return _summary(cur.where(F.col("as_of").between(F.lit(first), F.lit(last))))


def current_report(spark: SparkSession, data_dir: str, report: str, as_of: date | None = None,
                   rules: Rules = DEFAULT_RULES, store_root: str | None = None) -> DataFrame:
    """The published rows of one report for one date (or all dates)."""
    return report_store(spark, data_dir, rules, store_root).read_report(report, as_of)
