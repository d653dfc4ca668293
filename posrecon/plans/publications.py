"""Reports as they stood published on an earlier day.

The custodian corrects files after the reports of their date are out.  Each
delivery day therefore publishes the dates anew whose files it brought, and
the report store keeps every publication.  An audit can then read what people
saw on a given day, from the stored rows, whatever was corrected since.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.plans import reports
from posrecon.plans.daily_job import missing_feeds, run_reconciliation
from posrecon.plans.stored_day import all_rows
from posrecon.rules import DEFAULT_AS_OF, DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from posrecon.session import materialize
from posrecon.sinks.report_store import ReportStore
from posrecon.sources.landing import listed_deliveries, read_feed_lines
from posrecon.sources.tables import FeedTables, LedgerTables, Tables


def feed_date(file_name: str) -> date | None:
    """The date that a feed file's name gives; None for a number that is no date."""
    try:
        return datetime.strptime(file_name[6:12], "%y%m%d").date()
    except ValueError:
        return None


def publish_deliveries(spark: SparkSession, landing_root: str, ledger: LedgerTables, store: ReportStore,
                       rules: Rules = DEFAULT_RULES) -> None:
    """Publish, for each delivery day in order, the reports of every date that got a file on it.

    A publication uses the files delivered up to its day, each as delivered
    last.  A date waits while one of its four feeds has no line.  Publications
    that the store already has are not repeated, so a later call goes on with
    new delivery days, and a stopped one resumes.
    """
    files = sorted((day, name, path, as_of) for name, day, path in listed_deliveries(spark, landing_root)
                   if (as_of := feed_date(name)))
    done = {(r["published_on"], r["as_of"]) for r in store.commits().select("published_on", "as_of").distinct().collect()}
    for today in sorted({day for day, *_ in files}):
        dates = {as_of for day, *_, as_of in files if day == today and (today, as_of) not in done}
        latest = {name: path for day, name, path, as_of in files if day <= today and as_of in dates}
        if not latest:
            continue
        lines = materialize(read_feed_lines(spark, list(latest.values())), "landing")
        tables = Tables(ledger, FeedTables(lines, lines, lines))
        waiting = {day for _, day in missing_feeds(tables, sorted(dates), rules)}
        if complete := sorted(dates - waiting):
            run_reconciliation(spark, tables, store, complete, None, rules, published_on=today)


def reports_known_on(store: ReportStore, as_of: date = DEFAULT_AS_OF, known_on: date = DEFAULT_RUN_DATE) -> DataFrame:
    """All rows of the five reports of ``as_of`` in its last publication on or before ``known_on``.

    There are no rows when nothing was published by then.
    """
    run = store.known_on(as_of, known_on)
    if run is None:
        no_reports = store.spark.range(0).select(F.lit(None).cast("string").alias("instrument"))
        return all_rows({name: no_reports for name in reports.REPORTS})
    return all_rows({name: store.read_run(name, run).where(F.col("as_of") == F.lit(as_of)) for name in reports.REPORTS})
