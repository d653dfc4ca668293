"""Publications of a date after each delivery, and what was known on a given day."""

import os
from datetime import date

import pyarrow.parquet as pq

from posrecon.plans import reports
from posrecon.plans.inputs import ReconInputs
from posrecon.plans.publications import publish_deliveries, reports_known_on
from posrecon.plans.stored_day import all_rows
from posrecon.scope import Scope
from posrecon.session import materialize
from posrecon.sinks.report_store import ReportStore
from posrecon.sources.landing import read_feed_lines
from posrecon.sources.tables import FeedTables, LedgerTables, Tables
from tests.helpers import bag

DAY = date(2026, 11, 18)


def land(data, root, day):
    for row in pq.read_table(f"{data}/landing_files.parquet").to_pylist():
        if row["path"].startswith(day):
            os.makedirs(f"{root}/{day}", exist_ok=True)
            with open(f"{root}/{row['path']}", "wb") as out:
                out.write(row["content"] or b"")


def built(spark, ledger, root, until):
    """The reports of the day from the files delivered up to a day, built at once."""
    latest = {}
    for day in sorted(d for d in os.listdir(root) if d <= until):
        latest |= {name: f"{root}/{day}/{name}" for name in os.listdir(f"{root}/{day}") if "_261118_" in name and not name.endswith(".part")}
    lines = materialize(read_feed_lines(spark, list(latest.values())), "landing")
    inputs = ReconInputs(Tables(ledger, FeedTables(lines, lines, lines)), Scope.day(DAY), persist="checkpoint").prepare()
    return bag(all_rows({name: build(inputs) for name, build in reports.REPORTS.items()}).collect())


def test_later_deliveries_do_not_change_what_was_known(spark, sf0001, workdir):
    ledger, root, store = LedgerTables.from_parquet(spark, sf0001), f"{workdir}/landing", ReportStore(spark, f"{workdir}/store")
    known = lambda day: bag(reports_known_on(store, DAY, date(2026, 11, day)).collect())
    for day in ("2026-11-18", "2026-11-19"):
        land(sf0001, root, day)
    publish_deliveries(spark, root, ledger, store)
    first = known(19)
    assert first == built(spark, ledger, root, "2026-11-19") and not known(18)
    runs = store.commits().count()
    land(sf0001, root, "2026-11-20")
    publish_deliveries(spark, root, ledger, store)
    assert known(19) == first
    assert known(20) == known(30) == built(spark, ledger, root, "2026-11-20") != first
    assert store.commits().count() == runs + len(reports.REPORTS)
    publish_deliveries(spark, root, ledger, store)
    assert store.commits().count() == runs + len(reports.REPORTS)


def test_a_date_waits_for_all_feeds(spark, sf0001, workdir):
    os.makedirs(f"{workdir}/landing/2026-11-19")
    for name, line in (("47310_261118_DPOSICAOCUSTODIA_1.CETIP", b"x\n"), ("52806_261118_DPOSICAOCUSTODIA_1.CETIP", b""),
                       ("47310_269918_DPOSICAOCUSTODIA_1.CETIP", b"x\n")):
        with open(f"{workdir}/landing/2026-11-19/{name}", "wb") as out:
            out.write(line)
    store = ReportStore(spark, f"{workdir}/store")
    publish_deliveries(spark, f"{workdir}/landing", LedgerTables.from_parquet(spark, sf0001), store)
    assert store.commits().count() == 0 and reports_known_on(store).count() == 0
