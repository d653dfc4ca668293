"""The daily job: missing feeds fail it, reruns replace a date, backfills resume."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from posrecon import schemas
from posrecon.plans import daily, daily_job
from posrecon.sinks.report_store import ReportStore
from tests.helpers import bag


def test_counts_equal_reports(spark, sf001, workdir):
    rows = {r["report"]: r["row_count"] for r in
            daily_job.daily_reconciliation(spark, sf001, store_root=workdir).collect()}
    assert rows["fund_breaks"] == daily.fund_breaks(spark, sf001).count()
    assert rows["managed_breaks"] == daily.managed_breaks(spark, sf001).count()
    assert rows["missing_in_ledger"] == daily.missing_in_ledger(spark, sf001).count()
    published = daily_job.current_report(spark, sf001, "managed_breaks", date(2026, 11, 18), store_root=workdir)
    assert bag(published.drop("as_of").collect()) == bag(daily.managed_breaks(spark, sf001).collect())


def copy_tables(spark, src, dst, drop_feed=None):
    for name, schema in schemas.ALL_SCHEMAS.items():
        df = spark.read.schema(schema).parquet(f"{src}/{name}.parquet")
        if name == drop_feed[0] if drop_feed else False:
            df = df.where(~F.col("file_name").startswith(drop_feed[1]))
        df.write.parquet(f"{dst}/{name}.parquet")
    return dst


def test_missing_feed_fails(spark, sf0001, workdir):
    data = copy_tables(spark, sf0001, f"{workdir}/data", ("registry_lines", "52806_261118_"))
    with pytest.raises(daily_job.MissingFeedError):
        daily_job.daily_reconciliation(spark, data, store_root=f"{workdir}/store")


def test_rerun_replaces_date(spark, workdir):
    store = ReportStore(spark, f"{workdir}/store")
    d = date(2026, 11, 18)
    first = spark.createDataFrame([(d, "X", 1)], "as_of date, instrument string, n int")
    store.write_run({"fund_breaks": first, "missing_in_ledger": first}, [d], {d: date(2026, 11, 19)})
    empty = spark.createDataFrame([], "as_of date, instrument string, n int")
    store.write_run({"fund_breaks": empty, "missing_in_ledger": first}, [d], {d: date(2026, 11, 19)})
    assert store.read_report("fund_breaks", d).count() == 0
    assert store.read_report("missing_in_ledger", d).count() == 1
    cur = {r["report"]: r["row_count"] for r in store.current().collect()}
    assert cur == {"fund_breaks": 0, "missing_in_ledger": 1}


def test_backfill_resumes(spark, sf0001, workdir):
    store = f"{workdir}/store"
    part = daily_job.reconciliation_backfill(spark, sf0001, date(2026, 11, 9), date(2026, 11, 12), store_root=store)
    assert part.select("as_of").distinct().count() == 4
    runs_before = ReportStore(spark, store).commits().select("run_id").distinct().count()
    full = daily_job.reconciliation_backfill(spark, sf0001, store_root=store, chunk_days=3)
    rows = full.collect()
    assert len(rows) == 50
    commits = ReportStore(spark, store).commits()
    assert commits.select("as_of").distinct().count() == 10
    # the four dates already written were not rebuilt: one run for them, two more chunks for the other six
    assert commits.select("run_id").distinct().count() == runs_before + 2
    fresh = daily_job.reconciliation_backfill(spark, sf0001, store_root=f"{workdir}/fresh")
    assert bag(fresh.collect()) == bag(rows)


def test_break_history_matches_single_days(spark, sf0001, workdir):
    from posrecon.plans import history
    h = history.break_history(spark, sf0001, out_dir=f"{workdir}/hist")
    for d in [date(2026, 11, 9), date(2026, 11, 13), date(2026, 11, 16)]:
        fund = daily.fund_breaks(spark, sf0001, as_of=d).select(
            "tax_id", "instrument", "client_id", "custodian_qty", "ledger_qty", "diff")
        got = h.where((F.col("as_of") == d) & (F.col("report") == "fund")).select(*fund.columns)
        assert bag(got.collect()) == bag(fund.collect())
        man = daily.managed_breaks(spark, sf0001, as_of=d).select(*fund.columns)
        got = h.where((F.col("as_of") == d) & (F.col("report") == "managed")).select(*fund.columns)
        assert bag(got.collect()) == bag(man.collect())
