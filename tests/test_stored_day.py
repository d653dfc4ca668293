"""Reports from stored tables: equal to those of the live tables, and unmoved by later changes."""

from pyspark.sql import functions as F

from posrecon.plans import daily
from posrecon.plans.prices import SECURITY_VERSIONS_SQL
from posrecon.plans.snapshot import snapshot_tables
from posrecon.plans.stored_day import snapshot_reconciliation, store_day, stored_reports
from posrecon.rules import DEFAULT_AS_OF
from tests.helpers import bag, duck
from tests.test_reruns import changed


def test_without_versions_reports_equal_the_live_ones(spark, sf0001, workdir):
    data = changed(spark, sf0001, f"{workdir}/data", "security_history", lambda t: t.limit(0))
    got = snapshot_reconciliation(spark, data, out_dir=f"{workdir}/s")
    for name in ("fund_breaks", "managed_breaks", "missing_at_custodian", "missing_in_ledger"):
        live = getattr(daily, name)(spark, data, run_date=DEFAULT_AS_OF)
        shared = [c for c in got.columns if c in live.columns]
        assert bag(got.where(F.col("report") == name).select(*shared).collect()) == bag(live.select(*shared).collect()), name
    house = daily.house_account_positions(spark, data).select("instrument", "quantity")
    assert bag(got.where("report = 'house_account_positions'").select("instrument", "custodian_qty").collect()) == bag(house.collect())
    assert bag(stored_reports(spark, f"{workdir}/s", DEFAULT_AS_OF).collect()) == bag(got.collect())


def test_securities_are_stored_as_they_stood(spark, odd, workdir):
    store_day(spark, odd, DEFAULT_AS_OF, workdir)
    want = duck(odd).execute(f"""
        SELECT s.security_id, CASE WHEN v.security_id IS NULL THEN s.maturity_date ELSE v.maturity_date END,
          CASE WHEN v.security_id IS NULL THEN s.nominal_price ELSE v.nominal_price END
        FROM securities s LEFT JOIN ({SECURITY_VERSIONS_SQL}) v ON v.security_id = s.security_id
          AND DATE '{DEFAULT_AS_OF}' >= v.valid_from AND (v.valid_to IS NULL OR DATE '{DEFAULT_AS_OF}' <= v.valid_to)""").fetchall()
    got = snapshot_tables(spark, workdir, DEFAULT_AS_OF)["securities"].select("security_id", "maturity_date", "nominal_price")
    assert bag(got.collect()) == bag(want)
