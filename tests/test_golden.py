"""The hand-worked day end to end: every report equals the expected rows."""

from decimal import Decimal as D
from datetime import date

import pytest

from posrecon.plans import daily, daily_job
from tests import golden
from tests.helpers import bag


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def run(fn, spark, day, **kw):
    return fn(spark, day, as_of=golden.AS_OF, run_date=golden.RUN_DATE, rules=golden.RULES, **kw).collect()


def d(s):
    return date.fromisoformat(s) if s else None


def q(s):
    return D(s) if s else None


def test_instrument_reconciliation(spark, day):
    got = bag(run(daily.instrument_reconciliation, spark, day))
    want = bag([("CDB01", q("100.5"), q("100"), q("0.5")), ("CDCA1", q("7"), None, q("7")),
                ("CFF01", q("1"), None, q("1")), ("DEB01", q("30"), q("30"), q("0")),
                ("DEB02", None, q("7"), q("-7")), ("LF001", q("3"), None, q("3"))])
    assert got == want


def test_fund_breaks(spark, day):
    got = bag(run(daily.fund_breaks, spark, day))
    want = bag([
        ("33333333000133", "DEB01", "Fundo Alfa FIM", 20, "Energia B", d("2021-05-03"), d("2026-05-04"),
         d("2026-05-04"), q("25"), q("30"), q("-5")),
        ("33333333000133", "DEB02", "Fundo Alfa FIM", 20, "Rodovia C", None, None, d("2027-06-01"),
         None, q("2"), q("-2")),
    ])
    assert got == want


def test_managed_breaks(spark, day):
    rows = run(daily.managed_breaks, spark, day)
    want = [
        ("11111111111", "CDB01", 10, "Ana Lima", "CDB", "Banco A - CDB", d("2022-01-10"), d("2025-01-10"),
         d("2025-01-10"), q("100"), q("100.5"), q("0.5")),
        ("11111111111", "CDCA1", 10, "Ana Lima", "CDCA", None, d("2022-02-01"), d("2024-02-01"), None,
         None, q("7"), q("7")),
        ("55555555555", "DEB02", 12, "Carla Dias", "DEB", "Rodovia C", None, None, d("2027-06-01"),
         q("5"), None, q("-5")),
        ("22222222222", "LF001", 11, "João Reis", None, None, d("2022-03-01"), d("2028-03-01"), None,
         None, q("3"), q("3")),
    ]
    assert bag(rows) == bag(want)
    assert [r["instrument"] for r in rows] == ["CDB01", "CDCA1", "DEB02", "LF001"]


def test_house_account(spark, day):
    rows = daily.house_account_positions(spark, day, as_of=golden.AS_OF, rules=golden.RULES).collect()
    assert [(r["account"], r["instrument_type"], r["instrument"], r["issue_date"], r["maturity_date"], r["quantity"])
            for r in rows] == [("18020003", "DEB", "DEB01", d("2021-05-03"), d("2026-05-04"), q("4"))]


def test_missing_at_custodian(spark, day):
    got = bag(run(daily.missing_at_custodian, spark, day))
    want = bag([("DEB02", 3, "Rodovia C", True, True, q("7"), d("2021-06-01"), d("2027-06-01"), q("100"),
                 q("700"))])
    assert got == want
    text = run(daily.missing_at_custodian_rendered, spark, day)
    assert [tuple(r) for r in text] == [("DEB02", "Rodovia C", "Sim", "Sim", "7", "3", "2021-06-01", "2027-06-01",
                                        "100", "700")]


def test_missing_in_ledger(spark, day):
    got = bag(run(daily.missing_in_ledger, spark, day))
    want = bag([("CDCA1", "CDCA", d("2022-02-01"), d("2024-02-01")), ("LF001", "LF", d("2022-03-01"), d("2028-03-01"))])
    assert got == want


def test_daily_job_counts(spark, day, workdir):
    rows = daily_job.daily_reconciliation(spark, day, run_date=golden.RUN_DATE, rules=golden.RULES,
                                          store_root=workdir).collect()
    assert {r["report"]: r["row_count"] for r in rows} == {
        "fund_breaks": 2, "managed_breaks": 4, "house_account_positions": 1,
        "missing_at_custodian": 1, "missing_in_ledger": 2}
