"""Span queries against recounts from their building blocks: the break history and single-day reports."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from posrecon.functions.scalar import business_days
from posrecon.plans import daily, history
from posrecon.rules import DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF
from tests.helpers import bag

DATES = business_days(DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF)


@pytest.fixture(scope="module", params=["regular", "odd"])
def data_dir(request, sf001, odd):
    return {"regular": sf001, "odd": odd}[request.param]


@pytest.fixture(scope="module")
def pair_days(spark, data_dir):
    """Days each (report, tax id, instrument) is a break, with its diff per day (client ids ignored)."""
    days = defaultdict(dict)
    for r in history.break_history(spark, data_dir).collect():
        key = (r["report"], r["tax_id"], r["instrument"])
        prev = days[key].get(r["as_of"])
        days[key][r["as_of"]] = r["diff"] if prev is None else min(prev, r["diff"])
    return days


def test_break_aging_counts_the_run_ending_on_the_last_day(spark, data_dir, pair_days):
    last = DATES[-1]
    want = []
    for (report, tax_id, instrument), by_day in pair_days.items():
        if last not in by_day:
            continue
        i = len(DATES) - 1
        while i > 0 and DATES[i - 1] in by_day:
            i -= 1
        want.append((report, tax_id, instrument, DATES[i], len(DATES) - i, by_day[last]))
    got = history.break_aging(spark, data_dir).collect()
    assert bag(got) == bag(want)


def test_settlement_lag_breaks_match_a_recount(spark, data_dir, pair_days):
    ledger = {}
    for d in DATES:
        totals = defaultdict(lambda: Decimal(0))
        for r in daily.ledger_positions(spark, data_dir, as_of=d).collect():
            totals[(r["tax_id"], r["instrument"])] += r["quantity"] or 0
        ledger[d] = totals
    want = []
    for (report, tax_id, instrument), by_day in pair_days.items():
        if report != "managed":
            continue
        for i in range(1, len(DATES) - 1):
            d = DATES[i]
            if d not in by_day or DATES[i + 1] in by_day:
                continue
            change = ledger[d].get((tax_id, instrument), 0) - ledger[DATES[i - 1]].get((tax_id, instrument), 0)
            if change != 0:
                want.append((d, tax_id, instrument, by_day[d], change))
    got = history.settlement_lag_breaks(spark, data_dir).collect()
    assert bag(got) == bag(want)


def test_daily_break_summary_matches_single_day_reports(spark, sf001):
    first, last = date(2026, 11, 13), date(2026, 11, 16)  # a Friday and the Monday after
    want = []
    for d in business_days(first, last):
        for report, fn in [("instrument_breaks", daily.instrument_breaks), ("fund_breaks", daily.fund_breaks),
                           ("managed_breaks", daily.managed_breaks)]:
            diffs = [r["diff"] for r in fn(spark, sf001, as_of=d).collect()]
            want.append((d, report, len(diffs), sum(x > 0 for x in diffs), sum(x < 0 for x in diffs),
                         sum((abs(x) for x in diffs), Decimal(0))))
    got = history.daily_break_summary(spark, sf001, first, last).collect()
    assert bag(got) == bag(want)
