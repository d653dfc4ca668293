"""Each query that SQL can state, against its reference SQL in DuckDB, on the regular and the odd tables."""

import pytest

from posrecon.plans import analytics, causes, checks_sql, daily, daily_sql, history, quality
from posrecon.streaming import relay
from tests.helpers import bag, duck

QUERIES = {
    "break_causes": (causes.break_causes, causes.BREAK_CAUSES_SQL),
    "live_securities": (daily.live_securities, daily_sql.LIVE_SECURITIES_SQL),
    "fund_clients": (daily.fund_clients, daily_sql.FUND_CLIENTS_SQL),
    "active_clients": (daily.active_clients, daily_sql.ACTIVE_CLIENTS_SQL),
    "ledger_positions": (daily.ledger_positions, daily_sql.LEDGER_POSITIONS_SQL),
    "fund_custody_positions": (daily.fund_custody_positions, daily_sql.FUND_CUSTODY_POSITIONS_SQL),
    "holder_custody_positions": (daily.holder_custody_positions, daily_sql.HOLDER_CUSTODY_POSITIONS_SQL),
    "fund_registry_clean": (daily.fund_registry_clean, daily_sql.FUND_REGISTRY_CLEAN_SQL),
    "custodian_instrument_totals": (daily.custodian_instrument_totals, daily_sql.CUSTODIAN_INSTRUMENT_TOTALS_SQL),
    "instrument_reconciliation": (daily.instrument_reconciliation, daily_sql.INSTRUMENT_RECONCILIATION_SQL),
    "instrument_breaks": (daily.instrument_breaks, daily_sql.INSTRUMENT_BREAKS_SQL),
    "instrument_dimension": (daily.instrument_dimension, daily_sql.INSTRUMENT_DIMENSION_SQL),
    "holder_dimension": (daily.holder_dimension, daily_sql.HOLDER_DIMENSION_SQL),
    "fund_breaks": (daily.fund_breaks, daily_sql.FUND_BREAKS_SQL),
    "managed_breaks": (daily.managed_breaks, daily_sql.MANAGED_BREAKS_SQL),
    "house_account_positions": (daily.house_account_positions, daily_sql.HOUSE_ACCOUNT_POSITIONS_SQL),
    "missing_at_custodian": (daily.missing_at_custodian, daily_sql.MISSING_AT_CUSTODIAN_SQL),
    "missing_in_ledger": (daily.missing_in_ledger, daily_sql.MISSING_IN_LEDGER_SQL),
    "client_portfolio_valuation": (analytics.client_portfolio_valuation, checks_sql.CLIENT_PORTFOLIO_VALUATION_SQL),
    "custodian_internal_consistency": (quality.custodian_internal_consistency, checks_sql.CUSTODIAN_INTERNAL_CONSISTENCY_SQL),
    "custody_position_changes": (history.custody_position_changes, checks_sql.CUSTODY_POSITION_CHANGES_SQL),
    "duplicate_lots": (quality.duplicate_lots, checks_sql.DUPLICATE_LOTS_SQL),
    "exposure_by_type": (analytics.exposure_by_type, checks_sql.EXPOSURE_BY_TYPE_SQL),
    "fund_holdings_summary": (analytics.fund_holdings_summary, checks_sql.FUND_HOLDINGS_SUMMARY_SQL),
    "house_account_history": (history.house_account_history, checks_sql.HOUSE_ACCOUNT_HISTORY_SQL),
    "instrument_concentration": (analytics.instrument_concentration, checks_sql.INSTRUMENT_CONCENTRATION_SQL),
    "instrument_type_conflicts": (quality.instrument_type_conflicts, checks_sql.INSTRUMENT_TYPE_CONFLICTS_SQL),
    "ledger_custody_coverage": (analytics.ledger_custody_coverage, checks_sql.LEDGER_CUSTODY_COVERAGE_SQL),
    "ledger_exclusion_audit": (quality.ledger_exclusion_audit, checks_sql.LEDGER_EXCLUSION_AUDIT_SQL),
    "ledger_position_changes": (history.ledger_position_changes, checks_sql.LEDGER_POSITION_CHANGES_SQL),
    "lot_maturity_conflicts": (quality.lot_maturity_conflicts, checks_sql.LOT_MATURITY_CONFLICTS_SQL),
    "matured_positions_held": (quality.matured_positions_held, checks_sql.MATURED_POSITIONS_HELD_SQL),
    "maturity_mismatches": (quality.maturity_mismatches, checks_sql.MATURITY_MISMATCHES_SQL),
    "missing_at_custodian_rendered": (daily.missing_at_custodian_rendered, checks_sql.MISSING_AT_CUSTODIAN_RENDERED_SQL),
    "registry_conflicts": (quality.registry_conflicts, checks_sql.REGISTRY_CONFLICTS_SQL),
    "relay_dedup": (relay.relay_dedup, checks_sql.RELAY_DEDUP_SQL),
    "relay_payloads": (relay.relay_payloads, checks_sql.RELAY_PAYLOADS_SQL),
    "security_master_issues": (quality.security_master_issues, checks_sql.SECURITY_MASTER_ISSUES_SQL),
    "shared_tax_ids": (quality.shared_tax_ids, checks_sql.SHARED_TAX_IDS_SQL),
    "top_breaks_by_notional": (analytics.top_breaks_by_notional, checks_sql.TOP_BREAKS_BY_NOTIONAL_SQL),
    "top_holders_by_instrument": (analytics.top_holders_by_instrument, checks_sql.TOP_HOLDERS_BY_INSTRUMENT_SQL),
    "unknown_custodian_holders": (quality.unknown_custodian_holders, checks_sql.UNKNOWN_CUSTODIAN_HOLDERS_SQL),
    "unregistered_fund_custody": (quality.unregistered_fund_custody, checks_sql.UNREGISTERED_FUND_CUSTODY_SQL),
}


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"regular": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("which", ["regular", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, cons, name, which, workdir):
    data_dir, con = cons[which]
    fn, sql = QUERIES[name]
    kwargs = {"out_dir": workdir} if name.startswith(("ingest_", "relay_")) else {}
    got = bag(fn(spark, data_dir, **kwargs).collect())
    want = bag(con.execute(sql).fetchall())
    assert got == want, (name, list((got - want).elements())[:3], list((want - got).elements())[:3])
