"""The five exception reports of the daily reconciliation.

* fund breaks: fund holdings whose custodian and ledger quantities differ;
* managed breaks: the same per managed-portfolio holder and client;
* house account positions: what is left in the manager's own account;
* missing at custodian: ledger assets the custodian does not hold, valued;
* missing in ledger: custodian assets the ledger does not carry.

Every report is keyed by ``as_of`` and built from :class:`ReconInputs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrecon.operators import custody, ledger, reconcile
from posrecon.operators.custody import not_type
from posrecon.plans.inputs import ReconInputs
from posrecon.schemas import NOTIONAL
from posrecon.functions.scalar import strip_ws

HOLDER_KEYS = ["as_of", "tax_id", "instrument"]

FUND_BREAK_COLUMNS = ["as_of", "tax_id", "instrument", "holder_name", "client_id", "asset_name", "issue_date",
                      "custodian_maturity", "ledger_maturity", "custodian_qty", "ledger_qty", "diff"]
MANAGED_BREAK_COLUMNS = ["as_of", "tax_id", "instrument", "client_id", "holder_name", "instrument_type",
                         "asset_name", "issue_date", "custodian_maturity", "ledger_maturity",
                         "ledger_qty", "custodian_qty", "diff"]
HOUSE_COLUMNS = ["as_of", "file_name", "line_no", "account", "instrument_type", "instrument",
                 "issue_date", "maturity_date", "quantity"]
MISSING_AT_CUSTODIAN_COLUMNS = ["as_of", "instrument", "security_id", "asset_name", "in_managed", "in_fund",
                                "ledger_qty", "issue_date", "maturity_date", "nominal_price", "notional"]
MISSING_IN_LEDGER_COLUMNS = ["as_of", "instrument", "instrument_type", "issue_date", "maturity_date"]

_DIM_COLUMNS = ["asset_name", "issue_date", "custodian_maturity", "ledger_maturity"]


def fund_break_pairs(inp: ReconInputs) -> DataFrame:
    """Fund-level comparison per (as_of, tax id, instrument), differences only, before the quota filter."""
    cust = reconcile.totals(inp.fund_positions, HOLDER_KEYS, out="custodian_qty")
    held = inp.ledger_positions.join(cust.select("as_of", "tax_id").distinct(), ["as_of", "tax_id"], "left_semi")
    led = reconcile.totals(held, HOLDER_KEYS, out="ledger_qty")
    return reconcile.nonzero_breaks(reconcile.reconcile(cust, led, HOLDER_KEYS))


def _fund_rows(inp: ReconInputs) -> DataFrame:
    """Fund breaks before the quota filter, shared by the reports that read them."""
    return inp.once("fund_rows", lambda: _build_fund_rows(inp))


def _build_fund_rows(inp: ReconInputs) -> DataFrame:
    holder = (inp.holder_dim.groupBy("as_of", "tax_id")
              .agg(F.min("client_id").alias("client_id"),
                   F.min_by("holder_name", "client_id").alias("holder_name")))
    return (fund_break_pairs(inp)
            .join(holder, ["as_of", "tax_id"], "left")
            .join(inp.instrument_dim, ["as_of", "instrument"], "left")
            .select(*FUND_BREAK_COLUMNS, "custodian_type"))


def fund_breaks(inp: ReconInputs) -> DataFrame:
    """Fund holdings that differ, labelled with the holder and instrument dimensions."""
    rows = _fund_rows(inp).where(not_type("custodian_type", inp.rules.fund_quota_type))
    return rows.select(*FUND_BREAK_COLUMNS)


def managed_break_pairs(inp: ReconInputs) -> DataFrame:
    cust = reconcile.totals(inp.holder_positions, HOLDER_KEYS, out="custodian_qty")
    led = reconcile.totals(inp.ledger_positions, HOLDER_KEYS, out="ledger_qty")
    return reconcile.nonzero_breaks(reconcile.reconcile(cust, led, HOLDER_KEYS))


def _managed_rows(inp: ReconInputs) -> DataFrame:
    """Managed breaks before the quota filter, shared by the reports that read them."""
    return inp.once("managed_rows", lambda: _build_managed_rows(inp))


def _build_managed_rows(inp: ReconInputs) -> DataFrame:
    """Managed breaks, one row per client id of the holder, fund clients removed, before the quota filter."""
    pairs = managed_break_pairs(inp)
    funds = inp.fund_clients.select("client_id").distinct()
    names = (inp.ledger_positions.groupBy("as_of", "client_id")
             .agg(F.min("name").alias("_ledger_name")))
    rows = (pairs.join(inp.holder_dim, ["as_of", "tax_id"], "left")
            .join(funds, "client_id", "left_anti")
            .join(names, ["as_of", "client_id"], "left")
            .withColumn("holder_name", F.coalesce("holder_name", "_ledger_name")))
    return (rows.join(inp.live_type(pairs), ["as_of", "instrument"], "left")
            .join(inp.instrument_dim, ["as_of", "instrument"], "left")
            .select(*MANAGED_BREAK_COLUMNS))


def managed_breaks(inp: ReconInputs) -> DataFrame:
    rows = _managed_rows(inp).where(not_type("instrument_type", inp.rules.fund_quota_type))
    return rows.select(*MANAGED_BREAK_COLUMNS)


def house_account_positions(inp: ReconInputs) -> DataFrame:
    return custody.house_account_rows(inp.manager_custody_rows, inp.rules).select(*HOUSE_COLUMNS)


def _flag(keys: DataFrame, name: str) -> DataFrame:
    return keys.select("as_of", "instrument").distinct().withColumn(name, F.lit(True))


def missing_at_custodian(inp: ReconInputs) -> DataFrame:
    """Ledger-only instruments, one row per security with that code held that day.

    Each such security carries the instrument's whole ledger total, so the
    notional repeats across securities sharing a code.
    """
    inst = reconcile.ledger_only(inp.instrument_recon).select("as_of", "instrument", "ledger_qty")
    t = inp.ledger_tables
    held = (ledger.lots_in_scope(t.position_history, inp.scope).select("as_of", "security_id").distinct())
    secs = (t.securities.select("security_id", strip_ws("instrument").alias("instrument"), "issue_date",
                                "maturity_date", "nominal_price")
            .join(held, "security_id"))
    dim = inp.instrument_dim.select("as_of", "instrument", "asset_name")
    out = (inst.join(secs, ["as_of", "instrument"])
           .join(dim, ["as_of", "instrument"], "left")
           .join(_flag(_managed_rows(inp), "in_managed"), ["as_of", "instrument"], "left")
           .join(_flag(_fund_rows(inp), "in_fund"), ["as_of", "instrument"], "left")
           .withColumn("in_managed", F.coalesce("in_managed", F.lit(False)))
           .withColumn("in_fund", F.coalesce("in_fund", F.lit(False)))
           .withColumn("notional", (F.col("nominal_price") * F.col("ledger_qty")).cast(NOTIONAL)))
    return out.select(*MISSING_AT_CUSTODIAN_COLUMNS)


def missing_in_ledger(inp: ReconInputs) -> DataFrame:
    # Comparison and descriptions share one row per (as_of, instrument): one pass, no self-join.
    out = (reconcile.custodian_only(inp.instrument_view)
           .select("as_of", "instrument", F.col("custodian_type").alias("instrument_type"), "issue_date",
                   F.col("custodian_maturity").alias("maturity_date")))
    return out.where(not_type("instrument_type", inp.rules.fund_quota_type)).select(*MISSING_IN_LEDGER_COLUMNS)


REPORTS = {
    "fund_breaks": fund_breaks,
    "managed_breaks": managed_breaks,
    "house_account_positions": house_account_positions,
    "missing_at_custodian": missing_at_custodian,
    "missing_in_ledger": missing_in_ledger,
}
