"""Data-quality queries: what in the ledger or the feeds can distort a reconciliation.

They flag securities with unusable codes or types, repeated lots, lots the
reconciliation leaves out (and why), matured holdings, maturity and type
disagreements, registry conflicts, fund custody with no registered fund,
shared tax ids and custodian holders unknown to the ledger.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.functions.scalar import first_non_null, maturity_check, strip_ws
from posrecon.operators import ledger
from posrecon.operators.custody import first_row_per
from posrecon.plans.daily import inputs_for_day
from posrecon.plans.inputs import ReconInputs
from posrecon.rules import DEFAULT_AS_OF, DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from posrecon.schemas import SUM_DIFF, SUM_QTY
from posrecon.scope import Scope
from posrecon.sources import feeds
from posrecon.sources.tables import FeedTables, LedgerTables, Tables


def _sum_qty(c: str = "quantity"):
    return F.sum(F.coalesce(F.col(c), F.lit(0))).cast(SUM_QTY)


def security_master_issues(spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Securities with a blank, padded or shared code, an unknown type, a past maturity or no price."""
    t = LedgerTables.from_parquet(spark, data_dir)
    code = strip_ws("instrument")
    sec = t.securities.withColumn("_code", code)
    shared = (sec.where(F.col("_code").isNotNull() & (F.col("_code") != ""))
              .groupBy("_code").agg(F.count(F.lit(1)).alias("_uses")))
    types = t.security_types.select("type_id", F.lit(True).alias("_known"))
    j = sec.join(shared, "_code", "left").join(types, "type_id", "left")
    flags = {
        "blank_code": F.col("_code").isNull() | (F.col("_code") == ""),
        "padded_code": F.col("instrument").isNotNull() & (F.col("instrument") != F.col("_code")),
        "shared_code": F.coalesce(F.col("_uses") > 1, F.lit(False)),
        "unknown_type": F.col("_known").isNull(),
        "matured": F.coalesce(F.col("maturity_date") <= F.lit(run_date), F.lit(True)),
        "no_price": F.col("nominal_price").isNull(),
    }
    out = j.select("security_id", *[v.alias(k) for k, v in flags.items()])
    any_flag = None
    for k in flags:
        any_flag = F.col(k) if any_flag is None else any_flag | F.col(k)
    return out.where(any_flag)


def duplicate_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot rows repeated exactly over the whole history, with their number of copies."""
    ph = LedgerTables.from_parquet(spark, data_dir).position_history
    cols = ["position_date", "client_id", "security_id", "quantity", "maturity_date"]
    return (ph.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def ledger_exclusion_audit(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                           run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lots and quantity of one day per ledger rule that removes them ('kept' for the rest)."""
    t = LedgerTables.from_parquet(spark, data_dir)
    r = ledger.exclusion_reasons(t.position_history, t.securities, t.persons, t.security_types,
                                 Scope.day(as_of, run_date), rules)
    return r.groupBy("reason").agg(F.count(F.lit(1)).alias("lots"), _sum_qty().alias("quantity"))


def matured_positions_held(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Positions held on ``as_of`` in securities whose maturity is before it."""
    t = LedgerTables.from_parquet(spark, data_dir)
    lots = (ledger.lots_in_scope(t.position_history, Scope.day(as_of))
            .groupBy("client_id", "security_id")
            .agg(F.count(F.lit(1)).alias("lots"), _sum_qty().alias("quantity")))
    sec = t.securities.where(F.col("maturity_date") < F.lit(as_of)).select(
        "security_id", strip_ws("instrument").alias("instrument"), "maturity_date")
    return lots.join(sec, "security_id").select("client_id", "security_id", "instrument", "maturity_date",
                                                "lots", "quantity")


def lot_maturity_conflicts(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Lots whose position maturity is missing or differs from their security's maturity."""
    t = LedgerTables.from_parquet(spark, data_dir)
    lots = (ledger.lots_in_scope(t.position_history, Scope.day(as_of))
            .groupBy("client_id", "security_id", "maturity_date")
            .agg(F.count(F.lit(1)).alias("lots"), _sum_qty().alias("quantity")))
    sec = t.securities.select("security_id", F.col("maturity_date").alias("security_maturity"))
    return (lots.join(sec, "security_id")
            .where(F.col("maturity_date").isNull() | ~F.col("maturity_date").eqNullSafe(F.col("security_maturity")))
            .select("client_id", "security_id", "maturity_date", "security_maturity", "lots", "quantity"))


def custodian_internal_consistency(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per day and instrument, the account-level file against the holder-level file of client accounts."""
    ft = FeedTables.from_parquet(spark, data_dir)
    cust, _ = feeds.parse_custody(ft.custody_lines, prefixes=[rules.manager_prefix])
    hold, _ = feeds.parse_holder(ft.holder_lines, prefixes=[rules.manager_prefix])
    keys = ["as_of", "instrument"]
    a = (cust.where(~F.col("account").eqNullSafe(rules.house_account) & F.col("instrument").isNotNull())
         .groupBy(*keys).agg(_sum_qty().alias("account_total")))
    h = hold.where(F.col("instrument").isNotNull()).groupBy(*keys).agg(_sum_qty().alias("holder_total"))
    diff = (F.coalesce("account_total", F.lit(0)) - F.coalesce("holder_total", F.lit(0))).cast(SUM_DIFF)
    return (a.join(h, keys, "full").withColumn("diff", diff).where(F.col("diff") != 0)
            .select("as_of", "instrument", "account_total", "holder_total", "diff"))


def maturity_mismatches(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                        run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each reconciled instrument's custodian and ledger maturity with 'OK' or 'X'."""
    dim = inputs_for_day(spark, data_dir, as_of, run_date, rules).instrument_dim
    return dim.select("instrument", "custodian_maturity", "ledger_maturity",
                      maturity_check("custodian_maturity", "ledger_maturity").alias("maturity_check"))


def instrument_type_conflicts(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                              run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Instruments whose custodian type differs from the live ledger type."""
    inp = inputs_for_day(spark, data_dir, as_of, run_date, rules)
    dim = inp.instrument_dim
    typed = dim.join(inp.live_type(dim).withColumnRenamed("instrument_type", "ledger_type"),
                     ["as_of", "instrument"], "left")
    return (typed.where(~F.col("custodian_type").eqNullSafe(F.col("ledger_type")))
            .select("instrument", "custodian_type", "ledger_type"))


def registry_conflicts(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fund tax ids listed under several registry rows, with the short names the reconciliation loses."""
    rows, _ = feeds.parse_registry(FeedTables.from_parquet(spark, data_dir).registry_lines)
    rows = rows.where(F.col("tax_id").isNotNull())
    groups = (rows.groupBy("as_of", "tax_id")
              .agg(F.count(F.lit(1)).alias("registry_rows"),
                   F.countDistinct("account").alias("accounts"),
                   F.countDistinct("short_name").alias("short_names"))
              .where(F.col("registry_rows") > 1))
    kept = (first_row_per(rows.select("as_of", "raw_tax_id", "tax_id", "short_name", "volume", "line_no",
                                      "file_name"), ["as_of", "raw_tax_id"], ["volume", "line_no", "file_name"])
            .where(F.col("short_name").isNotNull())
            .select("as_of", "tax_id", "short_name").distinct())
    lost = (rows.where(F.col("short_name").isNotNull()).select("as_of", "tax_id", "short_name").distinct()
            .join(kept, ["as_of", "tax_id", "short_name"], "left_anti")
            .groupBy("as_of", "tax_id").agg(F.count(F.lit(1)).alias("lost_short_names")))
    return (groups.join(lost, ["as_of", "tax_id"], "left")
            .select("as_of", "tax_id", "registry_rows", "accounts", "short_names",
                    F.coalesce("lost_short_names", F.lit(0)).cast("bigint").alias("lost_short_names")))


def unregistered_fund_custody(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fund custody whose short name finds no fund in that day's registry, per day, short name, account."""
    inp = ReconInputs(Tables.from_parquet(spark, data_dir), Scope.every_date(), rules)
    return (inp.fund_positions.where(F.col("tax_id").isNull())
            .groupBy("as_of", "short_name", "account")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("instrument").alias("instruments"),
                 _sum_qty().alias("quantity")))


def shared_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax ids held by two or more ledger persons, with how many are (active) clients."""
    t = LedgerTables.from_parquet(spark, data_dir)
    per = (t.persons.select("person_id", strip_ws("tax_id").alias("tax_id"))
           .where(F.col("tax_id").isNotNull() & (F.col("tax_id") != "")))
    cli = t.portfolios.select(F.col("client_id").alias("person_id"), F.lit(True).alias("_client"), "active")
    return (per.join(cli, "person_id", "left")
            .groupBy("tax_id")
            .agg(F.countDistinct("person_id").alias("persons"),
                 F.count_if(F.col("_client").isNotNull()).alias("clients"),
                 F.count_if(F.col("active") == 1).alias("active_clients"),
                 F.min("person_id").alias("first_person_id"))
            .where(F.col("persons") >= 2))


def unknown_custodian_holders(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Holders in the holder files whose tax id matches no ledger person, per day."""
    tables = Tables.from_parquet(spark, data_dir)
    rows, _ = feeds.parse_holder(tables.feeds.holder_lines, prefixes=[rules.manager_prefix])
    known = tables.ledger.persons.select(strip_ws("tax_id").alias("tax_id")).where(F.col("tax_id").isNotNull())
    order = F.struct("volume", "line_no", "file_name")
    return (rows.where(F.col("tax_id").isNotNull())
            .join(known.distinct(), "tax_id", "left_anti")
            .groupBy("as_of", "tax_id")
            .agg(first_non_null("holder_name", order).alias("holder_name"),
                 F.count(F.lit(1)).alias("lines"), F.countDistinct("instrument").alias("instruments"),
                 _sum_qty().alias("quantity")))
