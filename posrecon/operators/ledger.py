"""Ledger-side operators: live securities, client lists and daily positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posrecon.rules import DEFAULT_RULES, Rules
from posrecon.schemas import QTY
from posrecon.scope import Scope
from posrecon.functions.scalar import strip_ws


def security_master(securities: DataFrame, security_types: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Securities with a known type, a non-blank code and no government type pattern.

    Maturity is not tested here, so the result serves every run date; see
    :func:`live_securities`.  The type table is a dimension: it carries no
    broadcast hint, so Spark broadcasts it only while its size statistics stay
    under the broadcast threshold and shuffles both sides beyond it.
    """
    types = security_types.select("type_id", strip_ws("type_name").alias("type_name"))
    upper = F.upper(F.col("type_name"))
    gov = None
    for p in rules.government_type_patterns:
        c = upper.contains(p.upper())
        gov = c if gov is None else gov | c
    code = strip_ws("instrument")
    return (securities.join(types, "type_id")
            .select("security_id", code.alias("instrument"), "type_name", "description",
                    "issue_date", "maturity_date", "nominal_price", "type_id")
            .where(F.col("instrument").isNotNull() & (F.col("instrument") != "") & ~gov))


def live_securities(securities: DataFrame, security_types: DataFrame, run_date,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Securities live at ``run_date`` (maturity after it), with trimmed code and type name."""
    rd = run_date if isinstance(run_date, Column) else F.lit(run_date)
    return security_master(securities, security_types, rules).where(F.col("maturity_date") > rd)


def fund_clients(portfolios: DataFrame, persons: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active clients of the fund processing groups with their tax ids (trimmed)."""
    return (portfolios.where(F.col("group_id").isin(list(rules.fund_groups)) & (F.col("active") == 1))
            .join(persons, F.col("client_id") == F.col("person_id"))
            .select("client_id", strip_ws("tax_id").alias("tax_id")))


def active_clients(portfolios: DataFrame, persons: DataFrame) -> DataFrame:
    """Active clients with the portfolio's name and the person's tax id (trimmed)."""
    return (portfolios.where(F.col("active") == 1)
            .join(persons.select("person_id", "tax_id"), F.col("client_id") == F.col("person_id"))
            .select("client_id", "name", strip_ws("tax_id").alias("tax_id")))


def lots_in_scope(position_history: DataFrame, scope: Scope) -> DataFrame:
    """Lots dated in the scope; the date predicate reaches the Parquet scan."""
    if scope.dates is not None:
        position_history = position_history.where(F.col("position_date").isin(list(scope.dates)))
    return position_history.withColumnRenamed("position_date", "as_of")


def _excluded_code(code: Column, rules: Rules) -> Column:
    return code.isNull() | (code == "") | code.isin(list(rules.excluded_instruments))


def live_type_codes(master: DataFrame, type_name: str) -> DataFrame:
    """Codes of securities of one exact type with their latest maturity.

    One row per code: a code is live at a run date when this maturity is after it.
    """
    return (master.where(F.col("type_name") == type_name)
            .groupBy(F.col("instrument").alias("_code"))
            .agg(F.max("maturity_date").alias("_code_maturity")))


def ledger_positions(position_history: DataFrame, securities: DataFrame, persons: DataFrame,
                     security_types: DataFrame, scope: Scope, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (as_of, client, security, position maturity) with the ledger's exclusions.

    Lots are summed before any join: repeated lots collapse map-side, so a hot
    security never multiplies through the joins, and every copy still counts.
    Left out: lots with no security or no person, blank and government codes,
    excluded clients, and codes of a security of the excluded type (CDCA) that
    is live at the run date of that ``as_of``.  These codes are looked up per
    security, so the lots need not be moved for them.
    """
    lots = (lots_in_scope(position_history, scope)
            .where(~F.col("client_id").isin(list(rules.excluded_clients)))
            .groupBy("as_of", "client_id", "security_id", "maturity_date")
            .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("quantity")))
    codes = live_type_codes(security_master(securities, security_types, rules), rules.excluded_ledger_type)
    sec = (securities.select("security_id", strip_ws("instrument").alias("instrument"), "description", "type_id")
           .where(~_excluded_code(F.col("instrument"), rules))
           .join(codes, F.col("instrument") == F.col("_code"), "left"))
    per = persons.select(F.col("person_id").alias("client_id"), "name",
                         strip_ws("tax_id").alias("tax_id"))
    excluded = F.coalesce(F.col("_code_maturity") > scope.run_date_of("as_of"), F.lit(False))
    kept = lots.join(sec, "security_id").where(~excluded).join(per, "client_id")
    return kept.select("as_of", "client_id", "security_id", "maturity_date", "name", "tax_id",
                       "description", "type_id", "instrument", F.col("quantity").cast(QTY).alias("quantity"))


EXCLUSION_REASONS = ("no_security", "no_person", "excluded_instrument", "excluded_client", "live_cdca", "kept")


def exclusion_reasons(position_history: DataFrame, securities: DataFrame, persons: DataFrame,
                      security_types: DataFrame, scope: Scope, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every lot in scope with the first ledger rule that leaves it out, or 'kept'.

    Rules in order: no_security, no_person, excluded_instrument,
    excluded_client, live_cdca.  Each lookup has one row per key, so no lot is
    duplicated or lost.
    """
    lots = lots_in_scope(position_history, scope)
    sec = securities.select("security_id", strip_ws("instrument").alias("_inst"), F.lit(True).alias("_has_sec"))
    per = persons.select(F.col("person_id").alias("client_id"), F.lit(True).alias("_has_person"))
    codes = live_type_codes(security_master(securities, security_types, rules), rules.excluded_ledger_type)
    j = (lots.join(sec, "security_id", "left").join(per, "client_id", "left")
         .join(codes, F.col("_inst") == F.col("_code"), "left"))
    reason = (F.when(F.col("_has_sec").isNull(), "no_security")
              .when(F.col("_has_person").isNull(), "no_person")
              .when(_excluded_code(F.col("_inst"), rules), "excluded_instrument")
              .when(F.col("client_id").isin(list(rules.excluded_clients)), "excluded_client")
              .when(F.col("_code_maturity") > scope.run_date_of("as_of"), "live_cdca")
              .otherwise("kept"))
    return j.select("as_of", "client_id", "security_id", "quantity", "maturity_date", reason.alias("reason"))
