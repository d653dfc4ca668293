"""Why a holder-level break exists: the first known cause whose quantity accounts for it exactly.

Each cause is a total per tax id and instrument, summed before it is joined to
the breaks, so a hot instrument never multiplies rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.functions.scalar import previous_business_date, strip_ws
from posrecon.operators import ledger
from posrecon.operators.reconcile import totals
from posrecon.plans.daily import shared_inputs_for_day
from posrecon.plans.daily_sql import (AS_OF, FUND_BREAKS_SQL, FUND_CUSTODY_POSITIONS_SQL, INGEST_REGISTRY_FILES_SQL,
                                      LEDGER_POSITIONS_SQL, MANAGED_BREAKS_SQL, RUN_DATE)
from posrecon.plans.history import holder_breaks
from posrecon.plans.inputs import ReconInputs
from posrecon.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from posrecon.schemas import SUM_DIFF, SUM_QTY
from posrecon.scope import Scope
from posrecon.session import materialize
from posrecon.sources import feeds

PAIR = ["tax_id", "instrument"]


def lots_left_out(inp: ReconInputs) -> DataFrame:
    """Quantity per pair that the ledger's exclusion rules keep out of the comparison."""
    t = inp.ledger_tables
    lots = (ledger.exclusion_reasons(t.position_history, t.securities, t.persons, t.security_types, inp.scope, inp.rules)
            .where(F.col("reason") != "kept").groupBy("client_id", "security_id")
            .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("quantity")))
    people = t.persons.select(F.col("person_id").alias("client_id"), strip_ws("tax_id").alias("tax_id"))
    codes = t.securities.select("security_id", strip_ws("instrument").alias("instrument"))
    return totals(lots.join(people, "client_id").join(codes, "security_id"), PAIR, out="left_out", dtype=SUM_QTY)


def lost_short_names(inp: ReconInputs, as_of: date) -> DataFrame:
    """Fund custody without an owner, per pair whose tax id the registry lists under the custody's short name."""
    unowned = totals(inp.fund_positions.where(F.col("tax_id").isNull()), ["short_name", "instrument"], dtype=SUM_QTY)
    registry, _ = feeds.parse_registry(inp.tables.feeds.registry_lines, [as_of])
    return totals(unowned.join(registry.select("short_name", "tax_id").distinct(), "short_name"), PAIR, out="unowned", dtype=SUM_QTY)


def ledger_decrease(inp: ReconInputs, as_of: date) -> DataFrame:
    """Ledger quantity per pair on the previous business day minus that on ``as_of``."""
    t, before = inp.ledger_tables, previous_business_date(as_of)
    earlier = ledger.ledger_positions(t.position_history, t.securities, t.persons, t.security_types, Scope.day(before), inp.rules)
    both = earlier.select(*PAIR, "quantity").unionByName(inp.ledger_positions.select(*PAIR, (-F.col("quantity")).alias("quantity")))
    return totals(both, PAIR, out="decrease", dtype=SUM_DIFF)


def break_causes(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every fund and managed break of one day with the first cause that accounts for it.

    * ``ledger_rules``: the ledger holds the difference in lots that its exclusion rules leave out;
    * ``lost_short_name``: the custodian holds it under a short name of the fund that was not attributed;
    * ``late_settlement``: the ledger changed by it since the previous business day;
    * ``wrong_holder``: another holder has the opposite break in the same instrument;
    * ``one_sided``: only one side knows the holding;
    * ``unexplained``: none of these.
    """
    inp = shared_inputs_for_day(spark, data_dir, as_of, rules=rules)
    absent = F.col("custodian_qty").isNull() | F.col("ledger_qty").isNull()
    breaks = materialize(holder_breaks(inp).groupBy("report", *PAIR)
                         .agg(F.min("diff").alias("diff"), F.bool_or(absent).alias("one_sided")), "break_causes")
    opposite = breaks.select("report", "instrument", (-F.col("diff")).alias("diff"), F.lit(True).alias("opposite")).distinct()
    cause = (F.when(F.col("diff") == F.col("left_out"), "ledger_rules")
             .when((F.col("report") == "fund") & (-F.col("diff") == F.col("unowned")), "lost_short_name")
             .when(F.col("diff") == F.col("decrease"), "late_settlement")
             .when(F.col("opposite"), "wrong_holder")
             .when(F.col("one_sided"), "one_sided").otherwise("unexplained"))
    return (breaks.join(lots_left_out(inp), PAIR, "left").join(lost_short_names(inp, as_of), PAIR, "left")
            .join(ledger_decrease(inp, as_of), PAIR, "left").join(opposite, ["report", "instrument", "diff"], "left")
            .select("report", *PAIR, "diff", cause.alias("cause")))


_BEFORE = f"DATE '{previous_business_date(DEFAULT_AS_OF)}'"
_EARLIER_POSITIONS_SQL = LEDGER_POSITIONS_SQL.replace(AS_OF, _BEFORE).replace(RUN_DATE, AS_OF)

BREAK_CAUSES_SQL = f"""
WITH b AS (SELECT report, tax_id, instrument, min(diff) AS diff, bool_or(custodian_qty IS NULL OR ledger_qty IS NULL) AS one_sided
    FROM (SELECT 'fund' AS report, tax_id, instrument, diff, custodian_qty, ledger_qty FROM ({FUND_BREAKS_SQL})
      UNION ALL SELECT 'managed', tax_id, instrument, diff, custodian_qty, ledger_qty FROM ({MANAGED_BREAKS_SQL}))
    GROUP BY ALL),
  today AS (SELECT tax_id, instrument, sum(coalesce(quantity, 0)) AS q FROM ({LEDGER_POSITIONS_SQL}) GROUP BY ALL),
  before AS (SELECT tax_id, instrument, sum(coalesce(quantity, 0)) AS q FROM ({_EARLIER_POSITIONS_SQL}) GROUP BY ALL),
  every_lot AS (SELECT trim(p.tax_id) AS tax_id, trim(s.instrument) AS instrument, sum(coalesce(l.quantity, 0)) AS q
    FROM position_history l JOIN persons p ON p.person_id = l.client_id JOIN securities s USING (security_id)
    WHERE l.position_date = {AS_OF} GROUP BY ALL),
  unowned AS (SELECT r.tax_id, c.instrument, sum(coalesce(c.quantity, 0)) AS q
    FROM ({FUND_CUSTODY_POSITIONS_SQL}) c
    JOIN (SELECT DISTINCT short_name, tax_id FROM ({INGEST_REGISTRY_FILES_SQL}) WHERE as_of = {AS_OF}) r USING (short_name)
    WHERE c.tax_id IS NULL GROUP BY ALL)
SELECT b.report, b.tax_id, b.instrument, b.diff, CASE
    WHEN b.diff = e.q - coalesce(t.q, 0) THEN 'ledger_rules'
    WHEN b.report = 'fund' AND -b.diff = u.q THEN 'lost_short_name'
    WHEN b.diff = coalesce(y.q, 0) - coalesce(t.q, 0) THEN 'late_settlement'
    WHEN EXISTS (FROM b o WHERE o.report = b.report AND o.instrument = b.instrument AND o.tax_id <> b.tax_id AND o.diff = -b.diff)
      THEN 'wrong_holder'
    WHEN b.one_sided THEN 'one_sided' ELSE 'unexplained' END AS cause
FROM b LEFT JOIN today t USING (tax_id, instrument) LEFT JOIN before y USING (tax_id, instrument)
LEFT JOIN every_lot e USING (tax_id, instrument) LEFT JOIN unowned u USING (tax_id, instrument)"""
