"""Which ledger lots each custodian holding covers, oldest first.

Lots and custodian lines of one holder and instrument are laid end to end, each
from zero.  Where a lot and a line cover the same stretch, the custodian
confirms that part of the lot.  What is left over is an unconfirmed lot or surplus custody.

The two rows of intervals are merged by their borders instead of being compared
with each other: between two neighbouring borders there is at most one lot and one line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.functions.scalar import strip_ws
from posrecon.operators import ledger
from posrecon.operators.running import nulls_last, running
from posrecon.plans.daily import inputs_for_day
from posrecon.plans.daily_sql import AS_OF, R, with_ctes, ws
from posrecon.plans.inputs import ReconInputs
from posrecon.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from posrecon.schemas import QTY

PAIR = ["tax_id", "instrument"]
LOT = ["lot_no", "client_id", "security_id", "maturity_date"]
LINE = ["file_name", "line_no"]


def allocate(lots: DataFrame, lines: DataFrame) -> DataFrame:
    """Stretches shared by intervals of both tables, and what each has alone.

    Both hold ``tax_id``, ``instrument`` and a struct (``lot`` or ``line``) with
    ``start`` and ``end``; within a pair the intervals of a table follow each
    other from zero without gaps.  Returns the pair, ``lot``, ``line`` and ``quantity``.
    """
    borders = lots.select(*PAIR, F.col("lot.start").alias("start"), "lot", F.lit(None).cast(lines.schema["line"].dataType).alias("line"))
    borders = borders.unionByName(lines.select(*PAIR, F.col("line.start").alias("start"), "line"), allowMissingColumns=True)
    ends = [df.groupBy(*PAIR).agg(F.max(f"{side}.end").alias("start")) for df, side in ((lots, "lot"), (lines, "line"))]
    for end in ends:
        borders = borders.unionByName(end, allowMissingColumns=True)
    borders = borders.groupBy(*PAIR, "start").agg(F.max("lot").alias("lot"), F.max("line").alias("line"))
    rows = running(borders, PAIR, F.col("start"), lasts=["lot", "line"])
    here = [F.when(F.col(f"last_{side}.end") > F.col("start"), F.col(f"last_{side}")).alias(side) for side in ("lot", "line")]
    end = F.least("lot.end", "line.end")
    return (rows.select(*PAIR, "start", *here).where("lot IS NOT NULL OR line IS NOT NULL")
            .select(*PAIR, "lot", "line", (end - F.col("start")).cast(QTY).alias("quantity")))


def ledger_lots(inp: ReconInputs) -> DataFrame:
    """Lots of managed clients that the reconciliation counts, with their holder, without fund quotas."""
    t = inp.ledger_tables
    lots = ledger.exclusion_reasons(t.position_history, t.securities, t.persons, t.security_types, inp.scope, inp.rules)
    quotas = t.security_types.where(strip_ws("type_name") == inp.rules.fund_quota_type).select("type_id")
    codes = (t.securities.join(quotas, "type_id", "left_anti")
             .select("security_id", strip_ws("instrument").alias("instrument"), "issue_date"))
    people = t.persons.select(F.col("person_id").alias("client_id"), strip_ws("tax_id").alias("tax_id"))
    return (lots.where((F.col("reason") == "kept") & (F.col("quantity") > 0))
            .join(inp.fund_clients.select("client_id").distinct(), "client_id", "left_anti")
            .join(codes, "security_id").join(people, "client_id").where("tax_id != ''"))


def lot_allocation(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, run_date: date | None = None,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ledger lots against custodian lines of one day, lots by age, lines as delivered.

    One row for each lot and line that overlap; a lot without a line is
    unconfirmed, a line without a lot is surplus custody.  Repeated lots count each.
    """
    inp = inputs_for_day(spark, data_dir, as_of, run_date, rules)
    age = nulls_last("issue_date", "security_id", "client_id", "maturity_date", "quantity")
    lots = running(ledger_lots(inp).select(*PAIR, *LOT[1:], "issue_date", "quantity", F.lit(1).alias("one")),
                   PAIR, age, sums=["quantity", "one"]).withColumn("lot_no", F.col("total_one"))
    lines = running(inp.holder_positions.where("tax_id != '' AND instrument != '' AND quantity > 0")
                    .select(*PAIR, *LINE, "volume", "quantity"), PAIR, nulls_last("volume", "line_no", "file_name"), sums=["quantity"])
    span = lambda columns: F.struct((F.col("total_quantity") - F.col("quantity")).alias("start"), F.col("total_quantity").alias("end"), *columns)
    found = allocate(lots.select(*PAIR, span(LOT).alias("lot")), lines.select(*PAIR, span(LINE).alias("line")))
    return found.select(*PAIR, *[f"lot.{c}" for c in LOT], *[f"line.{c}" for c in LINE], "quantity")


LOT_ALLOCATION_SQL = with_ctes("""
SELECT l.tax_id, l.instrument, l.lot_no, l.client_id, l.security_id, l.maturity_date, c.file_name, c.line_no,
  CAST(least(l.hi, c.hi) - greatest(l.lo, c.lo) AS DECIMAL(24,8)) AS quantity
FROM lots l JOIN lines c ON l.tax_id = c.tax_id AND l.instrument = c.instrument AND l.lo < c.hi AND c.lo < l.hi
UNION ALL
SELECT l.tax_id, l.instrument, l.lot_no, l.client_id, l.security_id, l.maturity_date, NULL, NULL,
  CAST(l.hi - greatest(l.lo, coalesce(e.hi, 0)) AS DECIMAL(24,8))
FROM lots l LEFT JOIN (SELECT tax_id, instrument, max(hi) AS hi FROM lines GROUP BY ALL) e USING (tax_id, instrument)
WHERE l.hi > coalesce(e.hi, 0)
UNION ALL
SELECT c.tax_id, c.instrument, NULL, NULL, NULL, NULL, c.file_name, c.line_no,
  CAST(c.hi - greatest(c.lo, coalesce(e.hi, 0)) AS DECIMAL(24,8))
FROM lines c LEFT JOIN (SELECT tax_id, instrument, max(hi) AS hi FROM lots GROUP BY ALL) e USING (tax_id, instrument)
WHERE c.hi > coalesce(e.hi, 0)""", {
    "lots": f"""SELECT *, hi - quantity AS lo FROM (SELECT p.tax_id, p.instrument, l.client_id, l.security_id, l.maturity_date, l.quantity,
        row_number() OVER w AS lot_no, sum(l.quantity) OVER w AS hi
      FROM position_history l JOIN ledger_pos p ON p.client_id = l.client_id AND p.security_id = l.security_id
        AND p.maturity_date IS NOT DISTINCT FROM l.maturity_date
      JOIN securities s ON s.security_id = l.security_id
      WHERE l.position_date = {AS_OF} AND l.quantity > 0 AND p.tax_id <> '' AND l.client_id NOT IN (SELECT client_id FROM fund_cli)
        AND coalesce(s.type_id, -1) NOT IN (SELECT type_id FROM security_types WHERE {ws("type_name")} = '{R.fund_quota_type}')
      WINDOW w AS (PARTITION BY p.tax_id, p.instrument ORDER BY s.issue_date NULLS LAST, l.security_id, l.client_id,
        l.maturity_date NULLS LAST, l.quantity ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""",
    "lines": """SELECT *, hi - quantity AS lo FROM (SELECT tax_id, instrument, file_name, line_no, quantity,
        sum(quantity) OVER (PARTITION BY tax_id, instrument ORDER BY volume, line_no, file_name
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
      FROM holder_pos WHERE tax_id <> '' AND instrument <> '' AND quantity > 0)"""})
