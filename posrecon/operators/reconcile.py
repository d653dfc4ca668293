"""Comparison of two sides' totals.

All comparisons are one operator, :func:`reconcile`: both sides are summed
per key first (map-side partial aggregation absorbs hot keys), so the full
outer join sees unique keys on each side and cannot multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posrecon.schemas import DIFF, QTY


def totals(df: DataFrame, keys: list[str], measure: str = "quantity", out: str = "quantity",
           dtype=QTY) -> DataFrame:
    """Sum of ``measure`` per key; NULL keys are dropped and NULL quantities count as zero."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return (df.where(cond).groupBy(*keys)
            .agg(F.sum(F.coalesce(F.col(measure), F.lit(0))).cast(dtype).alias(out)))


def quantity_difference(left: Column, right: Column) -> Column:
    """Left minus right, a missing side counting as zero."""
    return (F.coalesce(left, F.lit(0)) - F.coalesce(right, F.lit(0))).cast(DIFF)


def reconcile(left: DataFrame, right: DataFrame, keys: list[str],
              left_qty: str = "custodian_qty", right_qty: str = "ledger_qty") -> DataFrame:
    """Full comparison of two keyed totals: both quantities (NULL where absent) and the difference."""
    return (left.join(right, keys, "full")
            .select(*keys, left_qty, right_qty,
                    quantity_difference(F.col(left_qty), F.col(right_qty)).alias("diff")))


def nonzero_breaks(recon: DataFrame) -> DataFrame:
    """Differences not exactly zero: exact decimals, no tolerance."""
    return recon.where(F.col("diff") != 0)


def ledger_only(recon: DataFrame) -> DataFrame:
    """The ledger has the key and the custodian quantity is missing or zero."""
    return recon.where(F.col("ledger_qty").isNotNull() & (F.coalesce("custodian_qty", F.lit(0)) == 0))


def custodian_only(recon: DataFrame) -> DataFrame:
    """The custodian has the key and the ledger quantity is missing or zero."""
    return recon.where(F.col("custodian_qty").isNotNull() & (F.coalesce("ledger_qty", F.lit(0)) == 0))


def custodian_instrument_totals(manager_custody_rows: DataFrame, fund_positions: DataFrame) -> DataFrame:
    """Custodian quantity per (as_of, instrument) over the manager's file and the fund file."""
    cols = ["as_of", "instrument", "quantity"]
    both = manager_custody_rows.select(*cols).unionByName(fund_positions.select(*cols))
    return totals(both, ["as_of", "instrument"], out="custodian_qty")
