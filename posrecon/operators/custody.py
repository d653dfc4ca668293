"""Custodian-side operators: fund registry clean-up, fund and holder positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrecon.rules import DEFAULT_RULES, Rules


def feed_order(rank: int | None = None):
    """Total order of feed rows: source rank (when unioning feeds), volume, line, file."""
    parts = [F.col("volume"), F.col("line_no"), F.col("file_name")]
    if rank is not None:
        parts.insert(0, F.lit(rank))
    return F.struct(*parts)


def first_row_per(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Keep the first whole row per key by ``order_cols``.

    Written as a ``min_by`` over a struct of the row, which Spark aggregates
    partially, so a key holding many rows never sits whole in one task.
    """
    other = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*other), F.struct(*order_cols)).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in other])


def fund_registry_clean(registry_rows: DataFrame) -> DataFrame:
    """One registry row per (as_of, raw tax id): the first by (volume, line_no).

    A fund listed under a second account with the same raw tax id loses that
    account and short name.  Null raw tax ids form one group.
    """
    return first_row_per(registry_rows, ["as_of", "raw_tax_id"], ["volume", "line_no", "file_name"])


def registry_by_short_name(registry_clean: DataFrame) -> DataFrame:
    """One registry entry per (as_of, short name), the first by (volume, line_no)."""
    rows = registry_clean.where(F.col("short_name").isNotNull()).select(
        "as_of", "short_name", "volume", "line_no", "file_name", "name", "tax_id")
    return first_row_per(rows, ["as_of", "short_name"], ["volume", "line_no", "file_name"])


def not_type(type_col: str, value: str):
    """Rows whose type is not exactly ``value``; rows with no type stay."""
    return ~F.col(type_col).eqNullSafe(value)


def fund_custody_positions(fund_custody_rows: DataFrame, registry_rows: DataFrame,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fund custody lines with fund name and tax id from that day's registry, quotas removed.

    The registry has one entry per fund and day, so the left join never
    multiplies a custody line; unmatched lines stay with NULL name and tax id.
    """
    reg = registry_by_short_name(fund_registry_clean(registry_rows)).select(
        "as_of", "short_name", F.col("name").alias("fund_name"), "tax_id")
    return (fund_custody_rows.join(reg, ["as_of", "short_name"], "left")
            .where(not_type("instrument_type", rules.fund_quota_type)))


def holder_custody_positions(holder_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Holder positions of the manager's files without fund quotas."""
    return holder_rows.where(not_type("instrument_type", rules.fund_quota_type))


def house_account_rows(custody_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Custody lines of the house account, fund quotas excluded."""
    return custody_rows.where((F.col("account") == rules.house_account)
                              & not_type("instrument_type", rules.fund_quota_type))
