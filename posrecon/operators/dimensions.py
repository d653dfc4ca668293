"""Descriptive dimensions that label breaks: per instrument and per holder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrecon.functions.scalar import first_non_null, short_asset_name
from posrecon.operators.custody import feed_order
from posrecon.operators.reconcile import quantity_difference
from posrecon.schemas import QTY


def custodian_instrument_view(manager_custody_rows: DataFrame, fund_positions: DataFrame) -> DataFrame:
    """Per (as_of, instrument) of the custodian: total quantity, and first type and dates.

    Totals and attributes come from one aggregation, so the feeds are scanned
    and shuffled once for both.
    """
    cols = ["as_of", "instrument", "instrument_type", "issue_date", "maturity_date", "quantity"]
    rows = (manager_custody_rows.select(*cols, feed_order(0).alias("_o"))
            .unionByName(fund_positions.select(*cols, feed_order(1).alias("_o")))
            .where(F.col("instrument").isNotNull()))
    return (rows.groupBy("as_of", "instrument")
            .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast(QTY).alias("custodian_qty"),
                 first_non_null("instrument_type", F.col("_o")).alias("custodian_type"),
                 first_non_null("issue_date", F.col("_o")).alias("issue_date"),
                 first_non_null("maturity_date", F.col("_o")).alias("custodian_maturity")))


def ledger_instrument_view(ledger_positions: DataFrame) -> DataFrame:
    """Per (as_of, instrument) of the ledger: total quantity, first short asset name and maturity."""
    order = F.struct("client_id", "security_id", F.col("maturity_date").isNull(), "maturity_date")
    return (ledger_positions
            .select("as_of", "instrument", "maturity_date", "quantity",
                    short_asset_name("description").alias("_short"), order.alias("_o"))
            .groupBy("as_of", "instrument")
            .agg(F.sum("quantity").cast(QTY).alias("ledger_qty"),
                 first_non_null("_short", F.col("_o")).alias("asset_name"),
                 first_non_null("maturity_date", F.col("_o")).alias("ledger_maturity")))


def instrument_view(custodian_view: DataFrame, ledger_view: DataFrame) -> DataFrame:
    """Both sides per instrument in one full join: quantities, difference and descriptions."""
    j = custodian_view.join(ledger_view, ["as_of", "instrument"], "full")
    return j.select("as_of", "instrument", "custodian_qty", "ledger_qty",
                    quantity_difference(F.col("custodian_qty"), F.col("ledger_qty")).alias("diff"),
                    "custodian_type", "issue_date", "custodian_maturity", "asset_name", "ledger_maturity")


def _has_text(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def holder_names(manager_holder_rows: DataFrame, fund_positions: DataFrame) -> DataFrame:
    """First non-null custodian name per (as_of, tax id): holder file first, then fund file."""
    side = (manager_holder_rows.select("as_of", "tax_id", F.col("holder_name").alias("_name"),
                                       feed_order(0).alias("_o"))
            .unionByName(fund_positions.select("as_of", "tax_id", F.col("fund_name").alias("_name"),
                                               feed_order(1).alias("_o")))
            .where(_has_text("tax_id")))
    return side.groupBy("as_of", "tax_id").agg(first_non_null("_name", F.col("_o")).alias("holder_name"))


def holder_dimension(ledger_positions: DataFrame, fund_clients: DataFrame, active_clients: DataFrame,
                     manager_holder_rows: DataFrame, fund_positions: DataFrame, as_of_values) -> DataFrame:
    """Per (as_of, tax id, client id): the custodian's name for that holder.

    Client ids come from the day's ledger positions and from the fund clients
    (replicated over the scope's dates, a bounded calendar).  Only tax ids of
    some active client are kept; a kept tax id known only to the custodian
    gets the lowest active client id with that tax id.
    """
    clients = (ledger_positions.select("as_of", "tax_id", "client_id")
               .unionByName(fund_clients.select(F.explode(as_of_values).alias("as_of"), "tax_id", "client_id"))
               .where(_has_text("tax_id"))
               .distinct())
    active = (active_clients.where(_has_text("tax_id"))
              .groupBy("tax_id").agg(F.min("client_id").alias("_min_active")))
    names = holder_names(manager_holder_rows, fund_positions)
    kept = clients.join(active.select("tax_id"), "tax_id", "left_semi")
    backfill = (names.select("as_of", "tax_id")
                .join(clients.select("as_of", "tax_id").distinct(), ["as_of", "tax_id"], "left_anti")
                .join(active, "tax_id")
                .select("as_of", "tax_id", F.col("_min_active").alias("client_id")))
    return (kept.unionByName(backfill)
            .join(names, ["as_of", "tax_id"], "left")
            .select("as_of", "tax_id", "client_id", "holder_name"))
