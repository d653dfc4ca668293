"""Prices and maturities over time, from the log of changes to the security master."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posrecon.functions.scalar import is_weekday, next_business_day, previous_business_day
from posrecon.rules import DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF
from posrecon.schemas import PRICE
from posrecon.sources.tables import read_table

SECURITY_VERSIONS_SQL = """
WITH last_entry AS (
  SELECT * FROM security_history QUALIFY row_number() OVER (PARTITION BY security_id, valid_from ORDER BY change_id DESC) = 1),
changes AS (
  SELECT * FROM last_entry WINDOW w AS (PARTITION BY security_id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR maturity_date IS DISTINCT FROM lag(maturity_date) OVER w
    OR nominal_price IS DISTINCT FROM lag(nominal_price) OVER w)
SELECT security_id, valid_from, CAST(lead(valid_from) OVER (PARTITION BY security_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE)
  AS valid_to, maturity_date, nominal_price FROM changes"""

# Exact while quantity and price have at most 38 digits together, unlike the query itself.
PORTFOLIO_VALUE_CHANGES_SQL = f"""
WITH versions AS ({SECURITY_VERSIONS_SQL}),
days AS (SELECT d, CASE WHEN dayofweek(d) = 1 THEN d - 3 ELSE d - 1 END AS p FROM
  (SELECT CAST(unnest(generate_series(DATE '2026-11-10', DATE '2026-11-20', INTERVAL 1 DAY)) AS DATE) AS d) WHERE dayofweek(d) BETWEEN 1 AND 5),
held AS (SELECT d, p, client_id, security_id, sum(CASE WHEN position_date = d THEN coalesce(quantity, 0) ELSE 0 END) AS q,
    sum(CASE WHEN position_date = p THEN coalesce(quantity, 0) ELSE 0 END) AS pq
  FROM position_history JOIN days ON position_date IN (d, p) GROUP BY ALL),
priced AS (SELECT h.*,
    coalesce(CASE WHEN v.security_id IS NULL THEN s.nominal_price ELSE v.nominal_price END, 0) AS price,
    coalesce(CASE WHEN w.security_id IS NULL THEN s.nominal_price ELSE w.nominal_price END, 0) AS pprice
  FROM held h LEFT JOIN securities s USING (security_id)
  LEFT JOIN versions v ON v.security_id = h.security_id AND d >= v.valid_from AND (v.valid_to IS NULL OR d <= v.valid_to)
  LEFT JOIN versions w ON w.security_id = h.security_id AND p >= w.valid_from AND (w.valid_to IS NULL OR p <= w.valid_to)),
exact AS (SELECT d, client_id, round(CAST(q AS DECIMAL(20,8)) * CAST(price AS DECIMAL(17,8)), 2) AS value,
    round(CAST(pq AS DECIMAL(20,8)) * CAST(pprice AS DECIMAL(17,8)), 2) AS prev_value,
    round(CAST(q - pq AS DECIMAL(20,8)) * CAST(pprice AS DECIMAL(17,8)), 2) AS traded FROM priced)
SELECT d AS position_date, client_id, sum(prev_value) AS prev_value, sum(traded) AS traded,
  sum(value) - sum(prev_value) - sum(traded) AS repriced, sum(value) AS value FROM exact GROUP BY d, client_id"""


def versions(history: DataFrame) -> DataFrame:
    """The log of changes as versions (security_id, valid_from, valid_to, maturity_date, nominal_price).

    The latest entry for a first day counts; an entry that changes nothing
    starts no version.  The last version of a security has no valid_to.
    """
    state = F.struct("maturity_date", "nominal_price")
    latest = history.groupBy("security_id", "valid_from").agg(F.max_by(state, "change_id").alias("state"))
    order = Window.partitionBy("security_id").orderBy("valid_from")
    changed = (latest.withColumn("before", F.lag("state").over(order))
               .where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))))
    return changed.select("security_id", "valid_from", F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"), "state.*")


def security_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maturity and price of every security for any date."""
    return versions(read_table(spark, data_dir, "security_history"))


def cents(quantity: Column, price: Column) -> Column:
    """``quantity * price`` rounded to 2 decimals, halves away from zero, exactly for all declared quantities and prices.

    The whole product can need 42 digits, more than a decimal has.  So whole and
    fractional units are multiplied apart, and only the part behind the point is rounded.
    """
    size, rate = F.abs(quantity).cast("decimal(26,8)"), F.abs(price).cast(PRICE)
    units = F.floor(size).cast("decimal(18,0)")
    whole = units * rate
    money = F.floor(whole).cast("decimal(28,0)")
    rest = (whole - money).cast("decimal(9,8)") + (size - units).cast("decimal(9,8)") * rate
    total = (money + F.round(rest, 2).cast("decimal(20,2)")).cast("decimal(38,2)")
    return F.when((quantity < 0) != (price < 0), -total).otherwise(total)


def daily_prices(history: DataFrame, first: date, last: date) -> DataFrame:
    """Price (null if the version in force has none) per security and day on which a version is in force."""
    day = F.explode(F.sequence(F.greatest("valid_from", F.lit(first)), F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))))
    in_span = (F.col("valid_from") <= F.lit(last)) & (F.coalesce("valid_to", F.lit(last)) >= F.lit(first))
    return versions(history).where(in_span).select("security_id", day.alias("day"), F.struct("nominal_price").alias("price"))


def portfolio_value_changes(spark: SparkSession, data_dir: str, first: date = DEFAULT_FIRST_AS_OF,
                            last: date = DEFAULT_LAST_AS_OF) -> DataFrame:
    """Per client and business day after ``first``: the change in value since the day before, traded and repriced.

    Each holding counts for its own day and as the previous one of the next,
    so no day is joined with another.
    """
    lots = read_table(spark, data_dir, "position_history").where(F.col("position_date").between(first, last) & is_weekday("position_date"))
    own = lots.groupBy("client_id", "security_id", "position_date").agg(F.sum("quantity").alias("q"))
    none = F.lit(None).cast("decimal(34,8)")
    held = (own.select("client_id", "security_id", F.col("position_date").alias("day"), "q", none.alias("pq"))
            .unionByName(own.select("client_id", "security_id", next_business_day("position_date").alias("day"),
                                    none.alias("q"), F.col("q").alias("pq")))
            .where(F.col("day").between(F.lit(first), F.lit(last)) & (F.col("day") > F.lit(first)))
            .groupBy("client_id", "security_id", "day")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(26,8)").alias(c) for c in ("q", "pq")]))
    prices = daily_prices(read_table(spark, data_dir, "security_history"), first, last)
    listed = read_table(spark, data_dir, "securities").select("security_id", "nominal_price")
    before = prices.select("security_id", F.col("day").alias("before"), F.col("price").alias("pprice"))
    priced = (held.withColumn("before", previous_business_day("day")).join(listed, "security_id", "left")
              .join(prices, ["security_id", "day"], "left").join(before, ["security_id", "before"], "left"))
    price = lambda c: F.coalesce(F.when(F.col(c).isNull(), F.col("nominal_price")).otherwise(F.col(c)["nominal_price"]),
                                 F.lit(0)).cast(PRICE)
    worth = lambda quantity, c: F.sum(cents(quantity, price(c))).cast("decimal(38,2)")
    return (priced.groupBy(F.col("day").alias("position_date"), "client_id")
            .agg(worth(F.col("pq"), "pprice").alias("prev_value"), worth(F.col("q") - F.col("pq"), "pprice").alias("traded"),
                 worth(F.col("q"), "price").alias("value"))
            .select("position_date", "client_id", "prev_value", "traded",
                    (F.col("value") - F.col("prev_value") - F.col("traded")).cast("decimal(38,2)").alias("repriced"), "value"))
