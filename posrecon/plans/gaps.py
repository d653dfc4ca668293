"""Lots that vanish from the ledger for one day and come back unchanged: a sign of an incomplete extract.

A client's lots in a security are a bag of quantities.  Each day's bag is first
reduced to its size and an order-free sum of hashes, which finds the days whose
neighbours agree; only for these are the quantities themselves compared.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.functions.scalar import is_weekday
from posrecon.rules import DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF
from posrecon.schemas import SUM_QTY
from posrecon.sources.tables import read_table

HOLDING = ["client_id", "security_id"]


def vanished_lots(lots: DataFrame, first: date, last: date) -> DataFrame:
    """Days between ``first`` and ``last`` on which a holding lacks lots that it has on the days before and after.

    ``lots`` has position_date, client_id, security_id and quantity, one row per
    lot.  Days are the weekdays with any lots, so holidays make no gap.  Returns
    the holding, gap_date, lots_missing, lots_left and quantity_missing.
    """
    lots = lots.where(F.col("position_date").between(first, last) & is_weekday("position_date"))
    days = sorted(r[0] for r in lots.select("position_date").distinct().collect())  # at most one for each day of the span
    if len(days) < 3:
        days = []
    place = F.array_position(F.array(*[F.lit(d) for d in days]).cast("array<date>"), F.col("position_date"))
    daily = (lots.groupBy(*HOLDING, place.alias("day")).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("quantity").cast("decimal(20,0)")).alias("hash")))
    by_day = daily.groupBy(*HOLDING).agg(F.map_from_entries(F.collect_list(F.struct("day", F.struct("n", "hash")))).alias("days"))
    at = lambda day: F.try_element_at("days", day)
    gap = lambda day: (at(day - 1) == at(day + 1)) & (F.coalesce(at(day)["n"], F.lit(0)) < at(day - 1)["n"])
    inner = F.array(*[F.lit(i) for i in range(2, len(days))]).cast("array<bigint>")
    gaps = by_day.select(*HOLDING, F.explode(F.filter(inner, gap)).alias("gap"))
    around = gaps.select(*HOLDING, "gap", F.explode(F.sequence(F.col("gap") - 1, F.col("gap") + 1)).alias("day"))
    count = lambda step: F.count_if(F.col("day") == F.col("gap") + step)
    compared = (lots.withColumn("day", place).join(around, [*HOLDING, "day"]).groupBy(*HOLDING, "gap", "quantity")
                .agg(count(-1).alias("before"), count(0).alias("left"), count(1).alias("after")))
    missing = F.col("before") - F.col("left")
    return (compared.groupBy(*HOLDING, "gap")
            .agg(F.bool_and((F.col("before") == F.col("after")) & (missing >= 0)).alias("back"), F.sum(missing).alias("lots_missing"),
                 F.sum("left").alias("lots_left"), F.sum(F.coalesce("quantity", F.lit(0)) * missing.cast("int")).cast(SUM_QTY).alias("quantity_missing"))
            .where("back").select(*HOLDING, F.get(F.array(*[F.lit(d) for d in days]).cast("array<date>"), F.col("gap").cast("int") - 1).alias("gap_date"),
                                  "lots_missing", "lots_left", "quantity_missing"))


def ledger_history_gaps(spark: SparkSession, data_dir: str, first: date = DEFAULT_FIRST_AS_OF,
                        last: date = DEFAULT_LAST_AS_OF) -> DataFrame:
    """Holdings of the position history whose lots are absent, all or some, on a single day."""
    return vanished_lots(read_table(spark, data_dir, "position_history"), first, last)


LEDGER_HISTORY_GAPS_SQL = f"""
WITH l AS (SELECT *, dense_rank() OVER (ORDER BY position_date) AS i FROM position_history
    WHERE position_date BETWEEN DATE '{DEFAULT_FIRST_AS_OF}' AND DATE '{DEFAULT_LAST_AS_OF}' AND isodow(position_date) < 6),
  bag AS (SELECT client_id, security_id, i, list(quantity ORDER BY quantity NULLS LAST) AS lots FROM l GROUP BY ALL),
  gap AS (SELECT a.client_id, a.security_id, a.i + 1 AS i FROM bag a JOIN bag b
    ON b.client_id = a.client_id AND b.security_id = a.security_id AND b.i = a.i + 2 AND b.lots IS NOT DISTINCT FROM a.lots),
  n AS (SELECT client_id, security_id, g.i, quantity, count(*) FILTER (l.i = g.i - 1) AS had, count(*) FILTER (l.i = g.i) AS has
    FROM gap g JOIN l USING (client_id, security_id) WHERE l.i IN (g.i - 1, g.i) GROUP BY ALL)
SELECT client_id, security_id, (SELECT min(position_date) FROM l WHERE l.i = n.i) AS gap_date,
  CAST(sum(had - has) AS BIGINT) AS lots_missing, CAST(sum(has) AS BIGINT) AS lots_left,
  CAST(sum((had - has) * coalesce(quantity, 0)) AS DECIMAL(34,8)) AS quantity_missing
FROM n GROUP BY client_id, security_id, n.i HAVING bool_and(has <= had) AND sum(had) > sum(has)"""
