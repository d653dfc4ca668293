"""Running sums and carried values within groups, for groups of any size.

A window function reads a whole group in one task.  Here the rows are cut into
ranges of the sort order, so that a large group spreads over many tasks: each
range runs on its own and adds what the ranges before it in the group end with.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posrecon.session import materialize


def nulls_last(*columns: str) -> Column:
    """Sort order by several columns, ascending, as one value."""
    return F.struct(*[part for c in columns for part in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))])


def running(df: DataFrame, keys: list[str], order: Column, sums: Iterable[str] = (), lasts: Iterable[str] = ()) -> DataFrame:
    """``df`` with columns ``total_<c>`` (sum of ``c`` up to the row) and ``last_<c>`` (latest ``c`` that is not null).

    Rows with equal ``order`` follow each other in any order, the same for all columns.  ``keys`` are never null.
    """
    sums, lasts = list(sums), list(lasts)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumn("_at", F.struct(order.alias("order"), F.monotonically_increasing_id().alias("tie")))
    rows = materialize(rows.repartitionByRange(parts, *keys, "_at").withColumn("_range", F.spark_partition_id()), "running")
    ends = rows.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), *[F.sum(c).alias(f"_sum_{c}") for c in sums],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_at"))).alias(f"_end_{c}") for c in lasts])
    kind = {c: ends.schema[f"_sum_{c}"].dataType for c in sums}  # a sum of sums is wider, and adding wider decimals would round them
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*keys, "_range", *[F.sum(f"_sum_{c}").over(before).cast(kind[c]).alias(f"_sum_{c}") for c in sums],
                       *[F.last(f"_end_{c}", ignorenulls=True).over(before).alias(f"_end_{c}") for c in lasts])
    own = Window.partitionBy(*keys, "_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(ends, [*keys, "_range"]).select(
        *df.columns, *[(F.sum(c).over(own) + F.coalesce(f"_sum_{c}", F.lit(0).cast(kind[c]))).cast(kind[c]).alias(f"total_{c}") for c in sums],
        *[F.coalesce(F.last(c, ignorenulls=True).over(own), f"_end_{c}").alias(f"last_{c}") for c in lasts])
