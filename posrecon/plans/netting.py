"""Breaks of one instrument that cancel each other out: a sign of holdings booked under the wrong holder.

Two, three or four breaks whose differences add up to zero form a group, and
every break is reported with one of its smallest groups.  Opposite breaks find each other
by value.  For larger groups the sums of two breaks are joined with a third, or
with the sums of two others.  Larger groups are only sought for breaks that no smaller
one explains, the two-break sums of a large instrument are made by many
tasks, and of breaks or sums with equal values a few stand for all.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posrecon.plans.daily_sql import FUND_BREAKS_SQL, MANAGED_BREAKS_SQL
from posrecon.plans.history import break_history
from posrecon.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from posrecon.session import materialize

GROUP = ["report", "instrument"]
# A group holds at most four breaks of equal value.
SAME = 4
# Pairs with one sum that can share a break with a given pair: SAME with its first break, SAME with its second.
SAME_SUM = 2 * SAME + 1
# Breaks of an instrument that one task pairs with all others.
BLOCK = 1000


def _first(rows: DataFrame, keys: list[str], order: list[str | Column], count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= count).drop("_place")


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """(group, a, b, sum) for every break of ``left`` with every other of ``right``, in blocks of ``right``."""
    blocks = right.groupBy(*GROUP).agg(F.ceil(F.count("*") / BLOCK).alias("_blocks"))
    right = (right.join(blocks, GROUP).withColumn("_block", F.pmod(F.xxhash64("tax_id"), "_blocks"))
             .select(*GROUP, "_block", F.col("tax_id").alias("b"), F.col("diff").alias("_with")))
    left = (left.join(blocks, GROUP).withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
            .select(*GROUP, "_block", F.col("tax_id").alias("a"), "diff"))
    return left.join(right, [*GROUP, "_block"]).where("a != b").select(*GROUP, "a", "b", (F.col("diff") + F.col("_with")).alias("sum"))


def netting_groups(breaks: DataFrame) -> DataFrame:
    """Breaks (report, tax_id, instrument, diff) that others of their report and instrument cancel out.

    Returns the breaks in at least one group of two to four, with the size of
    the smallest (``group_size``) and the tax ids of the ``others`` in one group of
    that size.  A tax id has one break per report and instrument.
    """
    breaks = materialize(breaks.select(*GROUP, "tax_id", "diff").where("diff != 0").dropDuplicates([*GROUP, "tax_id"]), "netting")
    few = materialize(_first(breaks, [*GROUP, "diff"], ["tax_id"], SAME), "netting")
    opposite = few.groupBy(*GROUP, (-F.col("diff")).alias("diff")).agg(F.array(F.min("tax_id")).alias("others"))
    two = breaks.join(opposite, [*GROUP, "diff"]).withColumn("group_size", F.lit(2))

    def found(groups: DataFrame) -> DataFrame:
        """One group (a, others) for every break ``a``."""
        return materialize(groups.groupBy(*GROUP, F.col("a").alias("tax_id")).agg(F.min("others").alias("others")), "netting")

    open_breaks = few.join(two.select(*GROUP, "diff").distinct(), [*GROUP, "diff"], "left_anti")
    third = few.select(*GROUP, F.col("tax_id").alias("c"), (-F.col("diff")).alias("sum"))
    three = found(_pairs(open_breaks, few).join(third, [*GROUP, "sum"]).where("c != a AND c != b")
                  .select(*GROUP, "a", F.array_sort(F.array("b", "c")).alias("others")))
    open_breaks = open_breaks.join(three, [*GROUP, "tax_id"], "left_anti")
    # Sums that no open break needs drop out in the join; of the others a few pairs each are enough.
    rest = (_first(_pairs(few, few).where("a < b"), [*GROUP, "sum"], ["a", "b"], SAME_SUM)
            .select(*GROUP, F.col("a").alias("c"), F.col("b").alias("d"), (-F.col("sum")).alias("sum")))
    four = found(_pairs(open_breaks, few).join(rest, [*GROUP, "sum"]).where("c != a AND c != b AND d != a AND d != b")
                 .select(*GROUP, "a", F.array_sort(F.array("b", "c", "d")).alias("others")))
    larger = three.withColumn("group_size", F.lit(3)).unionByName(four.withColumn("group_size", F.lit(4)))
    # A break that equal ones stand for takes a group of theirs; it is not in it, since it was never looked at.
    stand_in = F.struct("others", "group_size")
    larger = few.join(larger, [*GROUP, "tax_id"])
    same = larger.groupBy(*GROUP, "diff").agg(F.min_by(stand_in, "tax_id").alias("_same"))
    own = larger.select(*GROUP, "tax_id", stand_in.alias("_own"))
    large = (breaks.join(same, [*GROUP, "diff"]).join(own, [*GROUP, "tax_id"], "left")
             .withColumn("_group", F.coalesce("_own", "_same")).select(*breaks.columns, "_group.*"))
    return two.unionByName(large).select("report", "tax_id", "instrument", "diff", "group_size", "others")


def netting_breaks(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The day's fund and managed breaks that up to three others of the same instrument cancel out."""
    return netting_groups(break_history(spark, data_dir, as_of, as_of, rules))


# The others of a group are left out: where a break is in several groups of one size, each is right.
NETTING_BREAKS_SQL = f"""
WITH b AS (SELECT DISTINCT 'fund' AS report, tax_id, instrument, diff FROM ({FUND_BREAKS_SQL})
    UNION ALL SELECT DISTINCT 'managed', tax_id, instrument, diff FROM ({MANAGED_BREAKS_SQL})),
  pairs AS (SELECT x.report, x.instrument, x.tax_id AS t, y.tax_id AS u, x.diff + y.diff AS s
    FROM b x JOIN b y ON x.report = y.report AND x.instrument = y.instrument AND x.tax_id <> y.tax_id),
  found AS (SELECT report, instrument, t AS tax_id, 2 AS n FROM pairs WHERE s = 0
    UNION ALL SELECT p.report, p.instrument, p.t, 3 FROM pairs p
      JOIN b ON b.report = p.report AND b.instrument = p.instrument AND b.diff = -p.s AND b.tax_id NOT IN (p.t, p.u)
    UNION ALL SELECT p.report, p.instrument, p.t, 4 FROM pairs p JOIN pairs q
      ON q.report = p.report AND q.instrument = p.instrument AND q.s = -p.s AND q.t NOT IN (p.t, p.u) AND q.u NOT IN (p.t, p.u))
SELECT report, tax_id, instrument, diff, CAST(min(n) AS INTEGER) AS group_size
FROM found JOIN b USING (report, instrument, tax_id) GROUP BY ALL"""
