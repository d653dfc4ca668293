"""What a redelivered custodian file adds, drops or changes, line by line.

Lines are compared as a bag: equal lines match one to one wherever they stand.
What is left over on both sides and belongs to the same position is one changed line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.functions.scalar import null_if_empty, strip_ws
from posrecon.operators.running import running
from posrecon.session import materialize
from posrecon.sources.feeds import CUSTODY, HOLDER, REGISTRY
from posrecon.sources.landing import delivered_lines, listed_deliveries

# Fields that say which position or fund a line is about: account and instrument, or the account alone.
IDENTITY = {CUSTODY: (1, 4), HOLDER: (1, 8), REGISTRY: (0,)}
FILE = ["file_name", "delivered"]


def line_identity() -> Column:
    """The identifying fields of ``line``, trimmed; null where one is missing or empty."""
    kinds = F.lit(None).cast("array<string>")
    for feed, fields in IDENTITY.items():
        values = [null_if_empty(strip_ws(F.get(F.split("line", ";", -1), n))) for n in fields]
        whole = F.when(~F.greatest(*[v.isNull() for v in values], F.lit(False)), F.array(*values))
        kinds = F.when(F.col("file_name").contains(f"_{feed.kind}_"), whole).otherwise(kinds)
    return kinds


def line_changes(lines: DataFrame) -> DataFrame:
    """Differences between two sides of files.

    ``lines`` has file_name, delivered (of the new side), is_new, line_no and
    line.  Of surplus copies of a line the last count as different.  A dropped
    and an added line with the same identity become one changed line, the first
    dropped with the first added, and so on.
    """
    copies = (lines.groupBy(*FILE, "line").agg(F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old"))
              .where("new != old").select(*FILE, "line", F.least("new", "old").alias("matched")))
    one = F.lit(1).alias("one")
    surplus = running(lines.join(copies, [*FILE, "line"]).select(*lines.columns, "matched", one),
                      [*FILE, "is_new", "line"], F.col("line_no"), sums=["one"]).where("total_one > matched")
    surplus = materialize(surplus.select(*lines.columns, line_identity().alias("identity")), "redelivery")
    known = running(surplus.where("identity IS NOT NULL").select("*", one), [*FILE, "is_new", "identity"], F.col("line_no"), sums=["one"])
    side = lambda is_new, name: known.where(F.col("is_new") == is_new).select(
        *FILE, "identity", "total_one", F.col("line_no").alias(f"{name}_line_no"), F.col("line").alias(f"{name}_line"))
    paired = side(False, "old").join(side(True, "new"), [*FILE, "identity", "total_one"], "full")
    alone = surplus.where("identity IS NULL")
    of = lambda is_new, c: F.when(F.col("is_new") == is_new, F.col(c))
    alone = alone.select(*FILE, *[of(new, c).alias(f"{name}_{c}") for c in ("line_no", "line") for new, name in ((False, "old"), (True, "new"))])
    change = F.when(F.col("old_line_no").isNull(), "added").when(F.col("new_line_no").isNull(), "dropped").otherwise("changed")
    return (paired.drop("identity", "total_one").unionByName(alone)
            .select(*FILE, change.alias("change"), "old_line_no", "new_line_no", "old_line", "new_line"))


def redelivery_diff(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery in the dated folders of ``root`` against the one before it of the same file name."""
    versions: dict[str, list[tuple[date, str]]] = {}
    for name, day, path in listed_deliveries(spark, root):
        versions.setdefault(name, []).append((day, path))
    again = {name: sorted(v) for name, v in versions.items() if len(v) > 1}
    pairs = [(name, old, new) for name, v in again.items() for (old, _), (new, _) in zip(v, v[1:])]
    sides = spark.createDataFrame([(name, day, new, day == new) for name, old, new in pairs for day in (old, new)],
                                  "file_name string, day date, delivered date, is_new boolean")
    lines = delivered_lines(spark, [path for v in again.values() for _, path in v]).withColumnRenamed("delivered", "day")
    return line_changes(lines.join(sides, ["file_name", "day"]).select(*FILE, "is_new", "line_no", "line"))
