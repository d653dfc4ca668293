"""Laws of the comparison operator, checked on generated totals."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from posrecon.operators.reconcile import reconcile, totals
from posrecon.schemas import QTY

qty = st.decimals(min_value=Decimal("-1000"), max_value=Decimal("1000"), places=2, allow_nan=False)
rows = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D", None]), st.one_of(st.none(), qty)), max_size=30)
SCHEMA = "instrument string, quantity decimal(24,8)"


def side(spark, data, name):
    return totals(spark.createDataFrame(data, SCHEMA), ["instrument"], out=name)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=rows, right=rows)
def test_reconcile_laws(spark, left, right):
    a, b = side(spark, left, "custodian_qty"), side(spark, right, "ledger_qty")
    r = {x["instrument"]: x for x in reconcile(a, b, ["instrument"]).collect()}
    swapped = {x["instrument"]: x["diff"]
               for x in reconcile(side(spark, right, "custodian_qty"), side(spark, left, "ledger_qty"),
                                  ["instrument"]).collect()}
    assert all(swapped[k] == -v["diff"] for k, v in r.items())
    total = lambda data: sum((q or 0) for k, q in data if k is not None)
    assert sum(v["diff"] for v in r.values()) == total(left) - total(right)
    assert None not in r
    self_diff = reconcile(a, side(spark, left, "ledger_qty"), ["instrument"]).where(F.col("diff") != 0).count()
    assert self_diff == 0


def test_exact_decimals_no_tolerance(spark):
    left = spark.createDataFrame([("X", Decimal("0.1")), ("X", Decimal("0.2"))], SCHEMA)
    right = spark.createDataFrame([("X", Decimal("0.3"))], SCHEMA)
    r = reconcile(totals(left, ["instrument"], out="custodian_qty"),
                  totals(right, ["instrument"], out="ledger_qty"), ["instrument"]).collect()
    assert r[0]["diff"] == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from posrecon.plans import daily
    from tests.helpers import bag
    base = bag(daily.managed_breaks(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = bag(daily.managed_breaks(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other
