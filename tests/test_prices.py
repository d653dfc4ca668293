"""Security versions and portfolio value changes against their reference SQL."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from posrecon import schemas
from posrecon.plans import prices
from tests.helpers import bag, duck


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
@pytest.mark.parametrize("query, sql", [(prices.security_versions, prices.SECURITY_VERSIONS_SQL),
                                        (prices.portfolio_value_changes, prices.PORTFOLIO_VALUE_CHANGES_SQL)])
def test_equals_reference_sql(spark, tables, query, sql, request):
    folder = request.getfixturevalue(tables)
    got = query(spark, folder)
    want = duck(folder).execute(sql)
    assert got.columns == [c[0] for c in want.description]
    assert bag(got.collect()) == bag(want.fetchall())


def test_values_are_exact_for_all_declared_amounts(spark):
    pick = random.Random(6)
    digits = lambda whole, n: Decimal(pick.randint(-10 ** n, 10 ** n)).scaleb(-8) if pick.random() < 0.8 else Decimal(pick.randint(0, 10 ** whole))
    rows = [(digits(16, pick.choice([3, 9, 24])), abs(digits(9, pick.choice([3, 9, 18])))) for _ in range(400)]
    rows += [(Decimal("0.5"), Decimal("0.01")), (Decimal("-0.5"), Decimal("0.01")), (Decimal(10 ** 16 - 1), Decimal(10 ** 10 - 1))]
    table = spark.createDataFrame(rows, "q decimal(26,8), p decimal(18,8)")
    with localcontext() as exact:
        exact.prec = 60
        for r in table.select("q", "p", prices.cents(F.col("q"), F.col("p")).alias("value")).collect():
            assert r["value"] == (r["q"] * r["p"]).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_very_large_holding(spark, workdir):
    tables = {"position_history": [(date(2026, 11, d), 1, 1, Decimal(2 * 10 ** 12), None) for d in (17, 18)],
              "securities": [(1, "X", 1, None, None, None, Decimal(9999999999))], "security_history": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.ALL_SCHEMAS[name]).write.parquet(f"{workdir}/{name}.parquet")
    got = {r["position_date"]: r for r in prices.portfolio_value_changes(spark, workdir).collect()}
    assert got[date(2026, 11, 18)]["value"] == got[date(2026, 11, 18)]["prev_value"] == Decimal(9999999999) * 2 * 10 ** 12
