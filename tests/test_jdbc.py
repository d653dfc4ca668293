"""Ledger reads over JDBC, against an in-memory embedded Derby database (no server)."""

from datetime import date

from pyspark.sql import functions as F

from posrecon.sources.ledger import scan_ledger_table
from tests.helpers import bag

URL = "jdbc:derby:memory:ledgertest;create=true"
PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_position_history_round_trip_in_parallel(spark, sf0001):
    src = spark.read.parquet(f"{sf0001}/position_history.parquet")
    # Unquoted identifiers of ordinary DDL are stored upper case, as here.
    src.toDF(*[c.upper() for c in src.columns]).write.jdbc(URL, "position_history", mode="overwrite",
                                                            properties=PROPS)
    where = "position_date = {d '2026-11-18'}"
    got = scan_ledger_table(spark, URL, "position_history", where, "client_id", 4, PROPS)
    assert got.rdd.getNumPartitions() == 4
    want = src.where(F.col("position_date") == date(2026, 11, 18))
    assert got.schema == want.schema
    assert bag(got.collect()) == bag(want.collect())
