"""The ledger snapshot: an exact round trip of one date, and reruns that replace the date."""

from pyspark.sql import functions as F

from posrecon.plans.snapshot import SNAPSHOT_TABLES, ledger_snapshot, snapshot_tables
from posrecon.rules import DEFAULT_AS_OF
from tests.helpers import bag


def source_rows(spark, data_dir, name):
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if name == "position_history":
        df = df.where(F.col("position_date") == F.lit(DEFAULT_AS_OF))
    return df


def test_snapshot_round_trips_and_reruns_replace(spark, odd, workdir):
    first = {r["table_name"]: r["row_count"] for r in ledger_snapshot(spark, odd, out_dir=workdir).collect()}
    again = {r["table_name"]: r["row_count"] for r in ledger_snapshot(spark, odd, out_dir=workdir).collect()}
    assert first == again and set(first) == set(SNAPSHOT_TABLES)
    snap = snapshot_tables(spark, workdir, DEFAULT_AS_OF)
    for name in SNAPSHOT_TABLES:
        want = source_rows(spark, odd, name)
        got = snap[name].select(*want.columns)
        assert bag(got.collect()) == bag(want.collect()), name
        assert first[name] == want.count(), name
