"""What stays and what goes when jobs run again over changed input."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F
from posrecon.plans.snapshot import ledger_snapshot
from posrecon.rules import DEFAULT_RULES
from posrecon.sinks.tables import DatedTables
from posrecon.sources import feeds
from posrecon.streaming import break_monitor, relay

DAY = date(2026, 11, 17)
NAME = "47310_261117_DPOSICAOCUSTODIA_1.CETIP"


def custody_line(quantity):
    return ";".join(["fund", "1", "", "DEB", "ABC1"] + [""] * 8 + [quantity])


def table(spark, rows, folder):
    """Custody lines, beside empty tables of the other feeds."""
    for name, own in (("custody_lines", rows), ("holder_lines", []), ("registry_lines", [])):
        spark.createDataFrame(own, "file_name string, line_no long, line string").write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def changed(spark, source, folder, name, change):
    """The tables of ``source``, one of them changed."""
    os.makedirs(folder)
    for t in os.listdir(source):
        if t != f"{name}.parquet":
            os.symlink(f"{source}/{t}", f"{folder}/{t}")
    change(spark.read.parquet(f"{source}/{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_dates_come_from_the_latest_run_that_covers_them(spark, workdir):
    store = DatedTables(spark, workdir)
    frame = lambda *days: spark.createDataFrame([(d, n) for n, d in enumerate(days)], "as_of date, n long")
    schema = frame().schema
    assert store.read("t", schema).count() == 0
    store.publish({"t": frame(DAY, date(2026, 11, 18))})
    store.publish({"t": frame()}, [DAY])
    assert [r["as_of"] for r in store.read("t", schema).collect()] == [date(2026, 11, 18)]


def test_snapshot_of_a_day_without_positions(spark, sf0001, workdir):
    counts = {r["table_name"]: r["row_count"] for r in
              ledger_snapshot(spark, sf0001, date(2026, 11, 14), out_dir=workdir).collect()}
    assert counts["position_history"] == 0 and counts["securities"] > 0


def test_late_first_delivery_is_relayed(spark, workdir):
    for n, rows in enumerate([[(1, 20)], [(2, 21), (1, 20)], [(3, 12), (2, 21)], [(3, 12), (4, 22)]]):
        rows = [(i, f"2026-11-{day} 10:00:00", "x") for i, day in rows]
        (spark.createDataFrame(rows, "request_id long, at string, body string")
         .selectExpr("request_id", "cast(at as timestamp) received_at", "body").coalesce(1)
         .write.mode("append").parquet(f"{workdir}/relay_requests.parquet"))
        got = relay.relay_dedup(spark, workdir, f"{workdir}/out")  # each call is a restart
    assert sorted(r["request_id"] for r in got.collect()) == [1, 2, 3, 4]


def test_monitor_survives_other_files_and_covers_rejected_dates(spark, sf0001, workdir):
    data = changed(spark, sf0001, f"{workdir}/data", "custody_lines",
                   lambda t: t.limit(3).withColumn("file_name", F.lit("other.txt")))
    assert break_monitor.streaming_break_monitor(spark, data, f"{workdir}/out").count() == 0
    spark.createDataFrame([(NAME, 1, "short")], "file_name string, line_no long, line string").write.mode("append").parquet(
        f"{data}/custody_lines.parquet")
    got = break_monitor.streaming_break_monitor(spark, data, f"{workdir}/out", DEFAULT_RULES)
    assert {r["as_of"] for r in got.select("as_of").distinct().collect()} == {DAY}
