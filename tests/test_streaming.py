"""Streams: exact base64 round trip, restarts that neither lose nor repeat rows, file splits."""

import base64

from pyspark.sql import functions as F

from posrecon import schemas
from posrecon.streaming import break_monitor, relay
from tests.helpers import bag


def test_relay_round_trip(spark, sf001, workdir):
    out = relay.relay_payloads(spark, sf001, out_dir=workdir)
    src = spark.read.parquet(f"{sf001}/relay_requests.parquet")
    assert out.count() == src.count()
    bodies = {r["request_id"]: r["body"] for r in src.collect()}
    for r in out.collect():
        assert "\n" not in r["message"] and "\r" not in r["message"]
        assert base64.b64decode(r["message"]).decode("utf-8") == bodies[r["request_id"]]


def test_relay_message_of_made_up_body(spark):
    # Made-up body for the test: non-ASCII, multi-line and longer than 57 bytes.
    body = "linha 1: cotação revisada — ajuste\r\nlinha 2:\tпривет 你好 " * 3
    got = spark.range(1).select(relay.relay_message(F.lit(body)).alias("m")).collect()[0]["m"]
    assert got == base64.b64encode(body.encode("utf-8")).decode("ascii")
    empty = spark.range(1).select(relay.relay_message(F.lit("")).alias("m")).collect()[0]["m"]
    assert empty == ""


def split_into_files(spark, src, name, dst, n, key):
    """Write a table as ``n`` parquet files into a landing folder, like deliveries arriving one by one."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    parts = df.withColumn("_part", F.abs(F.hash(key)) % n)
    for i in range(n):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(
            f"{dst}/{name}.parquet")
    return dst


def test_relay_restart_loses_and_repeats_nothing(spark, sf001, workdir):
    landing = f"{workdir}/landing"
    split_into_files(spark, sf001, "relay_requests", landing, 2, "request_id")
    out = f"{workdir}/out"
    first = relay.relay_payloads(spark, landing, out_dir=out).count()
    split_into_files(spark, sf001, "relay_requests", f"{workdir}/more", 1, "request_id")
    extra = spark.read.parquet(f"{workdir}/more/relay_requests.parquet")
    extra.limit(7).coalesce(1).write.mode("append").parquet(f"{landing}/relay_requests.parquet")
    second = relay.relay_payloads(spark, landing, out_dir=out).count()
    assert second == first + 7
    again = relay.relay_payloads(spark, landing, out_dir=out).count()
    assert again == second


def test_relay_dedup(spark, sf001, workdir):
    out = relay.relay_dedup(spark, sf001, out_dir=workdir)
    src = spark.read.parquet(f"{sf001}/relay_requests.parquet")
    assert out.count() == src.select("request_id").distinct().count()
    assert out.select("request_id").distinct().count() == out.count()


def test_dedup_in_another_time_zone(spark, workdir):
    # Made-up requests for the test: copies that carry another time, up to a day from the first delivery.
    table, out = f"{workdir}/in/relay_requests.parquet", f"{workdir}/out"
    batches = [["(1, '2026-11-18 02:15:00', 'a')"], ["(1, '2026-11-19 01:45:00', 'a')", "(2, '2026-11-01 00:00:00', 'late')"],
               ["(1, '2026-11-17 02:30:00', 'a')", "(2, '2026-11-01 23:59:00', 'late')"]]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for rows, other in zip(batches, ("America/Sao_Paulo", "America/Sao_Paulo", "Asia/Tokyo")):
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            new = spark.sql(f"SELECT CAST(c1 AS BIGINT) AS request_id, CAST(c2 AS TIMESTAMP) AS received_at, c3 AS body FROM VALUES {', '.join(rows)} AS t(c1, c2, c3)")
            new.coalesce(1).write.mode("append").parquet(table)
            spark.conf.set("spark.sql.session.timeZone", other)
            got = relay.relay_dedup(spark, f"{workdir}/in", out_dir=out).select("request_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(r[0] for r in got) == [1, 2]


def test_hourly_counts_cover_table(spark, sf001, workdir):
    out = relay.relay_hourly_counts(spark, sf001, out_dir=workdir)
    src = spark.read.parquet(f"{sf001}/relay_requests.parquet")
    want = (src.groupBy(F.window("received_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("request_id").alias("distinct_requests"),
                 F.sum(F.octet_length("body")).alias("body_bytes"))
            .select(F.col("w.start"), F.col("w.end"), "requests", "distinct_requests", "body_bytes"))
    assert bag(out.collect()) == bag(want.collect())


def ledger_on(spark, folder, day):
    return spark.read.parquet(f"{folder}/position_history.parquet").where(F.col("position_date") == F.lit(day).cast("date")).count()


def test_break_monitor_equals_batch(spark, sf0001, workdir):
    from posrecon.plans import daily
    landing = f"{workdir}/landing"
    for name in schemas.ALL_SCHEMAS:
        if name != "custody_lines":
            spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{landing}/{name}.parquet")
    split_into_files(spark, sf0001, "custody_lines", landing, 3, "file_name")
    other = [("99999_261121_DPOSICAOCUSTODIA_1.CETIP", 1, "of another participant")]  # a date with no other file
    spark.createDataFrame(other, schemas.FEED_LINES).write.mode("append").parquet(f"{landing}/custody_lines.parquet")
    out = break_monitor.streaming_break_monitor(spark, landing, out_dir=f"{workdir}/m", max_files_per_trigger=1)
    for d in out.select("as_of").distinct().collect():
        want = daily.instrument_reconciliation(spark, sf0001, as_of=d["as_of"])
        got = out.where(F.col("as_of") == d["as_of"]).drop("as_of")
        assert bag(got.collect()) == bag(want.collect())
    assert out.select("as_of").distinct().count() == 10 + (1 if ledger_on(spark, sf0001, "2026-11-21") else 0)
