"""Relay of incoming request bodies to an outbox, as restartable streams.

Each body is relayed unparsed, as the standard base64 of its UTF-8 bytes on
one line.  The sinks are append-only Parquet outboxes whose commit log,
together with the checkpoint, makes a restart neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrecon import schemas
from posrecon.session import job_dir
from posrecon.sinks.tables import read_if_there
from posrecon.streaming.sources import table_stream

OUTBOX_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
])

DEDUP_SCHEMA = T.StructType([*OUTBOX_SCHEMA.fields, T.StructField("batch", T.LongType()),
                             T.StructField("day", T.DateType())])

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("requests", T.LongType()),
    T.StructField("distinct_requests", T.LongType()),
    T.StructField("body_bytes", T.LongType()),
])

# How long redelivered copies are remembered, and how late a row may arrive
# and still count in its hour.
DEDUP_HORIZON = "24 hours"
LATENESS = "12 hours"


def relay_message(body: Column | str) -> Column:
    """Standard base64 of the UTF-8 bytes, on one line (Spark wraps long output)."""
    b = F.col(body) if isinstance(body, str) else body
    return F.regexp_replace(F.base64(F.encode(b, "UTF-8")), "[\\r\\n]", "")


def _run(query) -> None:
    query.awaitTermination()


def _append(df: DataFrame, root: str, available_now: bool = True):
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{root}/checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(f"{root}/outbox")


def relay_stream(src: DataFrame) -> DataFrame:
    return src.select("request_id", "received_at", relay_message("body").alias("message"))


def relay_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Relay every request, copies included, and return the outbox after the input is drained."""
    root = out_dir or job_dir(spark, "relay_payloads", data_dir)
    src = table_stream(spark, data_dir, "relay_requests", schemas.RELAY_REQUESTS, max_files_per_trigger)
    _run(_append(relay_stream(src), root))
    return spark.read.schema(OUTBOX_SCHEMA).parquet(f"{root}/outbox")


def relay_new(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Append the requests of a batch that the outbox does not hold yet.

    The outbox is the memory.  A copy is received within the dedup horizon of the
    first delivery, so only the days around each of the batch's requests are
    searched, one more on either side in case the session's time zone has
    changed.  Late first deliveries are kept.  A replayed batch overwrites its own folder.
    """
    first = (relay_stream(batch).groupBy("request_id")
             .agg(F.min(F.struct("received_at", "message")).alias("m")).select("request_id", "m.*"))
    horizon = F.expr(f"INTERVAL {DEDUP_HORIZON}")
    around = F.sequence(F.date_sub(F.to_date(F.col("received_at") - horizon), 1), F.date_add(F.to_date(F.col("received_at") + horizon), 1))
    days = [r[0] for r in batch.select(F.explode(around)).distinct().collect()]
    sent = read_if_there(spark, DEDUP_SCHEMA, f"{root}/outbox").where((F.col("batch") != batch_id) & F.col("day").isin(days))
    (first.join(sent.select("request_id"), "request_id", "left_anti").withColumn("day", F.to_date("received_at"))
     .write.mode("overwrite").partitionBy("day").parquet(f"{root}/outbox/batch={batch_id}"))


def relay_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Relay each request id once, dropping redelivered copies."""
    root = out_dir or job_dir(spark, "relay_dedup", data_dir)
    src = table_stream(spark, data_dir, "relay_requests", schemas.RELAY_REQUESTS, max_files_per_trigger)
    _run(src.writeStream.foreachBatch(lambda df, batch_id: relay_new(spark, df, batch_id, root))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return read_if_there(spark, DEDUP_SCHEMA, f"{root}/outbox").select(*OUTBOX_SCHEMA.fieldNames())


def _hourly(df: DataFrame) -> DataFrame:
    """Requests, distinct ids and bytes per hour: a per-(hour, id) count, then a per-hour sum."""
    per_id = (df.groupBy(F.window("received_at", "1 hour").alias("window"), "request_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.octet_length("body")).alias("_bytes")))
    hourly = (per_id.groupBy(F.window(F.window_time("window"), "1 hour").alias("w"))
              .agg(F.sum("_n").alias("requests"), F.count(F.lit(1)).alias("distinct_requests"),
                   F.sum("_bytes").alias("body_bytes")))
    return hourly.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         F.col("requests").cast("bigint"), F.col("distinct_requests").cast("bigint"),
                         F.coalesce("body_bytes", F.lit(0)).cast("bigint").alias("body_bytes"))


def hourly_stream(src: DataFrame) -> DataFrame:
    """Hourly counts emitted once final: a window closes 12 hours of event time after its end."""
    return _hourly(src.withWatermark("received_at", LATENESS))


def relay_hourly_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly request counts and bytes; windows still open when the input ends are completed.

    The stream appends each hour once it is final.  Hours within the lateness
    allowance of the end of the input cannot be final yet; they are computed
    from the source rows of those hours only, so the result covers the table.
    """
    root = out_dir or job_dir(spark, "relay_hourly_counts", data_dir)
    src = table_stream(spark, data_dir, "relay_requests", schemas.RELAY_REQUESTS, max_files_per_trigger)
    _run(_append(hourly_stream(src), root))
    final = spark.read.schema(HOURLY_SCHEMA).parquet(f"{root}/outbox")
    static = spark.read.schema(schemas.RELAY_REQUESTS).parquet(f"{data_dir.rstrip('/')}/relay_requests.parquet")
    open_hours = (_hourly(static.where(F.col("received_at") >= final.agg(F.max("window_end")).scalar())
                          if final.take(1) else static)
                  .join(final.select("window_start"), "window_start", "left_anti"))
    return final.unionByName(open_hours)
