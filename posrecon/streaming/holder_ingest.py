"""Continuous ingest of analytical holder files as their lines land.

Each micro-batch is processed with ``foreachBatch``.  A file's header and
trailer are its lowest and highest line numbers, which are only known once
the file is complete, so every file keeps in a small state table the lines
that are currently its first and last.  A batch's candidates are its own
lines plus the held lines of the same files; those strictly between the
file's lowest and highest line so far are emitted as detail lines, the two
extremes are held.  State is one or two short rows per file, and no file is
ever gathered in one task.

Every output of batch ``n`` is written under ``batch=n`` with overwrite, and
its state holds only the files it touched, by date, derived from what earlier
batches held for them; so a batch replayed after a failure gives the same rows, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrecon import schemas
from posrecon.session import job_dir
from posrecon.sinks.tables import read_if_there
from posrecon.sources import feeds
from posrecon.streaming.sources import table_stream


STATE_SCHEMA = T.StructType([*schemas.FEED_LINES.fields, T.StructField("batch", T.LongType()),
                             T.StructField("as_of", T.DateType())])
ROWS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("prefix", T.StringType()),
    T.StructField("as_of", T.DateType()), T.StructField("tax_id", T.StringType()), T.StructField("holder_name", T.StringType()),
    T.StructField("instrument_type", T.StringType()), T.StructField("instrument", T.StringType()),
    T.StructField("quantity", schemas.QTY),
])


def _held_lines(spark: SparkSession, state_root: str, batch_id: int, lines: DataFrame) -> DataFrame:
    """The lines held last for the files of ``lines``; only the dates of these files are read."""
    dates = [r["as_of"] for r in lines.select("as_of").distinct().collect()]
    state = (read_if_there(spark, STATE_SCHEMA, state_root)
             .where((F.col("batch") < batch_id) & F.col("as_of").isin(dates))
             .join(lines.select("file_name").distinct(), "file_name", "left_semi"))
    latest = state.groupBy("file_name").agg(F.max("batch").alias("batch"))
    return state.join(latest, ["file_name", "batch"]).select("file_name", "line_no", "line", "as_of")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Emit the detail lines a batch makes known, and hold each of its files' current first and last line."""
    state_root = f"{root}/state"
    lines = feeds.feed_files(batch, feeds.HOLDER).select("file_name", "line_no", "line", "as_of").persist()
    cand = lines.unionByName(_held_lines(spark, state_root, batch_id, lines)).dropDuplicates(["file_name", "line_no"])
    cand = cand.persist()
    try:
        marked = feeds.holder_lines_marked(cand)
        records = feeds.holder_records(marked.where("detail")).persist()
        feeds.readable(records).select(*feeds.HOLDER_COLUMNS).write.mode("overwrite").parquet(f"{root}/rows/batch={batch_id}")
        (feeds.rejected(records, feeds.HOLDER).select("feed", "file_name", "line_no", "reason", "line")
         .write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}"))
        (marked.where("NOT detail").select("file_name", "line_no", "line", "as_of")
         .write.mode("overwrite").partitionBy("as_of").parquet(f"{state_root}/batch={batch_id}"))
        records.unpersist()
    finally:
        cand.unpersist()
        lines.unpersist()


def streaming_holder_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest holder files as a stream; returns the typed rows once the input is drained."""
    root = out_dir or job_dir(spark, "streaming_holder_ingest", data_dir)
    src = table_stream(spark, data_dir, "holder_lines", schemas.FEED_LINES, max_files_per_trigger)
    q = (src.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, root))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return typed_rows(spark, root)


def typed_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_if_there(spark, ROWS_SCHEMA, f"{root}/rows").select(*feeds.HOLDER_COLUMNS)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine").select("feed", "file_name", "line_no", "reason", "line")
