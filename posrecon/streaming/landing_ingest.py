"""Continuous intake of raw custodian files from dated landing folders.

The stream only notices new files.  Each batch reads its files in parallel, with
exact line numbers, writes their typed and rejected lines into folders of its own
and then appends the files to a delivery log.  Readers take each file name as
delivered last according to the log, so a redelivery replaces the earlier rows
without touching them, an older delivery that comes late changes nothing, and
what a stopped batch left behind is never seen.
"""

from __future__ import annotations

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrecon.sinks.tables import new_run_id, read_if_there
from posrecon.sources import feeds
from posrecon.sources.landing import delivered_lines, delivery_of, listed_deliveries

LOG_SCHEMA = "run_id string, file_name string, delivered date, as_of date, lines long, typed long, rejected long"
LOG_COLUMNS = ["file_name", "delivered", "as_of", "lines", "typed", "rejected"]
FILE = ["file_name", "delivered"]
# Columns that Spark gives for whole files.
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def _records(lines: DataFrame) -> dict[feeds.FeedKind, DataFrame]:
    return {feeds.CUSTODY: feeds.custody_records(lines), feeds.REGISTRY: feeds.registry_records(lines),
            feeds.HOLDER: feeds.holder_records(feeds.holder_body(lines))}


def take_in(spark: SparkSession, files: list[tuple[date, str, str]], root: str) -> None:
    """Store the lines of files (delivery date, name, path) and log the deliveries, empty ones too."""
    run_id = new_run_id()
    lines = delivered_lines(spark, [path for _, _, path in files]).persist()
    try:
        counts = lines.groupBy(*FILE).agg(F.count("*").alias("lines"))
        judged = None
        for feed, records in _records(lines).items():
            path = f"{root}/{feed.name}/run_id={run_id}"
            records.write.parquet(path)
            part = spark.read.schema(records.schema).parquet(path).select(*FILE, "reason")
            judged = part if judged is None else judged.unionByName(part)
        judged = judged.groupBy(*FILE).agg(F.count_if(F.col("reason").isNull()).alias("typed"), F.count("reason").alias("rejected"))
        named = spark.createDataFrame([(name, day) for day, name, _ in files], "file_name string, delivered date")
        as_of = F.try_to_date(F.concat(F.lit("20"), F.substring("file_name", 7, 6)), "yyyyMMdd")
        log = named.join(counts, FILE, "left").join(judged, FILE, "left").fillna(0)
        (log.select(F.lit(run_id).alias("run_id"), *FILE, as_of.alias("as_of"), "lines", "typed", "rejected")
         .coalesce(1).write.mode("append").parquet(f"{root}/deliveries"))
    finally:
        lines.unpersist()


def _logged(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery, with ``current`` for the last of each file name.

    A batch that was taken in twice around a restart is logged twice; its later run counts.
    """
    log = read_if_there(spark, T.StructType.fromDDL(LOG_SCHEMA), f"{root}/deliveries")
    log = log.groupBy(*FILE).agg(F.max_by(F.struct(*[c for c in log.columns if c not in FILE]), "run_id").alias("_")).select(*FILE, "_.*")
    last = F.max("delivered").over(Window.partitionBy("file_name"))
    return log.withColumn("current", F.col("delivered") == last)


def delivery_log(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery taken in: its lines, how many are typed and rejected, and whether it is the current one."""
    return _logged(spark, root).select(*LOG_COLUMNS, "current")


def stored_records(spark: SparkSession, root: str, feed: feeds.FeedKind) -> DataFrame:
    """Lines of the current deliveries of one feed; ``reason`` is filled for those that cannot be read."""
    kind = _records(delivered_lines(spark, []))[feed].schema
    rows = read_if_there(spark, T.StructType([*kind.fields, T.StructField("run_id", T.StringType())]), f"{root}/{feed.name}")
    current = _logged(spark, root).where("current").select(*FILE, "run_id")
    return rows.join(current, [*FILE, "run_id"], "left_semi").drop("run_id")


def not_taken_in(spark: SparkSession, landing: str, root: str) -> list[tuple[date, str, str]]:
    """Files that have landed but are not in the log.

    Streams pass over empty files, so these are found by name.  A file that has
    just landed may be among them; the stream then takes it in once more, which changes nothing.
    """
    landed = spark.createDataFrame([(day, name, path) for name, day, path in listed_deliveries(spark, landing)],
                                   "delivered date, file_name string, path string")
    return [tuple(r) for r in landed.join(_logged(spark, root), FILE, "left_anti").select("delivered", "file_name", "path").collect()]


def ingest_landing(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all files that have landed since the last call; returns the delivery log.

    ``landing`` holds a folder per delivery date, ``root`` the tables and the stream's checkpoint.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        paths = [unquote(r["path"]) for r in batch.select("path").collect()]  # the names only; contents are not read here
        files = [(*found, path) for path in paths if (found := delivery_of(path))]
        if files:
            take_in(spark, files, root)

    (reader.load(landing).select("path").writeStream.foreachBatch(process)
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    if unseen := not_taken_in(spark, landing, root):
        take_in(spark, unseen, root)
    return delivery_log(spark, root)
