"""Raw feed files in a landing folder, read into the line-table shape.

Files arrive as ``<prefix>_<yyMMdd>_<kind>_<volume>.<ext>``, in one folder or
in a folder for each delivery date.  They are read in parallel and numbered
line by line.

Line numbers are exact and distributed: each file split is read by one task
in order, so a line's number is the number of lines in the file's earlier
splits plus its position within its split.  The lines are written once before
they are numbered, so both steps see the same splits.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posrecon import schemas
from posrecon.session import materialize
from posrecon.sources.feeds import FEEDS, FeedKind

BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def feed_glob(root: str, feed: FeedKind, prefix: str = "[0-9]*", as_of: date | None = None) -> str:
    stamp = as_of.strftime("%y%m%d") if as_of else "[0-9]*"
    return f"{root.rstrip('/')}/{prefix}_{stamp}_{feed.kind}_*{feed.extension}"


def read_files(spark: SparkSession, paths: list[str], encoding: str = "ISO-8859-1") -> DataFrame:
    """``path``, ``file_name``, ``line_no`` (1-based within the file) and ``line`` of raw text files.

    A line ends at LF or CR LF; every other character stays, and so do empty
    lines.  A CR that ends a file without an LF is part of the last line.
    """
    meta = F.col("_metadata")
    raw = materialize(spark.read.option("lineSep", "\n").text(paths).select(
        meta["file_path"].alias("path"), meta["file_name"].alias("file_name"), meta["file_size"].alias("_size"),
        meta["file_block_start"].alias("_split"), F.monotonically_increasing_id().alias("_id"),
        F.col("value").cast("binary").alias("_bytes")), "landing")
    splits = raw.groupBy("path", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id"), F.max("_size").alias("_size"),
        F.sum(F.octet_length("_bytes") + 1).alias("_read"))
    file = Window.partitionBy("path")
    before = file.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    read = F.sum("_read").over(file)
    # The reader drops a UTF-8 byte order mark: the lines and their ends are then shorter than the file.
    marked = read < F.col("_size")
    offsets = splits.select("path", "_split", "_first_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            marked.alias("_marked"),
                            F.when(read + F.when(marked, len(BYTE_ORDER_MARK)).otherwise(0) > F.col("_size"),
                                   F.sum("_n").over(file)).alias("_open_line"))
    number = F.col("_offset") + F.col("_id") - F.col("_first_id") + 1
    whole = F.when(F.col("_marked") & (number == 1), F.concat(F.lit(BYTE_ORDER_MARK), "_bytes")).otherwise(F.col("_bytes"))
    line = F.decode(whole, encoding)
    ends_in_cr = line.endswith("\r") & ~number.eqNullSafe(F.col("_open_line"))
    return (raw.drop("_size").join(offsets, ["path", "_split"])
            .select("path", "file_name", number.alias("line_no"),
                    F.when(ends_in_cr, F.substring(line, F.lit(1), F.char_length(line) - 1)).otherwise(line).alias("line")))


def read_feed_lines(spark: SparkSession, paths: list[str] | str, encoding: str = "ISO-8859-1") -> DataFrame:
    """``file_name``, ``line_no`` and ``line`` of raw text files with different names; see :func:`read_files`."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return spark.createDataFrame([], schemas.FEED_LINES)
    return read_files(spark, paths, encoding).drop("path")


def delivery_of(path: str) -> tuple[date, str] | None:
    """Delivery date and file name of a feed file in a dated folder; None for other files, such as unfinished uploads."""
    *_, day, name = unquote(path).rsplit("/", 2)
    if re.fullmatch(r"\d{4}-\d\d-\d\d", day) and any(re.match(feed.pattern, name) for feed in FEEDS):
        return date.fromisoformat(day), name
    return None


def delivered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of feed files in dated folders, with ``delivered``, the date of the folder.  ``paths`` may repeat a file name."""
    if not paths:
        return spark.createDataFrame([], schemas.FEED_LINES).withColumn("delivered", F.lit(None).cast("date"))
    day = F.regexp_extract("path", r"/(\d{4}-\d\d-\d\d)/[^/]*$", 1).cast("date")
    return read_files(spark, paths).select("file_name", "line_no", "line", day.alias("delivered"))


def listed_deliveries(spark: SparkSession, root: str) -> list[tuple[str, date, str]]:
    """File name, delivery date and path of all feed files under ``root/<delivery date>/``.

    Only the listing is used that Spark makes for every read.
    """
    paths = map(unquote, spark.read.option("recursiveFileLookup", "true").text(root).inputFiles())
    return [(found[1], found[0], path) for path in paths if (found := delivery_of(path))]


def deliveries(spark: SparkSession, root: str, choose: Callable = max, as_of: date | None = None) -> list[str]:
    """Paths of the feed files under ``root``, each file name as delivered last (``choose=min``: first).

    ``as_of`` takes the files of one date only.
    """
    stamp = as_of.strftime("%y%m%d") if as_of else ""
    chosen: dict[str, tuple[date, str]] = {}
    for name, day, path in listed_deliveries(spark, root):
        if name[6:].startswith(stamp):
            chosen[name] = choose(chosen.get(name, (day, path)), (day, path))
    return [path for _, path in chosen.values()]


def read_latest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all feed files in dated landing folders, redelivered files as delivered last."""
    return read_feed_lines(spark, deliveries(spark, root))


def land_feed_files(spark: SparkSession, paths: list[str] | str, out_path: str,
                    encoding: str = "ISO-8859-1") -> DataFrame:
    """Write raw files as a line table (Parquet).  The written table fixes the line numbers for reuse."""
    read_feed_lines(spark, paths, encoding).write.mode("append").parquet(out_path)
    return spark.read.parquet(out_path)
