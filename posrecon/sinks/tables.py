"""Dated tables that are replaced date by date, without ever rewriting a file.

Each run writes its tables into folders of its own and then appends one record
to a commit log, which names the dates the run stands for.  Readers take each
date from the latest run that covers it.  So a rerun that leaves a date without
rows empties that date, a run that stopped half-way is never seen, and a
DataFrame read before a rerun keeps its files.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("dates", T.ArrayType(T.DateType())),
])


def new_run_id() -> str:
    return "run" + _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + uuid.uuid4().hex[:8]


def read_if_there(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The Parquet rows of ``path``, or none when nothing has been written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass
class DatedTables:
    """Tables under one root that are published together; each has an ``as_of`` column."""
    spark: SparkSession
    root: str

    def publish(self, tables: dict[str, DataFrame], dates: Iterable[_dt.date] | None = None,
                partition_by: Iterable[str] = ("as_of",)) -> str:
        """Write ``tables`` as the new content of ``dates``, or of every date when None; returns the run's id."""
        run_id = new_run_id()

        def write(item: tuple[str, DataFrame]) -> None:
            name, df = item
            df.write.partitionBy(*partition_by).parquet(f"{self.root}/{name}/run_id={run_id}")

        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            list(pool.map(write, tables.items()))
        own = F.lit(None) if dates is None else F.array(*[F.lit(d) for d in dates])
        record = self.spark.range(1).select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("committed_at"),
                                            own.cast("array<date>").alias("dates"))
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_runs")
        return run_id

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Current rows of one table; the conditions prune folders, so other runs are not read."""
        runs = read_if_there(self.spark, RUN_SCHEMA, f"{self.root}/_runs").collect()
        replaced: set[_dt.date] = set()
        current = F.lit(False)
        for run in sorted(runs, key=lambda r: (r["committed_at"], r["run_id"]), reverse=True):
            of_run = F.col("run_id") == run["run_id"]
            if run["dates"] is None:
                current = current | (of_run & ~F.col("as_of").isin(sorted(replaced)) if replaced else of_run)
                break
            if own := set(run["dates"]) - replaced:
                current = current | (of_run & F.col("as_of").isin(sorted(own)))
                replaced |= own
        with_run = T.StructType([*schema.fields, T.StructField("run_id", T.StringType())])
        return read_if_there(self.spark, with_run, f"{self.root}/{name}").where(current).select(*schema.fieldNames())
