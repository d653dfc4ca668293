"""Dated report tables published atomically per date.

Each run writes its reports into a folder of its own (``run_id``), partitioned
by ``as_of``; nothing is overwritten in place.  After all reports of a run are
written, one commit record per (as_of, report) is appended to a commit log.
Readers take, for each date, the reports of its latest committed run, so

* a date is visible completely or not at all: a run stopped before its commit
  is never read, and a rerun simply commits again;
* a rerun replaces every report of that date, and a report that became empty
  disappears, because the new run has no rows for it;
* a backfill knows which dates are already complete from the log alone.
"""

from __future__ import annotations

import datetime as _dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrecon.sinks.tables import new_run_id, read_if_there

COMMIT_SCHEMA = T.StructType([
    T.StructField("as_of", T.DateType()),
    T.StructField("report", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("published_on", T.DateType()),
])


@dataclass
class ReportStore:
    spark: SparkSession
    root: str

    @property
    def commit_path(self) -> str:
        return f"{self.root}/_commits"

    def report_path(self, report: str) -> str:
        return f"{self.root}/{report}"

    def commits(self) -> DataFrame:
        """Every commit record written so far (empty when none)."""
        return read_if_there(self.spark, COMMIT_SCHEMA, self.commit_path)

    def current(self) -> DataFrame:
        """For each date, the commit records of its latest committed run."""
        c = self.commits()
        latest = (c.groupBy("as_of")
                  .agg(F.max_by("run_id", F.struct("committed_at", "run_id")).alias("_run")))
        return (c.join(latest, "as_of")
                .where(F.col("run_id") == F.col("_run")).drop("_run"))

    def known_on(self, as_of: _dt.date, day: _dt.date) -> str | None:
        """The run whose reports of ``as_of`` were the published ones at the end of ``day``; None before the first."""
        published = F.coalesce("published_on", F.to_date("committed_at"))
        run = (self.commits().where((F.col("as_of") == F.lit(as_of)) & (published <= F.lit(day)))
               .agg(F.max_by("run_id", F.struct(published, "committed_at", "run_id")).alias("run_id")))
        return run.first()["run_id"]

    def write_run(self, reports: dict[str, DataFrame], dates: list[_dt.date], run_dates: dict,
                  published_on: _dt.date | None = None) -> DataFrame:
        """Write the reports of ``dates`` in one new run, then commit every (date, report).

        Each report must carry an ``as_of`` column.  Row counts come from the
        written files, so they count exactly what readers will see.
        ``published_on`` is the business date of the publication (default: today in UTC).
        """
        run_id = new_run_id()
        counts: dict[tuple, int] = {}

        def write(name: str, df: DataFrame) -> list:
            path = f"{self.report_path(name)}/run_id={run_id}"
            df.write.mode("errorifexists").partitionBy("as_of").parquet(path)
            written = self.spark.read.schema(df.schema).parquet(path)
            return [(r["as_of"], name, r["count"]) for r in written.groupBy("as_of").count().collect()]

        # The reports are independent Spark jobs; submitting them from threads
        # lets the scheduler overlap them instead of running them one by one.
        with ThreadPoolExecutor(max_workers=max(1, len(reports))) as pool:
            for part in pool.map(lambda kv: write(*kv), reports.items()):
                for d, name, n in part:
                    counts[(d, name)] = n
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(d, name, int(counts.get((d, name), 0)), run_id, run_dates[d], now, reports[name].schema.json(),
                 published_on or now.date())
                for d in dates for name in reports]
        structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, COMMIT_SCHEMA.fields)])
                   for r in rows]
        record = self.spark.range(1).select(F.inline(F.array(*structs))).coalesce(1)
        record.write.mode("append").parquet(self.commit_path)
        return self.commits().where(F.col("run_id") == run_id)

    def read_report(self, report: str, as_of: _dt.date | None = None) -> DataFrame:
        """Current rows of one report (of one date, or of every committed date)."""
        cur = self.current().where(F.col("report") == report)
        if as_of is not None:
            cur = cur.where(F.col("as_of") == F.lit(as_of))
        data = self._rows(report, cur)
        keys = cur.select("as_of", "run_id")
        return data.join(F.broadcast(keys), ["as_of", "run_id"], "left_semi").drop("run_id")

    def read_run(self, report: str, run_id: str) -> DataFrame:
        """Rows of one report as a committed run wrote them, whether or not later runs replaced them."""
        of_run = F.col("run_id") == run_id
        return self._rows(report, self.commits().where((F.col("report") == report) & of_run)).where(of_run).drop("run_id")

    def _rows(self, report: str, commits: DataFrame) -> DataFrame:
        """Rows of every run of a report, in the layout that the newest of ``commits`` had."""
        latest = commits.orderBy(F.col("committed_at").desc()).select("schema_json").limit(1).collect()
        if not latest:
            raise ValueError(f"no committed run of {report}")
        schema = T.StructType.fromJson(json.loads(latest[0]["schema_json"])).add("run_id", T.StringType())
        return self.spark.read.schema(schema).parquet(self.report_path(report))
