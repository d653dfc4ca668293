"""Export of the daily reports as ';'-separated text, one file per report and date, for spreadsheet users.

A run writes its files into a folder of its own and then publishes the list of
them, so a date's file set is replaced whole: a report that is empty now has no
file in the list, and files that someone is reading stay.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrecon.functions.scalar import business_days
from posrecon.plans.daily import render_report
from posrecon.plans.daily_job import build_reports, fail_on, missing_feeds
from posrecon.plans.inputs import ReconInputs
from posrecon.rules import DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF, DEFAULT_RULES, Rules
from posrecon.scope import Scope
from posrecon.session import job_dir, materialize
from posrecon.sinks.tables import DatedTables, new_run_id
from posrecon.sources.tables import Tables

FILES_SCHEMA = T.StructType([T.StructField("as_of", T.DateType()), T.StructField("report", T.StringType()),
                             T.StructField("folder", T.StringType())])


def quoted(field: Column) -> Column:
    """A field as it stands in a record: in quotes only if it holds a separator, a quote or a line end."""
    return F.when(field.rlike('[;"\r\n]'), F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(field)


def report_records(name: str, rows: DataFrame) -> DataFrame:
    """A header record for every date of a report and a record for each of its rows."""
    columns = [c for c in rows.columns if c != "as_of"]
    order = [F.col(c) if c in columns else F.lit(None).cast(kind).alias(c) for c, kind in (("instrument", "string"), ("client_id", "long"))]
    text = render_report(rows.select(*columns, *[c.alias(f"_{i}") for i, c in enumerate(order)], F.col("as_of").alias("_as_of")),
                         keep=["_0", "_1", "_as_of"])
    body = text.select(F.col("_as_of").alias("as_of"), F.lit(False).alias("is_header"),
                       F.concat_ws(";", *[quoted(F.col(c)) for c in columns]).alias("record"), "_0", "_1")
    header = rows.select("as_of").distinct().select("as_of", F.lit(True).alias("is_header"), F.lit(";".join(columns)).alias("record"))
    return body.unionByName(header, allowMissingColumns=True).withColumn("report", F.lit(name))


def export_reports(reports: dict[str, DataFrame], dates: list[date], root: str) -> DataFrame:
    """Write ``reports`` as text files, which become the file sets of ``dates``; returns all records.

    Records are in order of instrument and client.
    """
    records = materialize(reduce(DataFrame.unionByName, [report_records(n, df) for n, df in reports.items()]), "export")
    spark, folder = records.sparkSession, f"{root}/text/{new_run_id()}"
    # A report name that may be null would be sorted again on writing, which loses the order of the records.
    (records.withColumn("report", F.coalesce("report", F.lit(""))).repartition("as_of", "report")
     .sortWithinPartitions("as_of", "report", F.desc("is_header"), "_0", "_1")
     .select("as_of", "report", "record").write.partitionBy("as_of", "report").text(folder))
    written = records.where("is_header").select("as_of", "report", F.concat(
        F.lit(f"{folder}/as_of="), F.col("as_of").cast("string"), F.lit("/report="), F.col("report")).alias("folder"))
    DatedTables(spark, root).publish({"files": written}, dates)
    return records.select("as_of", "report", "is_header", "record")


def exported_files(spark: SparkSession, root: str) -> DataFrame:
    """The current file set of every date: as_of, report and the folder that holds the report's one file."""
    return DatedTables(spark, root).read("files", FILES_SCHEMA)


def report_export_csv(spark: SparkSession, data_dir: str, first: date = DEFAULT_FIRST_AS_OF, last: date = DEFAULT_LAST_AS_OF,
                      rules: Rules = DEFAULT_RULES, out_dir: str | None = None) -> DataFrame:
    """Reconcile every business day of the span and export its five reports; one row per record written."""
    dates, tables = business_days(first, last), Tables.from_parquet(spark, data_dir)
    fail_on(missing_feeds(tables, dates, rules))
    inp = ReconInputs(tables, Scope(tuple(dates)), rules, persist="checkpoint").prepare()
    return export_reports(build_reports(inp), dates, out_dir or job_dir(spark, "export", data_dir, rules))
