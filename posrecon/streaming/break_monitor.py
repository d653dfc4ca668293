"""Instrument-level reconciliation kept up to date while custodian files stream in.

Each micro-batch adds its custody up per date and instrument and stores these
totals under the batch id (overwritten on replay, so a replayed batch is not
counted twice).  The dates of its files are then compared with the static ledger
from the totals of all batches, and their results are replaced.  No file is read
twice, and dates no batch touched are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrecon import schemas
from posrecon.operators import reconcile
from posrecon.plans.inputs import ReconInputs
from posrecon.rules import DEFAULT_RULES, Rules
from posrecon.scope import Scope
from posrecon.session import job_dir
from posrecon.sinks.tables import DatedTables, read_if_there
from posrecon.sources import feeds
from posrecon.sources.tables import Tables
from posrecon.streaming.sources import table_stream

RESULT_COLUMNS = ["as_of", "instrument", "custodian_qty", "ledger_qty", "diff"]
RESULT_SCHEMA = T.StructType([
    T.StructField("instrument", T.StringType()), T.StructField("custodian_qty", schemas.QTY),
    T.StructField("ledger_qty", schemas.QTY), T.StructField("diff", schemas.DIFF),
    T.StructField("as_of", T.DateType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("instrument", T.StringType()), T.StructField("custodian_qty", schemas.QTY),
    T.StructField("as_of", T.DateType()), T.StructField("batch", T.LongType()),
])


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, tables: Tables,
                  rules: Rules) -> None:
    """Store the batch's custody totals by date and reconcile the dates of its files again.

    Files of other prefixes hold nothing to compare, but their dates are reconciled too.
    """
    batch = batch.persist()
    dates = sorted(r["as_of"] for r in feeds.feed_files(batch, feeds.CUSTODY).select("as_of").distinct().collect())
    if not dates:
        return
    rows, _ = feeds.parse_custody(batch, dates, [rules.manager_prefix, rules.funds_prefix])
    inp = ReconInputs(tables, Scope(tuple(dates)), rules, parsed={"custody_rows": rows})
    inp.custodian_totals.write.mode("overwrite").partitionBy("as_of").parquet(f"{root}/totals/batch={batch_id}")
    batch.unpersist()
    stored = read_if_there(spark, TOTALS_SCHEMA, f"{root}/totals").where(F.col("as_of").isin(dates))
    keys = ["as_of", "instrument"]
    result = reconcile.reconcile(reconcile.totals(stored, keys, "custodian_qty", "custodian_qty"),
                                 reconcile.totals(inp.ledger_positions, keys, out="ledger_qty"), keys)
    DatedTables(spark, root).publish({"result": result.select(*RESULT_COLUMNS)}, dates)


def streaming_break_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream custody files and keep per-date instrument reconciliation current; returns the result table."""
    root = out_dir or job_dir(spark, "streaming_break_monitor", data_dir, rules)
    tables = Tables.from_parquet(spark, data_dir)
    src = table_stream(spark, data_dir, "custody_lines", schemas.FEED_LINES, max_files_per_trigger)
    q = (src.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, root, tables, rules))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return DatedTables(spark, root).read("result", RESULT_SCHEMA).select(*RESULT_COLUMNS)
