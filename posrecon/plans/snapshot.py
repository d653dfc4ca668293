"""Dated snapshot of the ledger tables.

Later runs and reruns of a date read the snapshot instead of the live
database, so their results do not move when the books change.  The day's
lots and full copies of the reference tables are written under ``as_of``; a
rerun replaces that date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrecon import schemas
from posrecon.rules import DEFAULT_AS_OF
from posrecon.session import job_dir
from posrecon.sinks.tables import DatedTables
from posrecon.sources.ledger import scan_ledger_table

SNAPSHOT_TABLES = ("position_history", "securities", "security_types", "portfolios", "persons")


def date_predicate(source: str, column: str, d: date) -> str:
    """``column = d`` in the source's dialect; JDBC date escapes are understood by every driver."""
    if source.startswith("jdbc:"):
        return f"{column} = {{d '{d.isoformat()}'}}"
    return f"{column} = DATE '{d.isoformat()}'"


def ledger_snapshot(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, source: str | None = None,
                    out_dir: str | None = None, num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Write the ledger for ``as_of`` under that date; one row per table with its row count.

    ``source`` defaults to the Parquet extracts in ``data_dir``; a JDBC URL
    reads the database, splitting the lots by client id range.
    """
    src = source or data_dir
    store = DatedTables(spark, out_dir or job_dir(spark, "ledger_snapshot", src))
    tables = {}
    for name in SNAPSHOT_TABLES:
        if name == "position_history":
            where = date_predicate(src, "position_date", as_of)
            df = scan_ledger_table(spark, src, name, where, "client_id", num_partitions, properties)
        else:
            df = scan_ledger_table(spark, src, name, properties=properties)
        tables[name] = df.withColumn("as_of", F.lit(as_of))
    store.publish(tables, [as_of])
    out = None
    for name, df in snapshot_tables(spark, store.root, as_of).items():
        count = df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = count if out is None else out.unionByName(count)
    return out


def snapshot_tables(spark: SparkSession, root: str, as_of: date) -> dict[str, DataFrame]:
    """The snapshot of one date, as DataFrames with the ledger's declared columns."""
    out = {}
    for name in SNAPSHOT_TABLES:
        schema = schemas.LEDGER_SCHEMAS[name]
        dated = T.StructType([*schema.fields, T.StructField("as_of", T.DateType())])
        out[name] = (DatedTables(spark, root).read(name, dated).where(F.col("as_of") == F.lit(as_of))
                     .select(*schema.fieldNames()))
    return out
