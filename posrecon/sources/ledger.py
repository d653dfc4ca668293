"""Ledger reads from a database over JDBC or from Parquet extracts, with declared schemas.

Over JDBC a large table is read in parallel: the key range is split into
``num_partitions`` strides, one query each, and filters such as the snapshot
date are sent to the database.  Parquet extracts are read with the same
declared schema, in parallel by file splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon import schemas


def _jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, where: str | None,
                 properties: dict) -> tuple[int, int] | None:
    cond = f" WHERE {where}" if where else ""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}{cond}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).collect()[0]
    if row[0] is None:
        return None
    return int(row[0]), int(row[1])


def scan_ledger_table(spark: SparkSession, source: str, table: str, where: str | None = None,
                      partition_column: str | None = None, num_partitions: int = 8,
                      properties: dict | None = None) -> DataFrame:
    """Read one ledger table with its declared column names and types.

    ``source`` is a JDBC URL or a folder of Parquet extracts.  ``where`` is a
    SQL predicate evaluated by the source (for JDBC, inside the database).
    """
    schema = schemas.LEDGER_SCHEMAS[table]
    cols = [f.name for f in schema.fields]
    if source.startswith("jdbc:"):
        props = dict(properties or {})
        query = f"(SELECT {', '.join(cols)} FROM {table}{' WHERE ' + where if where else ''}) src"
        bounds = (_jdbc_bounds(spark, source, table, partition_column, where, props)
                  if partition_column else None)
        if bounds is not None and num_partitions > 1:
            df = spark.read.jdbc(source, query, column=partition_column, lowerBound=bounds[0],
                                 upperBound=bounds[1] + 1, numPartitions=num_partitions, properties=props)
        else:
            df = spark.read.jdbc(source, query, properties=props)
        df = df.toDF(*[c.lower() for c in df.columns])
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    df = spark.read.schema(schema).parquet(f"{source.rstrip('/')}/{table}.parquet")
    return df.where(where) if where else df
