"""Lazy, schema-declared readers of the ledger tables and the feed line tables.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Schemas are
declared, never inferred, so a type drift in an extract fails at read time
instead of silently changing the arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from posrecon import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.ALL_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LedgerTables:
    """The manager's books: securities, their types, clients, persons and lots."""

    security_types: DataFrame
    securities: DataFrame
    portfolios: DataFrame
    persons: DataFrame
    position_history: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "LedgerTables":
        return cls(**{n: read_table(spark, root, n) for n in schemas.LEDGER_SCHEMAS})


@dataclass(frozen=True)
class FeedTables:
    """The custodian's delivered files, one row per text line."""

    custody_lines: DataFrame
    registry_lines: DataFrame
    holder_lines: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "FeedTables":
        return cls(**{n: read_table(spark, root, n) for n in schemas.FEED_TABLES})


@dataclass(frozen=True)
class Tables:
    ledger: LedgerTables
    feeds: FeedTables

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(LedgerTables.from_parquet(spark, root), FeedTables.from_parquet(spark, root))
