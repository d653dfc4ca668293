"""Reconciliation of a past date from stored tables alone.

The ledger and the typed feeds of the date are stored together under one
commit, with every security's maturity and price as they stood that day.  The
reports read nothing else, so later changes in the books cannot alter them.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon import schemas
from posrecon.plans import reports
from posrecon.plans.inputs import ReconInputs
from posrecon.plans.prices import versions
from posrecon.plans.snapshot import snapshot_tables
from posrecon.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from posrecon.scope import Scope
from posrecon.session import job_dir
from posrecon.sinks.tables import DatedTables
from posrecon.sources import feeds
from posrecon.sources.tables import FeedTables, LedgerTables, Tables, read_table

COLUMNS = {"instrument": "string", "tax_id": "string", "client_id": "bigint", "security_id": "bigint", "maturity_date": "date",
           "custodian_qty": schemas.QTY, "ledger_qty": schemas.QTY, "diff": schemas.DIFF, "nominal_price": schemas.PRICE,
           "notional": schemas.NOTIONAL}


def securities_on(securities: DataFrame, history: DataFrame, as_of: date) -> DataFrame:
    """``securities`` with maturity and price of the version in force on ``as_of``, where there is one."""
    day = F.lit(as_of)
    in_force = (versions(history).where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day)))
                .select("security_id", F.struct("maturity_date", "nominal_price").alias("_then")))
    then = lambda c: F.when(F.col("_then").isNull(), F.col(c)).otherwise(F.col("_then")[c]).alias(c)
    dated = ("maturity_date", "nominal_price")
    return (securities.join(in_force, "security_id", "left")
            .select(*[then(c) if c in dated else c for c in securities.columns]))


def feed_records(lines: FeedTables, as_of: date) -> dict[str, DataFrame]:
    """Every feed line of one date, typed or rejected, by the name of the input it becomes."""
    return {"custody_rows": feeds.custody_records(lines.custody_lines, [as_of]),
            "registry_rows": feeds.registry_records(lines.registry_lines, [as_of]),
            "manager_holder_rows": feeds.holder_records(feeds.holder_body(lines.holder_lines, [as_of]))}


def store_day(spark: SparkSession, data_dir: str, as_of: date, root: str) -> None:
    """Store the ledger and the feeds of ``as_of``; they replace what was stored for that date."""
    tables = Tables.from_parquet(spark, data_dir)
    ledger = {name: getattr(tables.ledger, name) for name in schemas.LEDGER_SCHEMAS}
    ledger["position_history"] = ledger["position_history"].where(F.col("position_date") == F.lit(as_of))
    ledger["securities"] = securities_on(ledger["securities"], read_table(spark, data_dir, "security_history"), as_of)
    dated = {name: df.withColumn("as_of", F.lit(as_of)) for name, df in ledger.items()}
    DatedTables(spark, root).publish({**dated, **feed_records(tables.feeds, as_of)}, [as_of])


def stored_inputs(spark: SparkSession, root: str, as_of: date, rules: Rules = DEFAULT_RULES) -> ReconInputs:
    """The inputs of a reconciliation of ``as_of``, judged on that day, from the stored tables."""
    store, no_lines = DatedTables(spark, root), spark.createDataFrame([], schemas.FEED_LINES)
    prefixes = {"custody_rows": F.col("prefix").isin(rules.manager_prefix, rules.funds_prefix), "registry_rows": F.lit(True),
                "manager_holder_rows": F.col("prefix") == rules.manager_prefix}
    parsed = {name: feeds.readable(store.read(name, typed.schema))
              .where((F.col("as_of") == F.lit(as_of)) & prefixes[name])
              for name, typed in feed_records(FeedTables(no_lines, no_lines, no_lines), as_of).items()}
    tables = Tables(LedgerTables(**snapshot_tables(spark, root, as_of)), FeedTables(no_lines, no_lines, no_lines))
    return ReconInputs(tables, Scope.day(as_of, as_of), rules, persist="checkpoint", parsed=parsed).prepare()


def all_rows(built: dict[str, DataFrame]) -> DataFrame:
    """The rows of all given reports in common columns, with the report's name."""
    out = []
    for name, rows in built.items():
        rows = rows.withColumnRenamed("quantity", "custodian_qty")
        own = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()]
        out.append(rows.select(F.lit(name).alias("report"), *own))
    return reduce(DataFrame.unionByName, out)


def stored_reports(spark: SparkSession, root: str, as_of: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All rows of the five reports of a stored date, in common columns."""
    inputs = stored_inputs(spark, root, as_of, rules)
    return all_rows({name: build(inputs) for name, build in reports.REPORTS.items()})


def snapshot_reconciliation(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
                            out_dir: str | None = None) -> DataFrame:
    """Store the ledger and the feeds of ``as_of`` and build that day's reports from what is stored."""
    root = out_dir or job_dir(spark, "stored_days", data_dir)
    store_day(spark, data_dir, as_of, root)
    return stored_reports(spark, root, as_of, rules)
