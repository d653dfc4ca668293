"""A copy of the input tables without real names and tax ids, which reconciles like the original.

Suppliers and test systems get data with all its dirt: repeated lots, odd
spellings, unreadable lines.  Only people and funds cannot be recognised.
"""

from __future__ import annotations

import secrets
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon import schemas
from posrecon.functions.masking import mask_name, mask_tax_id
from posrecon.plans import reports
from posrecon.plans.inputs import ReconInputs
from posrecon.plans.stored_day import all_rows
from posrecon.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from posrecon.scope import Scope
from posrecon.session import run_dir
from posrecon.sources.tables import Tables, read_table

# Zero-based places of names and tax ids in the lines of each feed.
HOLDER_NAMES, HOLDER_TAX_ID = (2, 5), 4
REGISTRY_NAMES, REGISTRY_TAX_ID = (1,), 2


def mask_lines(lines: DataFrame, kept: Column, names: tuple[int, ...], tax_id: int, key: str) -> DataFrame:
    """Feed lines with masked names and tax ids, also in lines cut short; those where ``kept`` is true stay."""
    fields = F.split("line", ";", -1)

    def masked(field: Column, place: Column) -> Column:
        return (F.when(place == tax_id, mask_tax_id(field, key))
                .when(place.isin(*names), mask_name(field, key)).otherwise(field))

    line = F.when(F.coalesce(kept, F.lit(False)), F.col("line")).otherwise(F.array_join(F.transform(fields, masked), ";"))
    return lines.select("file_name", "line_no", line.alias("line"))


def mask_holder_lines(lines: DataFrame, key: str) -> DataFrame:
    """Holder file lines masked; each file's first and last line stay, unless they have all fields of a position."""
    ends = lines.groupBy("file_name").agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
    kept = F.col("line_no").isin(F.col("_first"), F.col("_last")) & (F.size(F.split("line", ";", -1)) < schemas.HOLDER_FIELDS)
    return mask_lines(lines.join(ends, "file_name", "left"), kept, HOLDER_NAMES, HOLDER_TAX_ID, key)


def masked_tables(spark: SparkSession, data_dir: str, key: str) -> dict[str, DataFrame]:
    """All rows of the eight input tables of a reconciliation, masked under ``key``."""
    tables = {name: read_table(spark, data_dir, name) for name in (*schemas.LEDGER_SCHEMAS, *schemas.FEED_TABLES)}
    name, tax_id = mask_name(F.col("name"), key), mask_tax_id(F.col("tax_id"), key)
    return {**tables,
            "persons": tables["persons"].withColumns({"name": name, "tax_id": tax_id}),
            "portfolios": tables["portfolios"].withColumn("name", name),
            "registry_lines": mask_lines(tables["registry_lines"], F.col("line_no") == 1, REGISTRY_NAMES, REGISTRY_TAX_ID, key),
            "holder_lines": mask_holder_lines(tables["holder_lines"], key)}


def write_masked_copy(spark: SparkSession, data_dir: str, out_dir: str, key: str) -> None:
    """Write the masked tables to ``out_dir`` in the layout of ``data_dir``, so that every query can read them."""
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda t: t[1].write.parquet(f"{out_dir}/{t[0]}.parquet"), masked_tables(spark, data_dir, key).items()))


def masked_reconciliation(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, key: str | None = None,
                          rules: Rules = DEFAULT_RULES, out_dir: str | None = None) -> DataFrame:
    """Write a masked copy and build the five reports of ``as_of`` from it, in common columns.

    They are the reports of the original tables with other tax ids.  Pass the
    same secret ``key`` to get the same masks again; without one, each copy
    has masks of its own that nobody can undo.
    """
    copy = out_dir or run_dir(spark, "masked_copies")
    write_masked_copy(spark, data_dir, copy, key or secrets.token_hex(32))
    inputs = ReconInputs(Tables.from_parquet(spark, copy), Scope.day(as_of), rules, persist="checkpoint").prepare()
    return all_rows({name: build(inputs) for name, build in reports.REPORTS.items()})
