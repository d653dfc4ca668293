"""Parsing of the custodian's feeds from line tables into typed rows.

A feed line table has one row per text line: ``file_name``, ``line_no``
(1-based within the file) and ``line``.  Three feeds are recognised by file
name, ``<prefix>_<yyMMdd>_<kind>_<volume>.<ext>``:

* custody  ``DPOSICAOCUSTODIA`` / ``.CETIP``, no header, 14 fields;
* holder   ``DPOSCUSTANALITICO`` / ``.SIC``, header and trailer, 21 fields;
* registry ``DDADOS`` / ``.CETIP21-SAP``, header, at least 4 fields.

Every field is read as a string and typed by explicit expressions.  Lines that
cannot be read are not dropped silently: each parser also returns a
quarantine of the rejected lines with a reason.  Files whose names match no
feed are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posrecon import schemas
from posrecon.functions.scalar import (
    clean_tax_id,
    compact_date,
    null_if_empty,
    parse_decimal_comma,
    strip_ws,
)


@dataclass(frozen=True)
class FeedKind:
    name: str
    kind: str
    extension: str
    min_fields: int
    quantity_field: int | None = None

    @property
    def pattern(self) -> str:
        ext = self.extension.replace(".", r"\.")
        return rf"^([0-9]{{5}})_([0-9]{{6}})_{self.kind}_([0-9]+){ext}$"


CUSTODY = FeedKind("custody", "DPOSICAOCUSTODIA", ".CETIP", schemas.CUSTODY_FIELDS, 13)
HOLDER = FeedKind("holder", "DPOSCUSTANALITICO", ".SIC", schemas.HOLDER_FIELDS, 11)
REGISTRY = FeedKind("registry", "DDADOS", ".CETIP21-SAP", schemas.REGISTRY_FIELDS)
FEEDS = (CUSTODY, HOLDER, REGISTRY)

QUARANTINE_COLUMNS = ("feed", "file_name", "line_no", "reason", "line")


def file_name_filter(feed: FeedKind, dates: Iterable[date] | None = None,
                     prefixes: Iterable[str] | None = None) -> Column | None:
    """A ``startswith`` predicate on file names that Parquet can push down.

    It only narrows the scan; the full name pattern is still checked.
    """
    if dates is None:
        return None
    dates = list(dates)
    prefixes = list(prefixes) if prefixes is not None else None
    preds = []
    for d in dates:
        stamp = d.strftime("%y%m%d")
        if prefixes:
            preds += [F.col("file_name").startswith(f"{p}_{stamp}_{feed.kind}_") for p in prefixes]
        else:
            preds.append(F.col("file_name").contains(f"_{stamp}_{feed.kind}_"))
    if not preds:
        return F.lit(False)
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def feed_files(lines: DataFrame, feed: FeedKind, dates: Iterable[date] | None = None,
               prefixes: Iterable[str] | None = None) -> DataFrame:
    """Lines of the files of one feed, with ``prefix``, ``as_of`` and ``volume`` read from the file name.

    With dates given, a name predicate narrows the scan first and reaches Parquet.
    """
    name = F.col("file_name")
    part = lambda n: F.regexp_extract(name, feed.pattern, n)
    pre = file_name_filter(feed, dates, prefixes)
    lines = lines.where(name.contains(f"_{feed.kind}_"))
    if pre is not None:
        lines = lines.where(pre)
    files = (lines.where(name.rlike(feed.pattern))
             .withColumn("prefix", F.substring(name, 1, 5))
             .withColumn("as_of", F.try_to_date(F.concat(F.lit("20"), F.substring(name, 7, 6)), "yyyyMMdd"))
             .withColumn("volume", part(3).try_cast("int"))
             .where(F.col("as_of").isNotNull()))
    if dates is not None:
        files = files.where(F.col("as_of").isin(list(dates)))
    if prefixes is not None:
        files = files.where(F.col("prefix").isin(list(prefixes)))
    return files


def _fields(line: Column) -> Column:
    return F.split(line, ";", -1)


def _field(n: int) -> Column:
    return F.get(F.col("_f"), n)


def _text(n: int) -> Column:
    """Field ``n`` with surrounding white space removed, empty as NULL."""
    return null_if_empty(strip_ws(_field(n)))


def reject_reason(feed: FeedKind) -> Column:
    """Why ``line`` cannot be read, else NULL.

    A quantity is readable when it is empty or decimal-comma text that fits the quantity type.
    """
    fields = _fields(F.col("line"))
    reason = F.when(F.size(fields) < feed.min_fields, F.lit("too_few_fields"))
    if feed.quantity_field is None:
        return reason
    text = F.get(fields, feed.quantity_field)
    return reason.when((text != "") & parse_decimal_comma(text).isNull(), F.lit("bad_quantity"))


def _file_keys(lines: DataFrame) -> list[str]:
    """What tells the files of a line table apart: the name, and the delivery date where there is one."""
    return [c for c in ("file_name", "delivered") if c in lines.columns]


def _records(lines: DataFrame, feed: FeedKind, columns: list[Column]) -> DataFrame:
    """Typed columns of every line, with ``reason`` and ``line`` filled for those that cannot be read."""
    parsed = lines.withColumn("_f", _fields(F.col("line"))).withColumn("reason", reject_reason(feed))
    return parsed.select(*_file_keys(lines), "line_no", "prefix", "as_of", "volume", *columns, "reason",
                         F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"))


def readable(records: DataFrame) -> DataFrame:
    """Typed rows of the lines that can be read."""
    return records.where(F.col("reason").isNull()).drop("reason", "line")


def rejected(records: DataFrame, feed: FeedKind) -> DataFrame:
    """The lines that cannot be read, with the reason."""
    return (records.where(F.col("reason").isNotNull())
            .select(F.lit(feed.name).alias("feed"), "file_name", "line_no", "reason", "line", "prefix", "as_of"))


def custody_records(lines: DataFrame, dates: Iterable[date] | None = None,
                    prefixes: Iterable[str] | None = None) -> DataFrame:
    """Every line of the custodian position files, typed or rejected.

    Keeps fields 0 short name, 1 account, 3 instrument type, 4 instrument,
    8 issue date, 9 maturity, 13 quantity.
    """
    return _records(feed_files(lines, CUSTODY, dates, prefixes), CUSTODY, [
        _text(0).alias("short_name"),
        _text(1).alias("account"),
        _text(3).alias("instrument_type"),
        _text(4).alias("instrument"),
        compact_date(strip_ws(_field(8))).alias("issue_date"),
        compact_date(strip_ws(_field(9))).alias("maturity_date"),
        parse_decimal_comma(_field(13)).alias("quantity"),
    ])


def holder_lines_marked(lines: DataFrame, dates: Iterable[date] | None = None,
                        prefixes: Iterable[str] | None = None) -> DataFrame:
    """Lines of the analytical holder files; ``detail`` is false for each file's first and last line.

    File names are read once per file: its few columns are told to every line, and lines are not moved.
    """
    keys = _file_keys(lines)
    named = file_name_filter(HOLDER, dates, prefixes)
    lines = lines.where(F.col("file_name").contains(f"_{HOLDER.kind}_") if named is None else named)
    bounds = (lines.groupBy(*keys)
              .agg(F.min("line_no").alias("_first_no"), F.max("line_no").alias("_last_no")))
    return (lines.drop("prefix", "as_of", "volume").join(F.broadcast(feed_files(bounds, HOLDER, dates, prefixes)), keys)
            .withColumn("detail", (F.col("line_no") > F.col("_first_no")) & (F.col("line_no") < F.col("_last_no")))
            .drop("_first_no", "_last_no"))


def holder_body(lines: DataFrame, dates: Iterable[date] | None = None,
                prefixes: Iterable[str] | None = None) -> DataFrame:
    """Holder file lines other than each file's first and last line."""
    return holder_lines_marked(lines, dates, prefixes).where("detail").drop("detail")


def holder_records(body: DataFrame) -> DataFrame:
    """Every holder detail line (header and trailer already removed), typed or rejected.

    Keeps 4 tax id (cleaned), 5 holder name, 7 type, 8 instrument, 11 quantity;
    1 client account is kept for holder linkage.
    """
    return _records(body, HOLDER, [
        clean_tax_id(_field(4)).alias("tax_id"),
        _text(5).alias("holder_name"),
        _text(7).alias("instrument_type"),
        _text(8).alias("instrument"),
        parse_decimal_comma(_field(11)).alias("quantity"),
        _text(1).alias("client_account"),
        _field(4).alias("raw_tax_id"),
    ])


def registry_records(lines: DataFrame, dates: Iterable[date] | None = None,
                     prefixes: Iterable[str] | None = None) -> DataFrame:
    """Every line of the fund registry files but the headers, typed (raw and cleaned tax ids) or rejected.

    Nothing is deduplicated here.
    """
    return _records(feed_files(lines, REGISTRY, dates, prefixes).where(F.col("line_no") != 1), REGISTRY, [
        _text(0).alias("account"),
        _text(1).alias("name"),
        _field(2).alias("raw_tax_id"),
        clean_tax_id(_field(2)).alias("tax_id"),
        _text(3).alias("short_name"),
    ])


def _both(records: DataFrame, feed: FeedKind) -> tuple[DataFrame, DataFrame]:
    return readable(records), rejected(records, feed)


def parse_custody(lines: DataFrame, dates: Iterable[date] | None = None,
                  prefixes: Iterable[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Custodian position files to typed rows and a quarantine."""
    return _both(custody_records(lines, dates, prefixes), CUSTODY)


def parse_holder(lines: DataFrame, dates: Iterable[date] | None = None,
                 prefixes: Iterable[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Analytical holder files to typed holder positions and a quarantine."""
    return parse_holder_body(holder_body(lines, dates, prefixes))


def parse_holder_body(body: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantine of holder detail lines (header and trailer already removed)."""
    return _both(holder_records(body), HOLDER)


def parse_registry(lines: DataFrame, dates: Iterable[date] | None = None,
                   prefixes: Iterable[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fund registry files to typed rows and a quarantine."""
    return _both(registry_records(lines, dates, prefixes), REGISTRY)


CUSTODY_COLUMNS = ("file_name", "line_no", "prefix", "as_of", "short_name", "account",
                   "instrument_type", "instrument", "issue_date", "maturity_date", "quantity")
HOLDER_COLUMNS = ("file_name", "line_no", "prefix", "as_of", "tax_id", "holder_name",
                  "instrument_type", "instrument", "quantity")
REGISTRY_COLUMNS = ("file_name", "line_no", "as_of", "volume", "account", "name",
                    "raw_tax_id", "tax_id", "short_name")
