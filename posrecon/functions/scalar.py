"""Scalar functions of the reconciliation as Spark column expressions.

They cover the calendar (previous and next business day), identifier clean-up
(tax ids, codes), the custodian's number and date formats, short asset names
and the text rendering used by spreadsheet exports.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from posrecon.schemas import QTY

# Characters removed from custodian tax ids: dot, comma, hyphen, slash.
TAX_ID_PUNCTUATION = ".,-/"

# A custodian quantity: optional minus, digits, optional decimal comma with digits.
DECIMAL_COMMA_PATTERN = r"^-?[0-9]+(,[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


# --- calendar -------------------------------------------------------------

def previous_business_date(d: date) -> date:
    """Previous business day: Monday goes back three days, any other day one."""
    return d - timedelta(days=3 if d.weekday() == 0 else 1)


def next_business_date(d: date) -> date:
    """Next Monday-to-Friday day after ``d``."""
    step = {4: 3, 5: 2}.get(d.weekday(), 1)
    return d + timedelta(days=step)


def business_days(first: date, last: date) -> list[date]:
    """Monday-to-Friday days from ``first`` to ``last``, both included."""
    out, d = [], first
    while d <= last:
        if d.weekday() < 5:
            out.append(d)
        d += timedelta(days=1)
    return out


def previous_business_day(c: Column | str) -> Column:
    """Column form of :func:`previous_business_date` (no holidays: Sunday gives Saturday)."""
    c = _col(c)
    return F.date_sub(c, F.when(F.dayofweek(c) == 2, 3).otherwise(1))


def next_business_day(c: Column | str) -> Column:
    """Next Monday-to-Friday date after ``c``."""
    c = _col(c)
    dow = F.dayofweek(c)  # 1 = Sunday ... 7 = Saturday
    return F.date_add(c, F.when(dow == 6, 3).when(dow == 7, 2).otherwise(1))


def is_weekday(c: Column | str) -> Column:
    dow = F.dayofweek(_col(c))
    return (dow >= 2) & (dow <= 6)


# --- text clean-up --------------------------------------------------------

# White space removed around values: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip_ws(c: Column | str) -> Column:
    """Remove white space around a value.  ``trim`` with no argument removes only spaces."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def null_if_empty(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def clean_tax_id(c: Column | str) -> Column:
    """Drop '.', ',', '-', '/' and surrounding white space; empty becomes NULL.

    No padding and no check-digit test: the cleaned text is compared as is.
    """
    return null_if_empty(strip_ws(F.translate(_col(c), TAX_ID_PUNCTUATION, "")))


def tax_id_kind(cleaned: Column | str) -> Column:
    """'individual' for 11 digits, 'company' for 14 digits, else 'other'."""
    c = _col(cleaned)
    return (F.when(c.rlike(r"^[0-9]{11}$"), "individual")
            .when(c.rlike(r"^[0-9]{14}$"), "company")
            .otherwise("other"))


def strip_code_marker(c: Column | str) -> Column:
    """Remove '#' markers from instrument codes."""
    return F.translate(_col(c), "#", "")


# --- numbers and dates of the custodian's files ---------------------------

def valid_decimal_comma(c: Column | str) -> Column:
    """True when a stripped quantity is empty or a decimal-comma number."""
    c = _col(c)
    return (c == "") | c.rlike(DECIMAL_COMMA_PATTERN)


def parse_decimal_comma(c: Column | str, dtype=QTY) -> Column:
    """Decimal-comma text to an exact decimal; empty or unreadable gives NULL.

    Callers that must reject unreadable text test :func:`valid_decimal_comma`
    first; a thousands separator is not accepted.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_COMMA_PATTERN),
                  F.regexp_replace(c, ",", ".").try_cast(dtype))


def compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; empty or impossible dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def format_compact_date(c: Column | str, sep: str = "-") -> Column:
    """``yyyyMMdd`` text rendered as ``yyyy-MM-dd`` (or another separator), 'NA' if missing."""
    fmt = f"yyyy{sep}MM{sep}dd"
    return F.coalesce(F.date_format(compact_date(c), fmt), F.lit("NA"))


# --- asset names ------------------------------------------------------------

def short_asset_name(c: Column | str) -> Column:
    """Text before the last '-', trimmed, when at least one character precedes it.

    Otherwise the description is returned unchanged.
    """
    c = _col(c)
    tail = F.substring_index(c, "-", -1)
    head_len = F.length(c) - F.length(tail) - 1
    return F.when(head_len >= 1, strip_ws(F.substring(c, F.lit(1), head_len))).otherwise(c)


# --- ordered picks ----------------------------------------------------------

def first_non_null(value: Column | str, order: Column) -> Column:
    """Aggregate: the value of the row with the lowest ``order`` among non-null values.

    Each column is picked separately, so one result row may mix input rows.
    ``min_by`` is partially aggregated, so a hot key never lands whole in one task.
    """
    value = _col(value)
    return F.min_by(value, F.when(value.isNotNull(), order))


# --- checks and rendering ---------------------------------------------------

def maturity_check(custodian: Column | str, ledger: Column | str) -> Column:
    """'OK' when two maturities are equal dates or both missing, else 'X'."""
    return F.when(_col(custodian).eqNullSafe(_col(ledger)), "OK").otherwise("X")


def plain_decimal(c: Column | str) -> Column:
    """Decimal as plain text: no exponent, trailing fractional zeros and bare point removed."""
    s = _col(c).cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def render_missing(c: Column | str) -> Column:
    """Text of a value, 'NA' when it is missing."""
    return F.coalesce(_col(c).cast("string"), F.lit("NA"))


def render_flag(c: Column | str) -> Column:
    """Booleans as 'Sim' / 'Não'; missing as 'NA'."""
    c = _col(c)
    return F.when(c, F.lit("Sim")).when(~c, F.lit("Não")).otherwise(F.lit("NA"))
