"""Declared schemas of every input.  Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(24, 8)
PRICE = T.DecimalType(18, 8)
DIFF = T.DecimalType(25, 8)
SUM_QTY = T.DecimalType(34, 8)
SUM_DIFF = T.DecimalType(35, 8)
NOTIONAL = T.DecimalType(38, 11)

SECURITY_TYPES = T.StructType([
    T.StructField("type_id", T.LongType()),
    T.StructField("type_name", T.StringType()),
])

SECURITIES = T.StructType([
    T.StructField("security_id", T.LongType()),
    T.StructField("instrument", T.StringType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("issue_date", T.DateType()),
    T.StructField("maturity_date", T.DateType()),
    T.StructField("nominal_price", PRICE),
])

PORTFOLIOS = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("group_id", T.IntegerType()),
    T.StructField("active", T.IntegerType()),
])

PERSONS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("tax_id", T.StringType()),
])

POSITION_HISTORY = T.StructType([
    T.StructField("position_date", T.DateType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("security_id", T.LongType()),
    T.StructField("quantity", QTY),
    T.StructField("maturity_date", T.DateType()),
])

# Raw feed files, one row per text line.
FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RELAY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SECURITY_HISTORY = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("security_id", T.LongType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("maturity_date", T.DateType()),
    T.StructField("nominal_price", PRICE),
])

LEDGER_SCHEMAS = {
    "security_types": SECURITY_TYPES,
    "securities": SECURITIES,
    "portfolios": PORTFOLIOS,
    "persons": PERSONS,
    "position_history": POSITION_HISTORY,
}

FEED_TABLES = ("custody_lines", "registry_lines", "holder_lines")

ALL_SCHEMAS = {
    **LEDGER_SCHEMAS,
    "custody_lines": FEED_LINES,
    "registry_lines": FEED_LINES,
    "holder_lines": FEED_LINES,
    "relay_requests": RELAY_REQUESTS,
    "security_history": SECURITY_HISTORY,
}

# Number of ';'-separated fields each feed needs, and the zero-based fields read.
CUSTODY_FIELDS = 14
HOLDER_FIELDS = 21
REGISTRY_FIELDS = 4

# The 21 fields of an analytical holder line, in file order.
HOLDER_FIELD_NAMES = (
    "system", "client_account", "account_name", "person_type", "tax_id",
    "holder_name", "origin", "asset_type", "instrument", "isin",
    "portfolio_type", "quantity", "account_status", "participant_code",
    "deposit_account", "reserved_1", "reserved_2", "internal_control",
    "regime_type", "events_flag", "reserved_3",
)
