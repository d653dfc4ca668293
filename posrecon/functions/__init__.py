"""Column-level helpers: every one is a native Spark expression, no Python UDF."""

from posrecon.functions.scalar import (
    business_days,
    clean_tax_id,
    compact_date,
    first_non_null,
    format_compact_date,
    is_weekday,
    maturity_check,
    next_business_day,
    null_if_empty,
    parse_decimal_comma,
    plain_decimal,
    previous_business_day,
    previous_business_date,
    render_flag,
    render_missing,
    short_asset_name,
    strip_code_marker,
    strip_ws,
    tax_id_kind,
    valid_decimal_comma,
)

__all__ = [
    "business_days", "clean_tax_id", "compact_date", "first_non_null",
    "format_compact_date", "is_weekday", "maturity_check", "next_business_day",
    "null_if_empty", "parse_decimal_comma", "plain_decimal",
    "previous_business_day", "previous_business_date", "render_flag",
    "render_missing", "short_asset_name", "strip_code_marker", "strip_ws",
    "tax_id_kind", "valid_decimal_comma",
]
