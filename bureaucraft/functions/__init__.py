"""Column expressions shared by the credit jobs."""

from bureaucraft.functions.columns import (
    blank_to_null,
    is_blank,
    parse_whole,
    parse_decimal,
    parse_double,
    parse_iso_date,
    day_of,
    month_diff,
    safe_divide,
    log_ratio,
    percent_text,
    fixed_decimals,
    strip_code_prefix,
    concat_key,
    loan_product,
    sanitize_name,
)

__all__ = [
    "blank_to_null", "is_blank", "parse_whole", "parse_decimal", "parse_double", "parse_iso_date",
    "day_of", "month_diff", "safe_divide", "log_ratio", "percent_text", "fixed_decimals",
    "strip_code_prefix", "concat_key", "loan_product", "sanitize_name",
]
