"""Column expressions for cleaning vehicle feeds, all native Spark expressions."""

from starforge.functions.casting import nan_to_null, round_int, to_decimal, truncate_int, zero_to_null
from starforge.functions.parsing import (
    GEARBOX_RULES,
    MODEL_NOISE,
    classify_gearbox,
    clean_model_name,
    day_name_padded,
    format_iso_date,
    is_missing,
    month_name_padded,
    parse_amount,
    parse_dmy_date,
    parse_first_int,
    parse_int_token,
    parse_number,
    parse_year_month,
    price_change_amount,
    price_change_direction,
)
from starforge.functions.text import (
    classify_keywords,
    collapse_whitespace,
    has_edge_whitespace,
    lower_case,
    remove_literal,
    remove_patterns,
    split_title,
    strip_unicode,
    token_at,
    tokens,
    trim_spaces,
)

__all__ = [
    "GEARBOX_RULES",
    "MODEL_NOISE",
    "classify_gearbox",
    "classify_keywords",
    "clean_model_name",
    "collapse_whitespace",
    "day_name_padded",
    "format_iso_date",
    "has_edge_whitespace",
    "is_missing",
    "lower_case",
    "month_name_padded",
    "nan_to_null",
    "parse_amount",
    "parse_dmy_date",
    "parse_first_int",
    "parse_int_token",
    "parse_number",
    "parse_year_month",
    "price_change_amount",
    "price_change_direction",
    "remove_literal",
    "remove_patterns",
    "round_int",
    "split_title",
    "strip_unicode",
    "to_decimal",
    "token_at",
    "tokens",
    "trim_spaces",
    "truncate_int",
    "zero_to_null",
]
