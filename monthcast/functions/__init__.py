"""Column expressions shared by the operators (all JVM-side built-ins)."""

from monthcast.functions.columns import (
    NA_TOKENS,
    calendar_features,
    clip_non_negative,
    fill_missing_qty,
    is_na_token,
    is_plain_number,
    month_start,
    parse_month_label,
)
