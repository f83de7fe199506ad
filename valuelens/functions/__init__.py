"""Column-level functions shared by the operators."""

from valuelens.functions.columns import (
    blended_cost,
    category_of,
    exact_mean,
    is_iso_date,
    key_text,
    label_position,
    micros_since_epoch,
    nan_to_null,
    order_code,
    order_code_tie,
    parse_iso_date,
    pct_change,
    round_half_away,
    safe_ratio,
)

__all__ = [
    "blended_cost",
    "category_of",
    "exact_mean",
    "is_iso_date",
    "key_text",
    "label_position",
    "micros_since_epoch",
    "nan_to_null",
    "order_code",
    "order_code_tie",
    "parse_iso_date",
    "pct_change",
    "round_half_away",
    "safe_ratio",
]
