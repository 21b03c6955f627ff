"""Column expressions used across the jobs."""

from tillroll.functions.columns import (
    is_corrupt,
    key_text,
    outside_int32,
    parse_invoice_ts,
    with_invoice_time,
    plain_text,
    price_cents,
    price_out_of_range,
    score_units,
)

__all__ = [
    "is_corrupt",
    "key_text",
    "outside_int32",
    "parse_invoice_ts",
    "with_invoice_time",
    "plain_text",
    "price_cents",
    "price_out_of_range",
    "score_units",
]
