"""Column expressions: keys, dates, safe ratios and text helpers."""

from tessera.functions.columns import (
    clean_key,
    dev_lag,
    factor,
    growth,
    month_end_shift,
    pct,
    quarter_end,
    quarter_start,
    safe_div,
    trimmed_or_null,
)

__all__ = [
    "clean_key",
    "dev_lag",
    "factor",
    "growth",
    "month_end_shift",
    "pct",
    "quarter_end",
    "quarter_start",
    "safe_div",
    "trimmed_or_null",
]
