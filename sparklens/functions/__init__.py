"""Column expressions shared by the jobs: units, money, time, formatting and tokenizers."""

from sparklens.functions.scalar import (
    celsius_to_fahrenheit,
    md5_half,
    money,
    safe_ratio,
    simple_lower,
    spend_line,
    tenths_to_celsius,
    utc_date,
    utc_year,
    utc_year_range,
)
from sparklens.functions.text import (
    ascii_tokens,
    boundary_tokens,
    unicode_tokens,
    whitespace_tokens,
)

__all__ = [
    "ascii_tokens",
    "boundary_tokens",
    "celsius_to_fahrenheit",
    "md5_half",
    "money",
    "safe_ratio",
    "simple_lower",
    "spend_line",
    "tenths_to_celsius",
    "unicode_tokens",
    "utc_date",
    "utc_year",
    "utc_year_range",
    "whitespace_tokens",
]
