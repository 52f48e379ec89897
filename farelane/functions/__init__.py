"""Column expressions shared by the operators: time arithmetic without time
zones, surrogate keys, rounding and text clean-up. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from farelane.functions.keys import md5_text, surrogate_key
from farelane.functions.text import NA_TOKENS, na_to_null
from farelane.functions.timestamps import (
    calendar_date,
    minute_boundaries,
    ntz_literal,
    parse_iso_utc,
    weekday_sunday0,
    whole_seconds,
)

__all__ = [
    "NA_TOKENS",
    "calendar_date",
    "md5_text",
    "minute_boundaries",
    "na_to_null",
    "ntz_literal",
    "parse_iso_utc",
    "surrogate_key",
    "weekday_sunday0",
    "whole_seconds",
]
