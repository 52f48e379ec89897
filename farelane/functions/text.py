"""Text clean-up for CSV-sourced lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens of CSV readers; matched exactly, in any letter case.
NA_TOKENS = ("", "N/A", "NA", "NaN", "null")


def na_to_null(c: Column | str) -> Column:
    """NULL when the text is a missing-value token, else the text unchanged."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(~F.lower(x).isin([t.lower() for t in NA_TOKENS]), x)
