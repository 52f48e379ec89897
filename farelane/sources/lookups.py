"""Fixed code lists for payment types and rate codes.

The two lists are small and closed, so trips decode them with a literal map
lookup inside the projection (no join), and the dimensions are built from
the same lists.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Payment type codes and their descriptions, including -1 for unknown/null.
PAYMENT_TYPES = (
    (-1, "Unknown/Null"),
    (0, "Unspecified"),
    (1, "Credit Card"),
    (2, "Cash"),
    (3, "No Charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided Trip"),
)

# Rate codes and their descriptions, including -1 for unknown/null.
RATE_CODES = (
    (-1, "Unknown/Null"),
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
    (99, "Other/Unspecified"),
)


def payment_type_lookup(spark: SparkSession, entries=PAYMENT_TYPES) -> DataFrame:
    """``payment_type int, description string``, one row per code."""
    return spark.createDataFrame(list(entries), "payment_type int, description string")


def ratecode_lookup(spark: SparkSession, entries=RATE_CODES) -> DataFrame:
    """``ratecode_id int, description string``, one row per code."""
    return spark.createDataFrame(list(entries), "ratecode_id int, description string")


def read_code_list(spark: SparkSession, path: str, code_column: str) -> list[tuple[int, str]]:
    """``(code, description)`` of a code list kept as CSV with a header.

    Rows without a readable code are left out; of rows that share a code the last in
    alphabetical order counts. A file that does not exist is an empty list.
    """
    try:
        rows = spark.read.csv(path, header=True, schema=f"{code_column} int, description string", escape='"')
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    listed = rows.where(F.col(code_column).isNotNull()).groupBy(code_column).agg(F.max("description"))
    return sorted(tuple(r) for r in listed.collect())  # one row per code


def decode(code: Column | str, entries) -> Column:
    """Description of a code from a fixed list; unknown or NULL codes give NULL."""
    pairs = []
    for k, v in entries:
        pairs += [F.lit(int(k)), F.lit(v)]
    c = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(F.create_map(*pairs), c.cast("int"))


def codes(entries) -> list[int]:
    return [int(k) for k, _ in entries]
