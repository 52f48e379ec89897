"""Payment and rate code lists kept outside, as CSV files.

A list's descriptions replace the built-in ones and its new codes are added; the
code dimensions and the fact are then rebuilt, so that every report shows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.plans import gold
from farelane.plans.layout import publish_fact
from farelane.sources.lookups import PAYMENT_TYPES, RATE_CODES, read_code_list
from farelane.sources.sinks import overwrite_table


def merge_codes(fixed, changed) -> tuple[tuple[int, str], ...]:
    """``(code, description)`` of both lists; ``changed`` wins where both have a code."""
    return tuple(sorted((dict(fixed) | dict(changed)).items()))


def refresh_code_lists(spark: SparkSession, yellow_trips: DataFrame, green_trips: DataFrame, taxi_zones: DataFrame,
                       payment_csv: str, ratecode_csv: str, folder: str) -> DataFrame:
    """Write ``dim_payment_type``, ``dim_ratecode`` and then ``fct_trips`` to ``folder`` with the lists' codes.

    Returns ``code_kind, code, description, trips``, one row per code. A file that
    does not exist is an empty list.
    """
    payments = merge_codes(PAYMENT_TYPES, read_code_list(spark, payment_csv, "payment_type"))
    rates = merge_codes(RATE_CODES, read_code_list(spark, ratecode_csv, "ratecodeid"))
    overwrite_table(gold.dim_payment_type(spark, payments), f"{folder}/dim_payment_type")
    overwrite_table(gold.dim_ratecode(spark, rates), f"{folder}/dim_ratecode")
    publish_fact(gold.fct_trips(yellow_trips, green_trips, taxi_zones, payment_types=payments, rate_codes=rates), f"{folder}/fct_trips")

    fact = spark.read.parquet(f"{folder}/fct_trips")
    kinds = []
    for kind, table, code, key in (("payment_type", "dim_payment_type", "payment_type", "payment_type_sk"), ("ratecode_id", "dim_ratecode", "ratecode_id", "ratecode_sk")):
        trips = fact.groupBy(key).agg(F.count(F.lit(1)).alias("trips"))
        kinds.append(spark.read.parquet(f"{folder}/{table}").join(trips, key, "left").select(
            F.lit(kind).alias("code_kind"), F.col(code).alias("code"), "description", F.coalesce("trips", F.lit(0).cast("long")).alias("trips")))
    return kinds[0].unionByName(kinds[1]).orderBy("code_kind", "code")
