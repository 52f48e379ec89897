"""Silver: unified, windowed, cleaned and decoded trips of both services.

Silver stays a lazy relation; it is first read when a gold model or report
runs, so its filters and projections fuse into their scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.text import na_to_null
from farelane.functions.timestamps import minute_boundaries, ntz_literal
from farelane.operators.joins import lookup_join
from farelane.plans.staging import parse_load_stamps, stage_trips
from farelane.sources.lookups import PAYMENT_TYPES, RATE_CODES, decode

# Pickup window of silver, both ends inclusive.
SILVER_LO = "2009-01-01 00:00:00"
SILVER_HI = "2025-12-31 00:00:00"

# Quality bounds: below them a measure is set to NULL in its *_clean copy.
MIN_DISTANCE = 0.0
MIN_TOTAL = -50.0
MIN_TIP = 0.0

SILVER_COLUMNS = (
    "service_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "ratecode_id", "pu_location_id", "do_location_id", "payment_type",
    "tip_amount", "total_amount", "trip_type", "year", "month", "run_id", "ingest_ts",
    "trip_distance_clean", "total_amount_clean", "tip_amount_clean", "trip_minutes",
    "payment_type_desc", "ratecode_desc", "pu_borough", "pu_zone", "do_borough", "do_zone",
)


def clean_zones(taxi_zones: DataFrame) -> DataFrame:
    """Zone lookup with missing-value tokens as NULL; other text kept as is."""
    return taxi_zones.select(
        F.col("locationid").cast("int").alias("locationid"),
        na_to_null("borough").alias("borough"),
        na_to_null("zone").alias("zone"),
        na_to_null("service_zone").alias("service_zone"),
    )


def unified_trips(yellow_trips: DataFrame, green_trips: DataFrame) -> DataFrame:
    """Both services' staged rows (bag union); load stamps are parsed once
    per distinct value across both services."""
    both = stage_trips(yellow_trips, "yellow", parse_stamps=False).unionByName(
        stage_trips(green_trips, "green", parse_stamps=False))
    return parse_load_stamps(both)


def pickup_window(trips: DataFrame, lo: str = SILVER_LO, hi: str = SILVER_HI) -> DataFrame:
    """Pickups with ``lo <= pickup <= hi``; NULL pickups fall out."""
    return trips.where(F.col("pickup_datetime").between(ntz_literal(lo), ntz_literal(hi)))


def clean_measures(trips: DataFrame) -> DataFrame:
    """Add *_clean copies that are NULL below their bound; no row is dropped."""
    def bounded(c: str, lo: float):
        return F.when(~(F.col(c) < F.lit(lo)) | F.col(c).isNull(), F.col(c))

    return trips.select(
        "*",
        bounded("trip_distance", MIN_DISTANCE).alias("trip_distance_clean"),
        bounded("total_amount", MIN_TOTAL).alias("total_amount_clean"),
        bounded("tip_amount", MIN_TIP).alias("tip_amount_clean"),
        minute_boundaries("pickup_datetime", "dropoff_datetime").alias("trip_minutes"),
    )


def decode_codes(trips: DataFrame, payment_types=PAYMENT_TYPES, rate_codes=RATE_CODES) -> DataFrame:
    """Add payment and rate descriptions; an unknown code gives NULL.

    The code lists are closed and tiny, so the lookup is a literal map inside
    the projection instead of a join.
    """
    return trips.select(
        "*",
        decode("payment_type", payment_types).alias("payment_type_desc"),
        decode("ratecode_id", rate_codes).alias("ratecode_desc"),
    )


def silver_core(
    yellow_trips: DataFrame, green_trips: DataFrame, lo: str = SILVER_LO, hi: str = SILVER_HI
) -> DataFrame:
    """Silver without zone names: unified, windowed, cleaned and decoded."""
    return decode_codes(clean_measures(pickup_window(unified_trips(yellow_trips, green_trips), lo, hi)))


def enrich_zones(trips: DataFrame, taxi_zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff borough and zone names by zone id.

    A zone id listed twice in the lookup yields a row per listing.
    """
    zones = clean_zones(taxi_zones)
    out = lookup_join(trips, zones, "pu_location_id", "locationid", {"borough": "pu_borough", "zone": "pu_zone"})
    return lookup_join(out, zones, "do_location_id", "locationid", {"borough": "do_borough", "zone": "do_zone"})


def silver_trips(
    yellow_trips: DataFrame,
    green_trips: DataFrame,
    taxi_zones: DataFrame,
    lo: str = SILVER_LO,
    hi: str = SILVER_HI,
) -> DataFrame:
    """The silver relation: every staged column plus cleaned measures,
    minutes, code descriptions and zone names. Duplicates are still present."""
    return enrich_zones(silver_core(yellow_trips, green_trips, lo, hi), taxi_zones)
