"""Gold: the zone, payment type and rate code dimensions and the trip fact.

The fact is one row per business grain across all file months, the latest
load winning. It is always rebuilt whole (or merged by grain, see
``farelane.plans.incremental``), never month by month, because the same trip
may arrive in two monthly files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.keys import md5_text, surrogate_key
from farelane.functions.timestamps import minute_boundaries
from farelane.operators.dedup import keep_latest
from farelane.operators.joins import broadcast_if_bounded
from farelane.plans.silver import SILVER_HI, SILVER_LO, clean_zones, silver_core
from farelane.sources.lookups import PAYMENT_TYPES, RATE_CODES, codes, payment_type_lookup, ratecode_lookup

# The business grain of one trip; NULLs compare equal.
FACT_GRAIN = (
    "service_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pu_zone_sk",
    "do_zone_sk", "payment_type_sk", "ratecode_sk", "trip_distance", "total_amount",
)

# Which copy of a trip wins: latest load, then run, then file month, then
# passenger count and tip; NULL loses at every step.
FACT_ORDER = ("ingest_ts", "run_id", "year", "month", "passenger_count", "tip_amount")

FACT_COLUMNS = (
    "trip_sk", "pu_zone_sk", "do_zone_sk", "payment_type_sk", "ratecode_sk", "vendor_id",
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "total_amount",
    "tip_amount", "trip_minutes", "service_type", "year", "month",
)

# The fact with what decides between copies of a trip.
STATE_COLUMNS = (*FACT_COLUMNS, "ingest_ts", "run_id")


def dim_zone(taxi_zones: DataFrame) -> DataFrame:
    """Distinct ``(zone_id, borough, zone)`` keyed by the MD5 of the zone id.

    An id listed with different names gives several rows sharing one key.
    """
    z = clean_zones(taxi_zones).select(
        F.col("locationid").alias("zone_id"), "borough", "zone"
    ).distinct()
    return z.select(md5_text("zone_id").alias("zone_sk"), "zone_id", "borough", "zone")


def dim_payment_type(spark: SparkSession, entries=PAYMENT_TYPES) -> DataFrame:
    """Payment type dimension keyed by the MD5 of the code."""
    lk = payment_type_lookup(spark, entries)
    return lk.select(md5_text("payment_type").alias("payment_type_sk"), "payment_type", "description")


def dim_ratecode(spark: SparkSession, entries=RATE_CODES) -> DataFrame:
    """Rate code dimension keyed by the MD5 of the code."""
    lk = ratecode_lookup(spark, entries)
    return lk.select(md5_text("ratecode_id").alias("ratecode_sk"), "ratecode_id", "description")


def _listed_zone(trips: DataFrame, zone_ids: DataFrame, id_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the zone id when it is a listed zone, else NULL."""
    side = zone_ids.select(F.col("locationid").alias(out_col))
    return trips.join(side, trips[id_col] == side[out_col], "left")


def resolve_dimension_keys(
    trips: DataFrame, taxi_zones: DataFrame, payment_types=PAYMENT_TYPES, rate_codes=RATE_CODES
) -> DataFrame:
    """Add the listed natural keys: ``pu_zone_id``, ``do_zone_id``,
    ``payment_code`` and ``rate_code`` hold the id or code when the zone list
    or code list has it, else NULL. Each maps one-to-one to its dimension key
    (``key_columns``), so grouping on them equals grouping on the hashed keys
    while shuffling and comparing four small integers instead of four
    32-character strings."""
    zone_ids = broadcast_if_bounded(
        clean_zones(taxi_zones).select("locationid").where(F.col("locationid").isNotNull()).distinct(),
        source=taxi_zones,
    )
    out = _listed_zone(trips, zone_ids, "pu_location_id", "pu_zone_id")
    out = _listed_zone(out, zone_ids, "do_location_id", "do_zone_id")
    return out.select(
        "*",
        F.when(F.col("payment_type").isin(codes(payment_types)), F.col("payment_type")).alias("payment_code"),
        F.when(F.col("ratecode_id").isin(codes(rate_codes)), F.col("ratecode_id")).alias("rate_code"),
    )


# Listed natural key -> dimension key derived from it.
_KEYS = (
    ("pu_zone_id", "pu_zone_sk"),
    ("do_zone_id", "do_zone_sk"),
    ("payment_code", "payment_type_sk"),
    ("rate_code", "ratecode_sk"),
)

# The grain as grouped: the dimension keys replaced by their listed ids.
_GROUP_GRAIN = tuple({sk: nk for nk, sk in _KEYS}.get(c, c) for c in FACT_GRAIN)


def key_columns():
    """Dimension key expressions from the listed natural keys (NULL stays NULL)."""
    return [F.when(F.col(nk).isNotNull(), md5_text(nk)).alias(sk) for nk, sk in _KEYS]


def fact_candidates(
    yellow_trips: DataFrame,
    green_trips: DataFrame,
    taxi_zones: DataFrame,
    lo: str = SILVER_LO,
    hi: str = SILVER_HI,
    payment_types=PAYMENT_TYPES,
    rate_codes=RATE_CODES,
) -> DataFrame:
    """Every silver row shaped for the fact (grain on listed natural keys,
    ordering columns), before de-duplication. Zone names are not attached:
    the fact needs only the zone keys, and skipping the name joins avoids
    multiplying rows."""
    core = silver_core(yellow_trips, green_trips, lo, hi).select(
        "service_type", "vendor_id", "pickup_datetime", "dropoff_datetime",
        "pu_location_id", "do_location_id", "payment_type", "ratecode_id",
        F.col("trip_distance_clean").alias("trip_distance"),
        F.col("total_amount_clean").alias("total_amount"),
        "tip_amount", "passenger_count", "year", "month", "run_id", "ingest_ts",
    )
    keyed = resolve_dimension_keys(core, taxi_zones, payment_types, rate_codes)
    return keyed.select(*_GROUP_GRAIN, *FACT_ORDER)


def latest_per_grain(candidates: DataFrame) -> DataFrame:
    """One row per grain, the winning copy's ordering columns kept, with the
    dimension keys, ``trip_sk`` and ``trip_minutes`` derived from the grain."""
    best = keep_latest(candidates, _GROUP_GRAIN, FACT_ORDER, [])
    keyed = best.select("*", *key_columns())
    return keyed.select(
        surrogate_key(*FACT_GRAIN).alias("trip_sk"),
        *FACT_GRAIN,
        *FACT_ORDER,
        minute_boundaries("pickup_datetime", "dropoff_datetime").alias("trip_minutes"),
    )


def fact_state(
    yellow_trips: DataFrame,
    green_trips: DataFrame,
    taxi_zones: DataFrame,
    lo: str = SILVER_LO,
    hi: str = SILVER_HI,
    payment_types=PAYMENT_TYPES,
    rate_codes=RATE_CODES,
) -> DataFrame:
    """The fact with the winning copy's ``ingest_ts`` and ``run_id`` kept,
    which incremental merges need to decide later winners."""
    return latest_per_grain(fact_candidates(yellow_trips, green_trips, taxi_zones, lo, hi, payment_types, rate_codes))


def fct_trips(
    yellow_trips: DataFrame,
    green_trips: DataFrame,
    taxi_zones: DataFrame,
    lo: str = SILVER_LO,
    hi: str = SILVER_HI,
    payment_types=PAYMENT_TYPES,
    rate_codes=RATE_CODES,
) -> DataFrame:
    """The de-duplicated trip fact: cleaned distance and total, the raw tip."""
    return publish_fact(fact_state(yellow_trips, green_trips, taxi_zones, lo, hi, payment_types, rate_codes))


def publish_fact(state: DataFrame) -> DataFrame:
    """Project a fact state to the published fact columns."""
    return state.select(*FACT_COLUMNS)
