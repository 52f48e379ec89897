"""Diagnostics of the load: where rows go between layers, misfiled and
repeated trips, columns missing from older files and orphan codes.

Each diagnostic aggregates before it expands or joins, so the work after the
first map-side combine is proportional to the number of load partitions or
distinct codes, not to the number of trips.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.joins import broadcast_if_bounded
from farelane.plans.silver import SILVER_HI, SILVER_LO, clean_zones
from farelane.functions.timestamps import ntz_literal
from farelane.schemas import LINEAGE_COLUMNS, LOAD_KEY, dropoff_column, pickup_column
from farelane.sources.lookups import PAYMENT_TYPES, RATE_CODES, codes


def _count():
    return F.count(F.lit(1))


def _service_of(bronze: DataFrame) -> str:
    return "yellow" if "tpep_pickup_datetime" in bronze.columns else "green"


def gold_coverage(fact: DataFrame) -> DataFrame:
    """Trips per load partition in the fact."""
    return fact.groupBy(*LOAD_KEY).agg(_count().alias("trips")).orderBy(*LOAD_KEY)


def layer_reconciliation(yellow_trips: DataFrame, green_trips: DataFrame,
                         silver: DataFrame, fact: DataFrame,
                         lo: str = SILVER_LO, hi: str = SILVER_HI) -> DataFrame:
    """Rows per load partition at bronze, silver and gold, and the bronze rows
    that fall outside silver's pickup window."""
    def bronze_side(b):
        p = F.col(pickup_column(_service_of(b)))
        outside = p.isNull() | ~p.between(ntz_literal(lo), ntz_literal(hi))
        return b.groupBy(*LOAD_KEY).agg(
            _count().alias("bronze_rows"), F.count_if(outside).alias("dropped_window"))
    bronze = bronze_side(yellow_trips).unionByName(bronze_side(green_trips))
    s = silver.groupBy(*LOAD_KEY).agg(_count().alias("silver_rows"))
    f = fact.groupBy(*LOAD_KEY).agg(_count().alias("fact_rows"))
    out = bronze.join(s, list(LOAD_KEY), "left").join(f, list(LOAD_KEY), "left")
    return out.select(
        *LOAD_KEY, "bronze_rows",
        F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        "dropped_window",
    ).orderBy(*LOAD_KEY)


def quality_audit(silver: DataFrame) -> DataFrame:
    """Trips and share failing silver's quality rules per load partition:
    distance below 0 or total below -50 (NULLs do not flag)."""
    flagged = (F.col("trip_distance") < 0) | (F.col("total_amount") < -50)
    agg = silver.groupBy(*LOAD_KEY).agg(
        _count().alias("trips"), F.count_if(F.coalesce(flagged, F.lit(False))).alias("flagged"))
    return agg.select(*LOAD_KEY, "trips", "flagged",
                      F.round(100 * F.col("flagged") / F.col("trips"), 2).alias("flagged_pct")
                      ).orderBy(*LOAD_KEY)


def misfiled_trips(yellow_trips: DataFrame, green_trips: DataFrame) -> DataFrame:
    """Per load partition, trips whose pickup month precedes or follows the
    file's month, or that have no pickup."""
    def side(b):
        p = F.col(pickup_column(_service_of(b)))
        pym = F.year(p) * 12 + F.month(p)
        fym = F.col("year") * 12 + F.col("month")
        return b.groupBy(*LOAD_KEY).agg(
            _count().alias("rows"),
            F.count_if(p.isNotNull() & (pym == fym)).alias("in_month"),
            F.count_if(pym < fym).alias("earlier"),
            F.count_if(pym > fym).alias("later"),
            F.count_if(p.isNull()).alias("no_pickup"),
        )
    return side(yellow_trips).unionByName(side(green_trips)).orderBy(*LOAD_KEY)


def duplicate_loads(yellow_trips: DataFrame, green_trips: DataFrame) -> DataFrame:
    """Trips (the bronze data-column tuple, NULLs equal) loaded more than
    once, with the number of copies, runs and file months involved."""
    def side(b):
        s = _service_of(b)
        return b.select(
            "service_type", "vendorid",
            F.col(pickup_column(s)).alias("pickup_datetime"),
            F.col(dropoff_column(s)).alias("dropoff_datetime"),
            "pulocationid", "dolocationid", "payment_type", "ratecodeid",
            "trip_distance", "total_amount", "run_id", "year", "month",
        )
    trips = side(yellow_trips).unionByName(side(green_trips))
    key = ["service_type", "vendorid", "pickup_datetime", "dropoff_datetime", "pulocationid",
           "dolocationid", "payment_type", "ratecodeid", "trip_distance", "total_amount"]
    file_no = F.col("year") * 100 + F.col("month")
    # One shuffle; the sets hold a trip's loads, of which there are few however often it occurs.
    agg = trips.groupBy(*key).agg(
        _count().alias("copies"),
        F.size(F.collect_set("run_id")).cast("long").alias("runs"),
        F.size(F.collect_set(file_no)).cast("long").alias("files"),
        F.min(file_no).alias("first_file"),
        F.max(file_no).alias("last_file"),
    )
    return agg.where(F.col("copies") > 1)


def column_presence_by_month(yellow_trips: DataFrame, green_trips: DataFrame) -> DataFrame:
    """Per load partition and data column: rows, NULL values and whether the
    column is absent (all NULL) - exposing columns older files lack."""
    def side(b):
        data = [c for c in b.columns if c not in LINEAGE_COLUMNS]
        agg = b.groupBy(*LOAD_KEY).agg(
            _count().alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in data],
        )
        long = agg.unpivot([*LOAD_KEY, "rows"], [f"n__{c}" for c in data], "column_name", "nulls")
        return long.select(*LOAD_KEY, F.regexp_replace("column_name", "^n__", "").alias("column_name"),
                           "rows", "nulls", (F.col("nulls") == F.col("rows")).alias("absent"))
    return side(yellow_trips).unionByName(side(green_trips)).orderBy(*LOAD_KEY, "column_name")


def orphan_codes(silver: DataFrame, taxi_zones: DataFrame,
                 payment_types=PAYMENT_TYPES, rate_codes=RATE_CODES) -> DataFrame:
    """Codes and zone ids used by silver trips that no lookup or zone lists,
    with silver rows per service."""
    combos = silver.groupBy("service_type", "payment_type", "ratecode_id",
                            "pu_location_id", "do_location_id").agg(_count().alias("trips"))
    long = combos.unpivot(
        ["service_type", "trips"], ["payment_type", "ratecode_id", "pu_location_id", "do_location_id"],
        "code_kind", "code").where(F.col("code").isNotNull())
    per_code = long.groupBy("service_type", "code_kind", "code").agg(F.sum("trips").alias("trips"))
    zone_ids = broadcast_if_bounded(
        clean_zones(taxi_zones).select(F.col("locationid").alias("__zid"))
        .where(F.col("__zid").isNotNull()).distinct(), source=taxi_zones)
    j = per_code.join(zone_ids, per_code["code"] == zone_ids["__zid"], "left")
    kind = F.col("code_kind")
    orphan = ((kind == "payment_type") & ~F.col("code").isin(codes(payment_types))) | \
             ((kind == "ratecode_id") & ~F.col("code").isin(codes(rate_codes))) | \
             (kind.isin("pu_location_id", "do_location_id") & F.col("__zid").isNull())
    return j.where(orphan).select("service_type", "code_kind", F.col("code").cast("int"),
                                  F.col("trips").cast("long")).orderBy("service_type", "code_kind", "code")


