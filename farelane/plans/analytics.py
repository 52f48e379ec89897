"""Reports over the gold trip fact.

Every report takes the fact and, where needed, a dimension. Pickup-time
filters are written on the fact; since pickup time is part of the fact's
grain, Catalyst moves them below the de-duplication down to the bronze
scans, so a one-year report never de-duplicates other years. Dimensions are
broadcast after a size check; aggregations combine on the map side, so a hot
zone (one zone may hold a tenth of all trips) costs no more than any other.

"Window B" is the reference report window: pickups from 2019-01-01 00:00:00
to 2019-12-31 00:00:00, both inclusive (so almost all of 31 December falls
out). Reports that use a half-open year say so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.numeric import round_half_away, safe_ratio
from farelane.functions.timestamps import calendar_date, ntz_literal, weekday_sunday0
from farelane.operators.dedup import top_k, top_n_per_group
from farelane.operators.joins import broadcast_if_bounded

WINDOW_LO = "2019-01-01 00:00:00"
WINDOW_HI = "2019-12-31 00:00:00"
YEAR_LO = "2019-01-01 00:00:00"
YEAR_HI = "2020-01-01 00:00:00"

# Daytime band: pickup hours 6 to 21 inclusive.
DAY_FIRST_HOUR = 6
DAY_LAST_HOUR = 21


def between_pickups(fact: DataFrame, lo: str = WINDOW_LO, hi: str = WINDOW_HI) -> DataFrame:
    """Fact rows with ``lo <= pickup_datetime <= hi``."""
    return fact.where(F.col("pickup_datetime").between(ntz_literal(lo), ntz_literal(hi)))


def half_open_pickups(fact: DataFrame, lo: str = YEAR_LO, hi: str = YEAR_HI) -> DataFrame:
    """Fact rows with ``lo <= pickup_datetime < hi``."""
    p = F.col("pickup_datetime")
    return fact.where((p >= ntz_literal(lo)) & (p < ntz_literal(hi)))


def attach_zone(fact: DataFrame, dim_zone: DataFrame, key: str, columns=("zone_id", "borough", "zone"),
                once_per_key: bool = False) -> DataFrame:
    """Left-join zone attributes by a zone key of the fact.

    By default every dimension row sharing the key attaches (an id listed
    with two names counts twice); ``once_per_key`` takes one row per key by
    its zone id.
    """
    dim = dim_zone.select(F.col("zone_sk").alias("__zsk"), *columns)
    if once_per_key:
        dim = dim.select("__zsk", "zone_id").distinct()
    dim = broadcast_if_bounded(dim.where(F.col("__zsk").isNotNull()))
    return fact.join(dim, fact[key] == dim["__zsk"], "left").drop("__zsk")


def _sum_or_null(c: str) -> Column:
    return F.sum(F.col(c))


def top_zones(fact: DataFrame, dim_zone: DataFrame, key: str, n: int = 10,
              lo: str = WINDOW_LO, hi: str = WINDOW_HI) -> DataFrame:
    """The ``n`` busiest zones (by ``key``) per file month within the window."""
    rows = attach_zone(between_pickups(fact.select("pickup_datetime", "year", "month", key), lo, hi),
                       dim_zone, key)
    counts = rows.groupBy("year", "month", "zone_id", "borough", "zone").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.col("trips").desc(), F.col("zone_id").asc_nulls_last(),
             F.col("borough").asc_nulls_last(), F.col("zone").asc_nulls_last()]
    top = top_n_per_group(counts, ["year", "month"], order, n)
    return top.select("year", "month", "zone_id", "borough", "zone", "trips").orderBy(
        "year", "month", F.col("trips").desc(), F.col("zone_id").asc_nulls_last(),
        F.col("borough").asc_nulls_last(), F.col("zone").asc_nulls_last())


def top_pickup_zones(fact: DataFrame, dim_zone: DataFrame, n: int = 10,
                     lo: str = WINDOW_LO, hi: str = WINDOW_HI) -> DataFrame:
    """Ten busiest pickup zones per file month, window B."""
    return top_zones(fact, dim_zone, "pu_zone_sk", n, lo, hi)


def top_dropoff_zones(fact: DataFrame, dim_zone: DataFrame, n: int = 10,
                      lo: str = WINDOW_LO, hi: str = WINDOW_HI) -> DataFrame:
    """Ten busiest dropoff zones per file month, still filtered on pickup time."""
    return top_zones(fact, dim_zone, "do_zone_sk", n, lo, hi)


def revenue_by_borough(fact: DataFrame, dim_zone: DataFrame,
                       lo: str = WINDOW_LO, hi: str = WINDOW_HI) -> DataFrame:
    """Sum of totals by pickup borough and file month, window B."""
    rows = attach_zone(between_pickups(fact.select("pickup_datetime", "year", "month", "pu_zone_sk",
                                                   "total_amount"), lo, hi),
                       dim_zone, "pu_zone_sk", ("borough",))
    out = rows.groupBy("borough", "year", "month").agg(F.sum("total_amount").alias("revenue_usd"))
    return out.orderBy("year", "month", F.col("borough").asc_nulls_last())


def dropoff_revenue_by_borough(fact: DataFrame, dim_zone: DataFrame,
                               lo: str = WINDOW_LO, hi: str = WINDOW_HI) -> DataFrame:
    """Trips and revenue by dropoff borough and file month, window B on pickup."""
    rows = attach_zone(between_pickups(fact.select("pickup_datetime", "year", "month", "do_zone_sk",
                                                   "total_amount"), lo, hi),
                       dim_zone, "do_zone_sk", ("borough",))
    out = rows.groupBy("borough", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue_usd"))
    return out.orderBy("year", "month", F.col("borough").asc_nulls_last())


def tips_by_borough(fact: DataFrame, dim_zone: DataFrame,
                    lo: str = YEAR_LO, hi: str = YEAR_HI) -> DataFrame:
    """Gross, tips, net of tips and tip percentage by pickup borough and file
    month over the half-open year ``[lo, hi)``."""
    rows = attach_zone(half_open_pickups(fact.select("pickup_datetime", "year", "month", "pu_zone_sk",
                                                     "total_amount", "tip_amount"), lo, hi),
                       dim_zone, "pu_zone_sk", ("borough",))
    agg = rows.groupBy("borough", "year", "month").agg(
        F.sum("total_amount").alias("revenue_gross_usd"),
        F.sum(F.coalesce(F.col("tip_amount"), F.lit(0.0))).alias("tips_usd"),
    )
    pct = safe_ratio(F.nullif(F.col("tips_usd"), F.lit(0.0)) * 100, "revenue_gross_usd")  # in this order, exact halves stay exact
    out = agg.select(
        "borough", "year", "month", "revenue_gross_usd", "tips_usd",
        (F.col("revenue_gross_usd") - F.col("tips_usd")).alias("revenue_net_ex_tip_usd"),
        round_half_away(pct, 2).alias("tip_pct"),
    )
    return out.orderBy("year", "month", F.col("borough").asc_nulls_last())


def speed_by_band(fact: DataFrame, dim_zone: DataFrame,
                  lo: str = WINDOW_LO, hi: str = WINDOW_HI) -> DataFrame:
    """Miles per hour (a ratio of sums) by pickup borough and day/night band."""
    f = between_pickups(fact.select("pickup_datetime", "pu_zone_sk", "trip_distance", "trip_minutes"), lo, hi)
    f = f.where(F.col("trip_distance").isNotNull() & (F.col("trip_minutes") > 0))
    rows = attach_zone(f, dim_zone, "pu_zone_sk", ("borough",))
    band = F.when(F.hour("pickup_datetime").between(DAY_FIRST_HOUR, DAY_LAST_HOUR), "day").otherwise("night")
    agg = rows.groupBy("borough", band.alias("band")).agg(
        F.sum("trip_distance").alias("miles"), F.sum("trip_minutes").alias("minutes"))
    out = agg.select("borough", "band", round_half_away(safe_ratio(F.col("miles") * 60, "minutes"), 2).alias("avg_mph"))
    return out.orderBy(F.col("borough").asc_nulls_last(), "band")


def _duration_rows(fact: DataFrame, dim_zone: DataFrame, lo: str, hi: str) -> DataFrame:
    f = between_pickups(fact.select("pickup_datetime", "pu_zone_sk", "trip_minutes"), lo, hi)
    f = f.where((F.col("trip_minutes") > 0) & (F.col("trip_minutes") < 240))
    return attach_zone(f, dim_zone, "pu_zone_sk", ("zone_id",)).withColumnRenamed("zone_id", "pu_location_id")


def duration_percentiles(fact: DataFrame, dim_zone: DataFrame,
                         lo: str = WINDOW_LO, hi: str = WINDOW_HI) -> DataFrame:
    """Exact, interpolated p50 and p90 of trip minutes per pickup zone.

    Minutes are bounded (1 to 239), so each group's exact state is at most
    239 value counts however many trips it holds.
    """
    rows = _duration_rows(fact, dim_zone, lo, hi)
    agg = rows.groupBy("pu_location_id").agg(
        F.percentile(F.col("trip_minutes").cast("double"), F.array(F.lit(0.5), F.lit(0.9))).alias("__p"),
        F.count(F.lit(1)).alias("trips"),
    )
    out = agg.select("pu_location_id", F.col("__p")[0].alias("p50_minutes"),
                     F.col("__p")[1].alias("p90_minutes"), "trips")
    return out.orderBy(F.col("trips").desc(), F.col("pu_location_id").asc_nulls_last())


def duration_percentiles_approx(fact: DataFrame, dim_zone: DataFrame, accuracy: int = 10000,
                                lo: str = WINDOW_LO, hi: str = WINDOW_HI) -> DataFrame:
    """Approximate p50 and p90 of trip minutes per pickup zone (a sketch with
    relative rank error ``1 / accuracy``); trips are exact."""
    rows = _duration_rows(fact, dim_zone, lo, hi)
    agg = rows.groupBy("pu_location_id").agg(
        F.percentile_approx("trip_minutes", [0.5, 0.9], accuracy).alias("__p"),
        F.count(F.lit(1)).alias("trips"),
    )
    out = agg.select("pu_location_id", F.col("__p")[0].cast("double").alias("p50_minutes"),
                     F.col("__p")[1].cast("double").alias("p90_minutes"), "trips")
    return out.orderBy(F.col("trips").desc(), F.col("pu_location_id").asc_nulls_last())


def trips_by_weekday_hour(fact: DataFrame, lo: str = WINDOW_LO, hi: str = WINDOW_HI) -> DataFrame:
    """Trips per weekday (0 Sunday) and pickup hour, window B."""
    f = between_pickups(fact.select("pickup_datetime"), lo, hi)
    out = f.groupBy(weekday_sunday0("pickup_datetime").alias("dow"),
                    F.hour("pickup_datetime").alias("hh")).agg(F.count(F.lit(1)).alias("trips"))
    return out.orderBy("dow", "hh")


def peak_hours(fact: DataFrame, k: int = 10, lo: str = WINDOW_LO, hi: str = WINDOW_HI) -> DataFrame:
    """The ``k`` busiest pickup hours, window B; ties by hour."""
    f = between_pickups(fact.select("pickup_datetime"), lo, hi)
    out = f.groupBy(F.hour("pickup_datetime").alias("hh")).agg(F.count(F.lit(1)).alias("trips"))
    return top_k(out, [F.col("trips").desc(), F.col("hh").asc()], k)


def monthly_rollup(fact: DataFrame, lo: str = YEAR_LO, hi: str = YEAR_HI) -> DataFrame:
    """Trips and revenue per file year, month and service for pickups in ``[lo, hi)``."""
    f = half_open_pickups(fact.select("pickup_datetime", "year", "month", "service_type", "total_amount"), lo, hi)
    out = f.groupBy("year", "month", "service_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue_usd"))
    return out.orderBy("year", "month", "service_type")


def od_flows_top(fact: DataFrame, dim_zone: DataFrame, n: int = 20,
                 lo: str = YEAR_LO, hi: str = YEAR_HI) -> DataFrame:
    """The ``n`` busiest pickup-to-dropoff zone pairs per file month, with revenue."""
    f = half_open_pickups(fact.select("pickup_datetime", "year", "month", "pu_zone_sk", "do_zone_sk",
                                      "total_amount"), lo, hi)
    f = attach_zone(f, dim_zone, "pu_zone_sk", once_per_key=True).withColumnRenamed("zone_id", "pu_zone_id")
    f = attach_zone(f, dim_zone, "do_zone_sk", once_per_key=True).withColumnRenamed("zone_id", "do_zone_id")
    agg = f.groupBy("year", "month", "pu_zone_id", "do_zone_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue_usd"))
    order = [F.col("trips").desc(), F.col("pu_zone_id").asc_nulls_last(), F.col("do_zone_id").asc_nulls_last()]
    top = top_n_per_group(agg, ["year", "month"], order, n)
    return top.orderBy("year", "month", *order)


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Monthly indicators per service over the whole fact."""
    out = fact.groupBy("service_type", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue_usd"),
        F.sum("tip_amount").alias("tips_usd"),
        F.sum("trip_distance").alias("miles"),
        F.sum("trip_minutes").alias("minutes"),
        F.sum(F.col("passenger_count").cast("long")).alias("passengers"),
        F.count("trip_minutes").alias("__n_minutes"),
    )
    out = out.withColumn("avg_minutes", safe_ratio("minutes", "__n_minutes")).drop("__n_minutes")
    return out.orderBy("service_type", "year", "month")


def daily_trips(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup calendar date and service."""
    out = fact.groupBy(calendar_date("pickup_datetime").alias("pickup_date"), "service_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue_usd"))
    return out.orderBy("pickup_date", "service_type")


def zone_hour_demand(fact: DataFrame, dim_zone: DataFrame, lo: str = YEAR_LO, hi: str = YEAR_HI) -> DataFrame:
    """Trips per pickup zone and hour of day, with each hour's share of the zone."""
    f = half_open_pickups(fact.select("pickup_datetime", "pu_zone_sk"), lo, hi)
    f = attach_zone(f, dim_zone, "pu_zone_sk", once_per_key=True)
    agg = f.groupBy("zone_id", F.hour("pickup_datetime").alias("hh")).agg(F.count(F.lit(1)).alias("trips"))
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("zone_id"))
    return agg.select("zone_id", "hh", "trips", share.alias("share")).orderBy(
        F.col("zone_id").asc_nulls_last(), "hh")


def tip_rate_by_payment(fact: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Tips as a share of revenue per payment type description and file year."""
    dim = broadcast_if_bounded(dim_payment_type.select(F.col("payment_type_sk").alias("__k"), "description"))
    f = fact.select("year", "payment_type_sk", "tip_amount", "total_amount")
    f = f.join(dim, f["payment_type_sk"] == dim["__k"], "left")
    agg = f.groupBy("year", "description").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.coalesce(F.col("tip_amount"), F.lit(0.0))).alias("tips_usd"),
        F.sum("total_amount").alias("revenue_usd"),
    )
    pct = safe_ratio(F.nullif(F.col("tips_usd"), F.lit(0.0)) * 100, "revenue_usd")
    return agg.select("year", "description", "trips", "tips_usd", "revenue_usd",
                      round_half_away(pct, 2).alias("tip_pct")).orderBy(
        "year", F.col("description").asc_nulls_last())


def vendor_share_by_month(fact: DataFrame) -> DataFrame:
    """Each vendor's share of trips within its service and file month."""
    agg = fact.groupBy("service_type", "year", "month", "vendor_id").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("service_type", "year", "month"))
    return agg.select("service_type", "year", "month", "vendor_id", "trips",
                      (F.col("trips") / total).alias("share")).orderBy(
        "service_type", "year", "month", F.col("vendor_id").asc_nulls_last())


def trips_by_ratecode(fact: DataFrame, dim_ratecode: DataFrame) -> DataFrame:
    """Trips and revenue per rate code description and file month."""
    dim = broadcast_if_bounded(dim_ratecode.select(F.col("ratecode_sk").alias("__k"), "description"))
    f = fact.select("year", "month", "ratecode_sk", "total_amount")
    f = f.join(dim, f["ratecode_sk"] == dim["__k"], "left")
    agg = f.groupBy("year", "month", "description").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue_usd"))
    return agg.orderBy("year", "month", F.col("description").asc_nulls_last())


def payment_mix_by_borough(fact: DataFrame, dim_zone: DataFrame, dim_payment_type: DataFrame,
                           lo: str = YEAR_LO, hi: str = YEAR_HI) -> DataFrame:
    """Share of trips by payment type within each pickup borough, half-open year."""
    f = half_open_pickups(fact.select("pickup_datetime", "pu_zone_sk", "payment_type_sk"), lo, hi)
    f = attach_zone(f, dim_zone, "pu_zone_sk", ("borough",))
    dim = broadcast_if_bounded(dim_payment_type.select(F.col("payment_type_sk").alias("__k"), "description"))
    f = f.join(dim, f["payment_type_sk"] == dim["__k"], "left")
    agg = f.groupBy("borough", "description").agg(F.count(F.lit(1)).alias("trips"))
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("borough"))
    return agg.select("borough", "description", "trips", share.alias("share")).orderBy(
        F.col("borough").asc_nulls_last(), F.col("description").asc_nulls_last())
