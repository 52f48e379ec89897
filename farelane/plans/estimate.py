"""What a trip will cost, from what is known before it starts.

The model is a table of median totals of past trips, from very like trips (same service,
distance band and zones, in the last year) to all trips. A quote takes the first kind
that has enough trips behind it. The table's size depends on zones and bands, not on trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.numeric import nan_to_null
from farelane.functions.timestamps import ntz_literal
from farelane.operators.joins import broadcast_if_bounded

# Kinds of like trips, most alike first, each with whether only the last year counts.
LIKE = (
    (("service_type", "band", "from_zone", "to_zone", "passengers"), True),
    (("service_type", "band", "from_zone", "to_zone"), True),
    (("service_type", "band", "daytime"), True),
    (("service_type", "band"), True),
    (("service_type", "band"), False),
    (("wide_band",), False),
    ((), False),
)
# Trips needed before a kind is trusted; the last kind needs only one.
ENOUGH = 40
RECENT_DAYS = 365
QUOTE_COLUMNS = ("service_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pu_zone_sk", "do_zone_sk", "payment_type_sk", "ratecode_sk",
                 "passenger_count", "trip_distance", "total_amount")


def distance_band(miles: str) -> Column:
    """Quarter miles up to 5, miles up to 30, one band beyond; -1 without a distance."""
    d = F.greatest(nan_to_null(miles), F.lit(0.0))
    return F.coalesce(F.when(d < 5, F.floor(d * 4)).when(d < 30, 15 + F.floor(d)).when(d.isNotNull(), 45), F.lit(-1)).cast("int")


def with_features(trips: DataFrame) -> DataFrame:
    """The trips with what they are compared by; none of it is NULL."""
    hour = F.hour("pickup_datetime")
    weekend = F.dayofweek("pickup_datetime").isin(1, 7)
    daytime = F.when(hour.between(6, 21) & ~weekend, F.floor(hour / 4)).when(hour.between(6, 21), 10).otherwise(11)
    return trips.withColumns({
        "band": distance_band("trip_distance"), "daytime": daytime.cast("int"), "from_zone": F.coalesce("pu_zone_sk", F.lit("")), "to_zone": F.coalesce("do_zone_sk", F.lit("")),
        # Bands twice as wide from one to the next.
        "wide_band": F.when(F.col("trip_distance") > 0, F.floor(F.log2(1 + F.least(nan_to_null("trip_distance"), F.lit(63.0))))).otherwise(-1).cast("int"),
        "passengers": F.when(F.col("passenger_count") > 4, "many").otherwise("few")})


def fit_fares(fact: DataFrame, cutoff: str) -> DataFrame:
    """Median total per kind of like trips, ``kind`` being its place in ``LIKE``; trips from ``cutoff`` on are not used."""
    names = list(dict.fromkeys(c for keys, _ in LIKE for c in keys))
    start = ntz_literal(cutoff) - F.make_dt_interval(F.lit(RECENT_DAYS))
    past = with_features(fact.where(F.col("pickup_datetime") < ntz_literal(cutoff))).withColumns({"total": nan_to_null("total_amount"), "recent": F.col("pickup_datetime") >= start})
    kinds = []
    for number, (keys, only_recent) in enumerate(LIKE):
        kept = [F.col(c) if c in keys else F.lit(None).alias(c) for c in names]
        kinds.append(F.when(F.col("recent") | F.lit(not only_recent), F.struct(F.lit(number).alias("kind"), *kept)))
    like = past.where("total is not null").select("total", F.explode(F.array_compact(F.array(*kinds))).alias("like"))
    medians = like.groupBy("like").agg(F.percentile_approx("total", 0.5, 1000).alias("estimate"), F.count(F.lit(1)).alias("trips"))
    return medians.where((F.col("trips") >= ENOUGH) | (F.col("like.kind") == len(LIKE) - 1)).select("like.*", "estimate", "trips")


def quote_fares(trips: DataFrame, model: DataFrame) -> DataFrame:
    """The trips with ``estimate``, their expected total in dollars; NULL only where the model is empty."""
    quoted = with_features(trips)
    for number, (keys, _) in enumerate(LIKE):
        medians = broadcast_if_bounded(model.where(F.col("kind") == number).select(*keys, F.col("estimate").alias(f"estimate_{number}")))
        quoted = quoted.join(medians, list(keys), "left") if keys else quoted.join(medians, F.lit(True), "left")
    return quoted.select(*trips.columns, F.coalesce(*[f"estimate_{n}" for n in range(len(LIKE))]).alias("estimate"))
