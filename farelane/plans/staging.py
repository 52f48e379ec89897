"""Staging: both services' bronze rows under one shared column layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.timestamps import parse_iso_utc
from farelane.schemas import dropoff_column, pickup_column

# Staged column name -> (bronze column, Spark type); None means the service
# has no such column. The pickup and dropoff sources depend on the service.
_STAGED = (
    ("vendor_id", "vendorid", "int"),
    ("pickup_datetime", "@pickup", "timestamp_ntz"),
    ("dropoff_datetime", "@dropoff", "timestamp_ntz"),
    ("passenger_count", "passenger_count", "int"),
    ("trip_distance", "trip_distance", "double"),
    ("ratecode_id", "ratecodeid", "int"),
    ("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    ("pu_location_id", "pulocationid", "int"),
    ("do_location_id", "dolocationid", "int"),
    ("payment_type", "payment_type", "int"),
    ("fare_amount", "fare_amount", "double"),
    ("extra", "extra", "double"),
    ("mta_tax", "mta_tax", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("tolls_amount", "tolls_amount", "double"),
    ("improvement_surcharge", "improvement_surcharge", "double"),
    ("total_amount", "total_amount", "double"),
    ("congestion_surcharge", "congestion_surcharge", "double"),
    ("airport_fee", "airport_fee", "double"),
    ("cbd_congestion_fee", "cbd_congestion_fee", "double"),
    ("trip_type", "trip_type", "int"),
)

STAGED_COLUMNS = tuple(n for n, _, _ in _STAGED) + (
    "service_type",
    "year",
    "month",
    "run_id",
    "ingest_ts",
    "source_url",
)

# Columns a service never has, whatever its files hold.
_NOT_IN = {"yellow": {"trip_type"}, "green": {"airport_fee"}}


def stage_trips(bronze: DataFrame, service: str, parse_stamps: bool = True) -> DataFrame:
    """Rename and type one service's bronze rows to the staged layout.

    The service is a literal, ``ingest_ts`` is parsed from ISO text as UTC
    (NULL when unparseable) and rows without a file year or month are dropped.
    Columns the bronze table lacks are NULL. With ``parse_stamps=False`` the
    load stamp stays text, for a caller that parses it after a union.
    """
    present = {c.lower(): c for c in bronze.columns}
    # Expression strings keep plan building to one call per projection.
    cols = []
    for name, src, typ in _STAGED:
        src = {"@pickup": pickup_column(service), "@dropoff": dropoff_column(service)}.get(src, src)
        if src in present and name not in _NOT_IN[service]:
            cols.append(f"try_cast(`{present[src]}` AS {typ}) AS {name}")
        else:
            cols.append(f"CAST(NULL AS {typ}) AS {name}")
    url = "CAST(`source_url` AS STRING)" if "source_url" in present else "CAST(NULL AS STRING)"
    cols += [
        f"'{service}' AS service_type",
        "CAST(`year` AS INT) AS year",
        "CAST(`month` AS INT) AS month",
        "CAST(`run_id` AS STRING) AS run_id",
        "CAST(`ingest_ts` AS STRING) AS ingest_ts",
        f"{url} AS source_url",
    ]
    rows = bronze.where("year IS NOT NULL AND month IS NOT NULL").selectExpr(*cols)
    return rows if not parse_stamps else parse_load_stamps(rows)


def parse_load_stamps(staged: DataFrame) -> DataFrame:
    """Parse the text ``ingest_ts`` of staged rows. The common plain form
    costs a few fixed-position checks and a cast per row; reports whose
    pickup filter reaches the scan parse only the rows they keep.
    ``map_distinct`` parses once per distinct stamp instead, for full
    rebuilds over very wide stamp-heavy scans."""
    return staged.withColumn("ingest_ts", parse_iso_utc("ingest_ts")).select(*STAGED_COLUMNS)


def stg_yellow(yellow_trips: DataFrame) -> DataFrame:
    return stage_trips(yellow_trips, "yellow")


def stg_green(green_trips: DataFrame) -> DataFrame:
    return stage_trips(green_trips, "green")
