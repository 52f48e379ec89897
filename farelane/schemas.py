"""Declared schemas of the warehouse tables.

Bronze tables keep the source files' data columns (lower-case names) plus six
lineage columns. Yellow and green differ only in their timestamp prefix and a
few service-specific columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

SERVICES = ("yellow", "green")

# Columns identifying one load partition: the file a row came from.
LOAD_KEY = ("service_type", "year", "month")

LINEAGE_COLUMNS = ("run_id", "ingest_ts", "year", "month", "service_type", "source_url")

_I, _D, _S, _TS = T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _prefix(service: str) -> str:
    return {"yellow": "tpep", "green": "lpep"}[service]


def pickup_column(service: str) -> str:
    return f"{_prefix(service)}_pickup_datetime"


def dropoff_column(service: str) -> str:
    return f"{_prefix(service)}_dropoff_datetime"


def trip_data_schema(service: str) -> T.StructType:
    """Data columns of one service's monthly trip files, in table order."""
    p = _prefix(service)
    fields = [
        ("vendorid", _I),
        (f"{p}_pickup_datetime", _TS),
        (f"{p}_dropoff_datetime", _TS),
        ("passenger_count", _I),
        ("trip_distance", _D),
        ("ratecodeid", _I),
        ("store_and_fwd_flag", _S),
        ("pulocationid", _I),
        ("dolocationid", _I),
        ("payment_type", _I),
        ("fare_amount", _D),
        ("extra", _D),
        ("mta_tax", _D),
        ("tip_amount", _D),
        ("tolls_amount", _D),
        ("improvement_surcharge", _D),
        ("total_amount", _D),
        ("congestion_surcharge", _D),
    ]
    if service == "yellow":
        fields += [("airport_fee", _D), ("cbd_congestion_fee", _D)]
    else:
        fields += [("trip_type", _I), ("cbd_congestion_fee", _D), ("ehail_fee", _D)]
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LINEAGE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", _S, True),
        T.StructField("ingest_ts", _S, True),
        T.StructField("year", _I, True),
        T.StructField("month", _I, True),
        T.StructField("service_type", _S, True),
        T.StructField("source_url", _S, True),
    ]
)


def bronze_schema(service: str) -> T.StructType:
    """Bronze table: data columns then lineage."""
    return T.StructType(trip_data_schema(service).fields + LINEAGE_SCHEMA.fields)


ZONE_SCHEMA = T.StructType(
    [
        T.StructField("locationid", _I, True),
        T.StructField("borough", _S, True),
        T.StructField("zone", _S, True),
        T.StructField("service_zone", _S, True),
    ]
)

LOAD_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("service_type", _S, True),
        T.StructField("year", _I, True),
        T.StructField("month", _I, True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("latest_ingest_ts", _TS, True),
        T.StructField("status", _S, True),
        T.StructField("note", _S, True),
    ]
)

COVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("service_type", _S, True),
        T.StructField("year", _I, True),
        T.StructField("month", _I, True),
        T.StructField("url", _S, True),
        T.StructField("has_parquet", T.BooleanType(), True),
        T.StructField("http_status", _I, True),
        T.StructField("content_length", T.LongType(), True),
        T.StructField("checked_at", _TS, True),
        T.StructField("notes", _S, True),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("year", _I, True),
        T.StructField("month", _I, True),
        T.StructField("service_type", _S, True),
        T.StructField("has_parquet", T.BooleanType(), True),
        T.StructField("load_status", _S, True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("notes", _S, True),
        T.StructField("updated_at", _S, True),
    ]
)
