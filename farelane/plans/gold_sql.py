"""Reference SQL (DuckDB dialect) for the silver and gold models.

Each constant states what a model returns in plain SQL over the raw tables
(``yellow_trips``, ``green_trips``, ``taxi_zones``); tests run it in DuckDB
and compare with the Spark plans. ``MODEL_CTES`` is the shared prefix:
staged rows, silver, the dimensions and the fact.
"""

# ISO load time as UTC: an offset, when present, is subtracted.
_ISO = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|z|[+-]\d{2}(:?\d{2})?)?"
_OFF = r"([+-])(\d{2}):?(\d{2})?$"


def _parse_iso(col: str) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '{_ISO}') THEN "
        f"try_cast(regexp_replace({t}, '(Z|z|[+-]\\d{{2}}(:?\\d{{2}})?)$', '') AS TIMESTAMP) - "
        f"CASE WHEN regexp_matches({t}, '[+-]\\d{{2}}(:?\\d{{2}})?$') THEN "
        f"(CASE WHEN regexp_extract({t}, '{_OFF}', 1) = '-' THEN -1 ELSE 1 END) * "
        f"(try_cast(regexp_extract({t}, '{_OFF}', 2) AS INTEGER) * 60 + "
        f"coalesce(try_cast(regexp_extract({t}, '{_OFF}', 3) AS INTEGER), 0)) * INTERVAL 1 MINUTE "
        f"ELSE INTERVAL 0 MINUTE END END"
    )


def _na(col: str) -> str:
    return f"CASE WHEN lower({col}) IN ('', 'n/a', 'na', 'nan', 'null') THEN NULL ELSE {col} END"


def _stage(service: str, prefix: str) -> str:
    trip_type = "CAST(NULL AS INTEGER)" if service == "yellow" else "trip_type"
    return f"""
  SELECT '{service}' AS service_type, vendorid AS vendor_id,
         {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
         passenger_count, trip_distance, ratecodeid AS ratecode_id,
         pulocationid AS pu_location_id, dolocationid AS do_location_id, payment_type,
         tip_amount, total_amount, {trip_type} AS trip_type, year, month, run_id,
         {_parse_iso('ingest_ts')} AS ingest_ts
  FROM {service}_trips WHERE year IS NOT NULL AND month IS NOT NULL"""


MODEL_CTES = f"""
WITH zones AS (
  SELECT CAST(locationid AS INTEGER) AS locationid, {_na('borough')} AS borough, {_na('zone')} AS zone
  FROM taxi_zones
),
staged AS ({_stage('yellow', 'tpep')}
  UNION ALL{_stage('green', 'lpep')}
),
silver_core AS (
  SELECT *,
    CASE WHEN trip_distance < 0 THEN NULL ELSE trip_distance END AS trip_distance_clean,
    CASE WHEN total_amount < -50 THEN NULL ELSE total_amount END AS total_amount_clean,
    CASE WHEN tip_amount < 0 THEN NULL ELSE tip_amount END AS tip_amount_clean,
    date_diff('minute', pickup_datetime, dropoff_datetime) AS trip_minutes,
    CASE payment_type WHEN -1 THEN 'Unknown/Null' WHEN 0 THEN 'Unspecified' WHEN 1 THEN 'Credit Card'
      WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
      WHEN 6 THEN 'Voided Trip' END AS payment_type_desc,
    CASE ratecode_id WHEN -1 THEN 'Unknown/Null' WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK'
      WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare'
      WHEN 6 THEN 'Group ride' WHEN 99 THEN 'Other/Unspecified' END AS ratecode_desc
  FROM staged
  WHERE pickup_datetime BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
),
silver AS (
  SELECT s.*, zp.borough AS pu_borough, zp.zone AS pu_zone, zd.borough AS do_borough, zd.zone AS do_zone
  FROM silver_core s
  LEFT JOIN zones zp ON zp.locationid = s.pu_location_id
  LEFT JOIN zones zd ON zd.locationid = s.do_location_id
),
zone_ids AS (SELECT DISTINCT locationid FROM zones WHERE locationid IS NOT NULL),
keyed AS (
  SELECT s.service_type, s.vendor_id, s.pickup_datetime, s.dropoff_datetime,
    CASE WHEN zp.locationid IS NOT NULL THEN md5(CAST(s.pu_location_id AS VARCHAR)) END AS pu_zone_sk,
    CASE WHEN zd.locationid IS NOT NULL THEN md5(CAST(s.do_location_id AS VARCHAR)) END AS do_zone_sk,
    CASE WHEN s.payment_type IN (-1, 0, 1, 2, 3, 4, 5, 6) THEN md5(CAST(s.payment_type AS VARCHAR)) END
      AS payment_type_sk,
    CASE WHEN s.ratecode_id IN (-1, 1, 2, 3, 4, 5, 6, 99) THEN md5(CAST(s.ratecode_id AS VARCHAR)) END
      AS ratecode_sk,
    s.trip_distance_clean AS trip_distance, s.total_amount_clean AS total_amount, s.tip_amount,
    s.passenger_count, s.trip_minutes, s.year, s.month, s.run_id, s.ingest_ts
  FROM silver_core s
  LEFT JOIN zone_ids zp ON zp.locationid = s.pu_location_id
  LEFT JOIN zone_ids zd ON zd.locationid = s.do_location_id
),
fact AS (
  SELECT pu_zone_sk, do_zone_sk, payment_type_sk, ratecode_sk, vendor_id, pickup_datetime,
         dropoff_datetime, passenger_count, trip_distance, total_amount, tip_amount, trip_minutes,
         service_type, year, month
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY service_type, vendor_id, pickup_datetime, dropoff_datetime, pu_zone_sk, do_zone_sk,
                   payment_type_sk, ratecode_sk, trip_distance, total_amount
      ORDER BY ingest_ts DESC NULLS LAST, run_id DESC NULLS LAST, year DESC NULLS LAST,
               month DESC NULLS LAST, passenger_count DESC NULLS LAST, tip_amount DESC NULLS LAST) AS rn
    FROM keyed)
  WHERE rn = 1
),
dim_zone AS (
  SELECT DISTINCT md5(coalesce(CAST(locationid AS VARCHAR), '')) AS zone_sk, locationid AS zone_id,
         borough, zone
  FROM zones
),
dim_payment_type AS (
  SELECT md5(CAST(c AS VARCHAR)) AS payment_type_sk, c AS payment_type, d AS description
  FROM (VALUES (-1, 'Unknown/Null'), (0, 'Unspecified'), (1, 'Credit Card'), (2, 'Cash'),
               (3, 'No Charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided Trip')) v(c, d)
),
dim_ratecode AS (
  SELECT md5(CAST(c AS VARCHAR)) AS ratecode_sk, c AS ratecode_id, d AS description
  FROM (VALUES (-1, 'Unknown/Null'), (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'),
               (4, 'Nassau or Westchester'), (5, 'Negotiated fare'), (6, 'Group ride'),
               (99, 'Other/Unspecified')) v(c, d)
)
"""

SILVER_TRIPS = MODEL_CTES + """
SELECT service_type, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       ratecode_id, pu_location_id, do_location_id, payment_type, tip_amount, total_amount, trip_type,
       year, month, run_id, ingest_ts, trip_distance_clean, total_amount_clean, tip_amount_clean,
       trip_minutes, payment_type_desc, ratecode_desc, pu_borough, pu_zone, do_borough, do_zone
FROM silver
"""

DIM_ZONE = MODEL_CTES + "SELECT zone_sk, zone_id, borough, zone FROM dim_zone"

# The fact without its trip key, whose text rendering is engine specific.
FACT_WITHOUT_KEY = MODEL_CTES + "SELECT * FROM fact"
