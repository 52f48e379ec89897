"""Reference SQL (DuckDB dialect) for the audits, diagnostics and default
checks, over the raw tables and the CTEs of ``gold_sql.MODEL_CTES``."""

from farelane.plans.gold_sql import MODEL_CTES, _parse_iso

BRONZE_VOLUME = """
SELECT service_type, year, month, count(*) AS row_count FROM yellow_trips GROUP BY 1, 2, 3
UNION ALL
SELECT service_type, year, month, count(*) FROM green_trips GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""


def _misfiled(table: str, pickup: str) -> str:
    pym = f"(year({pickup}) * 12 + month({pickup}))"
    return f"""
SELECT service_type, year, month, count(*) AS rows,
       count(*) FILTER (WHERE {pickup} IS NOT NULL AND {pym} = year * 12 + month) AS in_month,
       count(*) FILTER (WHERE {pym} < year * 12 + month) AS earlier,
       count(*) FILTER (WHERE {pym} > year * 12 + month) AS later,
       count(*) FILTER (WHERE {pickup} IS NULL) AS no_pickup
FROM {table} GROUP BY 1, 2, 3"""


MISFILED_TRIPS = _misfiled("yellow_trips", "tpep_pickup_datetime") + "\nUNION ALL" + \
    _misfiled("green_trips", "lpep_pickup_datetime") + "\nORDER BY 1, 2, 3"

QUALITY_AUDIT = MODEL_CTES + """
SELECT service_type, year, month, count(*) AS trips,
       count(*) FILTER (WHERE trip_distance < 0 OR total_amount < -50) AS flagged,
       sign(100.0 * flagged / count(*)) * floor(abs(100.0 * flagged / count(*)) * 100 + 0.5) / 100 AS flagged_pct
FROM silver GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def _counts(table: str, service: str) -> str:
    return f"""
  SELECT '{service}' AS service_type, year, month, count(*) AS row_count,
         max({_parse_iso('ingest_ts')}) AS latest_ingest_ts
  FROM {table} GROUP BY 2, 3"""


LOAD_AUDIT = f"""
WITH grid AS (
  SELECT s AS service_type, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month
  FROM (VALUES ('yellow'), ('green')) sv(s), range(2015, 2026) yr(y), range(1, 13) mo(m)
), counts AS ({_counts('yellow_trips', 'yellow')}
  UNION ALL{_counts('green_trips', 'green')}
)
SELECT g.service_type, g.year, g.month, coalesce(c.row_count, 0) AS row_count, c.latest_ingest_ts,
       CASE WHEN coalesce(c.row_count, 0) > 0 THEN 'OK' ELSE 'MISSING' END AS status,
       CAST(NULL AS VARCHAR) AS note
FROM grid g LEFT JOIN counts c USING (service_type, year, month)
ORDER BY 1, 2, 3
"""


def _trip_tuple(table: str, prefix: str) -> str:
    return f"""
  SELECT service_type, vendorid, {prefix}_pickup_datetime AS pickup_datetime,
         {prefix}_dropoff_datetime AS dropoff_datetime, pulocationid, dolocationid, payment_type,
         ratecodeid, trip_distance, total_amount, run_id, year, month
  FROM {table}"""


DUPLICATE_LOADS = f"""
WITH t AS ({_trip_tuple('yellow_trips', 'tpep')}
  UNION ALL{_trip_tuple('green_trips', 'lpep')}
)
SELECT service_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       payment_type, ratecodeid, trip_distance, total_amount, count(*) AS copies,
       count(DISTINCT run_id) AS runs, count(DISTINCT (year, month)) AS files,
       min(year * 100 + month) AS first_file, max(year * 100 + month) AS last_file
FROM t GROUP BY ALL HAVING count(*) > 1
"""

SOURCE_MANIFEST = """
WITH p AS (
  SELECT *, lower(trim(service_type)) AS svc,
         row_number() OVER (PARTITION BY lower(trim(service_type)), year, month
                            ORDER BY checked_at DESC NULLS LAST, probe_id DESC NULLS LAST) AS rn
  FROM url_probes
)
SELECT year, month, svc AS service_type,
       printf('https://trip-files.example.net/trip-data/%s_tripdata_%04d-%02d.parquet', svc, year, month) AS url,
       coalesce(http_status = 200, false) AS has_parquet, http_status, content_length, checked_at,
       CASE WHEN http_status IS NULL THEN 'error:' || split_part(error, ':', 1)
            WHEN http_status = 200 THEN NULL
            WHEN http_status IN (403, 404) THEN 'missing'
            ELSE 'unexpected_status_' || CAST(http_status AS VARCHAR) END AS notes
FROM p WHERE rn = 1 ORDER BY service_type, year, month
"""

ORPHAN_CODES = MODEL_CTES + """
, long AS (
  SELECT service_type, 'payment_type' AS code_kind, payment_type AS code FROM silver
  UNION ALL SELECT service_type, 'ratecode_id', ratecode_id FROM silver
  UNION ALL SELECT service_type, 'pu_location_id', pu_location_id FROM silver
  UNION ALL SELECT service_type, 'do_location_id', do_location_id FROM silver
)
SELECT service_type, code_kind, CAST(code AS INTEGER) AS code, count(*) AS trips
FROM long
WHERE code IS NOT NULL AND (
  (code_kind = 'payment_type' AND code NOT IN (-1, 0, 1, 2, 3, 4, 5, 6)) OR
  (code_kind = 'ratecode_id' AND code NOT IN (-1, 1, 2, 3, 4, 5, 6, 99)) OR
  (code_kind IN ('pu_location_id', 'do_location_id') AND code NOT IN (SELECT locationid FROM zone_ids)))
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

CHECK_NOT_NULL = MODEL_CTES + """
SELECT pickup_datetime, passenger_count, run_id, year, month FROM silver WHERE passenger_count IS NULL
"""

CHECK_UNIQUE = MODEL_CTES + """
SELECT zone_sk AS value, count(*) AS n FROM dim_zone WHERE zone_sk IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

CHECK_RELATIONSHIPS = MODEL_CTES + """
SELECT pu_location_id, pickup_datetime, service_type, year, month FROM silver
WHERE pu_location_id IS NOT NULL AND pu_location_id NOT IN (SELECT locationid FROM zone_ids)
"""

LAYER_RECONCILIATION = MODEL_CTES + """
, b AS (
  SELECT service_type, year, month, count(*) AS bronze_rows,
         count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_pickup_datetime NOT BETWEEN
           TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00') AS dropped_window
  FROM yellow_trips GROUP BY 1, 2, 3
  UNION ALL
  SELECT service_type, year, month, count(*),
         count(*) FILTER (WHERE lpep_pickup_datetime IS NULL OR lpep_pickup_datetime NOT BETWEEN
           TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00')
  FROM green_trips GROUP BY 1, 2, 3
), s AS (SELECT service_type, year, month, count(*) AS silver_rows FROM silver GROUP BY 1, 2, 3),
f AS (SELECT service_type, year, month, count(*) AS fact_rows FROM fact GROUP BY 1, 2, 3)
SELECT b.service_type, b.year, b.month, b.bronze_rows, coalesce(s.silver_rows, 0) AS silver_rows,
       coalesce(f.fact_rows, 0) AS fact_rows, b.dropped_window
FROM b LEFT JOIN s USING (service_type, year, month) LEFT JOIN f USING (service_type, year, month)
ORDER BY 1, 2, 3
"""


def _upper_median(col: str) -> str:
    return f"(SELECT list_sort(list({col}))[CAST(floor(count({col}) / 2) AS INTEGER) + 1] FROM passengers)"


PASSENGER_IMPUTATION = f"""
SELECT coalesce(age, {_upper_median('age')}) AS age, coalesce(fare, {_upper_median('fare')}) AS fare,
       coalesce(parch, {_upper_median('parch')}) AS parch, coalesce(pclass, {_upper_median('pclass')}) AS pclass,
       coalesce(sibsp, {_upper_median('sibsp')}) AS sibsp, coalesce(survived, {_upper_median('survived')}) AS survived
FROM passengers
"""
