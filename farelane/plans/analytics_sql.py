"""Reference SQL (DuckDB dialect) for the reports, over the fact and
dimension CTEs of ``gold_sql.MODEL_CTES``."""

from farelane.plans.gold_sql import MODEL_CTES

_B = "pickup_datetime BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2019-12-31 00:00:00'"
_Y = "pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2020-01-01 00:00:00'"


def _round2(x: str) -> str:
    return f"round({x}, 2)"


DROPOFF_REVENUE_BY_BOROUGH = MODEL_CTES + f"""
SELECT dz.borough, t.year, t.month, count(*) AS trips, sum(t.total_amount) AS revenue_usd
FROM fact t LEFT JOIN dim_zone dz ON dz.zone_sk = t.do_zone_sk
WHERE t.{_B}
GROUP BY 1, 2, 3 ORDER BY 2, 3, 1 NULLS LAST
"""

TRIPS_BY_WEEKDAY_HOUR = MODEL_CTES + f"""
SELECT CAST(dayofweek(pickup_datetime) AS INTEGER) AS dow, CAST(hour(pickup_datetime) AS INTEGER) AS hh,
       count(*) AS trips
FROM fact WHERE {_B} GROUP BY 1, 2 ORDER BY 1, 2
"""

PEAK_HOURS = MODEL_CTES + f"""
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hh, count(*) AS trips
FROM fact WHERE {_B} GROUP BY 1 ORDER BY trips DESC, hh LIMIT 10
"""

MONTHLY_ROLLUP = MODEL_CTES + f"""
SELECT year, month, service_type, count(*) AS trips, sum(total_amount) AS revenue_usd
FROM fact WHERE {_Y} GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

OD_FLOWS_TOP = MODEL_CTES + f"""
, z AS (SELECT DISTINCT zone_sk, zone_id FROM dim_zone),
agg AS (
  SELECT t.year, t.month, zp.zone_id AS pu_zone_id, zd.zone_id AS do_zone_id, count(*) AS trips,
         sum(t.total_amount) AS revenue_usd
  FROM fact t LEFT JOIN z zp ON zp.zone_sk = t.pu_zone_sk LEFT JOIN z zd ON zd.zone_sk = t.do_zone_sk
  WHERE t.{_Y}
  GROUP BY 1, 2, 3, 4
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month
    ORDER BY trips DESC, pu_zone_id ASC NULLS LAST, do_zone_id ASC NULLS LAST) AS rn FROM agg
)
SELECT year, month, pu_zone_id, do_zone_id, trips, revenue_usd FROM ranked WHERE rn <= 20
ORDER BY year, month, trips DESC, pu_zone_id NULLS LAST, do_zone_id NULLS LAST
"""

MONTHLY_KPIS = MODEL_CTES + """
SELECT service_type, year, month, count(*) AS trips, sum(total_amount) AS revenue_usd,
       sum(tip_amount) AS tips_usd, sum(trip_distance) AS miles, CAST(sum(trip_minutes) AS BIGINT) AS minutes,
       CAST(sum(passenger_count) AS BIGINT) AS passengers,
       sum(trip_minutes) / nullif(count(trip_minutes), 0) AS avg_minutes
FROM fact GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

DAILY_TRIPS = MODEL_CTES + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, service_type, count(*) AS trips,
       sum(total_amount) AS revenue_usd
FROM fact GROUP BY 1, 2 ORDER BY 1, 2
"""

ZONE_HOUR_DEMAND = MODEL_CTES + f"""
, z AS (SELECT DISTINCT zone_sk, zone_id FROM dim_zone),
agg AS (
  SELECT z.zone_id, CAST(hour(t.pickup_datetime) AS INTEGER) AS hh, count(*) AS trips
  FROM fact t LEFT JOIN z ON z.zone_sk = t.pu_zone_sk
  WHERE t.{_Y} GROUP BY 1, 2
)
SELECT zone_id, hh, trips, trips / sum(trips) OVER (PARTITION BY zone_id) AS share
FROM agg ORDER BY zone_id NULLS LAST, hh
"""

TIP_RATE_BY_PAYMENT = MODEL_CTES + f"""
, g AS (
  SELECT t.year, p.description, count(*) AS trips, sum(coalesce(t.tip_amount, 0)) AS tips_usd,
         sum(t.total_amount) AS revenue_usd
  FROM fact t LEFT JOIN dim_payment_type p ON p.payment_type_sk = t.payment_type_sk
  GROUP BY 1, 2
)
SELECT year, description, trips, tips_usd, revenue_usd,
       {_round2('(nullif(tips_usd, 0) * 100 / nullif(revenue_usd, 0))')} AS tip_pct
FROM g ORDER BY year, description NULLS LAST
"""

VENDOR_SHARE_BY_MONTH = MODEL_CTES + """
, agg AS (SELECT service_type, year, month, vendor_id, count(*) AS trips FROM fact GROUP BY 1, 2, 3, 4)
SELECT service_type, year, month, vendor_id, trips,
       trips / sum(trips) OVER (PARTITION BY service_type, year, month) AS share
FROM agg ORDER BY 1, 2, 3, 4 NULLS LAST
"""

TRIPS_BY_RATECODE = MODEL_CTES + """
SELECT t.year, t.month, r.description, count(*) AS trips, sum(t.total_amount) AS revenue_usd
FROM fact t LEFT JOIN dim_ratecode r ON r.ratecode_sk = t.ratecode_sk
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3 NULLS LAST
"""

PAYMENT_MIX_BY_BOROUGH = MODEL_CTES + f"""
, agg AS (
  SELECT dz.borough, p.description, count(*) AS trips
  FROM fact t LEFT JOIN dim_zone dz ON dz.zone_sk = t.pu_zone_sk
  LEFT JOIN dim_payment_type p ON p.payment_type_sk = t.payment_type_sk
  WHERE t.{_Y} GROUP BY 1, 2
)
SELECT borough, description, trips, trips / sum(trips) OVER (PARTITION BY borough) AS share
FROM agg ORDER BY borough NULLS LAST, description NULLS LAST
"""

GOLD_COVERAGE = MODEL_CTES + """
SELECT service_type, year, month, count(*) AS trips FROM fact GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""
