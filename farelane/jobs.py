"""Runnable jobs: each reads the warehouse tables under ``folder`` and
returns its result as a DataFrame.

The raw inputs are the bronze trip tables ``yellow_trips`` and
``green_trips``, the zone lookup ``taxi_zones``, the probe log
``url_probes``, the stored coverage matrix ``coverage_state``, the load
status log ``status_history`` and the ``passengers`` manifest. Gold models
are built from bronze inside each job's plan, so every job's work grows with
the trip tables it reads. Jobs that publish tables write them under the
session's shared checkpoint folder. Audits merge their result into control
tables under ``store``; without one they start new tables in a folder of the run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.timestamps import ntz_literal
from farelane.operators.availability import DEFAULT_YEARS, partition_grid
from farelane.operators.impute import impute_median
from farelane.operators.quality import (
    Contract,
    assert_contract,
    check_accepted_range,
    check_accepted_values,
    check_contract,
    check_not_null,
    check_relationships,
    check_unique,
)
from farelane.plans import (
    analytics, audit, control, diagnostics, drift, estimate, fares, fleet, forecast, gold, layout, pipeline, quality, reloads, scan_report, silver)
from farelane.schemas import SERVICES
from farelane.session import run_folder
from farelane.sources.sinks import export_csv, overwrite_table
from farelane.sources.tables import Tables
from farelane.sources.versions import save_version

# Numeric passenger columns the imputation job fills.
PASSENGER_NUMERIC = ("age", "fare", "parch", "pclass", "sibsp", "survived")

# Contract of the availability manifest.
MANIFEST_URL_PATTERN = r"^https://.+/(yellow|green)_tripdata_\d{4}-\d{2}\.parquet$"
MANIFEST_COLUMNS = ("year", "month", "service_type", "url", "has_parquet")


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _fact(t: Tables) -> DataFrame:
    return gold.fct_trips(t.yellow_trips, t.green_trips, t.taxi_zones)


def _stored(spark: SparkSession, store: str | None, name: str) -> str:
    """Path of control table ``name``."""
    return f"{store or run_folder(spark, 'control')}/{name}"


def _silver(t: Tables) -> DataFrame:
    return silver.silver_trips(t.yellow_trips, t.green_trips, t.taxi_zones)


# Layer models ---------------------------------------------------------------

def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Unified, windowed, cleaned and decoded trips with zone names."""
    return _silver(Tables(spark, folder)).select(*silver.SILVER_COLUMNS)


def dim_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Zone dimension keyed by the hash of the zone id."""
    return gold.dim_zone(Tables(spark, folder).taxi_zones)


def fct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated trip fact, latest load winning."""
    return _fact(Tables(spark, folder))


def fact_state(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The trip fact with each kept copy's load stamp and run id, stored for later merges."""
    t = Tables(spark, folder)
    state = gold.fact_state(t.yellow_trips, t.green_trips, t.taxi_zones)
    return save_version(state, _stored(spark, store, "fact_state"), csv=False).select(*gold.STATE_COLUMNS)


def gold_build(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write the gold tables and the quality report to ``store``; rows per gold table."""
    t = Tables(spark, folder)
    return pipeline.gold_build(spark, t.yellow_trips, t.green_trips, t.taxi_zones,
                               store or run_folder(spark, "gold_build"))


# Reports --------------------------------------------------------------------

def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.top_pickup_zones(_fact(t), gold.dim_zone(t.taxi_zones))


def top_dropoff_zones(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.top_dropoff_zones(_fact(t), gold.dim_zone(t.taxi_zones))


def revenue_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.revenue_by_borough(_fact(t), gold.dim_zone(t.taxi_zones))


def dropoff_revenue_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.dropoff_revenue_by_borough(_fact(t), gold.dim_zone(t.taxi_zones))


def tips_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.tips_by_borough(_fact(t), gold.dim_zone(t.taxi_zones))


def speed_by_band(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.speed_by_band(_fact(t), gold.dim_zone(t.taxi_zones))


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.duration_percentiles(_fact(t), gold.dim_zone(t.taxi_zones))


def duration_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.duration_percentiles_approx(_fact(t), gold.dim_zone(t.taxi_zones))


def trips_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trips_by_weekday_hour(_fact(Tables(spark, folder)))


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_hours(_fact(Tables(spark, folder)))


def monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_rollup(_fact(Tables(spark, folder)))


def od_flows_top(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.od_flows_top(_fact(t), gold.dim_zone(t.taxi_zones))


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_kpis(_fact(Tables(spark, folder)))


def daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_trips(_fact(Tables(spark, folder)))


def zone_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.zone_hour_demand(_fact(t), gold.dim_zone(t.taxi_zones))


def tip_rate_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tip_rate_by_payment(_fact(Tables(spark, folder)), gold.dim_payment_type(spark))


def vendor_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.vendor_share_by_month(_fact(Tables(spark, folder)))


def trips_by_ratecode(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trips_by_ratecode(_fact(Tables(spark, folder)), gold.dim_ratecode(spark))


def payment_mix_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.payment_mix_by_borough(_fact(t), gold.dim_zone(t.taxi_zones), gold.dim_payment_type(spark))


def trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.trips_in_progress(_fact(Tables(spark, folder)))


def demand_forecast(spark: SparkSession, folder: str, cutoff: str = "2019-11-01 00:00:00") -> DataFrame:
    t = Tables(spark, folder)
    return forecast.demand_forecast(_fact(t), gold.dim_zone(t.taxi_zones), cutoff)


def fare_estimate(spark: SparkSession, folder: str, cutoff: str = "2024-01-01 00:00:00", store: str | None = None) -> DataFrame:
    """Trips from ``cutoff`` on with their expected total; the model learned from earlier ones is stored as ``fare_model``."""
    path, fact = _stored(spark, store, "fare_model"), _fact(Tables(spark, folder))
    overwrite_table(estimate.fit_fares(fact, cutoff), path)
    asked = fact.where(F.col("pickup_datetime") >= ntz_literal(cutoff)).select(*estimate.QUOTE_COLUMNS)
    return estimate.quote_fares(asked, spark.read.parquet(path))


# Audits and diagnostics -------------------------------------------------------

def bronze_volume(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audit.bronze_volume(t.yellow_trips, t.green_trips)


def gold_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.gold_coverage(_fact(Tables(spark, folder)))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return diagnostics.layer_reconciliation(t.yellow_trips, t.green_trips, _silver(t), _fact(t))


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.quality_audit(_silver(Tables(spark, folder)))


def fare_parts_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fares.fare_parts_audit(t.yellow_trips, t.green_trips)


def misfiled_trips(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return diagnostics.misfiled_trips(t.yellow_trips, t.green_trips)


def duplicate_loads(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return diagnostics.duplicate_loads(t.yellow_trips, t.green_trips)


def reload_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reloads.reload_changes(t.yellow_trips, t.green_trips)


def value_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return drift.value_drift_by_month(t.yellow_trips, t.green_trips)


def column_presence_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return diagnostics.column_presence_by_month(t.yellow_trips, t.green_trips)


def orphan_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return diagnostics.orphan_codes(_silver(t), t.taxi_zones)


def load_audit(spark: SparkSession, folder: str, services=SERVICES, years=DEFAULT_YEARS,
               store: str | None = None) -> DataFrame:
    """Rows loaded per expected file month, merged into the stored audit."""
    t = Tables(spark, folder)
    rows = audit.load_audit(spark, t.yellow_trips, t.green_trips, services, years)
    return control.store_grid(rows, partition_grid(spark, services, years), _stored(spark, store, "load_audit"))


def audit_coverage_matrix(spark: SparkSession, folder: str, clock: _dt.datetime | None = None,
                          services=SERVICES, years=DEFAULT_YEARS, store: str | None = None) -> DataFrame:
    """Coverage by what was loaded, merged into the stored coverage table."""
    rows = audit.audit_coverage_matrix(load_audit(spark, folder, services, years, store), clock or _now())
    return control.store_grid(rows, partition_grid(spark, services, years), _stored(spark, store, "audit_coverage"))


def source_manifest(spark: SparkSession, folder: str, services=None, years=None) -> DataFrame:
    """Which monthly files exist, by their latest probe; raises if it breaks its contract."""
    manifest = audit.source_manifest(Tables(spark, folder).url_probes, services, years)
    assert_contract(manifest, Contract(required=MANIFEST_COLUMNS, url_column="url", url_pattern=MANIFEST_URL_PATTERN))
    return manifest


def availability_refresh(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Latest probes merged into the stored coverage state."""
    t = Tables(spark, folder)
    return control.store_availability(audit.strict_probe_matrix(t.url_probes), t.coverage_state,
                                      _stored(spark, store, "coverage_state"))


def coverage_status_refresh(spark: SparkSession, folder: str, clock: _dt.datetime | None = None,
                            store: str | None = None) -> DataFrame:
    """Load status of every probed file month, merged into the stored status log."""
    t = Tables(spark, folder)
    fresh = audit.coverage_status(source_manifest(spark, folder), t.yellow_trips, t.green_trips,
                                  audit.format_clock(clock or _now()))
    return control.store_status(fresh, t.status_history, _stored(spark, store, "status_log"))


# Data quality ---------------------------------------------------------------

def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The declared checks, run on models that are written first; the report is stored with them."""
    t = Tables(spark, folder)
    run = run_folder(spark, "quality_report")
    pipeline.gold_build(spark, t.yellow_trips, t.green_trips, t.taxi_zones, run)
    return spark.read.parquet(f"{run}/quality_report").orderBy("model", "column_name", "check_name")


def check_not_null_default(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows without a passenger count."""
    s = _silver(Tables(spark, folder))
    return check_not_null(s, "passenger_count").select("pickup_datetime", "passenger_count", "run_id",
                                                       "year", "month")


def check_unique_default(spark: SparkSession, folder: str) -> DataFrame:
    """Zone keys listed more than once in the zone dimension."""
    return check_unique(gold.dim_zone(Tables(spark, folder).taxi_zones), "zone_sk")


def check_accepted_values_declared(spark: SparkSession, folder: str) -> DataFrame:
    """The three declared accepted-value checks, one row per failing value."""
    t = Tables(spark, folder)
    parts = [
        ("fct_trips", "service_type", _fact(t), quality.ACCEPTED_SERVICES),
        ("dim_payment_type", "payment_type", gold.dim_payment_type(spark), quality.ACCEPTED_PAYMENT_TYPES),
        ("dim_ratecode", "ratecode_id", gold.dim_ratecode(spark), quality.ACCEPTED_RATE_CODES),
    ]
    out = None
    for rel, col, df, values in parts:
        r = check_accepted_values(df, col, values).select(
            F.lit(rel).alias("relation"), F.lit(col).alias("column_name"), "value", "n")
        out = r if out is None else out.unionByName(r)
    return out


def check_relationships_default(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows whose pickup zone id is not in the zone lookup."""
    t = Tables(spark, folder)
    s = _silver(t)
    return check_relationships(s, "pu_location_id", t.taxi_zones, "locationid").select(
        "pu_location_id", "pickup_datetime", "service_type", "year", "month")


def check_accepted_range_default(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with a negative tip."""
    f = _fact(Tables(spark, folder))
    return check_accepted_range(f, "tip_amount", 0, None, True).select(
        "trip_sk", "tip_amount", "service_type", "year", "month")


def check_contract_manifest(spark: SparkSession, folder: str, services=SERVICES,
                            years=DEFAULT_YEARS) -> DataFrame:
    """The availability manifest checked against its contract."""
    services, years = list(services), list(years)
    m = audit.source_manifest(Tables(spark, folder).url_probes, services, years)
    contract = Contract(
        expected_rows=len(services) * len(years) * 12,
        required=MANIFEST_COLUMNS,
        types=(("year", "integer"), ("month", "integer"), ("has_parquet", "boolean")),
        url_column="url",
        url_pattern=MANIFEST_URL_PATTERN,
    )
    return check_contract(m, contract)


# Imputation -----------------------------------------------------------------

def passenger_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Six numeric passenger columns with NULLs filled by the upper median,
    exported as CSV too."""
    p = Tables(spark, folder).passengers.select(*PASSENGER_NUMERIC)
    if p.isEmpty():
        raise ValueError("passenger table is empty")
    filled = impute_median(p)
    export_csv(filled, f"{run_folder(spark, 'passenger_imputation')}/passengers_csv")
    return filled


def impute_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As passenger_imputation with sketch-based medians."""
    p = Tables(spark, folder).passengers.select(*PASSENGER_NUMERIC)
    return impute_median(p, approximate=True)


# Layout ---------------------------------------------------------------------

CLUSTERED_COLUMNS = ("trip_sk", "pu_zone_sk", "pickup_datetime", "pickup_date", "service_type", "year",
                     "month", "total_amount")


def clustered_fact_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact clustered and unclustered, store the rows each layout
    reads for a one-year date filter, and return the clustered rows."""
    run = run_folder(spark, "clustered_fact_layout")
    clustered = f"{run}/fct_trips"
    plain = layout.publish_fact(_fact(Tables(spark, folder)), clustered)
    layout.layout_report(spark, clustered, plain).write.mode("overwrite").parquet(f"{run}/report")
    return spark.read.parquet(clustered).select(*CLUSTERED_COLUMNS)


def layout_scan_report(spark: SparkSession, folder: str, lo: str = "2019-01-01 00:00:00", hi: str = "2020-01-01 00:00:00",
                       zone_ids=(132, 161)) -> DataFrame:
    """Rows and bytes that three queries read from the fact, clustered and unclustered; stored as a table."""
    run = run_folder(spark, "layout_scan_report")
    clustered = f"{run}/fct_trips"
    plain = layout.publish_fact(_fact(Tables(spark, folder)), clustered)
    overwrite_table(scan_report.layout_scan_report(spark, {"unclustered": plain, "clustered": clustered}, lo, hi, zone_ids), f"{run}/report")
    return spark.read.parquet(f"{run}/report").orderBy("query", "layout")


def trips_in_range(spark: SparkSession, folder: str, lo: str = "2019-01-01 00:00:00",
                   hi: str = "2020-01-01 00:00:00", zone_ids=None, published: str | None = None) -> DataFrame:
    """Range scan of the clustered fact on pickup time (and zones).

    ``published`` is the path of a fact that ``gold_build`` wrote; without it,
    the range's part of the fact is built and published first.
    """
    if published is None:
        published = f"{run_folder(spark, 'trips_in_range')}/fct_trips"
        layout.publish_fact(_fact(Tables(spark, folder)).where(layout.picked_up_between(lo, hi)), published)
    rows = layout.trips_in_range(spark.read.parquet(published), lo, hi, zone_ids)
    return rows.select("trip_sk", "pu_zone_sk", "pickup_datetime", "service_type", "total_amount",
                       "year", "month")
