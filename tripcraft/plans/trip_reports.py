"""Reports over a folder of tables, each callable as ``report(spark, root)``.

``root`` holds one Parquet table per name (``trip_records``, ``zones``,
``dispatch_bases``, ``download_pages``, ``link_files``, ``trip_messages``). Every function
reads the tables it needs with the declared schema and returns the report as
a DataFrame, leaving the action to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcraft.operators import approx, catalog, daily, demand, graph, models, monthly, next_pickup, pooling, quality, refined, replay, shifts, zone_state, zones
from tripcraft.plans import archive_jobs
from tripcraft.schema import ANSWER_SCHEMA, BASE_SCHEMA, PAGE_SCHEMA, TRIP_SCHEMA, ZONE_SCHEMA
from tripcraft.session import fresh_path

# Fill day used for the NULL-request variants of the daily summary.
FILL_DAY = "2022-06-15"


def trip_records(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TRIP_SCHEMA).parquet(f"{root.rstrip('/')}/trip_records.parquet")


def zone_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ZONE_SCHEMA).parquet(f"{root.rstrip('/')}/zones.parquet")


def base_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(BASE_SCHEMA).parquet(f"{root.rstrip('/')}/dispatch_bases.parquet")


def page_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{root.rstrip('/')}/download_pages.parquet")


def answer_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ANSWER_SCHEMA).parquet(f"{root.rstrip('/')}/link_files.parquet")


# Daily summary family ------------------------------------------------------


def daily_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_summary(trip_records(spark, root))


def daily_summary_null_fill(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_summary(trip_records(spark, root), fill_day=FILL_DAY)


def daily_summary_merged_fill(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_summary(trip_records(spark, root), fill_day=FILL_DAY, merge_filled=True)


def daily_summary_by_company(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_summary(trip_records(spark, root), by=["hvfhs_license_num"])


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return daily.weekday_profile(daily.daily_summary(trip_records(spark, root), order=False))


def weekday_profile_by_year(spark: SparkSession, root: str) -> DataFrame:
    return daily.weekday_profile_by_year(daily.daily_summary(trip_records(spark, root), order=False))


def borough_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return zones.borough_weekday_profile(trip_records(spark, root), zone_table(spark, root))


def daily_request_counts(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_counts(trip_records(spark, root), "request_datetime", "request_count", keep_null=True)


def daily_pickup_counts(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_counts(trip_records(spark, root), "pickup_datetime", "trip_count", keep_null=False)


def daily_pickup_miles(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_miles(trip_records(spark, root))


def daily_summary_joined(spark: SparkSession, root: str) -> DataFrame:
    return daily.join_daily(trip_records(spark, root))


def request_null_totals(spark: SparkSession, root: str) -> DataFrame:
    return quality.request_null_totals(trip_records(spark, root))


def missing_days_report(spark: SparkSession, root: str) -> DataFrame:
    return daily.missing_days(trip_records(spark, root))


# Audits -------------------------------------------------------------------


def request_null_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.request_day_counts(quality.first_file_rows(trip_records(spark, root)))


def null_audit_all_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_audit_all_columns(trip_records(spark, root))


def file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_row_counts(trip_records(spark, root))


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_row_report(trip_records(spark, root))


def trip_time_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.trip_time_mismatch_report(trip_records(spark, root))


def speed_outlier_trips(spark: SparkSession, root: str) -> DataFrame:
    return quality.speed_outlier_trips(trip_records(spark, root))


def trip_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_trips(trip_records(spark, root), zone_table(spark, root))


def duplicate_trip_removal(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_trip_removal(trip_records(spark, root))


def unknown_base_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_base_report(trip_records(spark, root), base_table(spark, root))


def unknown_zone_report(spark: SparkSession, root: str) -> DataFrame:
    return zones.unknown_zone_report(trip_records(spark, root), zone_table(spark, root))


# Business reports ---------------------------------------------------------


def monthly_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    return monthly.monthly_trip_summary(trip_records(spark, root))


def company_market_share(spark: SparkSession, root: str) -> DataFrame:
    return monthly.company_market_share(trip_records(spark, root))


def base_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return monthly.base_monthly_activity(trip_records(spark, root), base_table(spark, root))


def airport_trip_share(spark: SparkSession, root: str) -> DataFrame:
    return monthly.airport_trip_share(trip_records(spark, root), zone_table(spark, root))


def congestion_surcharge_monthly(spark: SparkSession, root: str) -> DataFrame:
    return monthly.congestion_surcharge_monthly(trip_records(spark, root))


def driver_pay_share(spark: SparkSession, root: str) -> DataFrame:
    return monthly.driver_pay_share(trip_records(spark, root))


def shared_ride_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return monthly.shared_ride_match_rate(trip_records(spark, root))


def wav_fulfilment_rate(spark: SparkSession, root: str) -> DataFrame:
    return monthly.wav_fulfilment_rate(trip_records(spark, root))


def fare_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    return monthly.fare_revenue_daily(trip_records(spark, root))


def zone_daily_pickups(spark: SparkSession, root: str) -> DataFrame:
    return zones.zone_daily_pickups(trip_records(spark, root), zone_table(spark, root))


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return zones.borough_flow_matrix(trip_records(spark, root), zone_table(spark, root))


def top_pickup_zones_daily(spark: SparkSession, root: str) -> DataFrame:
    return zones.top_pickup_zones_daily(trip_records(spark, root))


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    return zones.top_routes(trip_records(spark, root), zone_table(spark, root))


def tip_rate_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return zones.tip_rate_by_zone(trip_records(spark, root))


def wait_time_daily(spark: SparkSession, root: str) -> DataFrame:
    return demand.wait_time_daily(trip_records(spark, root))


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    return demand.hourly_demand_profile(trip_records(spark, root))


def rolling_7day_trips(spark: SparkSession, root: str) -> DataFrame:
    return demand.rolling_7day_trips(trip_records(spark, root))


def year_over_year_weekday(spark: SparkSession, root: str) -> DataFrame:
    return demand.year_over_year_weekday(trip_records(spark, root))


def demand_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    return demand.demand_anomaly_days(trip_records(spark, root))


def concurrent_trips_peak(spark: SparkSession, root: str) -> DataFrame:
    return demand.concurrent_trips_peak(trip_records(spark, root))


def daily_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return demand.daily_demand_forecast(trip_records(spark, root))


def approx_distinct_routes_daily(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_routes_daily(trip_records(spark, root))


def approx_wait_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_wait_percentiles(trip_records(spark, root))


def approx_trip_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_trip_duration_quantiles(trip_records(spark, root))


def stratified_trip_sample(spark: SparkSession, root: str) -> DataFrame:
    return approx.stratified_trip_sample(trip_records(spark, root))


def zone_flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return graph.zone_flow_pagerank(trip_records(spark, root))


# Catalogue pages ----------------------------------------------------------


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return catalog.file_manifest(page_table(spark, root))


def catalog_page_links(spark: SparkSession, root: str) -> DataFrame:
    return catalog.page_links(page_table(spark, root))


def catalog_year_sections(spark: SparkSession, root: str) -> DataFrame:
    return catalog.year_sections(page_table(spark, root))


def catalog_section_labels(spark: SparkSession, root: str) -> DataFrame:
    return catalog.section_labels(page_table(spark, root))


def catalog_page_audit(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_page_audit(page_table(spark, root))


def manifest_across_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return catalog.manifest_across_snapshots(page_table(spark, root))


def manifest_diff(spark: SparkSession, root: str) -> DataFrame:
    return catalog.manifest_diff(page_table(spark, root))


# Learned models -------------------------------------------------------------


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    return models.trip_duration_model(trip_records(spark, root))


def tip_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    return models.tip_propensity_model(trip_records(spark, root))


def zone_demand_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.zone_demand_clusters(trip_records(spark, root))


# Archive and replay ----------------------------------------------------------


def archive_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return catalog.archive_gap_report(page_table(spark, root), trip_records(spark, root))


def pooling_potential(spark: SparkSession, root: str) -> DataFrame:
    return pooling.pooling_potential(trip_records(spark, root))


def request_zone_state(spark: SparkSession, root: str) -> DataFrame:
    return zone_state.request_zone_state(trip_records(spark, root))


def next_pickup_pairing(spark: SparkSession, root: str) -> DataFrame:
    """Write the chosen pairs into a fresh folder; the report per zone."""
    return next_pickup.pair_next_pickups(trip_records(spark, root), fresh_path(spark, "next-pickups"))


def zone_demand_shifts(spark: SparkSession, root: str) -> DataFrame:
    return shifts.zone_demand_shifts(trip_records(spark, root))


def refined_trip_table(spark: SparkSession, root: str) -> DataFrame:
    """Write clean trips, quarantined trips and the per-file report into a fresh folder; the clean trips."""
    folder = fresh_path(spark, "refined")
    return archive_jobs.refine_trips(trip_records(spark, root), zone_table(spark, root), base_table(spark, root), f"{folder}/trips", f"{folder}/report")


def archive_to_trip_events(spark: SparkSession, root: str) -> DataFrame:
    return replay.archive_to_trip_events(trip_records(spark, root))


def catalog_archive_download(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every listed file from the stored answers into a fresh archive; one status row per file."""
    folder = fresh_path(spark, "download")
    return archive_jobs.catalog_to_archive(page_table(spark, root), f"{folder}/archive", f"{folder}/status", answers=answer_table(spark, root))


def catalog_to_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Fetch what the newest catalogue page lists and summarise it by day."""
    folder = fresh_path(spark, "catalog-report")
    return archive_jobs.catalog_to_report(
        page_table(spark, root), f"{folder}/archive", f"{folder}/status", f"{folder}/failures", f"{folder}/report", answer_table(spark, root)
    )
