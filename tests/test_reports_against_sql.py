"""Every report with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import assert_same, duckdb_result
from tripcraft.operators import daily, demand, monthly, quality, zones
from tripcraft.plans import trip_reports as R

CASES = {
    "daily_trip_summary": (R.daily_trip_summary, daily.DAILY_TRIP_SUMMARY_SQL),
    "daily_summary_null_fill": (R.daily_summary_null_fill, daily.DAILY_SUMMARY_NULL_FILL_SQL),
    "daily_summary_merged_fill": (R.daily_summary_merged_fill, daily.DAILY_SUMMARY_MERGED_FILL_SQL),
    "daily_summary_by_company": (R.daily_summary_by_company, daily.DAILY_SUMMARY_BY_COMPANY_SQL),
    "weekday_profile": (R.weekday_profile, daily.WEEKDAY_PROFILE_SQL),
    "weekday_profile_by_year": (R.weekday_profile_by_year, daily.WEEKDAY_PROFILE_BY_YEAR_SQL),
    "borough_weekday_profile": (R.borough_weekday_profile, zones.BOROUGH_WEEKDAY_PROFILE_SQL),
    "missing_days_report": (R.missing_days_report, daily.MISSING_DAYS_REPORT_SQL),
    "daily_request_counts": (R.daily_request_counts, daily.DAILY_REQUEST_COUNTS_SQL),
    "daily_pickup_counts": (R.daily_pickup_counts, daily.DAILY_PICKUP_COUNTS_SQL),
    "daily_pickup_miles": (R.daily_pickup_miles, daily.DAILY_PICKUP_MILES_SQL),
    "daily_summary_joined": (R.daily_summary_joined, daily.DAILY_TRIP_SUMMARY_SQL),
    "request_null_totals": (R.request_null_totals, quality.REQUEST_NULL_TOTALS_SQL),
    "request_null_audit": (R.request_null_audit, quality.REQUEST_NULL_AUDIT_SQL),
    "null_audit_all_columns": (R.null_audit_all_columns, quality.NULL_AUDIT_ALL_COLUMNS_SQL),
    "file_row_counts": (R.file_row_counts, quality.FILE_ROW_COUNTS_SQL),
    "late_row_report": (R.late_row_report, quality.LATE_ROW_REPORT_SQL),
    "trip_time_mismatch_report": (R.trip_time_mismatch_report, quality.TRIP_TIME_MISMATCH_REPORT_SQL),
    "speed_outlier_trips": (R.speed_outlier_trips, quality.SPEED_OUTLIER_TRIPS_SQL),
    "trip_validation_quarantine": (R.trip_validation_quarantine, quality.TRIP_VALIDATION_QUARANTINE_SQL),
    "duplicate_trip_removal": (R.duplicate_trip_removal, quality.DUPLICATE_TRIP_REMOVAL_SQL),
    "unknown_base_report": (R.unknown_base_report, quality.UNKNOWN_BASE_REPORT_SQL),
    "unknown_zone_report": (R.unknown_zone_report, zones.UNKNOWN_ZONE_REPORT_SQL),
    "monthly_trip_summary": (R.monthly_trip_summary, monthly.MONTHLY_TRIP_SUMMARY_SQL),
    "company_market_share": (R.company_market_share, monthly.COMPANY_MARKET_SHARE_SQL),
    "base_monthly_activity": (R.base_monthly_activity, monthly.BASE_MONTHLY_ACTIVITY_SQL),
    "airport_trip_share": (R.airport_trip_share, monthly.AIRPORT_TRIP_SHARE_SQL),
    "congestion_surcharge_monthly": (R.congestion_surcharge_monthly, monthly.CONGESTION_SURCHARGE_MONTHLY_SQL),
    "driver_pay_share": (R.driver_pay_share, monthly.DRIVER_PAY_SHARE_SQL),
    "shared_ride_match_rate": (R.shared_ride_match_rate, monthly.SHARED_RIDE_MATCH_RATE_SQL),
    "wav_fulfilment_rate": (R.wav_fulfilment_rate, monthly.WAV_FULFILMENT_RATE_SQL),
    "fare_revenue_daily": (R.fare_revenue_daily, monthly.FARE_REVENUE_DAILY_SQL),
    "zone_daily_pickups": (R.zone_daily_pickups, zones.ZONE_DAILY_PICKUPS_SQL),
    "borough_flow_matrix": (R.borough_flow_matrix, zones.BOROUGH_FLOW_MATRIX_SQL),
    "top_pickup_zones_daily": (R.top_pickup_zones_daily, zones.TOP_PICKUP_ZONES_DAILY_SQL),
    "top_routes": (R.top_routes, zones.TOP_ROUTES_SQL),
    "tip_rate_by_zone": (R.tip_rate_by_zone, zones.TIP_RATE_BY_ZONE_SQL),
    "hourly_demand_profile": (R.hourly_demand_profile, demand.HOURLY_DEMAND_PROFILE_SQL),
    "wait_time_daily": (R.wait_time_daily, demand.WAIT_TIME_DAILY_SQL),
    "rolling_7day_trips": (R.rolling_7day_trips, demand.ROLLING_7DAY_TRIPS_SQL),
    "year_over_year_weekday": (R.year_over_year_weekday, demand.YEAR_OVER_YEAR_WEEKDAY_SQL),
    "demand_anomaly_days": (R.demand_anomaly_days, demand.DEMAND_ANOMALY_DAYS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf001, name):
    report, sql = CASES[name]
    assert_same(report(spark, sf001).toPandas(), duckdb_result(sf001, sql))


@pytest.mark.parametrize("name", ["daily_trip_summary", "daily_summary_null_fill", "weekday_profile", "null_audit_all_columns", "unknown_base_report", "trip_validation_quarantine"])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    report, sql = CASES[name]
    assert_same(report(spark, odd_dir).toPandas(), duckdb_result(odd_dir, sql))


def test_deduplication_on_odd_rows(spark, odd_dir):
    from tripcraft.operators.quality import duplicate_trip_removal

    got = duplicate_trip_removal(R.trip_records(spark, odd_dir)).toPandas()
    assert_same(got, duckdb_result(odd_dir, quality.DUPLICATE_TRIP_REMOVAL_SQL))
