"""Trip and message times are wall-clock values: reports must not move when
the session time zone changes, including on daylight-saving days."""

from __future__ import annotations

import pytest

from compare import assert_same, duckdb_result
from tripcraft.operators import daily, demand, zone_state
from tripcraft.plans import trip_reports as R


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_daily_reports_ignore_the_session_zone(new_york, sf001):
    assert_same(R.daily_trip_summary(new_york, sf001).toPandas(), duckdb_result(sf001, daily.DAILY_TRIP_SUMMARY_SQL))
    assert_same(R.weekday_profile(new_york, sf001).toPandas(), duckdb_result(sf001, daily.WEEKDAY_PROFILE_SQL))
    assert_same(R.hourly_demand_profile(new_york, sf001).toPandas(), duckdb_result(sf001, demand.HOURLY_DEMAND_PROFILE_SQL))


def test_zone_state_ignores_the_session_zone(new_york, sf0001):
    assert_same(R.request_zone_state(new_york, sf0001).toPandas(), duckdb_result(sf0001, zone_state.REQUEST_ZONE_STATE_SQL))
