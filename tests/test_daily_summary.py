"""Golden cases and properties of the daily summary family.

The twelve trips below are made up for the test: they cross midnight, lack
request or pickup times, and carry NULL and zero distances.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tripcraft.operators import daily, quality

ROWS = [
    (1, "2019-02-01 08:00:00", "2019-02-01 08:05:00", "2019-02-01 08:25:00", 2.0),
    (2, "2019-02-01 12:00:00", "2019-02-01 12:04:00", "2019-02-01 12:30:00", 4.0),
    (3, "2019-02-01 23:40:00", "2019-02-01 23:50:00", "2019-02-02 00:10:00", 6.0),
    (4, "2019-02-01 23:58:00", "2019-02-02 00:03:00", "2019-02-02 00:20:00", None),
    (5, "2019-02-02 10:00:00", "2019-02-02 10:05:00", "2019-02-02 10:15:00", None),
    (6, "2019-02-03 07:00:00", "2019-02-03 07:02:00", "2019-02-03 07:10:00", 0.0),
    (7, "2019-02-03 09:00:00", None, None, 9.0),
    (8, "2019-02-08 09:00:00", "2019-02-08 09:05:00", "2019-02-08 09:45:00", 10.0),
    (9, None, "2019-02-20 10:00:00", "2019-02-20 10:20:00", 3.0),
    (10, "2019-02-20 11:00:00", "2019-02-20 11:05:00", "2019-02-20 11:30:00", 5.0),
    (11, None, "2019-02-21 10:00:00", "2019-02-21 10:30:00", 7.0),
    (12, "2019-02-24 23:45:00", "2019-02-24 23:55:00", "2019-02-25 00:15:00", 8.0),
]

EXPECTED_DAILY = [
    ("Friday", "2019-02-01", 3, 4, 2, 4.0),
    ("Saturday", "2019-02-02", 2, 1, 3, None),
    ("Sunday", "2019-02-03", 1, 2, 1, 0.0),
    ("Friday", "2019-02-08", 1, 1, 1, 10.0),
    ("Wednesday", "2019-02-20", 2, 1, 2, 4.0),
]


@pytest.fixture(scope="module")
def small(spark):
    df = spark.createDataFrame(ROWS, "trip_id int, request_datetime string, pickup_datetime string, dropoff_datetime string, trip_miles double")
    return df.select(
        "trip_id",
        *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("request_datetime", "pickup_datetime", "dropoff_datetime")],
        "trip_miles",
        F.lit("fhvhv_tripdata_2019-02.parquet").alias("source_file"),
    )


def _rows(df):
    return [(r.week, r.pickup.isoformat(), r.trip_count, r.request_count, r.drop_count, r.average_miles) for r in df.collect()]


def test_daily_summary_golden(small):
    assert _rows(daily.daily_summary(small)) == EXPECTED_DAILY


def test_null_fill_adds_a_second_row(small):
    rows = _rows(daily.daily_summary(small, fill_day="2019-02-20"))
    assert rows[:4] == EXPECTED_DAILY[:4]
    assert sorted(rows[4:]) == sorted([EXPECTED_DAILY[4], ("Wednesday", "2019-02-20", 2, 2, 2, 4.0)])


def test_merged_fill_adds_to_the_day(small):
    rows = _rows(daily.daily_summary(small, fill_day=dt.date(2019, 2, 20), merge_filled=True))
    assert rows == EXPECTED_DAILY[:4] + [("Wednesday", "2019-02-20", 2, 3, 2, 4.0)]


def test_fill_day_without_real_requests_keeps_only_the_fill_row(small):
    rows = _rows(daily.daily_summary(small, fill_day="2019-02-21"))
    assert ("Thursday", "2019-02-21", 1, 2, 1, 7.0) in rows
    assert sum(1 for r in rows if r[1] == "2019-02-21") == 1


def test_weekday_profile_is_a_mean_of_daily_means(small):
    rows = [(r.week, r.average_miles, r.trip_count, r.sort_dow) for r in daily.weekday_profile(daily.daily_summary(small)).collect()]
    assert rows == [("Sunday", 0.0, 1.0, 0), ("Wednesday", 4.0, 2.0, 3), ("Friday", 7.0, 2.0, 5), ("Saturday", None, 2.0, 6)]


def test_day_counts_keep_or_drop_the_null_group(small):
    kept = {r.pickup: r.n for r in daily.daily_counts(small, "request_datetime", "n").collect()}
    assert len(kept) == 7 and kept[None] == 2 and sum(kept.values()) == 12
    dropped = daily.daily_counts(small, "request_datetime", "n", keep_null=False).collect()
    assert len(dropped) == 6 and sum(r.n for r in dropped) == 10


def test_daily_miles_null_group(small):
    null_day = [r for r in daily.daily_miles(small).collect() if r.pickup is None][0]
    assert null_day.pickup_total == 0 and null_day.average_miles == 9.0


def test_request_null_totals(small):
    t = quality.request_null_totals(small).first()
    assert (t.total_rows, t.null_rows, t.non_null_rows, t.distinct_days) == (12, 2, 10, 7)


def test_request_day_counts_index_null_first(small):
    rows = quality.request_day_counts(small).orderBy("row_index").collect()
    assert rows[0].pickup is None and rows[0].row_index == 0 and rows[0].request_count == 2
    assert [r.row_index for r in rows] == list(range(len(rows)))


def test_one_scan_plan_equals_joined_aggregates(spark, sf001):
    from tripcraft.plans.trip_reports import trip_records

    trips = trip_records(spark, sf001)
    one = daily.daily_summary(trips).collect()
    joined = daily.join_daily(trips).orderBy("pickup").collect()
    assert len(one) == len(joined)
    for a, b in zip(one, joined):
        assert a[:5] == b[:5]
        assert a.average_miles == pytest.approx(b.average_miles, rel=1e-12, abs=0)


def test_repartitioning_changes_nothing(spark, sf001):
    from tripcraft.plans.trip_reports import trip_records

    trips = trip_records(spark, sf001)
    a = daily.daily_summary(trips).collect()
    b = daily.daily_summary(trips.repartition(13)).collect()
    assert [r[:5] for r in a] == [r[:5] for r in b]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_daily_plan_has_one_scan_and_no_join_or_python(spark, sf001):
    from tripcraft.plans.trip_reports import trip_records

    plan = _plan(daily.daily_summary(trip_records(spark, sf001)))
    tree = plan.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    assert "Join" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_read_schema_is_pruned(spark, sf001):
    from tripcraft.plans.trip_reports import trip_records

    plan = _plan(daily.daily_summary(trip_records(spark, sf001)))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for needed in ("request_datetime", "pickup_datetime", "dropoff_datetime", "trip_miles"):
        assert needed in read
    for unused in ("base_passenger_fare", "source_file", "hvfhs_license_num"):
        assert unused not in read
