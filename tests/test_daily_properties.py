"""Properties of the daily summary on generated trips.

Trips are made up by Hypothesis: times within a few days (so days collide),
NULL times and distances, zero and negative distances, and repeated rows.
The one-scan summary must equal a pandas computation straight from the
definition, and the day counts must add up.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripcraft.operators import daily

START = dt.datetime(2022, 3, 1)

times = st.one_of(st.none(), st.integers(min_value=0, max_value=4 * 24 * 60).map(lambda m: START + dt.timedelta(minutes=m)))
miles = st.one_of(st.none(), st.sampled_from([-1.5, 0.0, 0.125, 2.5, 10.0, 300.0]))
trip = st.tuples(times, times, times, miles)
trips_strategy = st.lists(trip, min_size=0, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=5).map(lambda extra: rows + extra) if rows else st.just(rows)
)

SCHEMA = "request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_miles double"


def expected_summary(rows: list[tuple]) -> dict:
    frame = pd.DataFrame(rows, columns=["request", "pickup", "dropoff", "miles"])
    counts: dict = {}
    for col, name in (("pickup", "trip_count"), ("request", "request_count"), ("dropoff", "drop_count")):
        for value in frame[col].dropna():
            counts.setdefault(value.date(), {}).setdefault(name, 0)
            counts[value.date()][name] += 1
    out = {}
    for day, c in counts.items():
        if all(c.get(k, 0) > 0 for k in ("trip_count", "request_count", "drop_count")):
            picked = frame[frame["pickup"].notna() & (frame["pickup"].dt.date == day)]["miles"].dropna()
            mean = float(picked.mean()) if len(picked) else None
            out[day] = (c["trip_count"], c["request_count"], c["drop_count"], mean)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trips_strategy)
def test_summary_matches_the_definition(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.pickup: (r.trip_count, r.request_count, r.drop_count, r.average_miles) for r in daily.daily_summary(df).collect()}
    want = expected_summary(rows)
    assert set(got) == set(want)
    for day, (t, r, d, m) in want.items():
        gt, gr, gd, gm = got[day]
        assert (gt, gr, gd) == (t, r, d)
        assert (gm is None and m is None) or abs(gm - m) <= 1e-9 * max(1.0, abs(m))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trips_strategy)
def test_day_counts_add_up(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    kept = daily.daily_counts(df, "request_datetime", "n").collect()
    dropped = daily.daily_counts(df, "request_datetime", "n", keep_null=False).collect()
    assert sum(r.n for r in kept) == len(rows)
    assert sorted((r.pickup, r.n) for r in kept if r.pickup is not None) == sorted((r.pickup, r.n) for r in dropped)
