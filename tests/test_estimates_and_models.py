"""Queries without a single right answer, checked against brute force:
approximate aggregates against exact ones, the sample against its bounds,
PageRank and concurrency peaks against direct computations, and the models
and forecast against their baselines."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from compare import duckdb_result
from tripcraft.plans import trip_reports as R


def _rank_ok(values: np.ndarray, v: float, p: float) -> bool:
    values = np.sort(values)
    n = len(values)
    target = math.ceil(p * n)
    lo = np.searchsorted(values, v, side="left") + 1
    hi = np.searchsorted(values, v, side="right")
    if hi < lo:
        return False
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= 0.01 * n


def test_approx_routes_within_five_percent(spark, sf001):
    got = R.approx_distinct_routes_daily(spark, sf001).toPandas().set_index("pickup")
    exact = duckdb_result(
        sf001,
        "SELECT CAST(pickup_datetime AS DATE) AS pickup, count(*) AS trips, "
        "count(DISTINCT (pu_location_id, do_location_id)) AS routes FROM trip_records "
        "WHERE pickup_datetime IS NOT NULL GROUP BY 1",
    )
    exact["pickup"] = pd.to_datetime(exact["pickup"]).dt.date
    exact = exact.set_index("pickup")
    assert len(got) == len(exact)
    joined = got.join(exact, rsuffix="_exact")
    assert (joined.trips == joined.trips_exact).all()
    assert ((joined.approx_routes - joined.routes).abs() <= 0.05 * joined.routes).all()


def test_wait_percentiles_rank_bound(spark, sf001):
    got = R.approx_wait_percentiles(spark, sf001).toPandas()
    waits = duckdb_result(
        sf001,
        "SELECT strftime(pickup_datetime, '%Y-%m') AS month, "
        "CAST(trunc(epoch(pickup_datetime) - epoch(request_datetime)) AS BIGINT) AS wait FROM trip_records "
        "WHERE request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL AND pickup_datetime >= request_datetime",
    )
    groups = dict(tuple(waits.groupby("month")))
    assert set(got.month) == set(groups)
    for row in got.itertuples():
        values = groups[row.month].wait.to_numpy()
        assert row.rows == len(values)
        for p, v in ((0.5, row.p50_wait), (0.9, row.p90_wait), (0.99, row.p99_wait)):
            assert _rank_ok(values, v, p), (row.month, p, v)


def test_trip_duration_quantiles_rank_bound(spark, sf001):
    got = R.approx_trip_duration_quantiles(spark, sf001).toPandas()
    times = duckdb_result(sf001, "SELECT hvfhs_license_num, trip_time FROM trip_records")
    for row in got.itertuples():
        group = times[times.hvfhs_license_num == row.hvfhs_license_num].trip_time
        assert row.trips == len(group)
        values = group.dropna().to_numpy()
        assert _rank_ok(values, row.median_trip_time, 0.5)
        assert _rank_ok(values, row.p95_trip_time, 0.95)


def test_sample_rate_and_reproducibility(spark, sf001):
    from tripcraft.operators.approx import stratified_trip_sample
    from tripcraft.plans.trip_reports import trip_records

    trips = trip_records(spark, sf001)
    first = stratified_trip_sample(trips, seed=11)
    again = stratified_trip_sample(trips.repartition(5), seed=11)
    other = stratified_trip_sample(trips, seed=12)
    assert sorted(map(repr, first.collect())) == sorted(map(repr, again.collect()))
    assert sorted(map(repr, first.collect())) != sorted(map(repr, other.collect()))
    assert first.exceptAll(trips).count() == 0
    sizes = {r.source_file: r["count"] for r in trips.groupBy("source_file").count().collect()}
    drawn = {r.source_file: r["count"] for r in first.groupBy("source_file").count().collect()}
    for name, n in sizes.items():
        k = drawn.get(name, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, (name, k, n)


def test_pagerank_matches_power_iteration(spark, sf001):
    got = R.zone_flow_pagerank(spark, sf001).toPandas().set_index("location_id")["rank"]
    edges = duckdb_result(
        sf001,
        "SELECT pu_location_id AS u, do_location_id AS v, count(*) AS w FROM trip_records "
        "WHERE pu_location_id <> do_location_id GROUP BY 1, 2",
    )
    nodes = duckdb_result(
        sf001,
        "SELECT DISTINCT id FROM (SELECT pu_location_id AS id FROM trip_records UNION ALL "
        "SELECT do_location_id FROM trip_records) WHERE id IS NOT NULL ORDER BY id",
    ).id.tolist()
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for e in edges.itertuples():
        m[index[e.u], index[e.v]] += e.w
    out = m.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0] / out[out > 0]) @ m[out > 0]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - rank).max() < 1e-15:
            break
        rank = new
    assert len(got) == n
    assert got.sum() == pytest.approx(1.0, rel=1e-9)
    for node, i in index.items():
        assert got[node] == pytest.approx(rank[i], rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_concurrency_peaks_match_a_sweep(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = R.concurrent_trips_peak(spark, root).toPandas()
    trips = duckdb_result(
        root,
        "SELECT pickup_datetime AS s, dropoff_datetime AS e FROM trip_records "
        "WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND dropoff_datetime > pickup_datetime",
    )
    events = pd.concat([pd.DataFrame({"t": trips.s, "d": 1}), pd.DataFrame({"t": trips.e, "d": -1})])
    per_t = events.groupby("t").d.sum().sort_index()
    running = per_t.cumsum()
    days = pd.date_range(per_t.index.min().normalize(), per_t.index.max().normalize(), freq="D")
    expected = {}
    for day in days:
        before = running[running.index < day]
        carry = int(before.iloc[-1]) if len(before) else 0
        inside = running[(running.index >= day) & (running.index < day + pd.Timedelta(days=1))]
        at_midnight = inside.get(day, carry)
        best, when = int(at_midnight), day
        for t, v in inside.items():
            if v > best:
                best, when = int(v), t
        if best > 0:
            expected[day.date()] = (best, when)
    assert len(got) == len(expected)
    for row in got.itertuples():
        best, when = expected[row.day]
        assert row.peak_trips == best
        assert pd.Timestamp(row.peak_at) == when


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])
def test_forecast_beats_same_weekday_last_week(spark, request, folder):
    got = R.daily_demand_forecast(spark, request.getfixturevalue(folder)).toPandas()
    assert len(got) == 28
    scored = got[got.actual > 0]

    def mape(col: str) -> float:
        return ((scored[col] - scored.actual).abs() / scored.actual).mean()

    assert mape("forecast") <= mape("naive")


def test_trip_duration_model_beats_the_mean(spark, sf001):
    row = R.trip_duration_model(spark, sf001).first()
    assert row.test_rows > 0
    assert row.rmse <= 0.7 * row.baseline_rmse


def test_tip_model_ranks_tipped_trips_first(spark, sf001):
    row = R.tip_propensity_model(spark, sf001).first()
    assert row.test_rows > 0 and 0 < row.positives < row.test_rows
    assert row.auc >= 0.60


def test_zone_clusters_cover_every_zone_once(spark, sf001):
    got = R.zone_demand_clusters(spark, sf001).toPandas()
    zones = duckdb_result(sf001, "SELECT count(DISTINCT pu_location_id) AS n FROM trip_records WHERE pickup_datetime IS NOT NULL").n[0]
    assert len(got) == zones and got.location_id.is_unique
    assert set(got.cluster) <= set(range(4)) and got.peak_hour.between(0, 23).all()
