"""The clean trip table, zone state at each request and shifts of weekly demand."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from compare import assert_same, duckdb_result
from tripcraft.operators import refined, shifts, zone_state
from tripcraft.plans import archive_jobs
from tripcraft.plans import trip_reports as R
from tripcraft.schema import TRIP_SCHEMA


def made_up_trips(spark, rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in TRIP_SCHEMA.fields) for row in rows], TRIP_SCHEMA)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_refined_trips_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(R.refined_trip_table(spark, root).toPandas(), duckdb_result(root, refined.REFINED_TRIP_TABLE_SQL))


def test_refinement_accounts_for_every_row(spark, odd_dir, scratch):
    trips = R.trip_records(spark, odd_dir)
    tables = R.zone_table(spark, odd_dir), R.base_table(spark, odd_dir)
    kept = archive_jobs.refine_trips(trips, *tables, f"{scratch}/trips", f"{scratch}/report")
    report = spark.read.parquet(f"{scratch}/report").toPandas()
    assert report["read"].sum() == trips.count() and report["kept"].sum() == kept.count()
    assert (report["repeats"] >= 0).all() and (report["read"] == report[["repeats", "quarantined", "kept"]].sum(axis=1)).all()
    left_out = spark.read.parquet(f"{scratch}/trips").where("outcome = 'quarantined'")
    assert left_out.count() == report["quarantined"].sum() and left_out.where("reason is null").isEmpty()
    again = archive_jobs.refine_trips(trips.unionAll(trips), *tables, f"{scratch}/twice", f"{scratch}/twice-report")
    assert_same(again.toPandas(), kept.toPandas())


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_zone_state_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(R.request_zone_state(spark, root).toPandas(), duckdb_result(root, zone_state.REQUEST_ZONE_STATE_SQL))


def test_zone_state_across_midnight_and_own_trip(spark):
    """Made-up trips: a window over midnight, a pickup days ago, and a trip picked up before it was requested."""
    night = datetime(2021, 3, 2)

    def trip(request, pickup, dropoff, licence, to=9):
        at = [None if m is None else night + timedelta(minutes=m) for m in (request, pickup, dropoff)]
        return {"hvfhs_license_num": licence, "pu_location_id": 5, "do_location_id": to, "request_datetime": at[0], "pickup_datetime": at[1], "dropoff_datetime": at[2], "source_file": "a"}

    rows = [
        trip(-5000, -4990, -4900, "old"),
        trip(-15, 2, 30, "edge"),
        trip(0, 5, 20, "midnight"),
        trip(4, 1, 3, "backwards", to=5),
        trip(None, 1, -1, "unasked", to=5),
    ]
    found = {r[0]: tuple(r)[3:] for r in zone_state.request_zone_state(made_up_trips(spark, rows + rows[:2])).collect()}
    assert found == {
        "old": (600.0, 0, 0, None),
        "edge": (1020.0, 0, 0, 600.0),
        "midnight": (300.0, 1, 1, 600.0),
        "backwards": (-180.0, 1, 1, 1020.0),
    }


def cheapest_by_trying_all(x, least):
    n, best = len(x), None
    fine = 3 * np.log(n) * np.mean(np.diff(x) ** 2) / 2
    for shifts_ in range(n // least):
        for cut in combinations(range(least, n - least + 1), shifts_):
            edges = [0, *cut, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + fine * shifts_
                if best is None or cost < best[0] * (1 - 1e-9):
                    best = cost, list(cut)
    return best[1]


def test_levels_equal_the_cheapest_cut():
    rng = np.random.default_rng(3)
    several = 0
    for _ in range(60):
        x = np.concatenate([rng.integers(0, 4, size) + rng.integers(0, 30) for size in rng.integers(3, 8, 3)])
        found = shifts.level_starts(x, 3)
        assert found == cheapest_by_trying_all(x.astype(float), 3)
        several += len(found) > 1
    assert several > 5
    assert shifts.level_starts(np.full(40, 7), 8) == []


def test_planted_shift_is_found(spark):
    """Made-up demand: zone 1 goes from 2 to 6 trips a week, zone 2 stays level."""
    monday = date(2021, 1, 4)
    rows = []
    for week in range(25):
        start = datetime.combine(monday + timedelta(weeks=week), datetime.min.time())
        for zone, count in ((1, (2 if week < 12 else 6) + week % 2), (2, 3)):
            rows += [{"pu_location_id": zone, "pickup_datetime": start + timedelta(hours=30 * i), "source_file": f"fhvhv_tripdata_2021-0{1 + week // 5}.parquet"} for i in range(count)]
    rows.append({"pu_location_id": 1, "source_file": "fhvhv_tripdata_2021-06.parquet"})
    trips = made_up_trips(spark, [r for r in rows])
    [first, *others] = shifts.zone_demand_shifts(trips).collect()
    assert (first.location_id, first.shift_week, first.level_before) == (1, monday + timedelta(weeks=12), 2.5)
    assert all(r.location_id == 1 for r in others)
    assert shifts.zone_demand_shifts(trips.limit(0)).collect() == []


def test_shifts_over_the_tables(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        found = R.zone_demand_shifts(spark, root).toPandas()
        assert list(found.columns) == ["location_id", "shift_week", "level_before", "level_after"]
        assert not found.duplicated(["location_id", "shift_week"]).any()
