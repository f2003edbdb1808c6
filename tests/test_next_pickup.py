"""Drop-offs paired with the next pickups of their zone."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from tripcraft.operators import next_pickup
from tripcraft.plans import trip_reports as R


def most_pairs(dropoffs, pickups, seconds):
    """Size of a largest matching, by augmenting paths."""
    taken = {}

    def place(d, seen):
        for p, at in enumerate(pickups):
            if 0 <= at - dropoffs[d] <= seconds and p not in seen:
                seen.add(p)
                if p not in taken or place(taken[p], seen):
                    taken[p] = d
                    return True
        return False

    return sum(place(d, set()) for d in range(len(dropoffs)))


def test_as_many_pairs_as_possible_over_many_chunks(spark):
    """Made-up events, with one busy zone cut into many chunks."""
    rng = np.random.default_rng(11)
    rows = [(int(zone), int(at) * 1_000_000, bool(pickup), i) for i, (zone, at, pickup) in enumerate(zip(rng.choice([1, 1, 1, 2, 3], 400), rng.integers(0, 1500, 400), rng.random(400) < 0.5))]
    events = spark.createDataFrame(rows, "zone int, at bigint, pickup boolean, trip bigint")
    expected = {}
    for zone in (1, 2, 3):
        ends = [[at // 1_000_000 for z, at, pickup, _ in rows if z == zone and pickup == kind] for kind in (False, True)]
        expected[zone] = most_pairs(*ends, 40)
    for size in (23, 10_000):
        pairs = next_pickup.pair_events(events, 40, size).toPandas()
        assert pairs["location_id"].value_counts().to_dict() == expected
        assert pairs["dropoff_trip"].is_unique and pairs["pickup_trip"].is_unique
        assert (pairs["pickup_at"] - pairs["dropoff_at"]).between(0, 40_000_000).all()


def test_report_agrees_with_the_stored_pairs(spark, odd_dir, scratch):
    trips = R.trip_records(spark, odd_dir)
    report = next_pickup.pair_next_pickups(trips.unionAll(trips), f"{scratch}/twice").toPandas().set_index("location_id").sort_index()
    once = next_pickup.pair_next_pickups(trips, f"{scratch}/once", chunk_events=100).toPandas().set_index("location_id").sort_index()
    assert report.equals(once)
    pairs = spark.read.parquet(f"{scratch}/once")
    assert pairs.count() == once["pairs"].sum()
    assert pairs.select("dropoff_trip").distinct().count() == pairs.select("pickup_trip").distinct().count() == pairs.count()
    wait = pairs.selectExpr("min(pickup_at - dropoff_at) >= interval 0 seconds and max(pickup_at - dropoff_at) <= interval 900 seconds").first()[0]
    assert wait or pairs.isEmpty()
    assert next_pickup.pair_next_pickups(trips.limit(0), f"{scratch}/none").collect() == []


def test_a_chunk_takes_little_memory():
    """Made-up events: at each second a drop-off, and a pickup that takes it."""
    n = 100_000
    at = np.repeat(np.arange(n) * 1_000_000, 2)
    events = pa.table({"zone": np.ones(2 * n, np.int32), "at": at, "pickup": np.tile([False, True], n), "trip": np.arange(2 * n), "chunk": np.zeros(2 * n, np.int32)})
    serve = next_pickup._serve(900)
    tracemalloc.start()
    pairs = serve(events)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs["dropoff_trip"].to_pylist() == list(range(0, 2 * n, 2))
    assert pairs["pickup_trip"].to_pylist() == list(range(1, 2 * n, 2))
    assert peak < 100 * len(events)
