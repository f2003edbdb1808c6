"""Pairing each drop-off with a pickup in the same zone soon after.

All drop-offs wait equally long, so serving pickups in time order, each with
the longest waiting drop-off, gives the largest possible number of pairs. That is
one pass over a zone's events in order. To spread it, the events of all zones are cut
into chunks of equal size, however busy a zone is, and every chunk is paired at
once. Where the drop-offs left waiting at the end of a chunk differ from what the
next one assumed, that one is paired again with them, until nothing changes. The first chunk is
right at once and each one follows from the one before, so this ends; usually
after a few rounds, since waiting drop-offs are soon taken or given up.
"""

from __future__ import annotations

from array import array
from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions.dates import clock_micros, clock_time
from tripcraft.session import materialized

CHUNK_EVENTS = 1_000_000
STEP_EVENTS = 10_000
SECOND = 1_000_000
EVENT = ["zone", "at", "pickup", "trip"]
SERVED = "chunk int, location_id int, dropoff_at bigint, dropoff_trip bigint, pickup_at bigint, pickup_trip bigint"


def zone_events(trips: DataFrame) -> DataFrame:
    """Drop-offs and pickups by ``zone``, with ``at`` in microseconds and ``trip``, a number that names the trip.

    Trips need both times, the drop-off being later. Rows that differ in
    nothing but ``source_file`` are one trip.
    """
    once = trips.where("dropoff_datetime > pickup_datetime").drop("source_file").distinct()
    trip = F.xxhash64(*once.columns).alias("trip")
    ends = F.array(
        F.struct(F.col("do_location_id").alias("zone"), clock_micros("dropoff_datetime").alias("at"), F.lit(False).alias("pickup"), trip),
        F.struct(F.col("pu_location_id").alias("zone"), clock_micros("pickup_datetime").alias("at"), F.lit(True).alias("pickup"), trip),
    )
    return once.select(F.explode(ends).alias("e")).select("e.*").where("zone is not null")


def _serve(seconds: int) -> Callable[[pa.Table], pa.Table]:
    patience = seconds * SECOND

    def serve(events: pa.Table) -> pa.Table:
        """The pairs of one chunk, and, without a pickup, the drop-offs still waiting at its end.

        Events stay in arrays and pairs are kept as row numbers; only ``STEP_EVENTS`` at a time become Python objects.
        """
        chunk = events["chunk"][0].as_py()
        zones, times, pickups, trips = (events[c].to_numpy() for c in EVENT)
        order = np.lexsort((trips, pickups, times, zones))
        waiting: deque[tuple[int, int]] = deque()
        left, taken = array("q"), array("q")  # rows of the drop-offs and of their pickups
        here, now = None, 0
        for start in range(0, len(order), STEP_EVENTS):
            rows = order[start : start + STEP_EVENTS]
            for zone, at, pickup, row in zip(zones[rows].tolist(), times[rows].tolist(), pickups[rows].tolist(), rows.tolist(), strict=True):
                if zone != here:
                    waiting.clear()
                    here = zone
                now = at
                while waiting and waiting[0][0] < at - patience:
                    waiting.popleft()
                if not pickup:
                    waiting.append((at, row))
                elif waiting:
                    left.append(waiting.popleft()[1])
                    taken.append(row)
        unserved = [row for at, row in waiting if at >= now - patience]
        left.extend(unserved)
        dropoff, pickup = np.array(left, np.int64), np.array(taken, np.int64)
        served = lambda values: pa.concat_arrays([pa.array(values[pickup], pa.int64()), pa.nulls(len(unserved), pa.int64())])
        return pa.table(
            {
                "chunk": pa.array(np.full(len(dropoff), chunk, np.int32)),
                "location_id": pa.array(zones[dropoff].astype(np.int32)),
                "dropoff_at": times[dropoff],
                "dropoff_trip": trips[dropoff],
                "pickup_at": served(times),
                "pickup_trip": served(trips),
            }
        )

    return serve


def pair_events(events: DataFrame, seconds: int = 900, chunk_events: int = CHUNK_EVENTS) -> DataFrame:
    """The chosen pairs: zone, and time and trip of the drop-off and of the pickup 0 to ``seconds`` later."""
    chunks = events.count() // chunk_events + 1
    events = materialized(events.repartitionByRange(chunks, *EVENT).withColumn("chunk", F.spark_partition_id()))

    def run(part: DataFrame) -> DataFrame:
        return materialized(part.groupBy("chunk").applyInArrow(_serve(seconds), SERVED))

    def handed_on(served: DataFrame) -> DataFrame:
        """What each chunk leaves waiting, as events of the next one."""
        left = served.where(F.col("pickup_at").isNull() & (F.col("chunk") < chunks - 1))
        return left.select(F.col("location_id").alias("zone"), F.col("dropoff_at").alias("at"), F.lit(False).alias("pickup"), F.col("dropoff_trip").alias("trip"), (F.col("chunk") + 1).alias("chunk"))

    served = run(events)
    assumed = handed_on(served).limit(0)
    while chunks > 1:
        given = materialized(handed_on(served))
        changed = materialized(given.exceptAll(assumed).unionAll(assumed.exceptAll(given)).select("chunk").distinct())
        if changed.isEmpty():
            break
        again = run(events.unionByName(given).join(changed, "chunk", "left_semi"))
        served = served.join(changed, "chunk", "left_anti").unionByName(again)
        assumed = given
    return served.where("pickup_at is not null").drop("chunk")


def pairing_report(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per zone: drop-offs, pickups, pairs and the drop-offs left without one."""
    ends = events.groupBy(F.col("zone").alias("location_id")).agg(F.count_if(~F.col("pickup")).alias("dropoffs"), F.count_if("pickup").alias("pickups"))
    paired = pairs.groupBy("location_id").agg(F.count(F.lit(1)).alias("pairs"))
    found = ends.join(paired, "location_id", "left").withColumn("pairs", F.coalesce("pairs", F.lit(0).cast("bigint")))
    return found.select("location_id", "dropoffs", "pickups", "pairs", (F.col("dropoffs") - F.col("pairs")).alias("unpaired_dropoffs"))


def pair_next_pickups(trips: DataFrame, table: str, seconds: int = 900, chunk_events: int = CHUNK_EVENTS) -> DataFrame:
    """Write the chosen pairs to ``table``, a new folder, and return the report per zone."""
    events = materialized(zone_events(trips))
    pairs = pair_events(events, seconds, chunk_events)
    times = [clock_time(c).alias(c) for c in ("dropoff_at", "pickup_at")]
    pairs.select("location_id", times[0], "dropoff_trip", times[1], "pickup_trip").write.parquet(table)
    return pairing_report(events, trips.sparkSession.read.parquet(table))
