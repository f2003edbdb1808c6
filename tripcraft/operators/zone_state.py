"""What was known about a zone at the moment of each ride request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions.dates import clock_micros
from tripcraft.session import materialized

DAY = 86_400_000_000  # microseconds


def _day(at: Column) -> Column:
    return at - F.pmod(at, F.lit(DAY))


def _latest_before(trips: DataFrame) -> DataFrame:
    """For each zone and day with requests, the last two pickups before that day.

    Two, because the trip that asks may itself be the last one. Each task keeps
    two pickups of a zone and day before the shuffle, so what follows is as
    small as the number of zones and days.
    """
    pickups = trips.where("waited is not null").select("zone", _day(F.col("picked_up")).alias("day"), F.struct(F.col("picked_up").alias("at"), "waited").alias("pickup"))
    newest = Window.partitionBy("zone", "day").orderBy(F.desc("pickup"))
    last = pickups.withColumn("place", F.row_number().over(newest)).where("place <= 2").groupBy("zone", "day").agg(F.sort_array(F.collect_list("pickup"), asc=False).alias("last"))
    days = Window.partitionBy("zone").orderBy("day")
    known = last.withColumn("last", F.slice(F.concat("last", F.coalesce(F.lag("last").over(days), F.slice("last", 1, 0))), 1, 2))
    asked = trips.where("requested is not null").select("zone", _day(F.col("requested")).alias("day"), F.lit(True).alias("asked")).distinct()
    both = asked.unionByName(known, allowMissingColumns=True)
    before = both.withColumn("before", F.last("last", ignorenulls=True).over(days.rangeBetween(Window.unboundedPreceding, -1)))
    return before.where("asked").select("zone", "day", F.explode("before").alias("pickup")).select("zone", "day", "pickup.*")


def request_zone_state(trips: DataFrame, minutes: int = 15) -> DataFrame:
    """Every trip with a request time, and its pickup zone as known just before the request.

    ``recent_requests`` and ``recent_dropoffs`` count other trips in the zone
    in the ``minutes`` (at most a day) before the request, its own instant
    left out; ``last_wait_seconds`` is the wait of the latest earlier pickup there,
    the longest on ties. Rows that differ in nothing but ``source_file`` are one trip.

    Each window holds one zone and day, however busy the zone is: the last
    minutes of a day and its latest pickups are handed to the next.
    Counts are differences of running counts, so a window is read once.
    """
    span = minutes * 60_000_000
    requested, picked_up, dropped_off = (F.col(c) for c in ("requested", "picked_up", "dropped_off"))
    once = trips.drop("source_file").distinct().select(
        "hvfhs_license_num",
        F.col("pu_location_id").alias("zone"),
        F.col("do_location_id").alias("to_zone"),
        "request_datetime",
        clock_micros("request_datetime").alias("requested"),
        clock_micros("pickup_datetime").alias("picked_up"),
        clock_micros("dropoff_datetime").alias("dropped_off"),
    )
    once = materialized(once.withColumn("waited", picked_up - requested))  # read for the trips and for the latest pickups

    own_dropoff = (F.col("to_zone") == F.col("zone")) & (dropped_off >= requested - span) & (dropped_off < requested)
    trip = F.struct("hvfhs_license_num", "request_datetime", F.struct(picked_up.alias("at"), "waited").alias("own"), F.coalesce(own_dropoff.cast("int"), F.lit(0)).alias("own_dropoff"))
    none = F.lit(None)

    def event(kind: str, zone: str, at: Column, next_day: bool) -> Column:
        days = F.array_distinct(F.array(_day(at), _day(at + span))) if next_day else F.array(_day(at))
        return F.struct(
            F.lit(kind).alias("kind"), F.col(zone).alias("zone"), at.alias("at"), days.alias("days"),
            F.when(F.lit(kind == "pickup"), F.col("waited")).alias("waited"), F.when(F.lit(kind == "request"), trip).alias("trip"),
        )

    kinds = F.array(
        event("request", "zone", requested, True),
        event("dropoff", "to_zone", dropped_off, True),
        event("pickup", "zone", F.when(F.col("waited").isNotNull(), picked_up), False),
    )
    events = once.select(F.explode(kinds).alias("e")).select("e.*").where("at is not null").withColumn("day", F.explode("days")).drop("days")
    events = events.unionByName(_latest_before(once).withColumn("kind", F.lit("pickup")), allowMissingColumns=True)

    ordered = Window.partitionBy("zone", "day").orderBy("at", "waited")
    earlier = F.last(F.when(F.col("kind") == "pickup", F.struct("at", "waited")), ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    events = events.withColumn("pickup", F.when(F.col("kind") == "pickup", F.struct(F.struct("at", "waited").alias("last"), earlier.alias("second"))))

    timed = Window.partitionBy("zone", "day").orderBy("at")
    before, long_before = (timed.rangeBetween(Window.unboundedPreceding, -gap) for gap in (1, span + 1))

    def recent(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind).over(before) - F.count_if(F.col("kind") == kind).over(long_before)

    seen = events.select("zone", "day", "at", "trip", recent("request").alias("requests"), recent("dropoff").alias("dropoffs"), F.max("pickup").over(before).alias("pickup"))
    own_is_last = (F.col("trip.own.at") < F.col("at")) & (F.col("trip.own") == F.col("pickup.last"))
    last_wait = F.when(own_is_last, F.col("pickup.second.waited")).otherwise(F.col("pickup.last.waited"))
    return seen.where(F.col("trip").isNotNull() & (F.col("day") == _day(F.col("at")))).select(
        "trip.hvfhs_license_num",
        F.col("zone").alias("pu_location_id"),
        "trip.request_datetime",
        (F.col("trip.own.waited") / 1e6).alias("wait_seconds"),
        F.col("requests").alias("recent_requests"),
        (F.col("dropoffs") - F.col("trip.own_dropoff")).alias("recent_dropoffs"),
        (last_wait / 1e6).alias("last_wait_seconds"),
    )


REQUEST_ZONE_STATE_SQL = """
WITH t AS (SELECT row_number() OVER () AS id, *, epoch_us(pickup_datetime) - epoch_us(request_datetime) AS wait
           FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM trip_records)),
q AS (SELECT a.id, count(*) AS n FROM t a JOIN t b ON b.pu_location_id = a.pu_location_id AND b.id <> a.id
      AND b.request_datetime >= a.request_datetime - INTERVAL 15 MINUTE AND b.request_datetime < a.request_datetime GROUP BY 1),
d AS (SELECT a.id, count(*) AS n FROM t a JOIN t b ON b.do_location_id = a.pu_location_id AND b.id <> a.id
      AND b.dropoff_datetime >= a.request_datetime - INTERVAL 15 MINUTE AND b.dropoff_datetime < a.request_datetime GROUP BY 1),
w AS (SELECT a.id, max({'at': b.pickup_datetime, 'wait': b.wait}) AS last FROM t a JOIN t b ON b.pu_location_id = a.pu_location_id
      AND b.id <> a.id AND b.wait IS NOT NULL AND b.pickup_datetime < a.request_datetime GROUP BY 1)
SELECT hvfhs_license_num, pu_location_id, request_datetime, wait / 1e6 AS wait_seconds, coalesce(q.n, 0) AS recent_requests,
       coalesce(d.n, 0) AS recent_dropoffs, w.last.wait / 1e6 AS last_wait_seconds
FROM t LEFT JOIN q USING (id) LEFT JOIN d USING (id) LEFT JOIN w USING (id) WHERE request_datetime IS NOT NULL
"""
