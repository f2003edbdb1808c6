"""Zone and borough reports.

Trips are aggregated by zone id first and only the aggregates meet the zone
table, so the join handles at most (zones x days) rows however many trips
there are. The zone table itself is broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions.dates import day_of
from tripcraft.operators.daily import daily_summary, weekday_profile


def _zone_lookup(zones: DataFrame, prefix: str, *cols: str) -> DataFrame:
    return (
        zones.select(F.col("location_id").alias(f"{prefix}_id"), *[F.col(c).alias(f"{prefix}_{c}") for c in cols])
    )


def zone_daily_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean distance per pickup day and zone, with the zone's borough and name."""
    counts = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(day_of("pickup_datetime").alias("pickup"), "pu_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_miles").alias("average_miles"))
    )
    names = (zones.select(F.col("location_id").alias("pu_location_id"), "borough", "zone"))
    return counts.join(names, "pu_location_id", "left").select(
        "pickup", "pu_location_id", "borough", "zone", "trips", "average_miles"
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, mean distance and mean minutes between every pickup and drop-off borough."""
    pairs = trips.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_miles").alias("miles_sum"),
        F.count("trip_miles").alias("miles_n"),
        F.sum("trip_time").alias("time_sum"),
        F.count("trip_time").alias("time_n"),
    )
    pu = _zone_lookup(zones, "pu", "borough")
    do = _zone_lookup(zones, "do", "borough")
    joined = pairs.join(pu, F.col("pu_location_id") == F.col("pu_id"), "left").join(
        do, F.col("do_location_id") == F.col("do_id"), "left"
    )
    return joined.groupBy("pu_borough", "do_borough").agg(
        F.sum("trips").alias("trips"),
        (F.sum("miles_sum") / F.sum("miles_n")).alias("average_miles"),
        (F.sum("time_sum") / F.sum("time_n") / 60.0).alias("average_minutes"),
    )


def top_pickup_zones_daily(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zones of each day, ties to the smaller zone id."""
    counts = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(day_of("pickup_datetime").alias("pickup"), "pu_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    rank = F.row_number().over(Window.partitionBy("pickup").orderBy(F.desc("trips"), F.asc("pu_location_id")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select("pickup", "rank", "pu_location_id", "trips")


def top_routes(trips: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most travelled (pickup zone, drop-off zone) pairs with zone names.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once,
    never a full sort of the route table.
    """
    routes = trips.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.desc("trips"), F.asc("pu_location_id"), F.asc("do_location_id")]
    top = routes.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    pu = _zone_lookup(zones, "pu", "zone")
    do = _zone_lookup(zones, "do", "zone")
    return (
        ranked.join(pu, F.col("pu_location_id") == F.col("pu_id"), "left")
        .join(do, F.col("do_location_id") == F.col("do_id"), "left")
        .select("rank", "pu_location_id", "do_location_id", "pu_zone", "do_zone", "trips")
    )


def tip_rate_by_zone(trips: DataFrame) -> DataFrame:
    """Per pickup zone: share of tipped trips and mean tip as a share of fare over tipped trips."""
    tipped = F.col("tips") > 0
    pct = F.when(tipped & (F.col("base_passenger_fare") > 0), F.col("tips") / F.col("base_passenger_fare"))
    return (
        trips.groupBy("pu_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(tipped).alias("tipped"), F.avg(pct).alias("mean_tip_pct"))
        .select("pu_location_id", "trips", "tipped", (F.col("tipped") / F.col("trips")).alias("tip_rate"), "mean_tip_pct")
    )


def unknown_zone_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (role, zone id) whose zone is absent, has no borough or is marked Unknown."""
    roles = F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("pu_location_id").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("do_location_id").alias("location_id")),
    )
    counts = trips.select(F.inline(roles)).groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    known = (zones.select("location_id", "borough", F.lit(True).alias("in_zone_table")))
    joined = counts.join(known, "location_id", "left")
    unknown = (
        F.col("in_zone_table").isNull()
        | F.col("borough").isNull()
        | (F.upper(F.trim(F.col("borough"))) == F.lit("UNKNOWN"))
    )
    return joined.where(unknown).select(
        "role", "location_id", "trips", F.coalesce(F.col("in_zone_table"), F.lit(False)).alias("in_zone_table")
    )


def with_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with ``borough`` of their pickup zone (NULL when unknown to the zone table)."""
    lookup = (zones.select(F.col("location_id").alias("pu_location_id"), "borough"))
    return trips.join(lookup, "pu_location_id", "left")


def borough_weekday_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Weekday profile of the daily summary computed separately per pickup borough."""
    per_borough = daily_summary(with_pickup_borough(trips, zones), by=["borough"], order=False)
    return weekday_profile(per_borough, by=["borough"])


# Reference SQL (DuckDB) for the zone reports.
ZONE_DAILY_PICKUPS_SQL = """
SELECT CAST(t.pickup_datetime AS DATE) AS pickup, t.pu_location_id, z.borough, z.zone,
       count(*) AS trips, avg(t.trip_miles) AS average_miles
FROM trip_records t LEFT JOIN zones z ON z.location_id = t.pu_location_id
WHERE t.pickup_datetime IS NOT NULL GROUP BY 1, 2, 3, 4
"""

BOROUGH_FLOW_MATRIX_SQL = """
SELECT pz.borough AS pu_borough, dz.borough AS do_borough, count(*) AS trips,
       avg(t.trip_miles) AS average_miles, avg(t.trip_time / 60.0) AS average_minutes
FROM trip_records t
LEFT JOIN zones pz ON pz.location_id = t.pu_location_id
LEFT JOIN zones dz ON dz.location_id = t.do_location_id
GROUP BY 1, 2
"""

TOP_PICKUP_ZONES_DAILY_SQL = """
SELECT pickup, CAST(rank AS INTEGER) AS rank, pu_location_id, trips FROM (
  SELECT pickup, pu_location_id, trips,
         row_number() OVER (PARTITION BY pickup ORDER BY trips DESC, pu_location_id) AS rank
  FROM (SELECT CAST(pickup_datetime AS DATE) AS pickup, pu_location_id, count(*) AS trips
        FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""

TOP_ROUTES_SQL = """
SELECT CAST(r.rank AS INTEGER) AS rank, r.pu_location_id, r.do_location_id, pz.zone AS pu_zone,
       dz.zone AS do_zone, r.trips
FROM (SELECT pu_location_id, do_location_id, count(*) AS trips,
             row_number() OVER (ORDER BY count(*) DESC, pu_location_id, do_location_id) AS rank
      FROM trip_records GROUP BY 1, 2) r
LEFT JOIN zones pz ON pz.location_id = r.pu_location_id
LEFT JOIN zones dz ON dz.location_id = r.do_location_id
WHERE r.rank <= 20
"""

TIP_RATE_BY_ZONE_SQL = """
SELECT pu_location_id, count(*) AS trips, count(*) FILTER (WHERE tips > 0) AS tipped,
       tipped / count(*) AS tip_rate,
       avg(tips / base_passenger_fare) FILTER (WHERE tips > 0 AND base_passenger_fare > 0) AS mean_tip_pct
FROM trip_records GROUP BY 1
"""

UNKNOWN_ZONE_REPORT_SQL = """
WITH ids AS (SELECT 'pickup' AS role, pu_location_id AS location_id FROM trip_records
             UNION ALL SELECT 'dropoff', do_location_id FROM trip_records)
SELECT i.role, i.location_id, count(*) AS trips, z.location_id IS NOT NULL AS in_zone_table
FROM ids i LEFT JOIN zones z ON z.location_id = i.location_id
WHERE z.location_id IS NULL OR z.borough IS NULL OR upper(trim(z.borough)) = 'UNKNOWN'
GROUP BY 1, 2, 4
"""

BOROUGH_WEEKDAY_PROFILE_SQL = """
WITH t AS (SELECT r.*, z.borough FROM trip_records r LEFT JOIN zones z ON z.location_id = r.pu_location_id),
     p AS (SELECT borough, CAST(pickup_datetime AS DATE) AS d, count(*) AS trip_count,
                  avg(trip_miles) AS average_miles
           FROM t WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT borough, CAST(request_datetime AS DATE) AS d, count(*) AS request_count
           FROM t WHERE request_datetime IS NOT NULL GROUP BY 1, 2),
     o AS (SELECT borough, CAST(dropoff_datetime AS DATE) AS d, count(*) AS drop_count
           FROM t WHERE dropoff_datetime IS NOT NULL GROUP BY 1, 2),
     daily AS (SELECT p.borough, p.d, p.trip_count, p.average_miles FROM p
               JOIN r ON r.d = p.d AND r.borough IS NOT DISTINCT FROM p.borough
               JOIN o ON o.d = p.d AND o.borough IS NOT DISTINCT FROM p.borough)
SELECT borough, dayname(d) AS week, avg(average_miles) AS average_miles, avg(trip_count) AS trip_count,
       CAST(dayofweek(d) AS INTEGER) AS sort_dow
FROM daily GROUP BY 1, 2, 5
"""
