"""How many trips could have shared a car."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pooling_potential(trips: DataFrame, seconds: int = 300) -> DataFrame:
    """Per pickup day: ``trips``, the ``poolable`` ones and their ``share``.

    A trip is poolable when another one between the same two zones starts at
    most ``seconds`` earlier or later. Rows that differ in nothing but
    ``source_file`` are one trip. Trips near midnight also join the
    neighbouring day's group, where they only serve as partners: so each
    window holds one day of one pair of zones, however busy the pair is.
    """
    once = trips.where("pickup_datetime is not null").drop("source_file").distinct()
    at, gap = F.col("pickup_datetime"), F.expr(f"INTERVAL {int(seconds)} SECONDS")
    day = F.to_date(at)
    grouped = once.select("pu_location_id", "do_location_id", at, day.alias("pickup"), F.explode(F.array_distinct(F.array(day, F.to_date(at - gap), F.to_date(at + gap)))).alias("day"))
    near = Window.partitionBy("pu_location_id", "do_location_id", "day").orderBy("pickup_datetime")
    close = (at - F.lag(at).over(near) <= gap) | (F.lead(at).over(near) - at <= gap)
    known = F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull()
    marked = grouped.withColumn("close", known & F.coalesce(close, F.lit(False))).where("day = pickup")
    counted = marked.groupBy("pickup").agg(F.count(F.lit(1)).alias("trips"), F.count_if("close").alias("poolable"))
    return counted.withColumn("share", F.col("poolable") / F.col("trips"))


POOLING_POTENTIAL_SQL = """
WITH once AS (SELECT DISTINCT * EXCLUDE (source_file) FROM trip_records WHERE pickup_datetime IS NOT NULL),
t AS (SELECT pickup_datetime AS started,
             lag(pickup_datetime) OVER w AS earlier, lead(pickup_datetime) OVER w AS later
      FROM once WINDOW w AS (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_datetime))
SELECT CAST(started AS DATE) AS pickup, count(*) AS trips,
       count(*) FILTER (WHERE started - earlier <= INTERVAL 300 SECONDS OR later - started <= INTERVAL 300 SECONDS) AS poolable,
       count(*) FILTER (WHERE started - earlier <= INTERVAL 300 SECONDS OR later - started <= INTERVAL 300 SECONDS) / count(*) AS share
FROM t GROUP BY 1
"""
