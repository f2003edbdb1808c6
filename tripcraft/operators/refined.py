"""One clean trip table out of raw monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions.flags import normalised_base
from tripcraft.operators.quality import validate_trips
from tripcraft.schema import TRIP_COLUMNS

NAME_COLUMNS = ["base_name", "app_company", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]


def _bare(column: str) -> F.Column:
    return F.regexp_replace(column, r"^\s+|\s+$", "")


def checked_trips(trips: DataFrame, zones: DataFrame, bases: DataFrame) -> DataFrame:
    """One row per trip, with base and zone names and ``reason``, the first rule the trip breaks.

    Rows that differ in nothing but ``source_file`` are one trip, which keeps
    the smallest file name. The dispatching base code is cleaned before its
    lookup. Names are NULL where a lookup has no row; the trip stays.
    """
    trip = [c for c in TRIP_COLUMNS if c != "source_file"]
    once = trips.groupBy(*trip).agg(F.min("source_file").alias("source_file")).select(*TRIP_COLUMNS)
    checked = validate_trips(once, zones).withColumn("dispatching_base_num", normalised_base("dispatching_base_num"))
    base = bases.dropDuplicates(["base_num"]).select(F.col("base_num").alias("dispatching_base_num"), "base_name", "app_company")
    named = checked.join(base, "dispatching_base_num", "left")
    places = zones.dropDuplicates(["location_id"])
    for side, key in (("pickup", "pu_location_id"), ("dropoff", "do_location_id")):
        place = places.select(F.col("location_id").alias(key), _bare("borough").alias(f"{side}_borough"), _bare("zone").alias(f"{side}_zone"))
        named = named.join(place, key, "left")
    return named.select(*TRIP_COLUMNS, *NAME_COLUMNS, "reason")


def refinement_report(trips: DataFrame, kept: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per monthly file: rows ``read``, dropped as ``repeats``, ``quarantined`` and ``kept``; the last three add up to the first."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    parts = (
        trips.select("source_file", one.alias("read"), zero.alias("quarantined"), zero.alias("kept"))
        .unionAll(quarantined.select("source_file", zero, one, zero))
        .unionAll(kept.select("source_file", zero, zero, one))
    )
    sums = parts.groupBy("source_file").agg(*[F.sum(c).alias(c) for c in ("read", "quarantined", "kept")])
    return sums.select("source_file", "read", (F.col("read") - F.col("quarantined") - F.col("kept")).alias("repeats"), "quarantined", "kept")


REFINED_TRIP_TABLE_SQL = r"""
WITH once AS (SELECT * EXCLUDE (source_file), min(source_file) AS source_file FROM trip_records GROUP BY ALL),
good AS (
  SELECT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2})', 1) || '-01' AS DATE) AS month FROM once
  WHERE pickup_datetime <= dropoff_datetime AND trip_miles >= 0
    AND pu_location_id IN (SELECT location_id FROM zones) AND do_location_id IN (SELECT location_id FROM zones))
SELECT t.* EXCLUDE (month) REPLACE (upper(regexp_replace(t.dispatching_base_num, '^\s+|\s+$', '', 'g')) AS dispatching_base_num),
       b.base_name, b.app_company,
       regexp_replace(p.borough, '^\s+|\s+$', '', 'g') AS pickup_borough, regexp_replace(p.zone, '^\s+|\s+$', '', 'g') AS pickup_zone,
       regexp_replace(d.borough, '^\s+|\s+$', '', 'g') AS dropoff_borough, regexp_replace(d.zone, '^\s+|\s+$', '', 'g') AS dropoff_zone
FROM good t
LEFT JOIN dispatch_bases b ON b.base_num = upper(regexp_replace(t.dispatching_base_num, '^\s+|\s+$', '', 'g'))
LEFT JOIN zones p ON p.location_id = t.pu_location_id
LEFT JOIN zones d ON d.location_id = t.do_location_id
WHERE t.pickup_datetime >= t.month - INTERVAL 366 DAY AND t.pickup_datetime < t.month + INTERVAL 1 MONTH
"""
