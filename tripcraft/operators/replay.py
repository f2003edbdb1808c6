"""Trips as event messages, so that past trips can be replayed to stream jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_TIMES = {
    "requested": "request_datetime",
    "on_scene": "on_scene_datetime",
    "picked_up": "pickup_datetime",
    "dropped_off": "dropoff_datetime",
}


def _finite(name: str, types: dict[str, T.DataType]) -> Column:
    """The column, with NaN and infinite numbers as NULL, which JSON can't hold."""
    c = F.col(name)
    return F.when(F.abs(c) < float("inf"), c) if isinstance(types[name], (T.DoubleType, T.FloatType)) else c


def archive_to_trip_events(trips: DataFrame) -> DataFrame:
    """One message per known event time of each trip: ``msg_key, event, event_time, msg_value``.

    The key is a digest of the whole row and the number of the copy, so equal
    rows stay separate trips, and the same rows in any order get the same
    keys again. Copies are counted before they are told apart: a row that
    came very often doesn't load one task with all its copies.
    """
    types = {f.name: f.dataType for f in trips.schema.fields}
    copies = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))
    row = F.to_json(F.struct(*trips.columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    keyed = copies.withColumn("digest", F.sha2(row, 256)).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    # As text, whole seconds don't depend on the session's time zone.
    events = F.array(*[F.struct(F.lit(e).alias("event"), F.substring(F.col(c).cast("string"), 1, 19).alias("at")) for e, c in EVENT_TIMES.items()])
    told = keyed.withColumn("msg_key", F.concat_ws("-", "digest", "copy")).withColumn("e", F.explode(events)).where("e.at is not null")
    dropped = F.col("e.event") == "dropped_off"
    value = F.struct(
        F.col("msg_key").alias("trip_key"),
        F.col("e.event").alias("event"),
        F.replace("e.at", F.lit(" "), F.lit("T")).alias("event_time"),
        F.col("hvfhs_license_num").alias("license"),
        F.col("dispatching_base_num").alias("base"),
        F.col("pu_location_id").alias("pu_zone"),
        F.when(dropped, 2).alias("v"),
        F.when(dropped, F.col("do_location_id")).alias("do_zone"),
        F.when(dropped, _finite("trip_miles", types)).alias("miles"),
        F.when(dropped, _finite("base_passenger_fare", types)).alias("fare"),
        F.when(dropped, _finite("tips", types)).alias("tips"),
    )
    return told.select("msg_key", "e.event", F.col("e.at").cast("timestamp_ntz").alias("event_time"), F.to_json(value).alias("msg_value"))
