"""The daily trip summary maintained over trip records arriving as a stream.

The one-scan daily aggregate of ``operators.daily`` runs unchanged on the
stream: Spark keeps one state row per (day, counters) and each micro-batch
emits the days it touched. A day enters the report once its three counts
are positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions.dates import weekday_name
from tripcraft.operators.daily import daily_event_counts


def daily_counts_stream(trips: DataFrame) -> DataFrame:
    """Per day: pickup, request and drop-off counts and mean pickup miles, updated per micro-batch."""
    return daily_event_counts(trips).drop("null_request_count")


def summary_from_counts(counts: DataFrame) -> DataFrame:
    """The daily summary from the current per-day counts."""
    positive = (F.col("trip_count") > 0) & (F.col("request_count") > 0) & (F.col("drop_count") > 0)
    return counts.where(positive).select(
        weekday_name("day").alias("week"),
        F.col("day").alias("pickup"),
        "trip_count",
        "request_count",
        "drop_count",
        "average_miles",
    )
