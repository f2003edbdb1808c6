"""Approximate aggregates and sampling.

Distinct routes use Apache DataSketches HLL sketches (``hll_sketch_agg``),
which keep small sets as exact lists of hash coupons and switch to
HyperLogLog registers only when a set grows; quantiles use Greenwald-Khanna
summaries (``percentile_approx``). Both are mergeable
partial aggregates: each task keeps a sketch of bounded size and only
sketches cross the shuffle, so a day or licence holding a third of all rows
needs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions.dates import day_of, month_of, seconds_between

# log2 of the HLL sketch size: 2^16 registers give a relative standard
# error near 0.4%, far inside a 5% bound, in at most 64 KiB per sketch.
ROUTE_LG_K = 16
# Greenwald-Khanna accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def route_key(pu: str = "pu_location_id", do: str = "do_location_id") -> F.Column:
    """One 64-bit value per (pickup zone, drop-off zone) pair; a NULL id is a value of its own."""
    high = F.coalesce(F.col(pu).cast("long"), F.lit(-1))
    low = F.coalesce(F.col(do).cast("long"), F.lit(-1)).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(high, 32).bitwiseOR(low)


def approx_distinct_routes_daily(trips: DataFrame, lg_k: int = ROUTE_LG_K) -> DataFrame:
    """Per pickup day: exact trips and approximate distinct (pickup zone, drop-off zone) pairs."""
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(day_of("pickup_datetime").alias("pickup"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.hll_sketch_estimate(F.hll_sketch_agg(route_key(), lg_k)).cast("double").alias("approx_routes"),
        )
    )


def approx_wait_percentiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup month: waits from request to pickup, and their approximate 50th, 90th and 99th percentiles."""
    wait = seconds_between("request_datetime", "pickup_datetime")
    waits = trips.where(
        F.col("request_datetime").isNotNull()
        & F.col("pickup_datetime").isNotNull()
        & (F.col("pickup_datetime") >= F.col("request_datetime"))
    ).select(month_of("pickup_datetime").alias("month"), wait.alias("wait"))
    q = F.percentile_approx("wait", [0.5, 0.9, 0.99], accuracy)
    return waits.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "month",
        "rows",
        F.col("q")[0].cast("double").alias("p50_wait"),
        F.col("q")[1].cast("double").alias("p90_wait"),
        F.col("q")[2].cast("double").alias("p99_wait"),
    )


def approx_trip_duration_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per licence: trips and the approximate median and 95th percentile of reported trip time."""
    q = F.percentile_approx("trip_time", [0.5, 0.95], accuracy)
    return trips.groupBy("hvfhs_license_num").agg(F.count(F.lit(1)).alias("trips"), q.alias("q")).select(
        "hvfhs_license_num",
        "trips",
        F.col("q")[0].cast("double").alias("median_trip_time"),
        F.col("q")[1].cast("double").alias("p95_trip_time"),
    )


def stratified_trip_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample: each input row enters independently with probability ``fraction``.

    The draw hashes the name of the row's file and its position in that file
    with the seed, so it does not depend on the folder or on how Spark splits the files into tasks,
    and repeated copies of a row are drawn independently. Sampling every
    row with the same probability samples each monthly file at that rate.
    Needs no shuffle.
    """
    meta = F.col("_metadata")
    draw = F.xxhash64(meta.getField("file_name"), meta.getField("row_index"), F.lit(seed))
    unit = F.pmod(draw, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return trips.where(unit < fraction).select(*trips.columns)
