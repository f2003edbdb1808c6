"""Daily trip summaries.

The summary counts, per calendar day, trips picked up, requested and dropped
off, with the mean distance of the day's pickups, and keeps only days that
have all three. Each event counts on its own day, so column totals need not
equal the row count.

Instead of three aggregates joined on the day, every trip is exploded into
its (up to) three day events and one aggregate counts each kind. The plan has
one scan and one shuffle, and the map-side partial aggregate shrinks each
partition to one row per day before the shuffle, so a day holding a third of
all trips costs no more than any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.functions.dates import day_of, sort_dow, weekday_name
from tripcraft.session import materialized

PICKUP, REQUEST, DROPOFF, NULL_REQUEST = 0, 1, 2, 3

SUMMARY_COLUMNS = ["week", "pickup", "trip_count", "request_count", "drop_count", "average_miles"]


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_events(trips: DataFrame, by: Sequence[str] = (), fill_day: str | dt.date | None = None) -> DataFrame:
    """One row per (trip, event kind) with its day: ``by..., kind, day, miles``.

    Events without a day are dropped, except that with ``fill_day`` a NULL
    request becomes a ``NULL_REQUEST`` event dated ``fill_day``.
    """
    request_day = day_of("request_datetime")
    request_kind: Column = F.lit(REQUEST)
    if fill_day is not None:
        fill = F.lit(_as_date(fill_day))
        request_kind = F.when(request_day.isNull(), F.lit(NULL_REQUEST)).otherwise(F.lit(REQUEST))
        request_day = F.coalesce(request_day, fill)
    no_miles = F.lit(None).cast(T.DoubleType())
    events = F.array(
        F.struct(F.lit(PICKUP).alias("kind"), day_of("pickup_datetime").alias("day"), F.col("trip_miles").cast("double").alias("miles")),
        F.struct(request_kind.alias("kind"), request_day.alias("day"), no_miles.alias("miles")),
        F.struct(F.lit(DROPOFF).alias("kind"), day_of("dropoff_datetime").alias("day"), no_miles.alias("miles")),
    )
    return trips.select(*by, F.inline(events)).where(F.col("day").isNotNull())


def daily_event_counts(trips: DataFrame, by: Sequence[str] = (), fill_day: str | dt.date | None = None) -> DataFrame:
    """Per (by..., day): the three counts, NULL-request count and mean pickup miles, unfiltered."""
    kind = F.col("kind")
    return (
        day_events(trips, by, fill_day)
        .groupBy(*by, "day")
        .agg(
            F.count_if(kind == PICKUP).alias("trip_count"),
            F.count_if(kind == REQUEST).alias("request_count"),
            F.count_if(kind == DROPOFF).alias("drop_count"),
            F.count_if(kind == NULL_REQUEST).alias("null_request_count"),
            F.avg("miles").alias("average_miles"),
        )
    )


def _report(df: DataFrame, by: Sequence[str], order: bool) -> DataFrame:
    out = df.select(
        *by,
        weekday_name("day").alias("week"),
        F.col("day").alias("pickup"),
        "trip_count",
        "request_count",
        "drop_count",
        "average_miles",
    )
    return out.orderBy(*by, "pickup") if order else out


def daily_summary(
    trips: DataFrame,
    by: Sequence[str] = (),
    fill_day: str | dt.date | None = None,
    merge_filled: bool = False,
    order: bool = True,
) -> DataFrame:
    """Daily summary: ``by..., week, pickup, trip_count, request_count, drop_count, average_miles``.

    With ``fill_day``, trips lacking a request time are requests dated
    ``fill_day``. By default they form a second row for that day (the
    ordinary row stays only if the day has real requests); with
    ``merge_filled`` they add to the day's request count instead.
    """
    counts = daily_event_counts(trips, by, fill_day)
    positive = (F.col("trip_count") > 0) & (F.col("drop_count") > 0) & (F.col("request_count") > 0)
    if fill_day is None:
        return _report(counts.where(positive), by, order)
    if merge_filled:
        merged = counts.withColumn("request_count", F.col("request_count") + F.col("null_request_count"))
        return _report(merged.where(positive), by, order)
    # One pass: each day offers its real request count and, on fill_day, the
    # NULL-request count as a second candidate row.
    variants = F.array(
        F.col("request_count"),
        F.when(F.col("null_request_count") > 0, F.col("null_request_count")),
    )
    split = counts.select(*by, "day", "trip_count", F.explode(variants).alias("request_count"), "drop_count", "average_miles")
    return _report(split.where(F.col("request_count").isNotNull() & positive), by, order)


def daily_counts(trips: DataFrame, column: str, alias: str, keep_null: bool = True) -> DataFrame:
    """Rows per day of ``column`` as ``pickup, <alias>``; NULL times form one group unless dropped."""
    days = trips.select(day_of(column).alias("pickup"))
    if not keep_null:
        days = days.where(F.col("pickup").isNotNull())
    return days.groupBy("pickup").agg(F.count(F.lit(1)).alias(alias))


def daily_miles(trips: DataFrame) -> DataFrame:
    """Per pickup day: ``pickup_total`` (0 for the NULL day) and the mean of non-NULL miles."""
    return (
        trips.select(day_of("pickup_datetime").alias("pickup"), F.col("trip_miles"))
        .groupBy("pickup")
        .agg(F.count("pickup").alias("pickup_total"), F.avg("trip_miles").alias("average_miles"))
    )


def join_daily(trips: DataFrame) -> DataFrame:
    """The summary as three day counts and the mile means joined on the day.

    Equal to ``daily_summary`` but scans the trips four times; kept as the
    composition the one-scan plan is checked against.
    """
    joined = (
        daily_counts(trips, "pickup_datetime", "trip_count", keep_null=False)
        .join(daily_counts(trips, "request_datetime", "request_count", keep_null=False), "pickup")
        .join(daily_counts(trips, "dropoff_datetime", "drop_count", keep_null=False), "pickup")
        .join(daily_miles(trips), "pickup")
    )
    return joined.select(weekday_name("pickup").alias("week"), "pickup", "trip_count", "request_count", "drop_count", "average_miles")


def missing_days(trips: DataFrame) -> DataFrame:
    """Calendar days, between the first and last day of any trip time, lacking pickups, requests or drop-offs."""
    # One row per day, read twice: materialised so the trips are scanned once.
    counts = materialized(daily_event_counts(trips).select("day", "trip_count", "request_count", "drop_count"))
    calendar = counts.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    zero = F.lit(0).cast("bigint")
    full = calendar.join(counts, "day", "left").select(
        "day",
        F.coalesce("trip_count", zero).alias("trip_count"),
        F.coalesce("request_count", zero).alias("request_count"),
        F.coalesce("drop_count", zero).alias("drop_count"),
    )
    return full.where((F.col("trip_count") == 0) | (F.col("request_count") == 0) | (F.col("drop_count") == 0))


def weekday_profile(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per weekday: mean of the daily mean distances and mean daily trips.

    Each summary day weighs the same, whatever its trips; NULL (and NaN)
    daily means are skipped and absent days do not count as zero.
    """
    miles = F.col("average_miles")
    return (
        daily.groupBy(*by, "week", sort_dow("pickup").alias("sort_dow"))
        .agg(
            F.avg(F.when(~F.isnan(miles), miles)).alias("average_miles"),
            F.avg("trip_count").alias("trip_count"),
        )
        .select(*by, "week", "average_miles", "trip_count", "sort_dow")
        .orderBy(*by, "sort_dow")
    )


def weekday_profile_by_year(daily_summary_rows: DataFrame) -> DataFrame:
    """The weekday profile of each pickup year: ``year, week, average_miles, trip_count, sort_dow``.

    A summary day belongs to one year, so this equals the profile of each
    year's trips taken on its own, the way the charts show one year at a time.
    """
    with_year = daily_summary_rows.withColumn("year", F.year("pickup"))
    return weekday_profile(with_year, by=["year"])


# Reference SQL (DuckDB) for the daily summary: three separate day aggregates
# and the pickup-day mile means joined on the day.
DAILY_TRIP_SUMMARY_SQL = """
WITH p AS (SELECT CAST(pickup_datetime AS DATE) AS d, count(*) AS trip_count,
                  avg(trip_miles) AS average_miles
           FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1),
     r AS (SELECT CAST(request_datetime AS DATE) AS d, count(*) AS request_count
           FROM trip_records WHERE request_datetime IS NOT NULL GROUP BY 1),
     o AS (SELECT CAST(dropoff_datetime AS DATE) AS d, count(*) AS drop_count
           FROM trip_records WHERE dropoff_datetime IS NOT NULL GROUP BY 1)
SELECT dayname(p.d) AS week, p.d AS pickup, p.trip_count, r.request_count, o.drop_count,
       p.average_miles
FROM p JOIN r USING (d) JOIN o USING (d)
ORDER BY pickup
"""

# Reference SQL for the fill variant with fill day 2022-06-15: the NULL
# request group is relabelled after aggregation, so the fill day can appear
# twice.
DAILY_SUMMARY_NULL_FILL_SQL = """
WITH p AS (SELECT CAST(pickup_datetime AS DATE) AS d, count(*) AS trip_count,
                  avg(trip_miles) AS average_miles
           FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1),
     r AS (SELECT coalesce(CAST(request_datetime AS DATE), DATE '2022-06-15') AS d,
                  count(*) AS request_count
           FROM trip_records GROUP BY CAST(request_datetime AS DATE)),
     o AS (SELECT CAST(dropoff_datetime AS DATE) AS d, count(*) AS drop_count
           FROM trip_records WHERE dropoff_datetime IS NOT NULL GROUP BY 1)
SELECT dayname(p.d) AS week, p.d AS pickup, p.trip_count, r.request_count, o.drop_count,
       p.average_miles
FROM p JOIN r USING (d) JOIN o USING (d)
ORDER BY pickup
"""

# Reference SQL for the merged fill variant: NULL requests add to 2022-06-15.
DAILY_SUMMARY_MERGED_FILL_SQL = """
WITH p AS (SELECT CAST(pickup_datetime AS DATE) AS d, count(*) AS trip_count,
                  avg(trip_miles) AS average_miles
           FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1),
     r AS (SELECT coalesce(CAST(request_datetime AS DATE), DATE '2022-06-15') AS d,
                  count(*) AS request_count
           FROM trip_records GROUP BY 1),
     o AS (SELECT CAST(dropoff_datetime AS DATE) AS d, count(*) AS drop_count
           FROM trip_records WHERE dropoff_datetime IS NOT NULL GROUP BY 1)
SELECT dayname(p.d) AS week, p.d AS pickup, p.trip_count, r.request_count, o.drop_count,
       p.average_miles
FROM p JOIN r USING (d) JOIN o USING (d)
ORDER BY pickup
"""

# Reference SQL for the per-licence summary.
DAILY_SUMMARY_BY_COMPANY_SQL = """
WITH p AS (SELECT hvfhs_license_num AS l, CAST(pickup_datetime AS DATE) AS d,
                  count(*) AS trip_count, avg(trip_miles) AS average_miles
           FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT hvfhs_license_num AS l, CAST(request_datetime AS DATE) AS d, count(*) AS request_count
           FROM trip_records WHERE request_datetime IS NOT NULL GROUP BY 1, 2),
     o AS (SELECT hvfhs_license_num AS l, CAST(dropoff_datetime AS DATE) AS d, count(*) AS drop_count
           FROM trip_records WHERE dropoff_datetime IS NOT NULL GROUP BY 1, 2)
SELECT p.l AS hvfhs_license_num, dayname(p.d) AS week, p.d AS pickup, p.trip_count,
       r.request_count, o.drop_count, p.average_miles
FROM p JOIN r USING (l, d) JOIN o USING (l, d)
"""

# Reference SQL for the weekday profile, a mean over the summary days.
WEEKDAY_PROFILE_SQL = f"""
WITH daily AS ({DAILY_TRIP_SUMMARY_SQL.replace('ORDER BY pickup', '')})
SELECT week, avg(average_miles) AS average_miles, avg(trip_count) AS trip_count,
       CAST(dayofweek(pickup) AS INTEGER) AS sort_dow
FROM daily GROUP BY week, sort_dow ORDER BY sort_dow
"""

# Reference SQL for the days that drop out of the summary.
MISSING_DAYS_REPORT_SQL = """
WITH p AS (SELECT CAST(pickup_datetime AS DATE) AS d, count(*) AS c FROM trip_records
           WHERE pickup_datetime IS NOT NULL GROUP BY 1),
     r AS (SELECT CAST(request_datetime AS DATE) AS d, count(*) AS c FROM trip_records
           WHERE request_datetime IS NOT NULL GROUP BY 1),
     o AS (SELECT CAST(dropoff_datetime AS DATE) AS d, count(*) AS c FROM trip_records
           WHERE dropoff_datetime IS NOT NULL GROUP BY 1),
     b AS (SELECT min(d) AS lo, max(d) AS hi FROM (SELECT d FROM p UNION ALL SELECT d FROM r
                                                   UNION ALL SELECT d FROM o)),
     cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b)
SELECT cal.d AS day, coalesce(p.c, 0) AS trip_count, coalesce(r.c, 0) AS request_count,
       coalesce(o.c, 0) AS drop_count
FROM cal LEFT JOIN p USING (d) LEFT JOIN r USING (d) LEFT JOIN o USING (d)
WHERE coalesce(p.c, 0) = 0 OR coalesce(r.c, 0) = 0 OR coalesce(o.c, 0) = 0
"""

# Reference SQL for the day counts: every request day with the NULL times as
# one group, pickup days without it, and the pickup-day distance means.
DAILY_REQUEST_COUNTS_SQL = """
SELECT CAST(request_datetime AS DATE) AS pickup, count(*) AS request_count FROM trip_records GROUP BY 1
"""

DAILY_PICKUP_COUNTS_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup, count(*) AS trip_count FROM trip_records
WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

DAILY_PICKUP_MILES_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup, count(pickup_datetime) AS pickup_total,
       avg(trip_miles) AS average_miles
FROM trip_records GROUP BY 1
"""

# Reference SQL for the weekday profile of each pickup year.
WEEKDAY_PROFILE_BY_YEAR_SQL = f"""
WITH daily AS ({DAILY_TRIP_SUMMARY_SQL.replace('ORDER BY pickup', '')})
SELECT CAST(year(pickup) AS INTEGER) AS year, week, avg(average_miles) AS average_miles,
       avg(trip_count) AS trip_count, CAST(dayofweek(pickup) AS INTEGER) AS sort_dow
FROM daily GROUP BY 1, 2, 5
"""
