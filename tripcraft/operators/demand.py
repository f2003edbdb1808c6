"""Demand over time: hourly profile, rolling means, year-over-year change,
anomalous days, concurrency peaks and a daily forecast.

Day-to-day comparisons are written as equi-joins between the daily count
table and a shifted copy of itself, or as an explode of each day into the
days it contributes to followed by a grouped sum. Neither needs a window over
the whole calendar, so no step funnels all days into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions.dates import day_of, sort_dow
from tripcraft.session import materialized


def daily_pickups(trips: DataFrame) -> DataFrame:
    """Rows per pickup date: ``pickup, trips`` (dates without pickups are absent)."""
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(day_of("pickup_datetime").alias("pickup"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def dense_daily_pickups(trips: DataFrame) -> DataFrame:
    """Pickups per date for every date from the first to the last pickup date, 0 when none.

    The per-day counts are materialised once (one row per day), so the
    calendar bounds and every later use read them, not the trips.
    """
    counts = materialized(daily_pickups(trips))
    calendar = counts.agg(F.explode(F.sequence(F.min("pickup"), F.max("pickup"))).alias("pickup"))
    dense = calendar.join(counts, "pickup", "left").select("pickup", F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips"))
    return materialized(dense)


def wait_time_daily(trips: DataFrame) -> DataFrame:
    """Per request day: trips picked up at or after their request, mean and longest wait in seconds."""
    wait = F.timestamp_diff("MICROSECOND", F.col("request_datetime"), F.col("pickup_datetime")) / 1e6
    waited = trips.where(
        F.col("request_datetime").isNotNull()
        & F.col("pickup_datetime").isNotNull()
        & (F.col("pickup_datetime") >= F.col("request_datetime"))
    )
    return waited.groupBy(day_of("request_datetime").alias("request_day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(wait).alias("average_wait_seconds"),
        F.max(F.timestamp_diff("SECOND", F.col("request_datetime"), F.col("pickup_datetime"))).cast("bigint").alias("max_wait_seconds"),
    )


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Trips per (weekday, hour of pickup) over the whole archive."""
    day = day_of("pickup_datetime")
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(sort_dow(day).alias("sort_dow"), F.hour("pickup_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            F.element_at(
                F.array(*[F.lit(d) for d in ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")]),
                F.col("sort_dow") + 1,
            ).alias("week"),
            "sort_dow",
            "hour",
            "trips",
        )
    )


def rolling_7day_trips(trips: DataFrame) -> DataFrame:
    """Daily pickups with the mean over the day and the six before it that lie in the data's range."""
    dense = dense_daily_pickups(trips)
    first_day = dense.agg(F.min("pickup")).scalar()
    spread = dense.select(
        F.explode(F.sequence(F.col("pickup"), F.date_add("pickup", 6))).alias("target"), "trips"
    )
    window_sum = spread.groupBy("target").agg(F.sum("trips").alias("sum_7d"))
    days_in_range = F.least(F.lit(7), F.datediff(F.col("pickup"), first_day) + 1)
    return dense.join(window_sum, dense.pickup == window_sum.target).select(
        "pickup", "trips", (F.col("sum_7d") / days_in_range).alias("trips_7d")
    )


def year_over_year_weekday(trips: DataFrame, lag_days: int = 364) -> DataFrame:
    """Each day's pickups against the same weekday ``lag_days`` earlier."""
    counts = materialized(daily_pickups(trips))
    prior = counts.select(F.date_add("pickup", lag_days).alias("pickup"), F.col("trips").alias("prior_trips"))
    return counts.join(prior, "pickup", "left").select(
        "pickup", "trips", "prior_trips", (F.col("trips") / F.col("prior_trips") - 1).alias("change")
    )


def demand_anomaly_days(trips: DataFrame, weeks: int = 8, threshold: float = 3.0) -> DataFrame:
    """Days whose pickups lie more than ``threshold`` population deviations from the same weekday of the previous weeks.

    Each day sends its count to the ``weeks`` later same weekdays; sums of
    counts and squares stay integers, so mean and deviation are exact.
    """
    dense = dense_daily_pickups(trips)
    first_day = dense.agg(F.min("pickup")).scalar()
    sent = dense.select(
        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k"), "pickup", "trips"
    ).select(F.expr("date_add(pickup, 7 * k)").alias("pickup"), "trips")
    exact = F.col("trips").cast("decimal(18,0)")  # squares of large counts don't fit a bigint
    base = sent.groupBy("pickup").agg(
        F.sum("trips").alias("s"), F.sum(exact * exact).cast("decimal(38,0)").alias("ss"), F.count(F.lit(1)).alias("n")
    )
    mean = F.col("s") / weeks
    total = F.col("s").cast("decimal(18,0)")
    sd = F.sqrt((F.col("ss") * weeks - total * total).cast("double") / float(weeks * weeks))
    scored = (
        dense.join(base, "pickup")
        .where(F.col("pickup") >= F.date_add(first_day, 7 * weeks))
        .select(
            "pickup",
            F.col("trips").alias("trip_count"),
            mean.alias("baseline_mean"),
            sd.alias("baseline_sd"),
        )
        .withColumn(
            "z",
            F.when(F.col("baseline_sd") != 0, (F.col("trip_count") - F.col("baseline_mean")) / F.col("baseline_sd")),
        )
    )
    return scored.where(F.abs("z") > threshold)


def concurrent_trips_peak(trips: DataFrame) -> DataFrame:
    """Per day, the most trips in progress at one instant and the first instant reaching it.

    A trip is in progress on ``[pickup, dropoff)``. Trip starts (+1) and ends
    (-1) are summed per instant, so a day's window never holds more rows
    than it has distinct instants, however many trips there are. The count
    carried into each midnight is a running sum over the calendar table,
    which holds one row per day.
    """
    valid = trips.where(
        F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull() & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
    )
    edges = valid.select(
        F.inline(
            F.array(
                F.struct(F.col("pickup_datetime").alias("t"), F.lit(1).alias("delta")),
                F.struct(F.col("dropoff_datetime").alias("t"), F.lit(-1).alias("delta")),
            )
        )
    )
    # One row per distinct instant, read by three later steps.
    per_instant = materialized(edges.groupBy("t").agg(F.sum("delta").alias("delta")))
    day_net = per_instant.groupBy(F.to_date("t").alias("day")).agg(F.sum("delta").alias("net"))
    calendar = day_net.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    days = calendar.join(day_net, "day", "left").select("day", F.coalesce("net", F.lit(0)).alias("net"))
    # Trips in progress at each midnight: the net change of all earlier days.
    carry = days.select(
        "day",
        F.coalesce(F.sum("net").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carry"),
    )
    midnights = carry.select(F.col("day").cast("timestamp_ntz").alias("t"), F.lit(0).cast("bigint").alias("delta"))
    instants = per_instant.unionByName(midnights).groupBy("t").agg(F.sum("delta").alias("delta"))
    running = instants.withColumn("day", F.to_date("t")).join(carry, "day").withColumn(
        "in_progress",
        F.col("carry") + F.sum("delta").over(Window.partitionBy("day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)),
    )
    peaks = running.groupBy("day").agg(
        F.max("in_progress").alias("peak_trips"),
        F.min_by("t", F.struct(-F.col("in_progress"), F.col("t"))).alias("peak_at"),
    )
    return peaks.where(F.col("peak_trips") > 0).select("day", F.col("peak_trips").cast("bigint"), "peak_at")


def daily_demand_forecast(trips: DataFrame, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """Forecast the last ``horizon`` days' pickups from the days before them.

    The forecast of a test day is the mean of its weekday over the last
    ``weeks`` weeks before the test period, scaled by how demand moved over
    the same stretch one year (364 days) earlier: the mean of the ``horizon``
    days starting 364 days before the test period over the mean of the
    ``weeks`` weeks before those. Without a year of history the scale is 1.
    ``naive`` repeats the latest same-weekday count before the test period.
    Only days before the test period are used.
    """
    dense = dense_daily_pickups(trips)
    last_day = dense.agg(F.max("pickup")).scalar()
    cutoff = F.date_sub(last_day, horizon - 1)
    year_ago = F.date_sub(cutoff, 364)
    past = F.col("pickup") < cutoff
    season = dense.agg(
        F.avg(F.when((F.col("pickup") >= year_ago) & (F.col("pickup") < F.date_add(year_ago, horizon)), F.col("trips"))).alias("after"),
        F.avg(F.when((F.col("pickup") >= F.date_sub(year_ago, 7 * weeks)) & (F.col("pickup") < year_ago), F.col("trips"))).alias("before"),
    )
    scale = season.select(
        F.coalesce(F.try_divide(F.col("after"), F.nullif(F.col("before"), F.lit(0.0))), F.lit(1.0))
    ).scalar()
    recent = dense.where(past & (F.col("pickup") >= F.date_sub(cutoff, 7 * weeks))).select(
        sort_dow("pickup").alias("dow"), "pickup", "trips"
    )
    by_dow = recent.groupBy("dow").agg(F.avg("trips").alias("dow_mean"), F.max_by("trips", "pickup").alias("naive"))
    test = dense.where(~past)
    return (
        test.select("pickup", F.col("trips").alias("actual"), sort_dow("pickup").alias("dow"))
        .join(by_dow, "dow", "left")
        .select("pickup", "actual", (F.col("dow_mean") * scale).alias("forecast"), F.col("naive").cast("bigint"))
    )


# Reference SQL (DuckDB) for the calendar reports.
WAIT_TIME_DAILY_SQL = """
SELECT CAST(request_datetime AS DATE) AS request_day, count(*) AS trips,
       avg(epoch(pickup_datetime) - epoch(request_datetime)) AS average_wait_seconds,
       CAST(max(trunc(epoch(pickup_datetime) - epoch(request_datetime))) AS BIGINT) AS max_wait_seconds
FROM trip_records
WHERE request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL AND pickup_datetime >= request_datetime
GROUP BY 1
"""

HOURLY_DEMAND_PROFILE_SQL = """
SELECT dayname(pickup_datetime) AS week, CAST(dayofweek(pickup_datetime) AS INTEGER) AS sort_dow,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""

_DENSE = """
c AS (SELECT CAST(pickup_datetime AS DATE) AS d, count(*) AS n FROM trip_records
      WHERE pickup_datetime IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM c),
dense AS (SELECT cal.d, coalesce(c.n, 0) AS n FROM cal LEFT JOIN c USING (d))
"""

ROLLING_7DAY_TRIPS_SQL = f"""
WITH {_DENSE}
SELECT d AS pickup, n AS trips,
       avg(n) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trips_7d
FROM dense
"""

YEAR_OVER_YEAR_WEEKDAY_SQL = """
WITH c AS (SELECT CAST(pickup_datetime AS DATE) AS d, count(*) AS n FROM trip_records
           WHERE pickup_datetime IS NOT NULL GROUP BY 1)
SELECT a.d AS pickup, a.n AS trips, b.n AS prior_trips, a.n / b.n - 1 AS change
FROM c a LEFT JOIN c b ON b.d = a.d - INTERVAL 364 DAY
"""

DEMAND_ANOMALY_DAYS_SQL = f"""
WITH {_DENSE},
b AS (SELECT a.d, a.n, avg(p.n) AS m, sqrt(avg(p.n * p.n) - avg(p.n) * avg(p.n)) AS sd_naive,
             stddev_pop(p.n) AS sd
      FROM dense a JOIN dense p ON p.d IN (a.d - 7, a.d - 14, a.d - 21, a.d - 28, a.d - 35, a.d - 42, a.d - 49, a.d - 56)
      WHERE a.d >= (SELECT min(d) FROM dense) + 56
      GROUP BY a.d, a.n)
SELECT d AS pickup, n AS trip_count, m AS baseline_mean, sd AS baseline_sd,
       CASE WHEN sd <> 0 THEN (n - m) / sd END AS z
FROM b WHERE abs(CASE WHEN sd <> 0 THEN (n - m) / sd END) > 3
"""
