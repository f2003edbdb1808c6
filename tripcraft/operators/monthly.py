"""Month- and day-keyed business reports: volume, market share, bases,
airports, surcharges, pay, shared rides, accessible vehicles and revenue.

All of them group by a low-cardinality calendar key, so Spark's map-side
partial aggregation shrinks every partition to a handful of rows before the
shuffle; a licence holding most trips costs nothing extra. Dimension tables
are joined through a size-checked broadcast, so the trip side never shuffles
for a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions.dates import day_of, month_of
from tripcraft.functions.flags import flag_set, normalised_base
from tripcraft.schema import MONEY_COLUMNS


def _picked_up(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("pickup_datetime").isNotNull())


def monthly_trip_summary(trips: DataFrame) -> DataFrame:
    """Per pickup month: trips, active days, mean distance and total base fare.

    Aggregates by (month, day) first, so counting active days needs no
    distinct aggregate over the raw rows.
    """
    per_day = (
        _picked_up(trips)
        .groupBy(month_of("pickup_datetime").alias("month"), day_of("pickup_datetime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_miles").alias("miles_sum"),
            F.count("trip_miles").alias("miles_n"),
            F.sum("base_passenger_fare").alias("fare"),
        )
    )
    return per_day.groupBy("month").agg(
        F.sum("trips").alias("trips"),
        F.count(F.lit(1)).alias("days"),
        (F.sum("miles_sum") / F.sum("miles_n")).alias("average_miles"),
        F.sum("fare").alias("total_fare"),
    )


def company_market_share(trips: DataFrame) -> DataFrame:
    """Each licence's trips and share of its pickup month's trips."""
    counts = _picked_up(trips).groupBy(month_of("pickup_datetime").alias("month"), "hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trips")
    )
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("trips") / month_total)


def base_monthly_activity(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Trips per normalised dispatching base and month, with the base's name and company."""
    counts = _picked_up(trips).groupBy(
        month_of("pickup_datetime").alias("month"), normalised_base("dispatching_base_num").alias("base_num")
    ).agg(F.count(F.lit(1)).alias("trips"))
    registry = (bases.select("base_num", "base_name", "app_company"))
    return counts.join(registry, "base_num", "left").select("month", "base_num", "base_name", "app_company", "trips")


def airport_trip_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup month: trips, trips starting or ending in an airport zone, and their share."""
    airports = (
        zones.where(F.col("service_zone") == "Airports").select("location_id").distinct()
    )
    pu = airports.select(F.col("location_id").alias("pu_airport"))
    do = airports.select(F.col("location_id").alias("do_airport"))
    tagged = (
        _picked_up(trips)
        .select("pickup_datetime", "pu_location_id", "do_location_id")
        .join(pu, F.col("pu_location_id") == F.col("pu_airport"), "left")
        .join(do, F.col("do_location_id") == F.col("do_airport"), "left")
    )
    return (
        tagged.groupBy(month_of("pickup_datetime").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("pu_airport").isNotNull() | F.col("do_airport").isNotNull()).alias("airport_trips"),
        )
        .withColumn("share", F.col("airport_trips") / F.col("trips"))
    )


def congestion_surcharge_monthly(trips: DataFrame) -> DataFrame:
    """Per pickup month: trips, trips charged the surcharge, its total and rows lacking it."""
    cs = F.col("congestion_surcharge")
    return _picked_up(trips).groupBy(month_of("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(cs > 0).alias("charged"),
        F.sum(cs).alias("total_surcharge"),
        F.count_if(cs.isNull()).alias("null_surcharge"),
    )


def driver_pay_share(trips: DataFrame) -> DataFrame:
    """Per month and licence: drivers' pay as a share of base passenger fare, over paid trips."""
    paid = _picked_up(trips).where((F.col("base_passenger_fare") > 0) & F.col("driver_pay").isNotNull())
    return (
        paid.groupBy(month_of("pickup_datetime").alias("month"), "hvfhs_license_num")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("base_passenger_fare").alias("total_fare"),
            F.sum("driver_pay").alias("total_pay"),
        )
        .withColumn("pay_share", F.col("total_pay") / F.col("total_fare"))
    )


def shared_ride_match_rate(trips: DataFrame) -> DataFrame:
    """Per month and licence: shared-ride requests and how many were matched."""
    requested = flag_set("shared_request_flag")
    return (
        _picked_up(trips)
        .groupBy(month_of("pickup_datetime").alias("month"), "hvfhs_license_num")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(requested).alias("shared_requests"),
            F.count_if(requested & flag_set("shared_match_flag")).alias("shared_matches"),
        )
        .withColumn("match_rate", F.try_divide(F.col("shared_matches"), F.nullif(F.col("shared_requests"), F.lit(0))))
    )


def wav_fulfilment_rate(trips: DataFrame) -> DataFrame:
    """Per month: wheelchair-accessible requests, those served by such a vehicle, and all such trips."""
    requested, matched = flag_set("wav_request_flag"), flag_set("wav_match_flag")
    return (
        _picked_up(trips)
        .groupBy(month_of("pickup_datetime").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(requested).alias("wav_requests"),
            F.count_if(requested & matched).alias("wav_served"),
            F.count_if(matched).alias("wav_trips"),
        )
        .select(
            "month",
            "trips",
            "wav_requests",
            "wav_served",
            F.try_divide(F.col("wav_served"), F.nullif(F.col("wav_requests"), F.lit(0))).alias("rate"),
            "wav_trips",
        )
    )


def fare_revenue_daily(trips: DataFrame) -> DataFrame:
    """Per pickup day: trips and the sum of every money column (NULL only when all are NULL)."""
    return _picked_up(trips).groupBy(day_of("pickup_datetime").alias("pickup")).agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(c).alias(c) for c in MONEY_COLUMNS]
    )


_MONTH = "strftime(pickup_datetime, '%Y-%m')"

# Reference SQL (DuckDB) for each report, one statement per report.
MONTHLY_TRIP_SUMMARY_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS trips, count(DISTINCT CAST(pickup_datetime AS DATE)) AS days,
       avg(trip_miles) AS average_miles, sum(base_passenger_fare) AS total_fare
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

COMPANY_MARKET_SHARE_SQL = f"""
SELECT month, hvfhs_license_num, trips, trips / sum(trips) OVER (PARTITION BY month) AS share
FROM (SELECT {_MONTH} AS month, hvfhs_license_num, count(*) AS trips
      FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
"""

BASE_MONTHLY_ACTIVITY_SQL = f"""
SELECT t.month, t.base_num, b.base_name, b.app_company, t.trips
FROM (SELECT {_MONTH} AS month, upper(trim(dispatching_base_num)) AS base_num, count(*) AS trips
      FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2) t
LEFT JOIN dispatch_bases b ON b.base_num = t.base_num
"""

AIRPORT_TRIP_SHARE_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS trips,
       count(*) FILTER (WHERE pu_location_id IN (SELECT location_id FROM zones WHERE service_zone = 'Airports')
                           OR do_location_id IN (SELECT location_id FROM zones WHERE service_zone = 'Airports'))
         AS airport_trips,
       airport_trips / trips AS share
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

CONGESTION_SURCHARGE_MONTHLY_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS trips, count(*) FILTER (WHERE congestion_surcharge > 0) AS charged,
       sum(congestion_surcharge) AS total_surcharge,
       count(*) FILTER (WHERE congestion_surcharge IS NULL) AS null_surcharge
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

DRIVER_PAY_SHARE_SQL = f"""
SELECT {_MONTH} AS month, hvfhs_license_num, count(*) AS trips, sum(base_passenger_fare) AS total_fare,
       sum(driver_pay) AS total_pay, sum(driver_pay) / sum(base_passenger_fare) AS pay_share
FROM trip_records
WHERE pickup_datetime IS NOT NULL AND base_passenger_fare > 0 AND driver_pay IS NOT NULL
GROUP BY 1, 2
"""

SHARED_RIDE_MATCH_RATE_SQL = f"""
SELECT {_MONTH} AS month, hvfhs_license_num, count(*) AS trips,
       count(*) FILTER (WHERE upper(trim(shared_request_flag)) = 'Y') AS shared_requests,
       count(*) FILTER (WHERE upper(trim(shared_request_flag)) = 'Y'
                          AND upper(trim(shared_match_flag)) = 'Y') AS shared_matches,
       shared_matches / nullif(shared_requests, 0) AS match_rate
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

WAV_FULFILMENT_RATE_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS trips,
       count(*) FILTER (WHERE upper(trim(wav_request_flag)) = 'Y') AS wav_requests,
       count(*) FILTER (WHERE upper(trim(wav_request_flag)) = 'Y'
                          AND upper(trim(wav_match_flag)) = 'Y') AS wav_served,
       wav_served / nullif(wav_requests, 0) AS rate,
       count(*) FILTER (WHERE upper(trim(wav_match_flag)) = 'Y') AS wav_trips
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

FARE_REVENUE_DAILY_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup, count(*) AS trips,
       sum(base_passenger_fare) AS base_passenger_fare, sum(tolls) AS tolls, sum(bcf) AS bcf,
       sum(sales_tax) AS sales_tax, sum(congestion_surcharge) AS congestion_surcharge,
       sum(airport_fee) AS airport_fee, sum(tips) AS tips, sum(driver_pay) AS driver_pay
FROM trip_records WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""
