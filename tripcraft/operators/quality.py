"""Data-quality audits of monthly trip files.

Every audit is one scan with one grouped aggregate (or a pure filter), so
it runs at the speed of the Parquet reader. Per-column null counts are taken
in one aggregate over all columns and unpivoted afterwards, instead of one
job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions.dates import day_of, file_month, file_month_start, month_of, seconds_between
from tripcraft.functions.flags import normalised_base
from tripcraft.schema import TRIP_COLUMNS

AUDITED_COLUMNS = [c for c in TRIP_COLUMNS if c != "source_file"]


def null_audit_all_columns(trips: DataFrame, columns: Sequence[str] = AUDITED_COLUMNS) -> DataFrame:
    """Per file and column: rows, NULL values and non-NULL values (blank text and NaN are values)."""
    wide = trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"), *[F.count(c).alias(c) for c in columns]
    )
    long = wide.unpivot(["source_file", "total_rows"], list(columns), "column_name", "non_null_rows")
    return long.select(
        "source_file",
        "column_name",
        "total_rows",
        (F.col("total_rows") - F.col("non_null_rows")).alias("null_rows"),
        "non_null_rows",
    )


def request_null_totals(trips: DataFrame, column: str = "request_datetime") -> DataFrame:
    """Totals of one time column: rows, NULLs, non-NULLs and distinct days (NULL counting as one)."""
    day = day_of(column)
    return trips.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(column).isNull()).alias("null_rows"),
        F.count(column).alias("non_null_rows"),
        (F.count_distinct(day) + F.max(F.col(column).isNull().cast("int"))).cast("bigint").alias("distinct_days"),
    ).select(F.lit(column).alias("column_name"), "*")


def first_file_rows(trips: DataFrame) -> DataFrame:
    """Rows of the monthly file whose name sorts first, found by a scalar subquery."""
    first = trips.agg(F.min("source_file")).scalar()
    return trips.where(F.col("source_file") == first)


def request_day_counts(trips: DataFrame, column: str = "request_datetime") -> DataFrame:
    """Rows per day of ``column`` with the NULL times as one group, numbered from 0 with NULL first."""
    counts = trips.groupBy(day_of(column).alias("pickup")).agg(F.count(F.lit(1)).alias("request_count"))
    # The numbering window sees one row per day of one file, a bounded set.
    index = F.row_number().over(Window.orderBy(F.asc_nulls_first("pickup"))) - 1
    return counts.select(index.cast("bigint").alias("row_index"), "pickup", "request_count")


def file_row_counts(trips: DataFrame) -> DataFrame:
    """Per monthly file: rows, rows picked up in another month, and rows lacking a request time."""
    fm = file_month("source_file")
    return trips.groupBy("source_file").agg(
        F.first(fm).alias("file_month"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pickup_datetime").isNotNull() & (month_of("pickup_datetime") != fm)).alias("other_month_rows"),
        F.count_if(F.col("request_datetime").isNull()).alias("null_request_rows"),
    )


def _month_number(ym) -> F.Column:
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")


def late_row_report(trips: DataFrame) -> DataFrame:
    """Rows delivered in a file of another month than their pickup, and how many months late."""
    fm, pm = file_month("source_file"), month_of("pickup_datetime")
    late = trips.where(F.col("pickup_datetime").isNotNull() & (fm != pm))
    return (
        late.groupBy("source_file", pm.alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("months_late", (_month_number(file_month("source_file")) - _month_number(F.col("pickup_month"))).cast("int"))
    )


def trip_time_mismatch_report(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Per file: trips with both times, those whose reported trip time is off by more than the tolerance, and the worst gap."""
    checked = F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
    gap = F.when(checked, F.abs(F.col("trip_time") - seconds_between("pickup_datetime", "dropoff_datetime")))
    return trips.groupBy("source_file").agg(
        F.count_if(checked).alias("checked"),
        F.count_if(gap > tolerance_seconds).alias("mismatched"),
        F.max(gap).cast("bigint").alias("max_gap_seconds"),
    )


def speed_outlier_trips(trips: DataFrame, max_mph: float = 80.0) -> DataFrame:
    """Trips faster than ``max_mph``, or with distance but no positive duration."""
    seconds = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")) / 1e6
    miles = F.col("trip_miles")
    mph = F.when(seconds > 0, miles / (seconds / 3600.0))
    listed = (miles.isNotNull() & (seconds > 0) & (mph > max_mph)) | ((miles > 0) & (seconds <= 0))
    return trips.where(listed).select(
        "hvfhs_license_num", "pickup_datetime", "dropoff_datetime", "trip_miles", mph.alias("mph"), "source_file"
    )


def validate_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip row with ``reason``: the first rule it breaks, NULL when clean.

    Rules in order: missing_time, negative_duration, bad_miles, unknown_zone,
    stale_clock (pickup over 366 days before its file's month) and
    future_pickup (pickup after its file's month).
    """
    ids = zones.select("location_id").distinct()
    pu = (ids.select(F.col("location_id").alias("_pu_known")))
    do = (ids.select(F.col("location_id").alias("_do_known")))
    joined = trips.join(pu, F.col("pu_location_id") == F.col("_pu_known"), "left").join(
        do, F.col("do_location_id") == F.col("_do_known"), "left"
    )
    start = file_month_start("source_file")
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    reason = (
        F.when(pickup.isNull() | dropoff.isNull(), "missing_time")
        .when(dropoff < pickup, "negative_duration")
        .when(F.col("trip_miles").isNull() | (F.col("trip_miles") < 0), "bad_miles")
        .when(F.col("_pu_known").isNull() | F.col("_do_known").isNull(), "unknown_zone")
        .when(pickup < F.date_sub(start, 366).cast("timestamp_ntz"), "stale_clock")
        .when(pickup >= F.add_months(start, 1).cast("timestamp_ntz"), "future_pickup")
    )
    return joined.select(*[F.col(c) for c in trips.columns], reason.alias("reason"))


def quarantine_counts(validated: DataFrame) -> DataFrame:
    """Rows per (source_file, reason) of validated trips; reason NULL counts the clean rows."""
    return validated.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_trip_removal(trips: DataFrame) -> DataFrame:
    """One row per distinct trip row (all columns, NULLs equal) with the number of ``copies`` received."""
    return trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))


def removed_copies_per_file(deduplicated: DataFrame) -> DataFrame:
    """Copies removed per source_file by the de-duplication."""
    return deduplicated.groupBy("source_file").agg(F.sum(F.col("copies") - 1).alias("removed_copies"))


def unknown_base_report(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Trips per normalised dispatching base, its raw spellings, registry match and licence mismatches."""
    per_spelling = trips.groupBy(
        normalised_base("dispatching_base_num").alias("base_num"), "dispatching_base_num", "hvfhs_license_num"
    ).agg(F.count(F.lit(1)).alias("trips"))
    registry = (
        bases.select("base_num", F.col("hvfhs_license_num").alias("registry_licence"), F.lit(True).alias("in_registry"))
    )
    joined = per_spelling.join(registry, "base_num", "left")
    mismatch = F.when(
        F.col("in_registry") & ~F.col("hvfhs_license_num").eqNullSafe(F.col("registry_licence")), F.col("trips")
    ).otherwise(F.lit(0))
    return joined.groupBy("base_num").agg(
        F.sum("trips").alias("trips"),
        F.count_distinct("dispatching_base_num").alias("raw_variants"),
        F.coalesce(F.max("in_registry"), F.lit(False)).alias("in_registry"),
        F.sum(mismatch).cast("bigint").alias("licence_mismatch"),
    )


# Reference SQL (DuckDB) for the audits.
FILE_ROW_COUNTS_SQL = """
SELECT source_file, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month, count(*) AS rows,
       count(*) FILTER (WHERE pickup_datetime IS NOT NULL
                          AND strftime(pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '(\\d{4}-\\d{2})', 1))
         AS other_month_rows,
       count(*) FILTER (WHERE request_datetime IS NULL) AS null_request_rows
FROM trip_records GROUP BY 1
"""

LATE_ROW_REPORT_SQL = """
SELECT source_file, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows,
       CAST((CAST(substr(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1), 1, 4) AS INTEGER) * 12
             + CAST(substr(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1), 6, 2) AS INTEGER))
            - (year(pickup_datetime) * 12 + month(pickup_datetime)) AS INTEGER) AS months_late
FROM trip_records
WHERE pickup_datetime IS NOT NULL
  AND strftime(pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)
GROUP BY 1, 2, 4
"""

TRIP_TIME_MISMATCH_REPORT_SQL = """
SELECT source_file,
       count(*) FILTER (WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL) AS checked,
       count(*) FILTER (WHERE abs(trip_time - CAST(trunc(epoch(dropoff_datetime) - epoch(pickup_datetime)) AS BIGINT)) > 60
                          AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL) AS mismatched,
       CAST(max(abs(trip_time - CAST(trunc(epoch(dropoff_datetime) - epoch(pickup_datetime)) AS BIGINT)))
            AS BIGINT) AS max_gap_seconds
FROM trip_records GROUP BY 1
"""

SPEED_OUTLIER_TRIPS_SQL = """
SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime, trip_miles,
       CASE WHEN epoch(dropoff_datetime) - epoch(pickup_datetime) > 0
            THEN trip_miles / ((epoch(dropoff_datetime) - epoch(pickup_datetime)) / 3600.0) END AS mph,
       source_file
FROM trip_records
WHERE (trip_miles IS NOT NULL AND epoch(dropoff_datetime) - epoch(pickup_datetime) > 0
       AND trip_miles / ((epoch(dropoff_datetime) - epoch(pickup_datetime)) / 3600.0) > 80)
   OR (trip_miles > 0 AND epoch(dropoff_datetime) - epoch(pickup_datetime) <= 0)
"""

NULL_AUDIT_ALL_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS null_rows, "
    f"count({c}) AS non_null_rows FROM trip_records GROUP BY source_file"
    for c in AUDITED_COLUMNS
)

REQUEST_NULL_AUDIT_SQL = """
WITH f AS (SELECT * FROM trip_records WHERE source_file = (SELECT min(source_file) FROM trip_records)),
     c AS (SELECT CAST(request_datetime AS DATE) AS pickup, count(*) AS request_count FROM f GROUP BY 1)
SELECT row_number() OVER (ORDER BY pickup NULLS FIRST) - 1 AS row_index, pickup, request_count FROM c
"""

_ALL = ", ".join(TRIP_COLUMNS)
DUPLICATE_TRIP_REMOVAL_SQL = f"SELECT {_ALL}, count(*) AS copies FROM trip_records GROUP BY ALL"

TRIP_VALIDATION_QUARANTINE_SQL = f"""
SELECT {_ALL},
  CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
       WHEN dropoff_datetime < pickup_datetime THEN 'negative_duration'
       WHEN trip_miles IS NULL OR trip_miles < 0 THEN 'bad_miles'
       WHEN pu_location_id NOT IN (SELECT location_id FROM zones)
         OR do_location_id NOT IN (SELECT location_id FROM zones) THEN 'unknown_zone'
       WHEN pickup_datetime < CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS DATE)
                              - INTERVAL 366 DAY THEN 'stale_clock'
       WHEN pickup_datetime >= CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS DATE)
                               + INTERVAL 1 MONTH THEN 'future_pickup'
  END AS reason
FROM trip_records
"""

UNKNOWN_BASE_REPORT_SQL = """
SELECT upper(trim(t.dispatching_base_num)) AS base_num, count(*) AS trips,
       count(DISTINCT t.dispatching_base_num) AS raw_variants,
       bool_or(b.base_num IS NOT NULL) AS in_registry,
       count(*) FILTER (WHERE b.base_num IS NOT NULL
                          AND t.hvfhs_license_num IS DISTINCT FROM b.hvfhs_license_num) AS licence_mismatch
FROM trip_records t LEFT JOIN dispatch_bases b ON b.base_num = upper(trim(t.dispatching_base_num))
GROUP BY 1
"""

REQUEST_NULL_TOTALS_SQL = """
SELECT 'request_datetime' AS column_name, count(*) AS total_rows, count(*) - count(request_datetime) AS null_rows,
       count(request_datetime) AS non_null_rows,
       count(DISTINCT CAST(request_datetime AS DATE)) + max(CASE WHEN request_datetime IS NULL THEN 1 ELSE 0 END) AS distinct_days
FROM trip_records
"""
