"""Declared schemas of the inputs.

Monthly trip files are read with ``TRIP_SCHEMA`` and columns are resolved by
name, never by position, so reordered files read the same.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("originating_base_num", T.StringType()),
        T.StructField("request_datetime", T.TimestampNTZType()),
        T.StructField("on_scene_datetime", T.TimestampNTZType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("trip_time", T.LongType()),
        T.StructField("base_passenger_fare", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("bcf", T.DoubleType()),
        T.StructField("sales_tax", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("driver_pay", T.DoubleType()),
        T.StructField("shared_request_flag", T.StringType()),
        T.StructField("shared_match_flag", T.StringType()),
        T.StructField("access_a_ride_flag", T.StringType()),
        T.StructField("wav_request_flag", T.StringType()),
        T.StructField("wav_match_flag", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# The columns a monthly file carries; the archive adds source_file itself.
FILE_SCHEMA = T.StructType([f for f in TRIP_SCHEMA.fields if f.name != "source_file"])

# Money columns of a trip, summed by the revenue reports.
MONEY_COLUMNS = [
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("msg_time", T.TimestampNTZType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

# What hosts answered for the addresses that catalogue pages link to.
ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

BASE_SCHEMA = T.StructType(
    [
        T.StructField("base_num", T.StringType()),
        T.StructField("base_name", T.StringType()),
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("app_company", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("registered_on", T.DateType()),
    ]
)
