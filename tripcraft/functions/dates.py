"""Calendar helpers over wall-clock trip times.

Trip times are ``timestamp_ntz``: the day of a time is its calendar date as
written, with no time-zone shift. Text times are accepted too; text that is
not a date becomes NULL instead of a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(c: str | Column) -> Column:
    """Calendar date of a wall-clock time; NULL stays NULL."""
    return col_of(c).try_cast(T.DateType())


def weekday_name(day: str | Column) -> Column:
    """Full English weekday name, such as ``Friday``."""
    return F.date_format(col_of(day), "EEEE")


def sort_dow(day: str | Column) -> Column:
    """Weekday ordinal with Sunday 0 through Saturday 6."""
    return (F.dayofweek(col_of(day)) - 1).cast("int")


def month_of(c: str | Column) -> Column:
    """``YYYY-MM`` of a time or date."""
    return F.date_format(col_of(c), "yyyy-MM")


def file_month(source_file: str | Column) -> Column:
    """``YYYY-MM`` named by a monthly file such as ``fhvhv_tripdata_2021-03.parquet``."""
    return F.nullif(F.regexp_extract(col_of(source_file), r"(\d{4}-\d{2})", 1), F.lit(""))


def file_month_start(source_file: str | Column) -> Column:
    """First day of the month named by a monthly file."""
    return F.concat(file_month(source_file), F.lit("-01")).try_cast(T.DateType())


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def clock_micros(c: str | Column) -> Column:
    """Microseconds of a wall-clock time since 1970-01-01, the same in every session time zone."""
    since = col_of(c).cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def clock_time(micros: str | Column) -> Column:
    """The wall-clock time of ``clock_micros``."""
    since = F.make_dt_interval(secs=(col_of(micros).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since
