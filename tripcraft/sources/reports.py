"""CSV report sinks.

A report is written by Spark into an output directory the caller names. Small
reports (one row per day or month) are coalesced to one file after the sort,
so the file keeps the report order; large tables keep their partitions and
are written in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def write_csv_report(
    df: DataFrame, path: str, order_by: Sequence[str] = (), single_file: bool = True, overwrite: bool = False
) -> None:
    """Write ``df`` as CSV with a header, NULL as an empty field, rows in ``order_by`` order.

    An existing ``path`` is an error unless ``overwrite`` is set.
    """
    out = df
    if single_file:
        out = out.repartition(1).sortWithinPartitions(*order_by) if order_by else out.coalesce(1)
    elif order_by:
        out = out.orderBy(*order_by)
    mode = "overwrite" if overwrite else "errorifexists"
    out.write.mode(mode).option("header", True).option("nullValue", "").option("emptyValue", '""').csv(path)


def with_row_index(df: DataFrame, order_by: Sequence, name: str = "row_index") -> DataFrame:
    """Prefix a 0-based row number in ``order_by`` order; meant for aggregates of bounded size."""
    index = (F.row_number().over(Window.orderBy(*order_by)) - 1).cast("bigint")
    return df.select(index.alias(name), *df.columns)
