"""Weeks in which the demand of a pickup zone moved to a lasting new level."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions.dates import day_of, file_month_start
from tripcraft.session import materialized

TIE = 1e-9  # costs this close, relative to the smallest, are equal


def level_starts(counts: np.ndarray, least: int) -> list[int]:
    """Positions at which new levels begin in the cheapest cut of ``counts`` into levels of at least ``least``.

    A cut costs the squared distances from each level's mean, and for each
    shift ``3 ln(n)`` times half the mean squared step between neighbours.
    Of equally cheap cuts the one with the earliest shifts counts. A constant series has none.
    """
    n = len(counts)
    if n < 2 * least or (counts == counts[0]).all():
        return []
    x = counts - round(counts.mean())  # small numbers keep the sums exact
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    shift = 3 * math.log(n) * np.mean(np.diff(x).astype(float) ** 2) / 2

    def costs(start: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the level from ``start`` can end, and the cost from there on for each end."""
        ends = np.array([*range(start + least, n - least + 1), n])
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        return ends, spread + np.where(ends < n, shift, 0.0)

    rest = np.zeros(n + 1)  # cost of the cheapest cut from each week on
    for start in range(n - least, -1, -1):
        ends, cost = costs(start)
        rest[start] = (cost + rest[ends]).min()
    limit, spent, start, found = rest[0] + TIE * abs(rest[0]), 0.0, 0, []
    while start < n:
        ends, cost = costs(start)
        total = spent + cost + rest[ends]
        first = int(np.argmax(total <= max(limit, total.min())))
        spent, start = spent + cost[first], int(ends[first])
        found.append(start)
    return found[:-1]


def _zone_shifts(first_week, weeks: int, least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find(zone: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(weeks, dtype=np.int64)
        counts[[(week - first_week).days // 7 for week in zone["week"]]] = zone["trips"]
        edges = [0, *level_starts(counts, least), weeks]
        means = [counts[a:b].mean() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame(
            {
                "location_id": zone["location_id"].iloc[0],
                "shift_week": pd.Series([first_week + timedelta(weeks=edge) for edge in edges[1:-1]], dtype=object),
                "level_before": means[:-1],
                "level_after": means[1:],
            }
        )

    return find


def zone_demand_shifts(trips: DataFrame, least_weeks: int = 8) -> DataFrame:
    """One row per shift: zone, Monday of the first week at the new level, and mean weekly trips before and after.

    Whole weeks (Monday to Sunday) within the months that the files name
    count; a week without pickups counts 0. Trips are counted by Spark; the search
    sees one number per zone and week.
    """
    day, month = day_of("pickup_datetime"), file_month_start("source_file")
    weekly = materialized(
        trips.groupBy(F.col("pu_location_id").alias("location_id"), F.date_sub(F.next_day(day, "MON"), 7).alias("week")).agg(
            F.count(F.lit(1)).alias("trips"), F.min(month).alias("first_month"), F.max(month).alias("last_month")
        )
    )
    first, end = weekly.agg(F.min("first_month"), F.add_months(F.max("last_month"), 1)).first()
    schema = "location_id int, shift_week date, level_before double, level_after double"
    weeks = 0
    if first is not None:
        first += timedelta(days=-first.weekday() % 7)
        weeks = (end - first).days // 7
    if weeks < 2 * least_weeks:
        return trips.sparkSession.createDataFrame([], schema)
    counted = weekly.where(F.col("location_id").isNotNull() & F.col("week").between(first, first + timedelta(weeks=weeks - 1)))
    return counted.select("location_id", "week", "trips").groupBy("location_id").applyInPandas(_zone_shifts(first, weeks, least_weeks), schema)
