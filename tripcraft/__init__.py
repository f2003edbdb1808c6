"""tripcraft: Spark-native analytics for for-hire ride trip records.

The library turns catalogue pages into file manifests, loads monthly trip
files into one archive, audits their quality and computes daily, weekday,
monthly, zone and streaming summaries. Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans each report as a whole.
Importing the package starts nothing; callers pass a ``SparkSession``.
"""

__all__ = ["schema"]
