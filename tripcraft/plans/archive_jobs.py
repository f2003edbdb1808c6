"""Jobs over the monthly trip archive: CSV reports, the partitioned archive
load, the incrementally maintained daily summary and the catalogue download.

Each job names its inputs and outputs explicitly and is safe to rerun:
outputs are replaced per month, per file or per version, never appended
blindly, so a retried or resumed run leaves the same tables as one clean run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions.dates import file_month
from tripcraft.operators import catalog, daily, quality, refined
from tripcraft.schema import FILE_SCHEMA, TRIP_COLUMNS
from tripcraft.session import path_missing, work_root
from tripcraft.sources.archive import list_parquet_files, read_first_month, read_years
from tripcraft.sources.downloads import fetch_files
from tripcraft.sources.reports import write_csv_report
from tripcraft.sources.storage import parquet_footers

# Daily reports -------------------------------------------------------------


def daily_report_job(
    spark: SparkSession,
    root: str,
    years: Sequence[int | str],
    output: str,
    fill_day: str | dt.date | None = None,
    merge_filled: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Read the chosen years of the archive, compute the daily summary and write it as one CSV.

    Returns the summary DataFrame (the CSV holds the same rows, ascending by
    day). An existing ``output`` is replaced only with ``overwrite``.
    """
    summary = daily.daily_summary(read_years(spark, root, years), fill_day=fill_day, merge_filled=merge_filled, order=False)
    write_csv_report(summary, output, order_by=["pickup"], overwrite=overwrite)
    return summary


def weekday_report_job(
    spark: SparkSession, root: str, years: Sequence[int | str], output: str, overwrite: bool = False
) -> DataFrame:
    """The weekday profile behind both weekday charts, written as CSV in Sunday-to-Saturday order."""
    profile = daily.weekday_profile(daily.daily_summary(read_years(spark, root, years), order=False))
    write_csv_report(profile, output, order_by=["sort_dow"], overwrite=overwrite)
    return profile


def request_null_audit_job(
    spark: SparkSession, root: str, year: int | str, counts_output: str, totals_output: str, overwrite: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Audit request times of the first monthly file of a year.

    Writes per-day request counts (NULL times as one group) with a 0-based
    ``row_index`` and the request NULL totals, each as one CSV.
    """
    first = read_first_month(spark, root, year)
    counts = quality.request_day_counts(first)
    totals = quality.request_null_totals(first)
    write_csv_report(counts, counts_output, order_by=["row_index"], overwrite=overwrite)
    write_csv_report(totals, totals_output, overwrite=overwrite)
    return counts, totals


# Archive load ----------------------------------------------------------------


def load_monthly_files(spark: SparkSession, files: Sequence[str], table: str) -> DataFrame:
    """Load monthly files into ``table``, partitioned by the file's year and month.

    The year and month come from the file name, not the pickup times. Only
    the months being loaded are replaced (dynamic partition overwrite, which
    commits every partition at once), so loading a file again replaces its
    month, loading the same files twice gives the same table, and a run that
    stopped half-way is repaired by running it again. A file without rows
    empties its month.
    """
    parquet = [f for f in files if f.endswith(".parquet")]
    if not parquet:
        raise FileNotFoundError("no Parquet file to load")
    rows = spark.read.schema(FILE_SCHEMA).parquet(*parquet).withColumn("source_file", F.col("_metadata.file_name"))
    ym = file_month("source_file")
    loaded = rows.select(
        *TRIP_COLUMNS,
        F.substring(ym, 1, 4).cast("int").alias("file_year"),
        F.substring(ym, 6, 2).cast("int").alias("file_month"),
    )
    (
        loaded.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_year", "file_month")
        .parquet(table)
    )
    # Only months with rows are replaced above. Which files have rows needs no column of them.
    filled = {r.source_file for r in rows.select("source_file").distinct().collect()}
    for name in {f.rsplit("/", 1)[-1] for f in parquet} - filled:
        year, month = name.removesuffix(".parquet").rsplit("_", 1)[-1].split("-")
        folder = f"{table}/file_year={int(year)}/file_month={int(month)}"
        loaded.where("false").drop("file_year", "file_month").write.mode("overwrite").parquet(folder)
    return spark.read.parquet(table)


def load_archive_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load every ``*.parquet`` file found under ``folder`` (any depth) into ``table``."""
    files = [r.path for r in list_parquet_files(spark, folder, recursive=True).select("path").collect()]
    return load_monthly_files(spark, files, table)


# Incrementally maintained daily summary ------------------------------------

def file_partials(trips: DataFrame) -> DataFrame:
    """Per (source_file, day): the three counts and the pickup-mile sum and count."""
    kind = F.col("kind")
    return (
        daily.day_events(trips, by=["source_file"])
        .groupBy("source_file", "day")
        .agg(
            F.count_if(kind == daily.PICKUP).alias("trip_count"),
            F.count_if(kind == daily.REQUEST).alias("request_count"),
            F.count_if(kind == daily.DROPOFF).alias("drop_count"),
            F.sum("miles").alias("miles_sum"),
            F.count("miles").alias("miles_n"),
        )
    )


class IncrementalDailySummary:
    """A daily summary kept current as monthly files are added or replaced.

    Layout under ``root``:

    * ``partials/source_file=<name>/`` per-file, per-day counts; a file that
      arrives again replaces only its own partition;
    * ``summary/version=<n>/`` the summary table keyed by day; each load
      writes a new version that reuses the rows of untouched days;
    * ``pending/version=<n>/attempt=<id>/`` the days a load touches,
      written before any partial is replaced;
    * ``applied/`` one row per applied file version (name, size,
      modification time, summary version), written after the summary, so
      a stopped load is simply run again: files already applied are
      skipped and partial counts are replaced, never added twice.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        work_root(spark)
        applied = self._read("applied")
        # The applied-file log is one row per file version: small metadata.
        rows = applied.collect() if applied is not None else []
        # What counts is the version of each file that was applied last.
        self.applied = {r.source_file: (r.length, r.modificationTime) for r in sorted(rows, key=lambda r: r.version)}
        self.version = max((r.version for r in rows), default=0)

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException as e:
            if not path_missing(e):
                raise
            return None

    def summary(self) -> DataFrame:
        """The stored summary: ``week, pickup, trip_count, request_count, drop_count, average_miles``."""
        if self.version == 0:
            return self.spark.createDataFrame(
                [], "week string, pickup date, trip_count bigint, request_count bigint, drop_count bigint, average_miles double"
            )
        return self.spark.read.parquet(f"{self.root}/summary/version={self.version}")

    def load(self, files: Sequence[str]) -> DataFrame:
        """Apply new or replaced monthly files and return the current summary."""
        listing = (
            self.spark.read.format("binaryFile")
            .load(list(files))
            .select("path", F.element_at(F.split("path", "/"), -1).alias("source_file"), "length", "modificationTime")
            .collect()
        )
        todo = [r for r in listing if self.applied.get(r.source_file) != (r.length, r.modificationTime)]
        if not todo:
            return self.summary()
        version = self.version + 1
        new_rows = self.spark.read.schema(FILE_SCHEMA).parquet(*[r.path for r in todo]).withColumn(
            "source_file", F.col("_metadata.file_name")
        )
        # The new files do not change during the load, so caching their
        # partials is safe: a lost block is recomputed from the same files.
        # A row without day stands for each file, so that a file without trips clears what it had before.
        marks = self.spark.createDataFrame([(r.source_file,) for r in todo], "source_file string")
        new_partials = file_partials(new_rows).unionByName(marks, allowMissingColumns=True).persist()
        touched = new_partials.select("day").distinct()
        replaced = [r.source_file for r in todo if r.source_file in self.applied]
        if replaced:
            changed = self.spark.createDataFrame([(name,) for name in replaced], "source_file string")
            old = self.spark.read.parquet(f"{self.root}/partials").join(changed, "source_file", "left_semi")
            # Days touched by this version are written before the partials
            # are replaced, one folder per attempt, so that a resumed load
            # still revisits days the replaced files covered.
            pending = f"{self.root}/pending/version={version}"
            touched.unionByName(old.select("day")).distinct().write.parquet(f"{pending}/attempt={uuid.uuid4().hex}")
            touched = self.spark.read.parquet(pending).select("day").distinct()
        (
            new_partials.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file")
            .parquet(f"{self.root}/partials")
        )
        partials = self.spark.read.parquet(f"{self.root}/partials")
        recomputed = (
            partials.join(touched, "day", "left_semi")
            .groupBy("day")
            .agg(
                F.sum("trip_count").alias("trip_count"),
                F.sum("request_count").alias("request_count"),
                F.sum("drop_count").alias("drop_count"),
                (F.sum("miles_sum") / F.sum("miles_n")).alias("average_miles"),
            )
            .where((F.col("trip_count") > 0) & (F.col("request_count") > 0) & (F.col("drop_count") > 0))
            .select(
                daily.weekday_name("day").alias("week"),
                F.col("day").alias("pickup"),
                F.col("trip_count").cast("bigint"),
                F.col("request_count").cast("bigint"),
                F.col("drop_count").cast("bigint"),
                "average_miles",
            )
        )
        kept = self.summary().join(touched.withColumnRenamed("day", "pickup"), "pickup", "left_anti").select(*daily.SUMMARY_COLUMNS)
        kept.unionByName(recomputed).write.mode("overwrite").parquet(f"{self.root}/summary/version={version}")
        entries = [(r.source_file, r.length, r.modificationTime, version) for r in todo]
        self.spark.createDataFrame(
            entries, "source_file string, length bigint, modificationTime timestamp, version int"
        ).write.mode("append").parquet(f"{self.root}/applied")
        self.applied |= {name: (length, changed_at) for name, length, changed_at, _ in entries}
        new_partials.unpersist()
        self.version = version
        return self.summary()


# Catalogue to archive ------------------------------------------------------


def catalog_to_archive(
    pages: DataFrame,
    archive_root: str,
    status_table: str,
    lo: int = 2019,
    hi: int = 2023,
    allowed_schemes: Sequence[str] = ("https", "http"),
    parallelism: int = 8,
    timeout_seconds: float = 120.0,
    answers: DataFrame | None = None,
) -> DataFrame:
    """From catalogue pages to the archive: take the trip-file links of years
    ``hi`` down to ``lo`` and fetch each into its year folder, one status row
    per file. ``answers`` holds what the hosts answered, if a crawler stored it."""
    manifest = catalog.file_manifest(pages, lo, hi)
    return fetch_files(manifest, archive_root, status_table, allowed_schemes, parallelism, timeout_seconds, answers)


def catalog_to_report(
    pages: DataFrame,
    archive_root: str,
    status_table: str,
    failures: str,
    output: str,
    answers: DataFrame | None = None,
    lo: int = 2019,
    hi: int = 2023,
) -> DataFrame:
    """The whole flow: fetch the files that the newest catalogue page lists and report the daily summary over them.

    ``failures`` gets one row (``url``, ``error``) for each file that was not
    fetched or is no complete Parquet file; such a file adds no trips and
    doesn't stop the job. The summary is written to ``output`` as one CSV,
    ascending by day, and returned. Without any usable file it has no rows.
    """
    spark = pages.sparkSession
    newest = pages.where("html is not null").orderBy(F.desc("fetched_at"), F.desc("page_id")).limit(1)
    status = catalog_to_archive(newest, archive_root, status_table, lo, hi, answers=answers)
    root = archive_root.rstrip("/")
    # One row for each monthly file of a single page.
    fetched = {f"{root}/{r.target_path}": r.url for r in status.where("status = 'fetched'").select("target_path", "url").collect()}
    footers = parquet_footers(spark, list(fetched)).select("path", "error").collect() if fetched else []
    damaged = [(fetched[r.path], r.error) for r in footers if r.error]
    failed = status.where("status = 'failed'").select("url", "error")
    failed.union(spark.createDataFrame(damaged, "url string, error string")).write.parquet(failures)
    usable = [r.path for r in footers if not r.error]
    trips = spark.read.schema(FILE_SCHEMA).parquet(*usable) if usable else spark.createDataFrame([], FILE_SCHEMA)
    summary = daily.daily_summary(trips, order=False)
    write_csv_report(summary, output, order_by=["pickup"])
    return summary


# Quality jobs ----------------------------------------------------------------


def validation_job(
    trips: DataFrame, zones: DataFrame, clean: str, quarantine: str, counts: str, overwrite: bool = False
) -> DataFrame:
    """Validate every trip row; write clean rows, quarantined rows with their reason, and counts.

    Returns the counts per (source_file, reason), NULL reason counting clean
    rows; they are taken from the stored tables.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    validated = quality.validate_trips(trips, zones)
    validated.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(clean)
    validated.where(F.col("reason").isNotNull()).write.mode(mode).partitionBy("reason").parquet(quarantine)
    read = trips.sparkSession.read
    stored = read.parquet(clean).select("source_file", F.lit(None).cast("string").alias("reason")).union(read.schema("source_file string, reason string").parquet(quarantine))
    quality.quarantine_counts(stored).write.mode(mode).parquet(counts)
    return trips.sparkSession.read.parquet(counts)


def deduplication_job(trips: DataFrame, table: str, report: str, overwrite: bool = False) -> DataFrame:
    """Write one row per distinct trip row with its ``copies``, and the copies removed per source_file."""
    mode = "overwrite" if overwrite else "errorifexists"
    deduplicated = quality.duplicate_trip_removal(trips)
    deduplicated.write.mode(mode).parquet(table)
    stored = trips.sparkSession.read.parquet(table)
    quality.removed_copies_per_file(stored).write.mode(mode).parquet(report)
    return trips.sparkSession.read.parquet(report)


# Refined trips ---------------------------------------------------------------


def refine_trips(trips: DataFrame, zones: DataFrame, bases: DataFrame, table: str, report: str) -> DataFrame:
    """Write one clean trip table, its quarantine and a report per monthly file; returns the clean trips.

    One write sorts the trips into two folders of ``table``: ``outcome=kept``
    and ``outcome=quarantined``, where ``reason`` names the rule a trip breaks.
    Both paths are new folders.
    """
    outcome = F.when(F.col("reason").isNull(), "kept").otherwise("quarantined")
    refined.checked_trips(trips, zones, bases).withColumn("outcome", outcome).write.partitionBy("outcome").parquet(table)
    written = trips.sparkSession.read.parquet(table)
    kept, quarantined = written.where("outcome = 'kept'").drop("outcome", "reason"), written.where("outcome = 'quarantined'")
    refined.refinement_report(trips, kept, quarantined).write.parquet(report)
    return kept
