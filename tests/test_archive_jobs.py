"""Archive jobs over monthly files written by the test from the smallest
trip table, plus odd entries: a stray text file, an empty year folder, a
file with no rows and files whose schemas drift."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same
from tripcraft.operators import daily, quality
from tripcraft.plans import archive_jobs
from tripcraft.schema import FILE_SCHEMA
from tripcraft.sources import archive
from tripcraft.sources.downloads import fetch_files


@pytest.fixture(scope="module")
def trips_pd(sf0001):
    return pd.read_parquet(os.path.join(sf0001, "trip_records.parquet"))


def _write(folder: str, name: str, frame: pd.DataFrame, drop_source: bool = True) -> str:
    year = name.split("_")[2][:4]
    os.makedirs(os.path.join(folder, year), exist_ok=True)
    path = os.path.join(folder, year, name)
    data = frame.drop(columns=["source_file"]) if drop_source else frame
    pq.write_table(pa.Table.from_pandas(data, preserve_index=False), path, coerce_timestamps="us")
    return path


@pytest.fixture()
def archive_dir(trips_pd, scratch):
    root = os.path.join(scratch, "archive")
    for name, frame in trips_pd.groupby("source_file"):
        _write(root, name, frame)
    with open(os.path.join(root, "2021", "notes.txt"), "w") as note:
        note.write("not a trip file\n")
    _write(root, "fhvhv_tripdata_2024-01.parquet", trips_pd.iloc[:0])
    os.makedirs(os.path.join(root, "2025"))
    return root


def test_daily_report_job_writes_one_sorted_csv(spark, archive_dir, trips_pd, scratch):
    out = os.path.join(scratch, "report")
    summary = archive_jobs.daily_report_job(spark, archive_dir, [2021, 2022], out)
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    text = open(files[0]).read().splitlines()
    assert text[0] == "week,pickup,trip_count,request_count,drop_count,average_miles"
    csv = pd.read_csv(files[0], keep_default_na=True)
    assert list(csv.pickup) == sorted(csv.pickup)
    years = glob.glob(os.path.join(archive_dir, "2021", "*.parquet")) + glob.glob(os.path.join(archive_dir, "2022", "*.parquet"))
    expected = daily.daily_summary(spark.read.schema(FILE_SCHEMA).parquet(*years), order=False).toPandas()
    assert len(csv) == len(expected) == summary.count()


def test_empty_year_fails_clearly(spark, archive_dir):
    with pytest.raises(archive.EmptyArchiveError):
        archive.read_years(spark, archive_dir, [2025])


def test_row_total_ignores_other_files(spark, archive_dir, trips_pd):
    assert archive.archive_row_count(spark, archive_dir).first().total_rows == len(trips_pd)


def test_first_month_audit(spark, archive_dir, trips_pd, scratch):
    counts, totals = archive_jobs.request_null_audit_job(spark, archive_dir, 2021, os.path.join(scratch, "c"), os.path.join(scratch, "t"))
    first = trips_pd[trips_pd.source_file == trips_pd.source_file.min()]
    t = totals.first()
    assert (t.total_rows, t.null_rows) == (len(first), int(first.request_datetime.isna().sum()))
    csv = pd.read_csv(glob.glob(os.path.join(scratch, "c", "*.csv"))[0])
    assert list(csv.row_index) == list(range(len(csv)))
    assert csv.request_count.sum() == len(first)


def test_union_by_name_widens_drifted_files(spark, trips_pd, scratch):
    root = os.path.join(scratch, "drift")
    names = sorted(trips_pd.source_file.unique())[:3]
    a = trips_pd[trips_pd.source_file == names[0]].drop(columns=["airport_fee"])
    b = trips_pd[trips_pd.source_file == names[1]]
    b = b[list(reversed(b.columns))].astype({"tolls": "float32"})
    b["extra_note"] = pd.Series([None] * len(b), dtype=object)
    c = trips_pd[trips_pd.source_file == names[2]]
    paths = [_write(root, names[0], a, False), _write(root, names[1], b, False), _write(root, names[2], c, False)]
    got = archive.union_by_name(spark, paths)
    assert got.columns[-1] == "extra_note" and got.schema["tolls"].dataType.simpleString() == "double"
    pdf = got.toPandas()
    assert len(pdf) == len(a) + len(b) + len(c)
    assert pdf[pdf.source_file == names[0]].airport_fee.isna().all()
    report = {(r.file_name, r.column_name): r.status for r in archive.schema_drift_report(spark, paths).collect()}
    assert report[(names[0], "airport_fee")] == "missing"
    assert report[(names[1], "tolls")] == "type_changed"
    assert report[(names[1], "extra_note")] == "extra"
    assert report[(names[2], "tolls")] == "ok"


def test_union_refuses_a_lossy_widening(spark, trips_pd, scratch):
    frame = trips_pd.head(5).astype({"pu_location_id": "int64"}).copy()
    frame["trip_miles"] = frame["pu_location_id"]
    path = _write(os.path.join(scratch, "bad"), "fhvhv_tripdata_2021-01.parquet", frame, False)
    with pytest.raises(TypeError):
        archive.union_by_name(spark, [path])


def test_monthly_load_replaces_only_reloaded_months(spark, trips_pd, scratch):
    root = os.path.join(scratch, "files")
    paths = [_write(root, n, f) for n, f in trips_pd.groupby("source_file")]
    table = os.path.join(scratch, "table")
    archive_jobs.load_monthly_files(spark, paths[:3], table)
    archive_jobs.load_monthly_files(spark, paths, table)
    archive_jobs.load_monthly_files(spark, paths, table)
    assert spark.read.parquet(table).count() == len(trips_pd)
    first = trips_pd[trips_pd.source_file == trips_pd.source_file.min()]
    _write(root, first.source_file.iloc[0], first.head(3))
    loaded = archive_jobs.load_monthly_files(spark, [paths[0]], table)
    assert loaded.count() == len(trips_pd) - len(first) + 3
    month = loaded.where(f"file_year = {first.source_file.iloc[0][15:19]} AND file_month = {int(first.source_file.iloc[0][20:22])}")
    assert month.count() == 3


def test_incremental_summary_equals_a_full_recompute(spark, trips_pd, scratch):
    root = os.path.join(scratch, "files")
    names = sorted(trips_pd.source_file.unique())[:6]
    paths = [_write(root, n, trips_pd[trips_pd.source_file == n]) for n in names]
    store = archive_jobs.IncrementalDailySummary(spark, os.path.join(scratch, "store"))
    for p in paths:
        store.load([p])
    changed = trips_pd[trips_pd.source_file == names[2]].copy()
    changed = changed[changed.pickup_datetime.dt.day % 2 == 0]
    changed["trip_miles"] = changed["trip_miles"] * 3
    _write(root, names[2], changed)
    got = store.load(paths)
    expected = daily.daily_summary(spark.read.schema(FILE_SCHEMA).parquet(*paths), order=False)
    assert_same(got.toPandas(), expected.toPandas(), rel=1e-9)
    # A new store over the same folder resumes: nothing is applied twice.
    again = archive_jobs.IncrementalDailySummary(spark, os.path.join(scratch, "store"))
    assert_same(again.load(paths).toPandas(), expected.toPandas(), rel=1e-9)


def test_incremental_summary_follows_emptied_and_restored_files(spark, trips_pd, scratch):
    root, name = os.path.join(scratch, "files"), trips_pd.source_file.min()
    trips = trips_pd[trips_pd.source_file == name]
    store = archive_jobs.IncrementalDailySummary(spark, os.path.join(scratch, "store"))
    for at, (frame, kept) in enumerate([(trips, True), (trips.head(0), False), (trips, True)]):
        path = _write(root, name, frame)
        first_version = at != 1
        os.utime(path, (1_700_000_000 + (not first_version),) * 2)
        assert bool(store.load([path]).count()) == kept


def test_failed_reads_are_not_taken_for_an_empty_store(spark, scratch):
    os.makedirs(f"{scratch}/store/applied")
    with open(f"{scratch}/store/applied/part-0.parquet", "w") as f:
        f.write("damaged")
    with pytest.raises(Exception, match="(?i)parquet"):
        archive_jobs.IncrementalDailySummary(spark, f"{scratch}/store")


def test_fetch_files_from_file_links(spark, trips_pd, scratch):
    remote = os.path.join(scratch, "remote")
    os.makedirs(remote)
    name = "fhvhv_tripdata_2021-01.parquet"
    pq.write_table(pa.Table.from_pandas(trips_pd.head(10), preserve_index=False), os.path.join(remote, name), coerce_timestamps="us")
    manifest = spark.createDataFrame(
        [
            (1, 2021, 0, f"file://{remote}/{name}", name, 2021, None),
            (2, 2021, 0, f"file://{remote}/{name}", name, 2021, None),
            (1, 2021, 1, f"file://{remote}/fhvhv_tripdata_2021-02.parquet", "fhvhv_tripdata_2021-02.parquet", 2021, None),
            (1, 2021, 2, "ftp://example.invalid/fhvhv_tripdata_2021-03.parquet", "fhvhv_tripdata_2021-03.parquet", 2021, None),
            (1, 2021, 3, "https://example.invalid/notes.pdf", "notes.pdf", None, "no year in file name"),
        ],
        "page_id long, section_year int, link_pos int, url string, file_name string, file_year int, error string",
    )
    root = os.path.join(scratch, "archive")
    status = {r.target_path.rsplit("/", 1)[-1]: r for r in fetch_files(manifest, root, os.path.join(scratch, "s1"), allowed_schemes=("file",)).collect()}
    assert set(status) == {name, "fhvhv_tripdata_2021-02.parquet", "fhvhv_tripdata_2021-03.parquet"}
    assert status[name].status == "fetched" and status[name].bytes == os.path.getsize(os.path.join(root, "2021", name))
    assert status["fhvhv_tripdata_2021-02.parquet"].status == "failed" and status["fhvhv_tripdata_2021-02.parquet"].error
    assert "not allowed" in status["fhvhv_tripdata_2021-03.parquet"].error
    assert not [f for f in os.listdir(os.path.join(root, "2021")) if ".part-" in f]
    again = fetch_files(manifest, root, os.path.join(scratch, "s2"), allowed_schemes=("file",)).where("status = 'fetched'").count()
    assert again == 1


def test_validation_quarantine_counts(spark, sf001):
    from tripcraft.plans.trip_reports import trip_records, zone_table

    validated = quality.validate_trips(trip_records(spark, sf001), zone_table(spark, sf001))
    counts = quality.quarantine_counts(validated)
    assert counts.agg({"rows": "sum"}).first()[0] == trip_records(spark, sf001).count()


def test_validation_job_writes_both_tables(spark, sf0001, scratch):
    from tripcraft.plans.trip_reports import trip_records, zone_table

    trips = trip_records(spark, sf0001)
    counts = archive_jobs.validation_job(
        trips, zone_table(spark, sf0001), os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine"), os.path.join(scratch, "counts")
    )
    clean = spark.read.parquet(os.path.join(scratch, "clean")).count()
    held = spark.read.parquet(os.path.join(scratch, "quarantine")).count()
    assert clean + held == trips.count()
    assert counts.where("reason IS NULL").agg({"rows": "sum"}).first()[0] == clean


def test_deduplication_job_reports_removed_copies(spark, sf0001, scratch):
    from tripcraft.plans.trip_reports import trip_records

    trips = trip_records(spark, sf0001)
    report = archive_jobs.deduplication_job(trips, os.path.join(scratch, "dedup"), os.path.join(scratch, "removed"))
    kept = spark.read.parquet(os.path.join(scratch, "dedup"))
    assert kept.agg({"copies": "sum"}).first()[0] == trips.count()
    assert report.agg({"removed_copies": "sum"}).first()[0] == trips.count() - kept.count()


def test_missing_year_folder_fails_clearly(spark, archive_dir):
    with pytest.raises(archive.EmptyArchiveError, match="2030"):
        archive.read_years(spark, archive_dir, [2021, 2030])


def test_weekday_report_job_orders_sunday_first(spark, archive_dir, scratch):
    out = os.path.join(scratch, "weekday")
    archive_jobs.weekday_report_job(spark, archive_dir, [2021, 2022, 2023], out)
    csv = pd.read_csv(glob.glob(os.path.join(out, "*.csv"))[0])
    assert list(csv.columns) == ["week", "average_miles", "trip_count", "sort_dow"]
    assert list(csv.sort_dow) == sorted(csv.sort_dow) and csv.week.iloc[0] == "Sunday"
    with pytest.raises(Exception):
        archive_jobs.weekday_report_job(spark, archive_dir, [2021], out)
