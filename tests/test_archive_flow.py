"""Catalogue to archive to report, gaps of the archive, replayed events and pooling, on small made-up rows."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same, duckdb_result
from tripcraft.operators import catalog, pooling, replay
from tripcraft.plans import archive_jobs
from tripcraft.plans import trip_reports as R
from tripcraft.schema import ANSWER_SCHEMA, PAGE_SCHEMA, TRIP_SCHEMA
from tripcraft.sources.downloads import fetch_files
from tripcraft.sources.storage import parquet_footers

HOST = "https://files.example"


def trips(spark, rows):
    """Trip rows from dictionaries; columns not named are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in TRIP_SCHEMA) for r in rows], TRIP_SCHEMA)


def page(year: int, months: list[str]) -> str:
    links = "".join(f'<a href="{HOST}/fhvhv_tripdata_{m}.parquet" title="{catalog.TRIP_TITLE}">x</a>' for m in months)
    return f'<html><div class="faq-questions collapsed" data-answer="faq{year}">{year}</div><div class="faq-answers" id="faq{year}">{links}</div></html>'


def month_file(days: list[int]) -> bytes:
    times = [datetime(2021, 1, d, 9) for d in days]
    table = pa.table({"trip_miles": [2.0] * len(days), **{k: pa.array(times, pa.timestamp("us")) for k in ("pickup_datetime", "dropoff_datetime", "request_datetime")}})
    out = pa.BufferOutputStream()
    pq.write_table(table, out)
    return out.getvalue().to_pybytes()


@pytest.fixture()
def pages(spark):
    rows = [(1, HOST, datetime(2021, 5, 1), 200, page(2021, ["2021-04"])), (2, HOST, datetime(2021, 6, 1), 200, page(2021, ["2021-01", "2021-02", "2021-03", "2021-05"])), (3, HOST, datetime(2021, 7, 1), 503, None)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


@pytest.fixture()
def answers(spark):
    whole = month_file([5, 5, 6])
    files = {"01": (200, whole), "02": (200, month_file([6])), "03": (200, whole[:-20]), "04": (200, whole)}
    return spark.createDataFrame([(f"{HOST}/fhvhv_tripdata_2021-{m}.parquet", *x) for m, x in files.items()], ANSWER_SCHEMA)


def test_newest_page_to_report(spark, pages, answers, scratch):
    paths = [f"{scratch}/{x}" for x in ("archive", "status", "failures", "report")]
    found = archive_jobs.catalog_to_report(pages, *paths, answers=answers).collect()
    assert sorted((r.pickup, r.trip_count, r.average_miles) for r in found) == [(date(2021, 1, 5), 2, 2.0), (date(2021, 1, 6), 2, 2.0)]
    failed = {r.url[-10:-8]: r.error for r in spark.read.parquet(paths[2]).collect()}
    assert set(failed) == {"03", "05"} and all(failed.values())
    (csv,) = glob.glob(f"{paths[3]}/*.csv")
    assert [line.split(",")[1] for line in open(csv)] == ["pickup", "2021-01-05", "2021-01-06"]


def test_stored_files_equal_the_answers(spark, pages, answers, scratch):
    status = archive_jobs.catalog_to_archive(pages, f"file:{scratch}/archive", f"{scratch}/status", answers=answers).collect()
    content = {r.url: bytes(r.content) for r in answers.collect()}
    assert Counter(r.status for r in status) == {"fetched": 4, "failed": 1}
    for r in status:
        stored = os.path.join(scratch, "archive", r.target_path)
        if r.status == "fetched":
            assert open(stored, "rb").read() == content[r.url] and r.bytes == len(content[r.url])
        else:
            assert r.error and r.bytes is None and not os.path.exists(stored)


def test_unknown_storage_never_becomes_a_local_folder(spark, scratch, monkeypatch):
    monkeypatch.chdir(scratch)
    manifest = spark.createDataFrame([(f"{HOST}/a.parquet", "a.parquet", 2021, None)], "url string, file_name string, file_year int, error string")
    with pytest.raises(ValueError, match="nowhere"):
        fetch_files(manifest, "nowhere://node/archive", f"{scratch}/status")
    assert os.listdir(scratch) == []


def test_gaps_between_catalogue_and_archive(spark, pages):
    loaded = trips(spark, [{"source_file": f"fhvhv_tripdata_2021-{m}.parquet"} for m in ("01", "01", "09")])
    found = {r.file_name[-10:-8]: tuple(r)[1:] for r in catalog.archive_gap_report(pages, loaded).collect()}
    june = datetime(2021, 6, 1)
    assert found["01"] == (True, True, june, june, 2)
    assert found["09"] == (False, True, None, None, 1)
    assert found["04"] == (True, False, datetime(2021, 5, 1), datetime(2021, 5, 1), 0)
    assert set(found) == {"01", "02", "03", "04", "05", "09"}


def test_empty_file_clears_its_month(spark, scratch):
    def write(month: str, n: int) -> str:
        path = f"{scratch}/fhvhv_tripdata_2021-{month}.parquet"
        pq.write_table(pa.table({"trip_miles": pa.array([1.0] * n, pa.float64())}), path)
        return path

    table = f"{scratch}/table"
    archive_jobs.load_monthly_files(spark, [write("01", 3), write("02", 2)], table)
    found = archive_jobs.load_monthly_files(spark, [write("01", 0)], table)
    assert Counter(r.file_month for r in found.collect()) == {2: 2}


def test_events_of_a_trip(spark):
    row = {
        "hvfhs_license_num": "HV0701", "dispatching_base_num": "B1", "pu_location_id": 4, "do_location_id": 5, "trip_miles": float("nan"), "tips": 1.5,
        "request_datetime": datetime(2021, 3, 28, 2, 30, 1, 999999), "dropoff_datetime": datetime(2021, 3, 28, 3),
    }
    rows = [row, row, row | {"request_datetime": datetime(2021, 3, 28, 2, 30, 1, 999998)}, {}]
    found = replay.archive_to_trip_events(trips(spark, rows)).collect()
    assert Counter(r.event for r in found) == {"requested": 3, "dropped_off": 3}
    assert set(Counter(r.msg_key for r in found).values()) == {2}
    assert {r.event_time for r in found} == {datetime(2021, 3, 28, 2, 30, 1), datetime(2021, 3, 28, 3)}
    common = {"license": "HV0701", "base": "B1", "pu_zone": 4}
    for r in found:
        more = {"event": "requested", "event_time": "2021-03-28T02:30:01"} if r.event == "requested" else {"event": "dropped_off", "event_time": "2021-03-28T03:00:00", "v": 2, "do_zone": 5, "tips": 1.5}
        assert json.loads(r.msg_value) == {"trip_key": r.msg_key, **common, **more}
    again = replay.archive_to_trip_events(trips(spark, rows[::-1])).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_pooling_across_midnight(spark):
    def trip(at, pu=1, do=2, file="a"):
        return {"pickup_datetime": at, "pu_location_id": pu, "do_location_id": do, "source_file": file}

    midnight = [trip(datetime(2021, 1, 1, 23, 58)), trip(datetime(2021, 1, 2, 0, 3))]
    alone = [trip(datetime(2021, 1, 2, 0, 8, 1)), trip(datetime(2021, 1, 2, 0, 3), pu=2, do=1), trip(datetime(2021, 1, 3), file="a"), trip(datetime(2021, 1, 3), file="b")]
    found = pooling.pooling_potential(trips(spark, [*midnight, *alone, {"pu_location_id": 1}])).collect()
    assert sorted(map(tuple, found)) == [(date(2021, 1, 1), 1, 1, 1.0), (date(2021, 1, 2), 3, 1, 1 / 3), (date(2021, 1, 3), 1, 0, 0.0)]


def test_pooling_matches_sql(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same(R.pooling_potential(spark, root).toPandas(), duckdb_result(root, pooling.POOLING_POTENTIAL_SQL))


def test_names_added_and_removed_between_snapshots(spark, pages):
    found = {(r.page_id, r.file_name[-10:-8], r.change) for r in catalog.manifest_diff(pages).collect()}
    assert found == {(2, m, "added") for m in ("01", "02", "03", "05")} | {(2, "04", "removed")}


def test_damaged_footers_are_reported(spark, scratch):
    """Files are made up: one whole, one with noise for a footer between intact end marks, one cut off, one empty, one that announces too much."""
    pq.write_table(pa.table({"trip_miles": [1.0]}), f"{scratch}/whole.parquet")
    whole = open(f"{scratch}/whole.parquet", "rb").read()
    length = int.from_bytes(whole[-8:-4], "little")
    made = {"noise": whole[: -8 - length] + b"\xff" * length + whole[-8:], "cut": whole[:-5], "empty": b"", "long": whole[:-8] + b"\xff\xff\xff\x7f" + whole[-4:]}
    for name, content in made.items():
        with open(f"{scratch}/{name}.parquet", "wb") as out:
            out.write(content)
    found = {r.path[len(scratch) + 1 : -8]: r for r in parquet_footers(spark, [f"{scratch}/{x}.parquet" for x in ("whole", *made)]).collect()}
    assert found["whole"].error is None and "trip_miles" in found["whole"].schema
    assert all(found[x].error and found[x].schema is None for x in made)
