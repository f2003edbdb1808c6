"""Fetching the monthly files a catalogue lists into the archive.

The manifest of links is a DataFrame, so fetching is spread over executors:
links are de-duplicated by target path, spread over a bounded number of
tasks (the parallelism of the fetch), and each task streams its files to
``<root>/<file_year>/<file_name>`` through a temporary name and a rename.
Files are written on the storage that the root's path or URI names, so any
executor finds them again. Targets already present are skipped, so a stopped
run resumes; links are untrusted, so only allowed schemes are fetched and
every target must stay inside the root.
"""

from __future__ import annotations

import io
import posixpath
import shutil
import urllib.request
import uuid
from collections.abc import Iterator, Sequence
from typing import BinaryIO
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.sources.storage import file_system

FETCH_SCHEMA = "target_path string, url string, file_year int, status string, bytes bigint, error string"


def fetch_plan(manifest: DataFrame) -> DataFrame:
    """One row per distinct target path ``<file_year>/<file_name>`` with the smallest URL naming it."""
    links = manifest.where(F.col("error").isNull() & F.col("url").isNotNull() & F.col("file_year").isNotNull())
    target = F.concat_ws("/", F.col("file_year").cast("string"), "file_name")
    return links.groupBy(target.alias("target_path")).agg(F.min("url").alias("url"), F.first("file_year").alias("file_year"))


def _answer(row: dict, stored_answers: bool, timeout_seconds: float) -> BinaryIO:
    """The body that the row's URL answers, from the network or from a stored answer."""
    if not stored_answers:
        return urllib.request.urlopen(row["url"], timeout=timeout_seconds)
    if row["http_status"] is None:
        raise ConnectionError("no host answers this address")
    if row["http_status"] != 200 or row["content"] is None:
        raise ConnectionError(f"HTTP status {row['http_status']}{'' if row['content'] else ' without content'}")
    return io.BytesIO(row["content"])


def fetch_files(
    manifest: DataFrame,
    root: str,
    status_table: str,
    allowed_schemes: Sequence[str] = ("https", "http"),
    parallelism: int = 8,
    timeout_seconds: float = 120.0,
    answers: DataFrame | None = None,
) -> DataFrame:
    """Fetch every file of the manifest into its year folder; write and return one status row per target.

    ``target_path`` is relative to ``root``. At most ``parallelism`` fetches
    run at once. With ``answers`` (``url, http_status, content``), such as a
    crawler's store, files come from there and not from the network. The
    status table is written once, then read back, so the fetch is never
    re-run by a later action on the result.
    """
    file_system(root)  # fails here, and not in every task, if the storage is unknown
    allowed = {s.lower() for s in allowed_schemes}
    stored_answers = answers is not None

    def fetch(row: dict) -> int:
        scheme = urlparse(row["url"]).scheme.lower()
        if scheme not in allowed:
            raise PermissionError(f"scheme {scheme or '(none)'} not allowed")
        if posixpath.normpath(row["target_path"]) != row["target_path"] or row["target_path"].startswith(("/", "..")):
            raise PermissionError("target outside the archive root")
        storage, base = file_system(root)
        target = f"{base}/{row['target_path']}"
        if not (found := storage.get_file_info(target)).is_file:
            storage.create_dir(posixpath.dirname(target), recursive=True)
            partial = f"{target}.part-{uuid.uuid4().hex}"
            with _answer(row, stored_answers, timeout_seconds) as body:
                try:
                    with storage.open_output_stream(partial) as out:
                        shutil.copyfileobj(body, out, 1 << 20)
                    storage.move(partial, target)
                except Exception:
                    if storage.get_file_info(partial).is_file:
                        storage.delete_file(partial)
                    raise
            found = storage.get_file_info(target)
        return found.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (row,) = batch.slice(i, 1).to_pylist()
                size = error = None
                try:
                    size = fetch(row)
                except Exception as e:  # any failure of one link becomes its status row
                    error = f"{type(e).__name__}: {e}"
                status = "failed" if error else "fetched"
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["target_path"]], pa.string()),
                        pa.array([row["url"]], pa.string()),
                        pa.array([row["file_year"]], pa.int32()),
                        pa.array([status], pa.string()),
                        pa.array([size], pa.int64()),
                        pa.array([error], pa.string()),
                    ],
                    ["target_path", "url", "file_year", "status", "bytes", "error"],
                )

    plan = fetch_plan(manifest)
    if stored_answers:
        plan = plan.join(answers.select("url", "http_status", "content"), "url", "left")
    statuses = plan.repartition(parallelism, "target_path").mapInArrow(run, FETCH_SCHEMA)
    statuses.write.mode("errorifexists").parquet(status_table)
    return manifest.sparkSession.read.parquet(status_table)
