"""Files on the storage that a path or URI names, as tasks open them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The storage of a path or URI, and the path within it. Raises ``ValueError`` for a scheme that it can't write."""
    if "://" not in path:
        path = "/" + path.removeprefix("file:").lstrip("/") if path.startswith(("/", "file:")) else path
        return fs.LocalFileSystem(), path.rstrip("/")
    try:
        storage, inner = fs.FileSystem.from_uri(path)
    except pa.ArrowInvalid as e:
        raise ValueError(f"can't store files under {path}: {e}") from e
    return storage, inner.rstrip("/")


def _footer(source: pa.NativeFile) -> bytes:
    """The end of a Parquet file that describes it; all of a file that is too short for what it announces."""
    size = source.size()
    source.seek(max(0, size - 8))
    announced = int.from_bytes(source.read(4), "little") + 8
    source.seek(max(0, size - announced))
    return source.read()


def parquet_footers(spark: SparkSession, files: Sequence[str], parallelism: int = 64) -> DataFrame:
    """One row per file: ``path``, its ``schema`` as JSON, and the ``error`` of a file that is no complete Parquet file.

    Tasks read the footers, a few files each; no data page is read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path in batch.column("path").to_pylist():
                schema = error = None
                storage, inner = file_system(path)
                with storage.open_input_file(inner) as source:
                    footer = _footer(source)
                try:
                    schema = from_arrow_schema(pq.read_schema(pa.BufferReader(footer)), prefer_timestamp_ntz=True).json()
                except (pa.ArrowException, OSError) as e:  # nothing is read from storage here, so the footer is at fault
                    error = str(e)
                rows.append({"path": path, "schema": schema, "error": error})
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"path": pa.string(), "schema": pa.string(), "error": pa.string()}))

    paths = spark.createDataFrame([(f,) for f in files], T.StructType([T.StructField("path", T.StringType())]))
    return paths.repartition(max(1, min(parallelism, len(files)))).mapInArrow(run, "path string, schema string, error string")
