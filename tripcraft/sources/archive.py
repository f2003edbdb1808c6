"""Reading the monthly trip archive.

The archive is laid out as ``<root>/<YYYY>/fhvhv_tripdata_<YYYY>-<MM>.parquet``.
Files are read with the declared schema and columns resolved by name, only
``*.parquet`` entries count, and every row carries the name of the file it
came from as ``source_file`` (taken from the scan's file metadata, so no
extra pass is needed).

Files whose schemas drift (reordered, missing or extra columns, narrower
number types) are grouped by schema and each group is read with one scan;
the groups are combined by column name and widened to the declared types.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.schema import FILE_SCHEMA, TRIP_SCHEMA
from tripcraft.session import path_missing
from tripcraft.sources.storage import parquet_footers


class EmptyArchiveError(FileNotFoundError):
    """A chosen year folder holds no Parquet file."""


def list_parquet_files(spark: SparkSession, path: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """``path`` and ``file_name`` of every ``*.parquet`` file under ``path`` (contents are not read)."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path).select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"))


def _with_source(df: DataFrame) -> DataFrame:
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def _year_paths(root: str, years: Iterable[int | str]) -> list[str]:
    return [f"{root.rstrip('/')}/{y}" for y in years]


def _require_files(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise ``EmptyArchiveError`` naming every folder that is missing or holds no Parquet file.

    One listing job covers all folders; only the folder names with files
    come back to the driver.
    """
    missing = []
    present = []
    for p in paths:
        try:
            spark.read.format("binaryFile").load(p).schema
            present.append(p)
        except AnalysisException as e:
            if not path_missing(e):
                raise
            missing.append(p)
    if present:
        found = {
            r.folder
            for r in list_parquet_files(spark, present[0] if len(present) == 1 else present)
            .select(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"))
            .distinct()
            .collect()
        }
        missing += [p for p in present if not any(f.rstrip("/").endswith(p.rstrip("/")) for f in found)]
    if missing:
        raise EmptyArchiveError(f"no Parquet file in {', '.join(missing)}")


def read_years(
    spark: SparkSession, root: str, years: Sequence[int | str], schema: T.StructType = FILE_SCHEMA
) -> DataFrame:
    """All monthly files of the chosen years as one DataFrame with ``source_file``.

    Raises ``EmptyArchiveError`` when a chosen year holds no Parquet file,
    rather than silently returning no rows.
    """
    paths = _year_paths(root, years)
    _require_files(spark, paths)
    return _with_source(spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(*paths))


def read_archive(spark: SparkSession, root: str, schema: T.StructType = FILE_SCHEMA) -> DataFrame:
    """Every monthly file of every year folder under ``root``."""
    return _with_source(
        spark.read.schema(schema)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .parquet(root)
    )


def archive_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Total rows over all Parquet files of all years under ``root``: one row ``total_rows``.

    Counting reads no column at all, only the row groups' row counts.
    """
    files = spark.read.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").schema(
        T.StructType([])
    ).parquet(root)
    return files.agg(F.count(F.lit(1)).alias("total_rows"))


def first_month_path(spark: SparkSession, root: str, year: int | str) -> str:
    """Path of the Parquet file whose name sorts first in a year folder."""
    path = _year_paths(root, [year])[0]
    first = list_parquet_files(spark, path).agg(F.min("path")).first()[0]
    if first is None:
        raise EmptyArchiveError(f"no Parquet file in {path}")
    return first


def read_first_month(spark: SparkSession, root: str, year: int | str, schema: T.StructType = FILE_SCHEMA) -> DataFrame:
    """Only the file of a year whose name sorts first."""
    return _with_source(spark.read.schema(schema).parquet(first_month_path(spark, root, year)))


# Widening casts accepted when combining drifted files: numbers only grow.
_RANK = {
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 3,
    T.LongType: 4,
    T.FloatType: 5,
    T.DoubleType: 6,
}


def can_widen(source: T.DataType, target: T.DataType) -> bool:
    """True when every value of ``source`` is exactly representable in ``target``."""
    if source == target:
        return True
    s, t = _RANK.get(type(source)), _RANK.get(type(target))
    if s is None or t is None:
        return isinstance(source, T.NullType)
    if isinstance(target, T.FloatType):
        return s <= 2
    if isinstance(target, T.DoubleType):
        return s != 4  # a 64-bit integer does not fit a double exactly
    return s <= t


def file_schemas(spark: SparkSession, files: Sequence[str]) -> dict[str, T.StructType]:
    """The schema written in each file's footer, which tasks read. Raises ``ValueError`` naming a damaged file."""
    found = {r.path: r for r in parquet_footers(spark, files).collect()}  # a row for each file
    for r in found.values():
        if r.error:
            raise ValueError(f"{r.path}: {r.error}")
    return {f: T.StructType.fromJson(json.loads(found[f].schema)) for f in files}


def union_by_name(
    spark: SparkSession, files: Sequence[str], target: T.StructType = TRIP_SCHEMA, keep_extra: bool = True
) -> DataFrame:
    """Combine files with drifting schemas by column name.

    Files sharing a schema are read by one scan. A column missing from a
    file is NULL for its rows; numbers are widened to the declared type;
    columns not in ``target`` are kept (NULL for files without them) unless
    ``keep_extra`` is false. A ``source_file`` column the file lacks is
    filled with the file's name. Raises ``TypeError`` on a type that cannot
    be widened.
    """
    groups: dict[str, list[str]] = {}
    schemas = file_schemas(spark, files)
    for f, s in schemas.items():
        groups.setdefault(s.json(), []).append(f)
    declared = {fld.name: fld.dataType for fld in target.fields}
    extras: dict[str, T.DataType] = {}
    for s in schemas.values():
        for fld in s.fields:
            if fld.name not in declared and fld.name not in extras:
                extras[fld.name] = fld.dataType
    out_cols = list(declared) + (list(extras) if keep_extra else [])
    out_types = {**declared, **(extras if keep_extra else {})}
    parts = []
    for schema_json, group in groups.items():
        schema = T.StructType.fromJson(json.loads(schema_json))
        present = {fld.name: fld.dataType for fld in schema.fields}
        df = spark.read.schema(schema).parquet(*group)
        cols = []
        for name in out_cols:
            want = out_types[name]
            if name in present:
                if not can_widen(present[name], want):
                    raise TypeError(f"column {name}: {present[name].simpleString()} cannot be widened to {want.simpleString()}")
                cols.append(F.col(f"`{name}`").cast(want).alias(name))
            elif name == "source_file":
                cols.append(F.col("_metadata.file_name").alias(name))
            else:
                cols.append(F.lit(None).cast(want).alias(name))
        parts.append(df.select(*cols))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def schema_drift_report(spark: SparkSession, files: Sequence[str], declared: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Per file and column name in the file or the declared schema: its type in the file and a status.

    Status is ``ok``, ``missing``, ``extra`` or ``type_changed``, or
    ``unreadable`` for a file without a complete footer, which has one row
    without column. Tasks read the footers and compare them.
    """
    want = {f.name: f.dataType.simpleString() for f in declared.fields}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, schema in zip(batch["path"], batch["schema"], strict=True):
                name = path.rstrip("/").split("/")[-1]
                if schema is None:
                    rows.append((name, None, None, "unreadable"))
                    continue
                have = {f.name: f.dataType.simpleString() for f in T.StructType.fromJson(json.loads(schema)).fields}
                for column in want | have:
                    if column not in have:
                        status = "missing"
                    elif column not in want:
                        status = "extra"
                    else:
                        status = "ok" if have[column] == want[column] else "type_changed"
                    rows.append((name, column, have.get(column), status))
            yield pd.DataFrame(rows, columns=["file_name", "column_name", "data_type", "status"])

    return parquet_footers(spark, files).mapInPandas(compare, "file_name string, column_name string, data_type string, status string")
