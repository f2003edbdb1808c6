"""Removal of lines that stand on many sites.

Cookie notices, menus and slogans recur from site to site; a line that only
one site repeats may well be its content. So lines are judged by the number of
distinct sites that have them. A HyperLogLog sketch per line estimates that
number, and sketches merge in the aggregation, however often a line occurs.
Where an estimate is too close to the limit to decide, sites are counted
exactly. Of each shared line, the document with the smallest id keeps its copy.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.session import materialized

LEAST_SITES = 10
SKETCH_BITS = 10
MARGIN = 0.15  # over four times the standard error of a sketch of that size


def _key(line: Column) -> Column:
    """What stands for a line; white space around it doesn't count, and blank lines have none."""
    line = F.btrim(line, F.lit(" \t\x0b\f\r"))
    return F.when(line != "", F.xxhash64(line))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """``doc_id``, ``site`` and ``key`` of each distinct line of each document."""
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _key))
    return docs.select("doc_id", F.col(site).alias("site"), F.explode(keys).alias("key")).where("key is not null")


def shared_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """``key`` and ``keeper`` (the smallest ``doc_id``) of each line that stands on at least ``least_sites`` sites; a null site doesn't count."""
    often = lines.groupBy("key").agg(F.count("site").alias("n"), F.min("doc_id").alias("keeper")).where(F.col("n") >= least_sites).drop("n")
    sketched = lines.join(often.select("key"), "key").groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    low, high = (1 - MARGIN) * least_sites, (1 + MARGIN) * least_sites
    near = sketched.where(F.col("sites").between(low, high)).select("key")
    exact = lines.join(near, "key").groupBy("key").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= least_sites)
    return often.join(sketched.where(F.col("sites") > high).select("key").union(exact.select("key")), "key")


def remove_shared_lines(docs: DataFrame, least_sites: int = LEAST_SITES, site: str = "source") -> DataFrame:
    """The documents, in their own columns, without lines that ``shared_lines`` finds; only a line's keeper still has it.

    Documents that lose nothing keep their text as it is, null and empty ones
    included. Rows with the same id share a line's fate, and rows without id never keep one.
    """
    lines = materialized(_lines(docs, site))  # small beside the texts, and read four times
    gone = (
        lines.join(shared_lines(lines, least_sites), "key")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")) | F.col("doc_id").isNull())
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_set("key").alias("keys"))
    )
    rows = docs.select(F.struct("*").alias("row"))
    kept = F.filter(F.split("row.text", "\n"), lambda line: ~F.coalesce(F.array_contains("keys", _key(line)), F.lit(False)))
    text = F.when(F.col("keys").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return rows.join(gone, F.col("row.doc_id").eqNullSafe(F.col("id")), "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def line_spread(spark: SparkSession, tables: str) -> DataFrame:
    """For every document its lines and a digest of its text once lines shared by many sites are gone."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = remove_shared_lines(docs.select("doc_id", "source", "text", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines")))
    left = F.when(F.coalesce("text", F.lit("")) == "", 0).otherwise(F.size(F.split("text", "\n"))).cast("long")
    return found.select("doc_id", "n_lines", left.alias("n_left"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
