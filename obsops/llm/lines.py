"""Removing boilerplate lines that many sites share."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.llm.common import SPACE, let, read_documents, staged

MIN_SITES = 10
SKETCH_BITS = 10            # 2**bits registers: about 3 % standard error


def _keyed_lines(docs: DataFrame) -> DataFrame:
    """Every non-blank line: its 128-bit hash, site and place."""
    return (docs.select(F.col("doc_id"), F.col("source").alias("site"), F.xxhash64("text").alias("text_hash"),
                        F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
            .select("doc_id", "text_hash", "site", "pos", F.xxhash64("line").alias("h1"),
                    F.xxhash64(F.lit(1), "line").alias("h2")))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Hashes of the lines found on at least ``min_sites`` distinct sites, with their first place.

    A HyperLogLog sketch of sites is merged for each line hash.  Lines whose
    estimate lies within four standard errors of the threshold are counted
    exactly; for the others the estimate decides.
    """
    error = 4 * 1.04 / math.sqrt(1 << sketch_bits)
    spread = lines.groupBy("h1", "h2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
        F.min(F.struct("doc_id", "text_hash", "pos")).alias("first"))
    likely = staged(spread.filter(F.col("n_sites") >= math.floor(min_sites * (1 - error))), "spread")
    sure = F.col("n_sites") > math.ceil(min_sites * (1 + error))
    near = likely.filter(~sure)
    exact = (lines.join(near.select("h1", "h2"), ["h1", "h2"], "left_semi")
             .groupBy("h1", "h2").agg(F.count_distinct("site").alias("exact_sites"))
             .filter(F.col("exact_sites") >= min_sites))
    return likely.filter(sure).select("h1", "h2", "first").union(
        near.join(exact, ["h1", "h2"]).select("h1", "h2", "first"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The documents without lines that at least ``min_sites`` sites share.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the site).  Returns its
    columns with the shortened text, and ``n_removed``.  The first copy of a
    line, by doc_id and place, stays, so that no content is lost.  A line is
    compared as it is; blank lines are never removed, and a null site counts
    as none.  Null texts stay null.  Equal rows are treated alike.  An
    ``n_removed`` column of the input is replaced.
    """
    lines = _keyed_lines(docs)
    common = staged(boilerplate_lines(lines, min_sites), "boilerplate")
    drop = (lines.join(common, ["h1", "h2"])
            .filter(~F.struct("doc_id", "text_hash", "pos").eqNullSafe(F.col("first")))
            .groupBy(F.col("doc_id").alias("d_id"), F.col("text_hash").alias("d_hash"))
            .agg(F.collect_set("pos").alias("drop")).hint("merge"))
    columns = [c for c in docs.columns if c != "n_removed"]
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    joined = docs.select(row.alias("row")).join(
        drop, F.col("row.doc_id").eqNullSafe(F.col("d_id")) & (F.xxhash64("row.text") == F.col("d_hash")), "left")
    # The places to keep are found by hashing, so that time grows with the lines, not with their square.
    kept = let(F.split("row.text", "\n"), lambda all_lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "drop"), lambda i: all_lines[i]), "\n"))
    rest = F.when(F.col("drop").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(
        *[rest.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in columns],
        F.greatest(F.size("drop"), F.lit(0)).alias("n_removed"))


def drop_boilerplate(docs: DataFrame) -> DataFrame:
    """The documents without shared lines; those of which nothing is left go too."""
    left = ~F.col("text").rlike(rf"^({SPACE})?$") | (F.col("n_removed") == 0)
    return remove_boilerplate(docs).filter(F.coalesce(left, F.lit(True))).select(*[f"`{c}`" for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines removed that ten or more sources share."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return remove_boilerplate(docs)
