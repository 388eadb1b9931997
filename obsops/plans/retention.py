"""Archive retention: which spectrograph exposures may be removed, and why not.

An exposure is three chip files ``<prefix>-<chip>-<expnum>.apz`` (chips a, b,
c) in a night directory.  Exposures with all three chips, whose night
directory's age is strictly inside the site's window, are removable; the
plan lists all seven derived copies of each.  Nothing is deleted here: the
result is a table for an operator to act on.
"""

from __future__ import annotations

import re

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.sources.tables import read_table

# Age windows in days per site (exclusive at both ends); apo1m follows apo.
RETENTION_WINDOWS = {"apo": (30.0, 90.0), "apo1m": (30.0, 90.0), "lco": (25.0, 90.0)}
# Raw file prefix per site.
SITE_PREFIX = {"apo": "apR", "apo1m": "apR", "lco": "asR"}
CHIPS = ("a", "b", "c")
_EXPOSURE_FILE = r"^.*/([^/]+)/(apR|asR)-([abc])-([^/]+)\.apz$"


def _site_map(values: dict) -> Column:
    return F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v))])


def chip_files(files: DataFrame) -> DataFrame:
    """Exposure chip files with their night, prefix, chip and exposure number."""
    path = F.col("path")
    parsed = files.select(
        "obs", "path", "mtime", "dir_mtime", "size_bytes",
        F.regexp_extract(path, _EXPOSURE_FILE, 1).alias("night"),
        F.regexp_extract(path, _EXPOSURE_FILE, 2).alias("prefix"),
        F.regexp_extract(path, _EXPOSURE_FILE, 3).alias("chip"),
        F.regexp_extract(path, _EXPOSURE_FILE, 4).alias("expnum"))
    prefix = F.try_element_at(_site_map(SITE_PREFIX), F.col("obs"))
    return parsed.where((F.col("chip") != "") & (F.col("prefix") == prefix))


def listing_time(files: DataFrame):
    """The time of a listing: its latest file or directory time."""
    return files.agg(F.greatest(F.max("mtime"), F.max("dir_mtime"))).first()[0]


def in_window(as_of: datetime.datetime | Column) -> Column:
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    age = (F.unix_micros(as_of_col) - F.unix_micros("dir_mtime")) / F.lit(86400e6)
    lo = F.try_element_at(_site_map({k: v[0] for k, v in RETENTION_WINDOWS.items()}), F.col("obs"))
    hi = F.try_element_at(_site_map({k: v[1] for k, v in RETENTION_WINDOWS.items()}), F.col("obs"))
    return (age > lo) & (age < hi)


def complete_exposures(chips: DataFrame) -> DataFrame:
    """(obs, night, prefix, expnum) having all three chips, with their bytes."""
    return (chips.groupBy("obs", "night", "prefix", "expnum")
            .agg(F.count_distinct("chip").alias("_n"), F.sum("size_bytes").alias("bytes"))
            .where(F.col("_n") == len(CHIPS)).drop("_n"))


def removable(files: DataFrame, as_of: datetime.datetime | None = None) -> DataFrame:
    if as_of is None:
        as_of = listing_time(files)
    return complete_exposures(chip_files(files).where(in_window(as_of)))


def manifest(exposures: DataFrame) -> DataFrame:
    """Seven paths per removable exposure: 3 archive, 1 raw, 1 utr, 2 ics."""
    night, pre, num = F.col("night"), F.col("prefix"), F.col("expnum")
    day = F.substring(num, 1, 4)
    raw = F.concat(pre, F.lit("aw-"), num)

    def row(kind, *parts):
        return F.struct(F.lit(kind).alias("kind"), F.concat(*parts).alias("path"))

    entries = [row("archive", F.lit("/data/apogee/archive/"), night, F.lit("/"), pre,
                   F.lit(f"-{c}-"), num, F.lit(".apz")) for c in CHIPS]
    entries += [
        row("raw", F.lit("/data/apogee/raw/"), night, F.lit("/"), raw, F.lit("-???.fits")),
        row("utr", F.lit("/data/apogee/utr_cdr/"), night, F.lit("/"), raw, F.lit(".fits")),
        row("ics", F.lit("/data/"), day, F.lit("/"), raw, F.lit("-???.fits")),
        row("ics", F.lit("/summary/"), day, F.lit("/"), raw, F.lit(".fits")),
    ]
    return (exposures.select("obs", "night", "expnum", F.inline(F.array(*entries)))
            .select("obs", "night", "expnum", "kind", "path"))


def incomplete(files: DataFrame) -> DataFrame:
    return (chip_files(files).groupBy("obs", "night", "expnum")
            .agg(F.array_sort(F.collect_set("chip")).alias("chips_present"))
            .where(F.size("chips_present") < len(CHIPS)))


def reclaimable(exposures: DataFrame) -> DataFrame:
    return exposures.groupBy("obs", "night").agg(
        F.count(F.lit(1)).alias("n_exposures"), F.sum("bytes").cast("long").alias("bytes"))


def inventory(files: DataFrame, pattern: str = "*.apz") -> DataFrame:
    """Listed files that match a shell-style pattern.

    ``*`` and ``?`` stand for characters within one folder or file name.  A
    pattern with a slash is matched against the whole path, else the name.
    """
    signs = {"*": "[^/]*", "?": "[^/]"}
    regex = "".join(signs.get(c, re.escape(c)) for c in pattern)
    return (files.where(F.col("path").rlike(("^" if "/" in pattern else "(^|/)") + regex + "$"))
            .select("obs", "path", "size_bytes", "mtime", "dir_mtime",
                    F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("directory")))


# Queries over an archive folder --------------------------------------------

def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files")


def retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest(removable(_files(spark, data_dir)))


def incomplete_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return incomplete(_files(spark, data_dir))


def reclaimable_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reclaimable(removable(_files(spark, data_dir)))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory(_files(spark, data_dir))
