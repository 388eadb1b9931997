"""Writing job outputs by partition key, with the three policies jobs need.

* Summaries: partitioned by site and configuration bucket (id div 1000);
  writing a file that already has an output is an error.
* Nightly roll-ups: partitioned by (obs, night); nights that already have a
  roll-up are skipped unless ``replace`` is asked for, which rewrites exactly
  those nights (dynamic partition overwrite).

Rows are clustered by their partition key before an append, so each night or
bucket is written by one task as one file instead of one file per task that
happens to hold some of its rows.  Both keys are bounded: a night holds at
most 10,000 frames and a bucket 1,000 configurations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsops.sinks.keyed_table import replace_where, table_keys

SUMMARY_KEY = ["configuration_id", "flavour"]
SUMMARY_PARTITIONS = ["obs", "bucket"]
NIGHT_KEY = ["obs", "night"]


class OutputExists(RuntimeError):
    """An output for one of the given keys is already written."""


def with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.floor(F.col("configuration_id") / 1000).cast("long"))


def write_summaries(rows: DataFrame, path: str) -> None:
    """Append enriched summary rows; refuse files that already have an output."""
    spark = rows.sparkSession
    existing = table_keys(spark, path, SUMMARY_KEY, with_bucket(rows), SUMMARY_PARTITIONS)
    if existing is not None:
        clash = rows.select(*SUMMARY_KEY).distinct().join(existing, SUMMARY_KEY, "left_semi")
        found = clash.limit(5).collect()
        if found:
            raise OutputExists(f"summary outputs already exist: {[tuple(r) for r in found]}")
    (with_bucket(rows).repartition(*SUMMARY_PARTITIONS)
     .write.mode("append").partitionBy(*SUMMARY_PARTITIONS).parquet(path))


def replace_summaries(rows: DataFrame, files: DataFrame, path: str) -> None:
    """Replace the outputs of ``files`` (obs, configuration_id, flavour) by ``rows``.

    Other files in the same buckets survive.
    """
    replace_where(rows.sparkSession, path, with_bucket(rows), with_bucket(files.select("obs", *SUMMARY_KEY)),
                  SUMMARY_PARTITIONS)


def write_nightly(rows: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write per-night roll-ups; returns the (obs, night) keys written."""
    spark = rows.sparkSession
    nights = rows.select(*NIGHT_KEY).distinct()
    existing = table_keys(spark, path, NIGHT_KEY, nights, NIGHT_KEY)
    if existing is None:
        rows.repartition(*NIGHT_KEY).write.mode("append").partitionBy(*NIGHT_KEY).parquet(path)
        return nights
    if replace:
        replace_where(spark, path, rows, nights, NIGHT_KEY)
        return nights
    fresh = nights.join(existing, NIGHT_KEY, "left_anti").checkpoint(eager=True)
    if fresh.isEmpty():
        return fresh
    (rows.join(fresh, NIGHT_KEY, "left_semi").repartition(*NIGHT_KEY).write.mode("append")
     .partitionBy(*NIGHT_KEY).parquet(path))
    return fresh
