"""Reading raw text logs in splits, with each line's number in its file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsops.session import scratch_path

_ROW = (1 << 33) - 1        # the part of Spark's increasing ids that counts a partition's rows


def read_log_lines(spark: SparkSession, folder: str, glob: str = "*.log") -> DataFrame:
    """(obs, path, line_no, line) of all log files below ``folder``.

    The name of a file's own folder is its site, ``path`` the file's path
    below ``folder``; lines count from 0.  Large files are read in several
    splits: a first pass counts the lines of each split, and a line's number
    is its place in its split after the lines of the splits before.
    """
    root = folder.rstrip("/").split("://")[-1]
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(folder)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().bitwiseAND(_ROW).alias("at")))
    splits = lines.groupBy("file", "block").agg(F.min("at").alias("low"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col("n")
    # Stored, so that Spark knows how small it is and needn't shuffle the lines.
    stored = scratch_path(spark, "log-splits")
    splits.select("file", "block", (before - F.col("low")).alias("shift")).write.parquet(stored)
    return (lines.join(spark.read.parquet(stored), ["file", "block"])
            .select(F.lower(F.element_at(F.split("file", "/"), -2)).alias("obs"),
                    F.substring_index("file", f"{root}/", -1).alias("path"),
                    (F.col("at") + F.col("shift")).alias("line_no"), F.col("value").alias("line")))
