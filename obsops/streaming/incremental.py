"""Incremental maintenance of batch results under Structured Streaming.

The jobs here keep a batch result current as input rows arrive in any order
and any split into micro-batches.  Each micro-batch (``foreachBatch``):

1. is staged under its epoch id (re-running an epoch after a failure
   overwrites the same staged partition, so replays change nothing);
2. names the groups it touches (for example a log file or a night);
3. recomputes those groups from every staged row of them with the batch job;
4. replaces exactly those groups in the output table.

Because each group is recomputed from all of its rows, late rows and rows
split across batches give the same result as one batch run, and the
stream's checkpoint makes a restart resume without loss or duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.sinks.keyed_table import TableMissing, read_keyed

EPOCH_COL = "_epoch"
SHARE_COL = "_share"
SHARES = 64


def share_of(group_cols: Sequence[str]) -> Column:
    """The one of 64 shares of the staged rows that a group lies in."""
    return F.pmod(F.xxhash64(*group_cols), F.lit(SHARES)).cast("int")


def stage_batch(batch: DataFrame, epoch_id: int, staging_path: str, group_cols: Sequence[str]) -> list[int]:
    """Write a micro-batch under its epoch and return the shares it touches.

    Writing the same epoch again replaces it.
    """
    rows = batch.withColumn(SHARE_COL, share_of(group_cols))
    (rows.withColumn(EPOCH_COL, F.lit(epoch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SHARE_COL, EPOCH_COL).parquet(staging_path))
    return [r[0] for r in rows.select(SHARE_COL).distinct().collect()]


def staged(spark: SparkSession, staging_path: str, shares: Sequence[int]) -> DataFrame | None:
    """All staged rows in the given shares; the files of others are not read."""
    try:
        rows = read_keyed(spark, staging_path)
    except TableMissing:
        return None
    return rows.where(F.col(SHARE_COL).isin(*shares)).drop(EPOCH_COL, SHARE_COL)


def file_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None):
    """A streaming read of one archive table's Parquet files in ``folder``."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(folder_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, mode: str = "append") -> None:
    """Process everything available now through ``handler``, then stop."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
