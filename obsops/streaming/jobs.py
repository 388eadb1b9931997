"""Streaming versions of the telemetry, roll-up, field and summary jobs.

Each ``*_stream`` function runs Structured Streaming queries over arriving
Parquet files with ``trigger(availableNow=True)`` and a checkpoint folder;
re-running it continues where the last run stopped.  Results are kept in
Parquet tables under ``out_dir`` and always equal the batch job over all rows
seen so far (see :mod:`obsops.streaming.incremental`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.functions.time import mjd_day
from obsops.operators.guiding import FRAME_KEY
from obsops.plans import guiding, summaries, telemetry
from obsops.session import checkpoint_root, scratch_path
from obsops.sinks.keyed_table import TableMissing, read_keyed, replace_where, touched
from obsops.sources.tables import TABLE_KEYS, read_table
from obsops.streaming.fields import field_state_stream
from obsops.streaming.incremental import (
    file_stream,
    run_available,
    share_of,
    stage_batch,
    staged,
)

PATH_BUCKETS = 64


def _bucket(path_col: str = "path"):
    return F.pmod(F.xxhash64(path_col), F.lit(PATH_BUCKETS)).cast("int")


# Telemetry -----------------------------------------------------------------

def telemetry_handler(spark: SparkSession, out_dir: str):
    """foreachBatch handler keeping ``<out_dir>/series`` equal to the batch load.

    Per touched log file, all its staged lines are thinned and calibrated
    again (a late line can shift the stride), replacing that file's
    contributions; then the series rows of every day those contributions
    touch are rebuilt with the last-wins rule across files.  ``file_days``
    tells which days a file contributes to, so no other day is read.
    """
    staging, contrib_path, index_path = (f"{out_dir}/{x}" for x in ("staged_lines", "contributions", "file_days"))
    series_path, rejects_path = f"{out_dir}/series", f"{out_dir}/rejects"

    checkpoint_root(spark)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        shares = stage_batch(batch, epoch_id, staging, ["path"])
        paths = batch.select("path").distinct().withColumn("bucket", _bucket()).checkpoint(eager=True)
        lines = staged(spark, staging, shares).join(paths.select("path"), "path", "left_semi")
        new = (telemetry.calibrated_lines(lines)
               .withColumn("day", mjd_day(F.col("mjd"))).checkpoint(eager=True))
        own_days = new.select("path", "obs", "day").distinct()
        match = own_days
        try:
            match = own_days.unionByName(
                touched(read_keyed(spark, index_path), paths, ["bucket"]).join(paths.select("path"), "path", "left_semi")
                .select("path", "obs", "day")).distinct().checkpoint(eager=True)
        except TableMissing:
            pass
        replace_where(spark, contrib_path, new, match, ["obs", "day"])
        replace_where(spark, index_path, own_days.withColumn("bucket", _bucket()), paths, ["bucket"])
        days = match.select("obs", "day").distinct()
        series = telemetry.latest_per_key(touched(read_keyed(spark, contrib_path), days, ["obs", "day"]))
        replace_where(spark, series_path, series.withColumn("day", mjd_day(F.col("mjd"))), days, ["obs", "day"])
        rejects = telemetry.telemetry_rejects(lines).withColumn("bucket", _bucket())
        replace_where(spark, rejects_path, rejects, paths, ["bucket"])

    return handle


def telemetry_stream(spark: SparkSession, source_dir: str, out_dir: str,
                     max_files: int | None = None) -> DataFrame:
    stream = file_stream(spark, source_dir, "telemetry_lines", max_files)
    run_available(stream, telemetry_handler(spark, out_dir), f"{out_dir}/_checkpoint")
    return read_keyed(spark, f"{out_dir}/series").select(*telemetry.SERIES_COLUMNS)


# Guide-camera roll-up and fields ---------------------------------------------

def _night_handler(spark: SparkSession, out_dir: str, own: str, compute, det_schema):
    """Handler for one of the two tables that the roll-up reads: recompute touched nights."""
    staging = {"camera_frames": f"{out_dir}/staged_cameras",
               "detections": f"{out_dir}/staged_detections"}

    def handle(batch: DataFrame, epoch_id: int) -> None:
        shares = stage_batch(batch, epoch_id, staging[own], ["obs", "night"])
        nights = batch.select("obs", "night").distinct()
        cams = staged(spark, staging["camera_frames"], shares)
        dets = staged(spark, staging["detections"], shares)
        if cams is None:
            return
        cams = cams.join(nights, ["obs", "night"], "left_semi")
        if dets is None:
            dets = spark.createDataFrame([], det_schema)
        dets = dets.join(nights, ["obs", "night"], "left_semi")
        _flag_late(spark, batch, epoch_id, out_dir, own)
        replace_where(spark, f"{out_dir}/result", compute(cams, dets), nights, ["obs", "night"])

    return handle


def _flag_late(spark: SparkSession, batch: DataFrame, epoch_id: int, out_dir: str,
               own: str) -> None:
    """Record frames that arrive after a higher indx of their night was seen."""
    if own != "camera_frames":
        return
    try:
        seen = touched(read_keyed(spark, f"{out_dir}/result"), batch, ["obs", "night"]).groupBy("obs", "night").agg(
            F.max("indx").alias("_seen"))
    except TableMissing:
        return
    late = (batch.select(*FRAME_KEY).distinct().join(seen, ["obs", "night"])
            .where(F.col("indx") < F.col("_seen")).drop("_seen")
            .withColumn("epoch", F.lit(epoch_id).cast("long")))
    (late.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(f"{out_dir}/late_frames"))


def _run_camera_streams(spark: SparkSession, source_dir: str, out_dir: str, compute,
                        max_files: int | None) -> DataFrame:
    checkpoint_root(spark)
    det_schema = spark.read.parquet(f"{source_dir.rstrip('/')}/detections.parquet").schema
    for table in ("detections", "camera_frames"):
        stream = file_stream(spark, source_dir, table, max_files)
        handler = _night_handler(spark, out_dir, table, compute, det_schema)
        run_available(stream, handler, f"{out_dir}/_checkpoint_{table}")
    return read_keyed(spark, f"{out_dir}/result")


def camera_rollup_stream(spark: SparkSession, source_dir: str, out_dir: str,
                         max_files: int | None = None) -> DataFrame:
    out = _run_camera_streams(spark, source_dir, out_dir, guiding.rollup, max_files)
    return out.select(*guiding.ROLLUP_COLUMNS)


# Configuration summaries -----------------------------------------------------

def summaries_stream(spark: SparkSession, source_dir: str, out_dir: str, catalog: DataFrame,
                     max_files: int | None = None) -> DataFrame:
    """Enrich each arriving pending summary file once.

    Fibre rows are staged first (a file's fibres arrive with or before its
    header).  Each header batch enriches the pending files not yet written;
    a file whose S/FS sibling has arrived since is no longer pending and its
    earlier output is withdrawn, so the result equals the batch job.
    """
    checkpoint_root(spark)
    fib_stage, hdr_stage = f"{out_dir}/staged_fibers", f"{out_dir}/staged_headers"
    result, rejects = f"{out_dir}/result", f"{out_dir}/rejects"

    def stage_fibers(batch: DataFrame, epoch_id: int) -> None:
        stage_batch(batch, epoch_id, fib_stage, ["configuration_id"])

    def handle_headers(batch: DataFrame, epoch_id: int) -> None:
        shares = stage_batch(batch, epoch_id, hdr_stage, ["configuration_id"])
        headers = staged(spark, hdr_stage, shares).dropDuplicates(TABLE_KEYS["summary_headers"])
        pending = summaries.pending_files(headers)
        try:
            written = read_keyed(spark, result).where(
                share_of(["configuration_id"]).isin(*shares)).select(
                "obs", "bucket", "configuration_id", F.col("flavour").alias("_out")).distinct()
        except TableMissing:
            written = None
        out_key = summaries.output_flavour(F.col("flavour"))
        todo = pending.withColumn("_out", out_key)
        stale = None
        if written is not None:
            todo = todo.join(written, ["configuration_id", "_out"], "left_anti")
            still = pending.select("configuration_id", out_key.alias("flavour"))
            stale = (written.withColumnRenamed("_out", "flavour")
                     .join(still, ["configuration_id", "flavour"], "left_anti"))
        todo = todo.drop("_out").checkpoint(eager=True)
        fibers = staged(spark, fib_stage, shares).dropDuplicates(TABLE_KEYS["fibermap"])
        rows = (summaries.assign_sky(fibers, todo, catalog)
                .withColumn("bucket", (F.col("configuration_id") / 1000).cast("long")))
        match = rows.select("obs", "bucket", "configuration_id", "flavour").distinct()
        if stale is not None:
            match = match.unionByName(stale)
        replace_where(spark, result, rows, match.checkpoint(eager=True), ["obs", "bucket"])
        bad = summaries.sky_rejects(todo)
        replace_where(spark, rejects, bad, bad.select("path", "configuration_id"), ["configuration_id"])

    run_available(file_stream(spark, source_dir, "fibermap", max_files), stage_fibers,
                  f"{out_dir}/_checkpoint_fibers")
    run_available(file_stream(spark, source_dir, "summary_headers", max_files), handle_headers,
                  f"{out_dir}/_checkpoint_headers")
    return read_keyed(spark, result).select(*summaries.OUTPUT_COLUMNS)


# Queries over an archive folder --------------------------------------------

def stream_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry_stream(spark, data_dir, scratch_path(spark, "stream-telemetry"))


def stream_camera_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return camera_rollup_stream(spark, data_dir, scratch_path(spark, "stream-rollup"))


def stream_field_state(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_table(spark, data_dir, "star_catalog",
                         ["catalogue", "source_id", "ra", "dec", "phot_g_mean_mag"])
    return field_state_stream(spark, data_dir, scratch_path(spark, "stream-fields"), catalog)


def stream_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_table(spark, data_dir, "star_catalog",
                         ["catalogue", "source_id", "ra", "dec", "pmra", "pmdec", "ref_epoch"])
    return summaries_stream(spark, data_dir, scratch_path(spark, "stream-summaries"), catalog)
