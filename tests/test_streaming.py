"""Streams equal their batch job over several micro-batches and a restart."""

import os

import pytest
from pyspark.sql import functions as F

from obsops.plans import guiding, summaries, telemetry
from obsops.streaming import jobs


def _split(spark, src_dir, dst_dir, table, parts, key):
    """Write a table as several files in shuffled key order (one per micro-batch)."""
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    bucket = F.pmod(F.xxhash64(*key), F.lit(parts))
    os.makedirs(f"{dst_dir}/{table}.parquet", exist_ok=True)
    for i in range(parts):
        (df.where(bucket == i).coalesce(1).write.mode("overwrite")
         .parquet(f"{dst_dir}/_parts/{table}/{i}"))
        for name in os.listdir(f"{dst_dir}/_parts/{table}/{i}"):
            if name.endswith(".parquet"):
                os.link(f"{dst_dir}/_parts/{table}/{i}/{name}",
                        f"{dst_dir}/{table}.parquet/part-{i:03d}.parquet")


def _same(a, b):
    def rows(df):
        return sorted(repr(tuple(r)) for r in df.select(*sorted(df.columns)).collect())
    assert rows(a) == rows(b)


def test_telemetry_stream_equals_batch(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    _split(spark, small_dir, src, "telemetry_lines", 3, ["line_no"])
    out = str(tmp_path / "out")
    streamed = jobs.telemetry_stream(spark, src, out, max_files=1)
    batch = telemetry.load_telemetry(spark, small_dir)
    _same(streamed, batch)
    again = jobs.telemetry_stream(spark, src, out, max_files=1)
    _same(again, batch)


def test_camera_rollup_stream_equals_batch(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    _split(spark, small_dir, src, "camera_frames", 3, ["indx"])
    _split(spark, small_dir, src, "detections", 2, ["indx", "camera"])
    streamed = jobs.camera_rollup_stream(spark, src, str(tmp_path / "out"), max_files=1)
    _same(streamed, guiding.camera_rollup(spark, small_dir))


def test_summaries_stream_equals_batch(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    _split(spark, small_dir, src, "fibermap", 2, ["configuration_id"])
    _split(spark, small_dir, src, "summary_headers", 3, ["path"])
    catalog = spark.read.parquet(f"{small_dir}/star_catalog.parquet")
    out = str(tmp_path / "out")
    streamed = jobs.summaries_stream(spark, src, out, catalog, max_files=1)
    _same(streamed, summaries.assign_sky_fibers(spark, small_dir))
    again = jobs.summaries_stream(spark, src, out, catalog, max_files=1)
    _same(again, summaries.assign_sky_fibers(spark, small_dir))
