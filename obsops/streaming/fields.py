"""Pointing fields of arriving guide frames, with one state per night.

Frames are measured first: their pointing, and the zero point that each would
give if it opened a field.  The measured frames are then read as a stream of
their own, grouped by night.  Spark keeps the night's state between batches
and restarts: the field's first pointing, its number and zero point, and the
last frame seen.

A frame that comes after a later one of its night is late.  From then on the
state can't be trusted, so the night is recomputed from all its frames in
this and each further batch.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from obsops.operators.guiding import (
    FRAME_KEY,
    NO_FIELD,
    camera_cards,
    detection_counts,
    merge_cameras,
    number_fields,
)
from obsops.operators.zeropoint import image_zeropoints
from obsops.plans.guiding import ROLLUP_G_RANGE
from obsops.session import checkpoint_root
from obsops.sinks.keyed_table import read_keyed, replace_where, touched
from obsops.streaming.incremental import file_stream, run_available, stage_batch, staged

NIGHT = ["obs", "night"]
MEASURED = "obs string, night int, indx long, ra_early double, dec_early double, has_cam2 boolean, own_zeropoint float, measured_at long"
STATE = "ra0 double, dec0 double, field_no int, zeropoint float, last_indx long, broken boolean"
ASSIGNED = "obs string, night int, indx long, field_no int, zeropoint float"


def measured_frames(cameras: DataFrame, detections: DataFrame, catalog: DataFrame) -> DataFrame:
    """What numbering the fields needs to know of each frame."""
    frames = merge_cameras(camera_cards(cameras, with_pointing=False), detection_counts(detections),
                           with_pointing=False, with_field_inputs=True)
    zeropoints = image_zeropoints(frames, cameras, detections, catalog, *ROLLUP_G_RANGE)
    return frames.join(zeropoints, FRAME_KEY, "left").select(
        *FRAME_KEY, "ra_early", "dec_early", "has_cam2", F.col("zeropoint").cast("float").alias("own_zeropoint"))


def _carried(frames: pd.DataFrame, starts: np.ndarray, zeropoint: float | None) -> list[float | None]:
    out = []
    for start, own in zip(starts, frames["own_zeropoint"].to_numpy()):
        if start:
            zeropoint = None if pd.isna(own) else float(own)
        out.append(zeropoint)
    return out


def assign_arriving(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Field and zero point of a night's new frames, carried on from the night's state.

    ``late`` marks frames at or before one seen earlier, ``broken`` a night that has had any.
    """
    frames = pd.concat(list(batches)).sort_values("indx", kind="stable")
    ra0, dec0, number, zeropoint, last, broken = state.get if state.exists else (*NO_FIELD, None, -1, False)
    late = (frames["indx"] <= last) | frames["indx"].duplicated()
    broken = bool(broken or late.any())
    numbers, starts, field = number_fields(frames, (ra0, dec0, number))
    zeropoints = _carried(frames, starts, zeropoint)
    state.update((*field, zeropoints[-1], max(int(frames["indx"].iloc[-1]), last), broken))
    yield frames[FRAME_KEY].assign(field_no=numbers, zeropoint=pd.Series(zeropoints, frames.index, "float32"), late=late,
                                   broken=broken)


def assign_nights(measured: DataFrame) -> DataFrame:
    """Field and zero point of all frames of whole nights; what was measured last counts."""
    latest = measured.groupBy(*FRAME_KEY).agg(
        F.max_by(F.struct("ra_early", "dec_early", "has_cam2", "own_zeropoint"), "measured_at").alias("m"))

    def run(frames: pd.DataFrame) -> pd.DataFrame:
        frames = frames.sort_values("indx", kind="stable")
        numbers, starts, _ = number_fields(frames)
        return frames[FRAME_KEY].assign(field_no=numbers,
                                        zeropoint=pd.Series(_carried(frames, starts, None), frames.index, "float32"))

    return latest.select(*FRAME_KEY, "m.*").groupBy(*NIGHT).applyInPandas(run, ASSIGNED)


def field_state_stream(spark: SparkSession, source_dir: str, out_dir: str, catalog: DataFrame,
                       max_files: int | None = None) -> DataFrame:
    """Keep ``<out_dir>/result`` current: field number and zero point of every frame.

    ``<out_dir>/late_frames`` lists the late ones.  Detections are read before
    the frames they belong to; where they arrive in a later run, their frames
    are measured again and count as late.
    """
    checkpoint_root(spark)
    measured_dir, result = f"{out_dir}/measured", f"{out_dir}/result"
    staging = {"camera_frames": f"{out_dir}/staged_cameras", "detections": f"{out_dir}/staged_detections"}
    no_detections = spark.createDataFrame([], spark.read.parquet(f"{source_dir.rstrip('/')}/detections.parquet").schema)

    def measure(table: str):
        def handle(batch: DataFrame, epoch_id: int) -> None:
            shares = stage_batch(batch, epoch_id, staging[table], NIGHT)
            cameras, detections = (staged(spark, staging[t], shares) for t in ("camera_frames", "detections"))
            if cameras is None:
                return
            frames = batch.select(*FRAME_KEY).distinct()
            own = [rows.join(frames, FRAME_KEY, "left_semi")
                   for rows in (cameras, no_detections if detections is None else detections)]
            # All rows that have arrived count, so what was measured last is the most complete.
            (measured_frames(*own, catalog)
             .withColumns({"measured_at": F.lit(time.time_ns()), "part": F.lit(f"{table}-{epoch_id}")})
             .repartition("night").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("night", "part").parquet(measured_dir))

        return handle

    def assign(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        broken = batch.where("broken").select(*NIGHT).distinct()
        again = touched(read_keyed(spark, measured_dir), broken, ["night"]).join(broken, NIGHT, "left_semi")
        rows = batch.where("not broken").drop("late", "broken").unionByName(assign_nights(again)).checkpoint(eager=True)
        replace_where(spark, result, rows, rows.select(*FRAME_KEY), NIGHT)
        (batch.where("late").select(*FRAME_KEY, F.lit(epoch_id).alias("epoch")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{out_dir}/late_frames"))

    for table in ("detections", "camera_frames"):
        run_available(file_stream(spark, source_dir, table, max_files), measure(table), f"{out_dir}/_checkpoint_{table}")
    measured = spark.readStream.schema(MEASURED)
    if max_files:
        measured = measured.option("maxFilesPerTrigger", max_files)
    assigned = measured.parquet(measured_dir).groupBy(*NIGHT).applyInPandasWithState(
        assign_arriving, f"{ASSIGNED}, late boolean, broken boolean", STATE, "update", GroupStateTimeout.NoTimeout)
    run_available(assigned, assign, f"{out_dir}/_checkpoint_fields", "update")
    return read_keyed(spark, result).select(*FRAME_KEY, "field_no", "zeropoint")
