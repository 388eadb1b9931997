"""Guide-camera operators: merge six camera headers into one frame record.

A frame (obs, night, indx) has up to six camera rows.  Each camera supplies
its header cards in a fixed order and stops at the first missing card; the
frame takes each value from the highest-numbered camera that supplied it.
The merge is one grouped aggregation with ``max_by`` keyed on the camera
number, so it is partially aggregated before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsops.functions.headers import as_double, card_in, card_names
from obsops.functions.time import mjd_from_text

FRAME_KEY = ["obs", "night", "indx"]
N_CAMERAS = 6

# Header cards in the order a camera supplies them, with the output column
# each fills.  A missing AZ or ALT does not stop the camera (both become NaN).
CARD_ORDER = [
    ("DATE-OBS", "date_obs"), ("RMS", "gdrms"), ("RA", "ra"), ("DEC", "dec"),
    ("AZ", "az"), ("ALT", "alt"), ("IPA", "ipa"), ("FOCUS", "focus"),
    ("DELTARA", "dRA"), ("DELTADEC", "dDec"), ("DELTAROT", "dRot"), ("DELTASCL", "dScale"),
    ("CORR_RA", "corrRA"), ("CORR_DEC", "corrDec"), ("CORR_ROT", "corrRot"),
    ("CORR_SCL", "corrScale"), ("FWHM", "fwhm"),
]
SOFT_CARDS = ("AZ", "ALT")
# Cards left out of the roll-up that carries a zero point.
NO_POINTING_CARDS = ("AZ", "ALT", "IPA", "FOCUS")
DOUBLE_COLUMNS = ("mjd", "ra", "dec", "az", "alt", "ipa", "focus")
FLOAT_COLUMNS = ("gdrms", "dRA", "dDec", "dRot", "dScale", "corrRA", "corrDec", "corrRot",
                 "corrScale")


def card_order(with_pointing: bool = True) -> list[tuple[str, str]]:
    if with_pointing:
        return CARD_ORDER
    return [(c, n) for c, n in CARD_ORDER if c not in NO_POINTING_CARDS]


def camera_cards(cameras: DataFrame, with_pointing: bool = True) -> DataFrame:
    """Per camera row: each card's value and whether the camera supplied it.

    Adds ``v_<column>`` (the parsed value) and ``o_<column>`` (the camera
    number where supplied, else NULL), and ``full`` (every card supplied, so
    the detection count is supplied too).
    """
    order = card_order(with_pointing)
    h, names = F.col("header"), F.col("_names")

    def lookup(c: str) -> Column:
        return card_in(h, names, c)

    present = {c: lookup(c).isNotNull() for c, _ in order}
    hard = [c for c, _ in order if c not in SOFT_CARDS]
    stop = None
    for i, c in enumerate(hard):
        stop = F.when(~present[c], F.lit(i)) if stop is None else stop.when(~present[c], F.lit(i))
    out = (cameras.withColumn("_names", card_names(h))
           .withColumn("_stop", stop.otherwise(F.lit(len(hard)))))
    cols: dict[str, Column] = {}
    seen_hard = 0
    for c, name in order:
        if c in SOFT_CARDS:
            both = present["AZ"] & present["ALT"]
            cols["v_" + name] = F.when(both, as_double(lookup(c))).otherwise(F.lit(float("nan")))
            supplied = F.col("_stop") >= seen_hard
        else:
            text = lookup(c)
            cols["v_" + name] = F.trim(text) if name == "date_obs" else as_double(text)
            supplied = F.col("_stop") > seen_hard
            seen_hard += 1
        cols["o_" + name] = F.when(supplied, F.col("camera"))
    cols["full"] = F.col("_stop") == len(hard)
    return out.withColumns(cols).drop("_stop", "_names")


def merge_cameras(cards: DataFrame, star_counts: DataFrame, with_pointing: bool = True,
                  with_field_inputs: bool = False) -> DataFrame:
    """One row per frame from the per-camera cards and detection counts.

    ``star_counts`` holds (obs, night, indx, camera, n_det).  Scalars come
    from the highest camera that supplied them, 0 if none did (``date_obs``
    stays NULL).  ``fwhm[i]`` and ``nstars[i]`` belong to camera i+1.  With
    ``with_field_inputs`` the pointing merged from cameras 1-2 and a camera-2
    flag are added for field detection.
    """
    order = card_order(with_pointing)
    cam = F.col("camera")
    aggs = [F.max_by(F.col("v_" + name), F.col("o_" + name)).alias(name)
            for _, name in order if name != "fwhm"]
    for i in range(1, N_CAMERAS + 1):
        aggs.append(F.max(F.when((cam == i) & F.col("o_fwhm").isNotNull(), F.col("v_fwhm")))
                    .alias(f"_fwhm{i}"))
        aggs.append(F.max((cam == i) & F.col("full")).alias(f"_full{i}"))
    if with_field_inputs:
        early = cam <= 2
        for name in ("ra", "dec"):
            aggs.append(F.max_by(F.col("v_" + name), F.when(early, F.col("o_" + name)))
                        .alias(f"{name}_early"))
        aggs.append(F.max(cam == 2).alias("has_cam2"))
    frames = cards.groupBy(*FRAME_KEY).agg(*aggs)
    counts = (star_counts.groupBy(*FRAME_KEY)
              .agg(*[F.max(F.when(F.col("camera") == i, F.col("n_det"))).alias(f"_n{i}")
                     for i in range(1, N_CAMERAS + 1)]))
    merged = frames.join(counts, FRAME_KEY, "left")
    zero = F.lit(0.0)
    cols = [*FRAME_KEY, F.col("date_obs"),
            F.coalesce(mjd_from_text(F.col("date_obs")), zero).alias("mjd")]
    for _, name in order:
        if name in ("date_obs", "fwhm"):
            continue
        typ = "double" if name in DOUBLE_COLUMNS else "float"
        cols.append(F.coalesce(F.col(name), zero).cast(typ).alias(name))
    cols.append(F.array(*[F.when(F.col(f"_full{i}"), F.coalesce(F.col(f"_n{i}"), F.lit(0)))
                          .otherwise(F.lit(0)).cast("int") for i in range(1, N_CAMERAS + 1)])
                .alias("nstars"))
    cols.append(F.array(*[F.coalesce(F.col(f"_fwhm{i}"), zero).cast("float")
                          for i in range(1, N_CAMERAS + 1)]).alias("fwhm"))
    if with_field_inputs:
        cols += [F.coalesce("ra_early", zero).alias("ra_early"),
                 F.coalesce("dec_early", zero).alias("dec_early"),
                 F.coalesce("has_cam2", F.lit(False)).alias("has_cam2")]
    return merged.select(*cols)


def drop_last_frame(frames: DataFrame, all_frames: DataFrame | None = None) -> DataFrame:
    """Leave out each (obs, night)'s frame with the largest indx.

    ``all_frames`` (FRAME_KEY columns) names the same frames more cheaply,
    for instance the key columns of the camera table the frames were merged
    from; the night's last indx is then found without building the frames
    twice.
    """
    source = all_frames if all_frames is not None else frames
    last = source.groupBy("obs", "night").agg(F.max("indx").alias("indx"))
    return frames.join(last, FRAME_KEY, "left_anti")


def detection_counts(detections: DataFrame) -> DataFrame:
    """Distinct detections per camera image."""
    return (detections.groupBy(*FRAME_KEY, "camera")
            .agg(F.count_distinct("row_no").alias("n_det")))


FIELD_STEP_DEG = 0.01


NO_FIELD = (-1.0, -100.0, 0)     # pointing and number before a night's first field


def number_fields(frames: pd.DataFrame, field: tuple[float, float, int] = NO_FIELD, step_deg: float = FIELD_STEP_DEG):
    """Field numbers and field starts of a night's frames, in order, and the field that they end in.

    ``field`` is the one before the first frame: its first pointing and number.
    """
    ra0, dec0, number = field
    numbers, starts = [], []
    for ra, dec, cam2 in zip(frames["ra_early"].to_numpy(), frames["dec_early"].to_numpy(), frames["has_cam2"].to_numpy()):
        start = bool(cam2 and (abs(ra - ra0) * np.cos(np.radians(dec)) > step_deg or abs(dec - dec0) > step_deg))
        if start:
            ra0, dec0, number = float(ra), float(dec), number + 1
        numbers.append(number)
        starts.append(start)
    return np.array(numbers, "int32"), np.array(starts, bool), (ra0, dec0, number)


def segment_fields(frames: DataFrame, step_deg: float = FIELD_STEP_DEG) -> DataFrame:
    """Number pointing fields per (obs, night) in indx order.

    Input: FRAME_KEY, ``ra_early``, ``dec_early`` (pointing merged from
    cameras 1-2) and ``has_cam2``.  A frame with camera 2 starts a new field
    when ``|ra - ra0| cos(dec) > step`` or ``|dec - dec0| > step``, where
    (ra0, dec0) is the first frame of the current field, initially
    (-1, -100).  The comparison is with the field's first frame, not the
    previous frame, so slow drift also opens a new field.  Output:
    FRAME_KEY, ``field_no`` (0 before the first test) and ``field_start``.

    The recurrence runs per night in pandas; a night holds at most a few
    thousand frames.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("indx", kind="stable")
        numbers, starts, _ = number_fields(pdf, step_deg=step_deg)
        return pdf[FRAME_KEY].assign(field_no=numbers, field_start=starts)

    return (frames.select(*FRAME_KEY, "ra_early", "dec_early", "has_cam2")
            .groupBy("obs", "night")
            .applyInPandas(run, "obs string, night int, indx long, field_no int, "
                                "field_start boolean"))
