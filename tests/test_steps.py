import math
import re

import pytest
from pyspark.sql import functions as F

from obsops.functions.headers import card
from obsops.operators.telemetry import CALIBRATION_RULES
from obsops.plans import guiding, plates, retention, steps, summaries, telemetry

DIRS = ["small_dir", "odd_dir"]
FRAME = ["obs", "night", "indx"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
                  key=repr)


@pytest.mark.parametrize("dir_name", DIRS)
def test_stride_sample_matches_brute_force(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    pdf = (spark.read.parquet(f"{data_dir}/telemetry_lines.parquet").toPandas()
           .drop_duplicates(["path", "line_no"]))
    pdf = pdf[pdf["line"].map(lambda s: s is not None and len(re.findall(r"[^ \t]+", s)) == 6)]
    pdf = pdf.sort_values(["path", "line_no"])
    pdf["pos"] = pdf.groupby("path").cumcount()
    want = sorted((p, int(n), int(k)) for p, n, k in
                  pdf[pdf["pos"] % 30 == 0][["path", "line_no", "pos"]].itertuples(index=False))
    want.sort(key=repr)
    assert _rows(steps.stride_sample(spark, data_dir), ["path", "line_no", "pos"]) == want


@pytest.mark.parametrize("dir_name", DIRS)
def test_match_sensors_takes_the_last_pattern_in_list_order(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    got = steps.match_sensors(spark, data_dir).collect()
    assert got
    quantity = {(site, r[0]): r[1] for site, rules in CALIBRATION_RULES.items() for r in rules}
    for r in got:
        hits = [p for p, *_ in CALIBRATION_RULES[r.obs] if p in r.sensor]
        assert r.pattern == hits[-1]
        assert r.quantity == quantity[(r.obs, r.pattern)]


@pytest.mark.parametrize("dir_name", DIRS)
def test_thinned_readings_give_the_loaded_series(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    kept = steps.stride_sample(spark, data_dir).select("path", "line_no")
    readings = steps.calibrate_readings(spark, data_dir).join(kept, ["path", "line_no"],
                                                              "left_semi")
    series = telemetry.latest_per_key(readings)
    assert _rows(series, telemetry.SERIES_COLUMNS) == _rows(
        telemetry.load_telemetry(spark, data_dir), telemetry.SERIES_COLUMNS)


@pytest.mark.parametrize("dir_name", DIRS)
def test_exposure_frame_parts_make_the_whole(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    inside = steps.frames_in_exposure(spark, data_dir)
    nearest = steps.nearest_frame(spark, data_dir)
    assert inside.where(~F.col("inside")).count() == 0
    assert nearest.where(F.col("inside")).count() == 0
    whole = guiding.exposure_frames(spark, data_dir)
    assert _rows(inside.unionByName(nearest)) == _rows(whole)


@pytest.mark.parametrize("dir_name", DIRS)
def test_plate_frame_steps_agree_with_rollup(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    rollup = plates.plate_rollup(spark, data_dir)
    frames = rollup.select(*FRAME)
    for job, cols in [(steps.guide_rms, ["gdrms"]),
                      (steps.seeing_stats, ["fwhm_median", "fwhm_mean"]),
                      (steps.probe_zeropoints, ["zero"]),
                      (steps.plate_frame_metadata, ["date_obs", "cartid", "airmass"]),
                      (steps.pack_probes, ["dx", "dy", "fwhm"])]:
        part = job(spark, data_dir).join(frames, FRAME, "left_semi")
        assert _rows(part, FRAME + cols) == _rows(rollup, FRAME + cols)


@pytest.mark.parametrize("dir_name", DIRS)
def test_camera_steps_agree_with_rollup(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    rollup = guiding.camera_rollup(spark, data_dir)
    frames = rollup.select(*FRAME)
    merged = steps.merge_camera_headers(spark, data_dir).join(frames, FRAME, "left_semi")
    assert _rows(merged, FRAME + ["mjd", "gdrms", "focus"]) == _rows(
        rollup, FRAME + ["mjd", "gdrms", "focus"])
    pivot = steps.pivot_cameras(spark, data_dir).join(frames, FRAME, "left_semi")
    assert _rows(pivot, FRAME + ["nstars"]) == _rows(rollup, FRAME + ["nstars"])
    assert steps.distinct_frames(spark, data_dir).count() == merged.count() + \
        steps.merge_camera_headers(spark, data_dir).join(frames, FRAME, "left_anti").count()


@pytest.mark.parametrize("dir_name", DIRS)
def test_field_steps_agree_with_field_assignments(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    fields = steps.segment_fields(spark, data_dir)
    assigned = guiding.field_assignments(spark, data_dir)
    assert _rows(fields, FRAME + ["field_no"]) == _rows(assigned, FRAME + ["field_no"])
    firsts = fields.where("field_start").select(*FRAME)
    zp = steps.photometric_zeropoint(spark, data_dir).join(firsts, FRAME, "left_semi")
    carried = assigned.join(zp.select(*FRAME), FRAME, "left_semi")
    assert _rows(zp, FRAME) == _rows(carried, FRAME)
    for a, b in zip(_rows(zp, FRAME + ["zeropoint"]), _rows(carried, FRAME + ["zeropoint"])):
        assert abs(a[3] - b[3]) < 1e-5


@pytest.mark.parametrize("dir_name", DIRS)
def test_upper_case_headers_keep_card_values(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    scanned = steps.scan_fits_headers(spark, data_dir)
    keys = scanned.select(F.explode(F.map_keys("header")).alias("k")).distinct().collect()
    assert all(r.k == r.k.upper() for r in keys)
    cams = spark.read.parquet(f"{data_dir}/camera_frames.parquet").dropDuplicates(
        ["obs", "night", "indx", "camera"])
    want = cams.select(*FRAME, "camera", card(F.col("header"), "FWHM").alias("v"))
    got = scanned.select(*FRAME, "camera", F.try_element_at("header", F.lit("FWHM")).alias("v"))
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("dir_name", DIRS)
def test_summary_paths_and_companions(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    resolved = steps.resolve_summary_paths(spark, data_dir)
    assert resolved.where(~F.col("in_place")).count() == 0
    missing = resolved.where(F.col("flavour").isin("", "F") & ~F.col("companion_exists"))
    assert _rows(missing, ["path"]) == _rows(summaries.pending_summaries(spark, data_dir),
                                             ["path"])


def test_summary_path_layout(spark):
    df = spark.createDataFrame([("apo", 1234, ""), ("lco", 10000001, "F")],
                               "obs string, id long, flavour string")
    got = [r.p for r in df.select(steps.summary_path(F.col("obs"), F.col("id"),
                                                     F.col("flavour")).alias("p")).collect()]
    assert got == ["apo/summary_files/001XXX/0012XX/confSummary-1234.par",
                   "lco/summary_files/10000XXX/100000XX/confSummaryF-10000001.par"]


@pytest.mark.parametrize("dir_name", DIRS)
def test_sky_steps_agree_with_the_sky_job(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    key = ["configuration_id", "positionerId", "fiberType"]
    job = (summaries.assign_sky_fibers(spark, data_dir).where(F.col("sky_valid").isNotNull())
           .withColumn("flavour", F.regexp_replace("flavour", "S$", "")))
    valid = steps.validate_skies(spark, data_dir).join(job.select(*key, "flavour"),
                                                       [*key, "flavour"], "left_semi")
    assert _rows(valid, [*key, "flavour", "sky_valid"]) == _rows(job, [*key, "flavour",
                                                                      "sky_valid"])
    relabelled = steps.relabel_skies(spark, data_dir)
    assert relabelled.where(F.col("category") != "sky_apogee").count() == 0
    assert relabelled.count() == steps.validate_skies(spark, data_dir).where("sky_valid").count()


@pytest.mark.parametrize("dir_name", DIRS)
def test_order_rows_number_each_file(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    pdf = steps.order_rows(spark, data_dir).toPandas()
    for _, g in pdf.groupby(["configuration_id", "flavour"]):
        g = g.sort_values("row_no")
        assert list(g["row_no"]) == list(range(1, len(g) + 1))
        keys = list(zip(g["positionerId"], g["fiberType"]))
        assert keys == sorted(keys)


@pytest.mark.parametrize("dir_name", DIRS)
def test_manifest_covers_every_complete_exposure(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    n = steps.complete_exposures(spark, data_dir).count()
    manifest = steps.cleanup_manifest(spark, data_dir)
    assert manifest.count() == 7 * n
    plan = retention.retention_plan(spark, data_dir)
    assert plan.join(manifest, plan.columns, "left_anti").count() == 0
    window = steps.retention_window(spark, data_dir)
    removable_nights = plan.select("obs", "night").distinct()
    assert removable_nights.join(window.where("in_window"), ["obs", "night"],
                                 "left_anti").count() == 0


def test_written_summaries_read_back(spark, small_dir):
    back = steps.write_summary_parquet(spark, small_dir)
    assert back.count() == summaries.assign_sky_fibers(spark, small_dir).count()
    headers = {(r.configuration_id, f"{r.flavour}S"): r.header
               for r in spark.read.parquet(f"{small_dir}/summary_headers.parquet").collect()}
    files = back.select("configuration_id", "flavour", "hdr_configuration_id", "field_id", "focal_scale", "observatory").distinct()
    assert dict(back.dtypes)["focal_scale"] == "double"
    for r in files.collect():
        header = headers[r.configuration_id, r.flavour]
        assert (str(r.hdr_configuration_id), str(r.field_id), r.observatory) == tuple(
            header[k] for k in ("configuration_id", "field_id", "observatory"))
        assert r.focal_scale == float(header["focal_scale"])


@pytest.mark.parametrize("dir_name", DIRS)
def test_instrumental_magnitudes(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    pdf = steps.instrumental_magnitudes(spark, data_dir).toPandas()
    bad = pdf[~(pdf["flux"] > 0)]
    assert bad["inst_mag"].isna().all()
    good = pdf[pdf["flux"] > 0]
    assert ((good["inst_mag"] + 2.5 * good["flux"].map(math.log10)).abs() < 1e-9).all()
