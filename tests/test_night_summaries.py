"""Nightly summaries against medians taken in plain Python."""

from collections import defaultdict
from statistics import median

import pytest

from obsops.plans import guiding


def _middle(values):
    return median(values) if values else None


def _same(got, want):
    assert got and got.keys() == want.keys()
    for key, row in got.items():
        assert row == pytest.approx(want[key], rel=1e-9, nan_ok=True), key


def test_transparency_is_the_median_over_measured_exposures(spark, small_dir):
    nights = defaultdict(list)
    for r in guiding.exposure_throughput(spark, small_dir).where("n_frames > 0").collect():
        nights[r.obs, r.night].append(r.zp50)
    got = {(r.obs, r.night): (r.n_exposures, r.median_zp50) for r in guiding.nightly_transparency(spark, small_dir).collect()}
    _same(got, {key: (len(v), median(v)) for key, v in nights.items()})


def test_guiding_summary_leaves_out_missing_values(spark, small_dir):
    frames = [r.asDict() for r in guiding.camera_rollup_zeropoint(spark, small_dir).collect()]
    image = lambda r: (r["obs"], r["night"], r["indx"])
    fwhm = {image(r): r["fwhm_median"] for r in map(lambda r: r.asDict(), guiding.guider_series(spark, small_dir).collect())}
    field = {image(r): r["field_no"] for r in map(lambda r: r.asDict(), guiding.field_assignments(spark, small_dir).collect())}
    nights = defaultdict(list)
    for r in frames:
        nights[r["obs"], r["night"]].append(r)
    want = {}
    for key, rows in nights.items():
        rms = [r["gdrms"] for r in rows if r["gdrms"] is not None and r["gdrms"] == r["gdrms"] and r["gdrms"] != 0]
        widths = [fwhm[image(r)] for r in rows if (fwhm.get(image(r)) or 0) > 0]
        fields = {field[image(r)] for r in rows if (field.get(image(r)) or 0) >= 1}
        zeros = [r["zeropoint"] for r in rows if r["zeropoint"] is not None]
        want[key] = (len(rows), len(fields), _middle(rms), _middle(widths), _middle(zeros))
    got = {(r.obs, r.night): (r.n_frames, r.n_fields, r.median_gdrms, r.median_fwhm, r.median_zeropoint)
           for r in guiding.nightly_guiding_summary(spark, small_dir).collect()}
    _same(got, want)
