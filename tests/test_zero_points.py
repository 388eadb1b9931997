"""Zero points worked out by hand on made-up stars, frames and fluxes."""

import pytest

from obsops.operators.zeropoint import image_zeropoints
from obsops.plans import plates

NAN = float("nan")


def _stars(spark, rows):
    return spark.createDataFrame([("gaia_dr3_source", i, ra, dec, g) for i, (ra, dec, g) in enumerate(rows)],
                                 "catalogue string, source_id long, ra double, dec double, phot_g_mean_mag double")


@pytest.fixture
def plate(spark):
    """One plate with three guide holes; four frames, 0, 300, 600 and 1200 s after midnight."""
    frames = spark.createDataFrame(
        [("apo", 59400, i, {"IMAGETYP": "object", "NAME": "7-59400-01", "DATE-OBS": f"2021-07-05T00:{m:02}:00"})
         for i, m in ((1, 0), (2, 5), (3, 10), (4, 20))], "obs string, night int, indx long, header map<string,string>")
    plugmap = spark.createDataFrame(
        [("plPlugMapM-7-59400-01", "GUIDE", k + 1, 10 + k / 10, 0.0, [0.0] * 5) for k in range(3)],
        "plugid string, holeType string, fiberId int, ra double, dec double, mag array<float>")
    flux = {1: (100.0, 10.0, 1000.0), 2: (1000.0, 100.0, 1.0), 3: (NAN, 0.0, 1.0), 4: (1.0, 1.0, 1.0)}
    probes = spark.createDataFrame([("apo", 59400, i, k, f) for i, own in flux.items() for k, f in enumerate(own)],
                                   "obs string, night int, indx long, slot int, flux float")
    return frames, probes, plugmap, _stars(spark, [(10.0, 0.0, 14.0), (10.1, 0.0, 15.0), (10.2, 0.0, 12.0)])


def test_plate_field_uses_its_first_frame(plate):
    # 14 + 5, 15 + 2.5 and 12 + 7.5.
    [row] = plates.field_zeropoints(*plate).collect()
    assert (row.first_indx, row.n_probes) == (1, 3) and row.zeropoint == pytest.approx(19.0)


def test_plate_exposure_throughput(spark, plate):
    # The star of 12 mag is too bright here: frames 1 and 2 give 18.25 and 20.75, frame 3 nothing.
    start = 59400.0
    exposures = spark.createDataFrame(
        [("apo", 59400, 1, start - 10 / 86400, 900.0), ("apo", 59400, 2, start + 260 / 86400, 10.0),
         ("apo", 59400, 3, start + 620 / 86400, 10.0), ("lco", 59400, 1, start, 900.0)],
        "obs string, night int, exposure_id long, mjd_obs double, exptime double")
    got = {(r.obs, r.exposure_id): (r.n_frames, r.zp50, r.zp25, r.zp75)
           for r in plates.plate_throughput(exposures, *plate).collect()}
    assert got["apo", 1] == pytest.approx((2, 19.5, 18.875, 20.125))
    assert got["apo", 2] == pytest.approx((1, 20.75, 15.75, 25.75))
    assert got["apo", 3] == got["lco", 1] == (0, 20.0, 30.0, 0.0)


def test_camera_image_zero_point(spark):
    wcs = {"CRPIX1": "101", "CRPIX2": "101", "CRVAL1": "10", "CRVAL2": "20",
           "CD1_1": "0.0001", "CD1_2": "0", "CD2_1": "0", "CD2_2": "0.0001"}
    cameras = spark.createDataFrame([("apo", 60310, 1, 2, wcs), ("apo", 60310, 2, 2, None)],
                                    "obs string, night int, indx long, camera int, wcs map<string,string>")
    # The third star is too faint, the fourth detection has no flux, the fifth no star.
    spots = [(100.0, 100.0, 100.0), (100.0, 150.0, 10.0), (100.0, 200.0, 10.0), (100.0, 250.0, 0.0), (300.0, 300.0, 9.0)]
    detections = spark.createDataFrame(
        [("apo", 60310, i, 2, k, *s) for i in (1, 2) for k, s in enumerate(spots)],
        "obs string, night int, indx long, camera int, row_no int, x double, y double, flux double")
    stars = _stars(spark, [(10.0, 20.0, 14.0), (10.0, 20.005, 15.0), (10.0, 20.01, 17.0), (10.0, 20.015, 14.0)])
    [row] = image_zeropoints(cameras.select("obs", "night", "indx"), cameras, detections, stars, 13.0, 17.0).collect()
    assert row.indx == 1 and row.zeropoint == pytest.approx((19.0 + 17.5) / 2)
