"""Positioners, sky fibres, instrument state, arcs and guide stars against plain versions."""

import math
from collections import defaultdict
from statistics import median, stdev

import pytest

from obsops.plans import exposures, guiding, positioners, summaries, telemetry


def _read(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet")


def test_runs_of_misses(spark):
    # Made-up configurations of one positioner: h hit, m miss, - not in use.
    rows = []
    for obs, marks in (("apo", "mmh-mm-mhm"), ("lco", "--"), ("xyz", "m-m")):
        for i, mark in enumerate(marks):
            rows += [(obs, i + 100 * len(marks), "", 7, int(mark != "-"), int(mark == "h")), (obs, i + 100 * len(marks), "S", 7, 1, 1)]
    rows += [("apo", 1000, "F", 7, 1, 0), ("apo", 1000, "F", 7, 0, 1)]       # the last but for its order of ids
    fibers = spark.createDataFrame(rows, "obs string, configuration_id long, flavour string, positionerId int, assigned int, on_target int")
    got = {r.obs: tuple(r)[2:] for r in positioners.health(fibers.where("configuration_id <> 1000 or flavour = 'F'")).collect()}
    assert got == {"apo": (10, 8, 6, 3, 1), "lco": (2, 0, 0, 0, 0), "xyz": (3, 2, 2, 2, 2)}


def _apart(a, b):
    (r1, d1), (r2, d2) = (map(math.radians, x) for x in (a, b))
    h = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((r2 - r1) / 2) ** 2
    return math.degrees(2 * math.asin(math.sqrt(min(1, h))))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_nearest_sky_fibers(spark, request, folder):
    folder = request.getfixturevalue(folder)
    files = defaultdict(lambda: ([], []))
    for r in summaries.assign_sky_fibers(spark, folder).collect():
        if r.fiberType == "APOGEE" and r.fiberId > 0 and r.ra >= 0 and r.dec > -999:
            if r.category == "sky_apogee":
                files[r.configuration_id, r.flavour][0].append(r)
            elif r.assigned == r.on_target == 1:
                files[r.configuration_id, r.flavour][1].append(r)
    got = {(r.configuration_id, r.flavour, r.positionerId): r for r in positioners.nearest_sky_fibers(spark, folder).collect()}
    assert len(got) == sum(len(science) for _, science in files.values())
    for key, (skies, science) in list(files.items())[:5]:
        for r in science:
            best = min(((_apart((r.ra, r.dec), (s.ra, s.dec)), s.positionerId) for s in skies), default=(None, None))
            out = got[(*key, r.positionerId)]
            assert out.sky_positioner == best[1] and (best[0] is None or abs(out.sep_deg - best[0]) < 1e-9)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_last_readings(spark, request, folder):
    folder = request.getfixturevalue(folder)
    series = defaultdict(list)
    for r in telemetry.load_telemetry(spark, folder).collect():
        if r.cal == r.cal:
            series[r.obs, r.quantity].append((r.mjd, r.cal))
    want = {}
    for e in _read(spark, folder, "exposures").where("exptime > 0").collect():
        for (obs, quantity), readings in series.items():
            if obs == e.obs:
                last = max((x for x in readings if x[0] <= e.mjd_obs), default=None)
                want[e.exposure_id, quantity] = last and (last[1], pytest.approx((e.mjd_obs - last[0]) * 24, abs=1e-6))
    got = {(r.exposure_id, r.quantity): None if r.cal is None else (r.cal, r.age_hours)
           for r in exposures.exposure_telemetry(spark, folder).collect()}
    assert got == want


def test_a_reading_at_the_start_counts(spark):
    shots = spark.createDataFrame([(1, "apo", 5, 60000.5, 9.0)], "exposure_id long, obs string, night int, mjd_obs double, exptime double")
    series = spark.createDataFrame([("apo", "q", 60000.5, 2.0), ("apo", "q", 60000.4, 1.0), ("apo", "later", 60001.0, 3.0)],
                                   "obs string, quantity string, mjd double, cal double")
    assert sorted((r.quantity, r.cal, r.age_hours) for r in exposures.last_readings(shots, series).collect()) == [
        ("later", None, None), ("q", 2.0, 0.0)]


def test_arcs(spark):
    # Made-up exposures: night 1 has three arcs, one of them bad; night 2 has none.
    def shot(no, night, mjd, flavor, field="27", **cards):
        return no, " APO" if no == 2 else "apo", night, mjd, {"FLAVOR": flavor, "EXPTIME": "60", "FIELDID": field, **cards}

    rows = [shot(1, 1, 1.00, "arc"), shot(2, 1, 1.04, " Arc "), shot(3, 1, 1.021, "arc", QUALITY="Bad"), shot(9, 1, 1.5, "arc", "028"),
            shot(4, 1, 1.02, "science"), shot(5, 1, 1.03, "Science", QUALITY="bad"), shot(6, 1, 1.6, "science"), shot(7, 2, 2.0, "science")]
    manual = [("apo", "arc", "28", 1, 77), ("apo", "arc", "28", 1, None), ("apo", "flat", "27", 1, 5)]
    got = exposures.choose_arcs(
        spark.createDataFrame(rows, "exposure_id long, obs string, night int, mjd_obs double, header map<string,string>"),
        spark.createDataFrame(manual, "obs string, type string, field string, night long, expid long"))
    assert {r.exposure_id: (r.arc_id, r.minutes and round(r.minutes, 3), r.manual) for r in got.collect()} == {
        4: (1, -28.8, False), 5: (2, 14.4, False), 6: (77, -144.0, True), 7: (None, None, False)}


def test_guide_star_photometry(spark, small_dir):
    matches = guiding.crossmatch_detections(spark, small_dir).join(
        _read(spark, small_dir, "star_catalog").where("catalogue = 'gaia_dr3_source'").select("source_id", "phot_g_mean_mag"), "source_id")
    images, stars = defaultdict(list), defaultdict(list)
    for r in matches.where("inst_mag is not null and phot_g_mean_mag > 10 and phot_g_mean_mag < 17").collect():
        images[r.obs, r.night, r.indx, r.camera].append(r)
    for key, rows in images.items():
        if len(rows) >= 3:
            zero = median(r.phot_g_mean_mag - r.inst_mag for r in rows)
            for r in rows:
                stars[r.source_id].append((key, r.inst_mag + zero))
    got = {r.source_id: r for r in guiding.guide_star_photometry(spark, small_dir).collect()}
    assert got.keys() == stars.keys() and stars
    for star, found in stars.items():
        r, mags = got[star], [m for _, m in found]
        assert (r.n_matches, r.n_images) == (len(found), len({k for k, _ in found}))
        assert abs(r.median_mag - median(mags)) < 1e-4
        assert r.scatter is None if len(mags) == 1 else abs(r.scatter - stdev(mags)) < 1e-4
