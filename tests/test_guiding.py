import pytest

from obsops.plans import guiding as G
from obsops.plans.sql import sql_text
from oracle import assert_same

IMAGE = ["obs", "night", "indx", "camera"]


@pytest.mark.parametrize("dir_name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,key,rel", [
    (G.camera_rollup, "camera_rollup", ["obs", "night", "indx"], 1e-6),
    (G.guider_series, "guider_points", ["obs", "night", "indx"], 1e-6),
    (G.camera_fwhm_by_night, "fwhm_by_night", ["obs", "night", "camera"], 1e-9),
    (G.camera_availability, "availability", ["obs", "night", "camera"], 1e-9),
    (G.camera_focus_trend, "focus_trend", ["obs", "night", "camera"], 1e-6),
    (G.group_index, "group_offsets", IMAGE, 1e-9),
    (G.cone_search, "cone_pairs", IMAGE + ["source_id"], 1e-7),
    (G.crossmatch_detections, "projected_matches", IMAGE + ["row_no"], 1e-7),
    (G.detection_match_rate, "match_rate", IMAGE, 1e-9),
    (G.exposure_frames, "exposure_frames", ["exposure_id", "indx"], 1e-6),
    (G.exposure_guiding, "exposure_guiding", ["exposure_id"], 1e-6),
])
def test_matches_reference_sql(spark, request, dir_name, job, sql, key, rel):
    data_dir = request.getfixturevalue(dir_name)
    assert_same(job(spark, data_dir), sql_text(sql), data_dir, key, rel=rel)


def test_focus_trend_worked_case(spark):
    # Made-up camera headers: focus falls 10 per hour while FWHM rises, one
    # lower-case fwhm card, one NaN focus and one row with no time.
    def head(t, focus, fwhm, fkey="FWHM"):
        h = {"FOCUS": focus, fkey: fwhm}
        if t is not None:
            h["DATE-OBS"] = t
        return h
    rows = [("apo", 60000, 1, 2, head("2023-02-25T01:00:00", "50", "1.0")),
            ("apo", 60000, 2, 2, head("2023-02-25T02:00:00", "40", "1.5", "fwhm")),
            ("apo", 60000, 3, 2, head("2023-02-25T03:00:00", "30", "2.0")),
            ("apo", 60000, 4, 2, head("2023-02-25T03:30:00", "NaN", "9.0")),
            ("apo", 60000, 5, 2, head(None, "0", "9.0")),
            ("apo", 60000, 1, 3, head("2023-02-25T01:00:00", "7", "0"))]
    cams = spark.createDataFrame(
        rows, "obs string, night int, indx long, camera int, header map<string,string>")
    got = {r.camera: r for r in G.focus_trend(cams).collect()}
    two = got[2]
    assert (two.n_frames, two.focus_first, two.focus_last) == (3, 50.0, 30.0)
    assert abs(two.focus_drift_per_hour + 10.0) < 1e-9
    assert abs(two.focus_fwhm_corr + 1.0) < 1e-9 and two.n_fwhm == 3
    three = got[3]
    assert three.n_frames == 1 and three.n_fwhm == 0
    assert three.focus_drift_per_hour is None and three.focus_fwhm_corr is None


def _frames_by_definition(frames, exposures):
    """Frame choice written out directly: inside frames, else the nearest."""
    out = set()
    for eid, obs, night, t0, exptime in exposures:
        if not exptime > 0:
            continue
        t1 = t0 + exptime / 86400.0
        same = [(indx, mjd) for o, n, indx, mjd in frames if (o, n) == (obs, night)]
        inside = [(indx, mjd) for indx, mjd in same if t0 < mjd < t1]
        if inside:
            out |= {(eid, indx, True) for indx, _ in inside}
        elif same:
            indx, _ = min(same, key=lambda f: (abs(f[1] - t0), f[0]))
            out.add((eid, indx, False))
    return out


def test_exposure_frames_against_definition(spark):
    # Made-up frame and exposure times on a one-second grid so that frames sit
    # exactly on exposure starts and ends and neighbours tie on distance.
    import random

    rng = random.Random(7)
    sec = 1.0 / 86400.0
    frames, seen = [], set()
    for night in (60000, 60001):
        for _ in range(40):
            indx = rng.randrange(1, 200)
            if (night, indx) in seen:
                continue
            seen.add((night, indx))
            frames.append(("apo", night, indx, night + rng.randrange(0, 300) * 10 * sec))
    exposures = []
    for eid in range(60):
        night = rng.choice((60000, 60001, 60002))
        exposures.append((eid, "apo", night, night + rng.randrange(0, 300) * 10 * sec,
                          float(rng.choice((0, 10, 20, 30, 900)))))
    f_df = spark.createDataFrame(frames, "obs string, night int, indx long, mjd double")
    e_df = spark.createDataFrame(
        exposures, "exposure_id long, obs string, night int, mjd_obs double, exptime double")
    got = {(r.exposure_id, r.indx, r.inside)
           for r in G.frames_for_exposures(e_df, f_df).collect()}
    assert got == _frames_by_definition(frames, exposures)
