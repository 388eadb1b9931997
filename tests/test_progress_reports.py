"""Refills, field progress and stale summaries against direct computations."""

from itertools import groupby

import pytest

from obsops.plans import summaries, telemetry
from obsops.plans.stale import stale_files

DIRS = ["small_dir", "odd_dir"]


def _refills(readings, min_rise):
    """Walk through one site's (mjd, level) readings in order."""
    found, i = [], 0
    while i < len(readings) - 1:
        j = i
        while j + 1 < len(readings) and readings[j + 1][1] > readings[j][1]:
            j += 1
        high = j > i and readings[j][1] - readings[i][1] >= min_rise
        if high and (j + 1 == len(readings) or readings[j + 1][1] - readings[i][1] >= min_rise):
            found.append((readings[i][0], readings[j][0], readings[i][1], readings[j][1]))
        i = max(j, i + 1)
    return found


def _assert_refills(series, min_rise=10.0):
    rows = sorted((r.obs, r.mjd, r.cal) for r in series.where("quantity = 'ln2' AND NOT isnan(cal)").collect())
    want = []
    for obs, own in groupby(rows, key=lambda r: r[0]):
        end = None
        for start_mjd, end_mjd, low, high in _refills([r[1:] for r in own], min_rise):
            want.append((obs, start_mjd, end_mjd, low, high, high - low, None if end is None else (start_mjd - end) * 24))
            end = end_mjd
    got = sorted(tuple(r) for r in telemetry.refills(series, min_rise).collect())
    assert got == want
    return want


@pytest.mark.parametrize("dir_name", DIRS)
def test_refills_match_brute_force(spark, request, dir_name):
    lines = spark.read.parquet(f"{request.getfixturevalue(dir_name)}/coolant_lines.parquet")
    _assert_refills(telemetry.calibrated_series(lines, stride=3))


def test_refill_rules(spark):
    # Made-up levels: a refill over midnight, a lone spike, a rise that is too
    # small, and a refill that the series ends in.
    levels = [(1.9, 50), (1.95, 60), (2.1, 90), (2.2, 89), (2.3, 120), (2.4, 88), (2.5, 92), (2.6, 80), (5.0, 95)]
    series = spark.createDataFrame([("apo", "ln2", m, float(v)) for m, v in levels],
                                   "obs string, quantity string, mjd double, cal double")
    assert [(r[1], r[2]) for r in _assert_refills(series)] == [(1.9, 2.1), (2.6, 5.0)]


@pytest.mark.parametrize("dir_name", DIRS)
def test_stale_summaries_match_a_rerun(spark, request, dir_name):
    headers, fibers, catalog = summaries.summary_inputs(spark, request.getfixturevalue(dir_name))
    files = {(r.configuration_id, r.flavour) for r in headers.collect()}
    finished = sorted(f for f in files if f[1].endswith("S") and (f[0], f[1][:-1]) in files)
    names = {f: f"confSummary{f[1][:-1]}-{f[0]}.par" for f in finished}
    assert finished

    def skies(rows):
        found = {f: set() for f in finished}
        for r in rows.where("firstcarton = 'ops_sky_apogee_best_unassigned'").collect():
            if (r.configuration_id, r.flavour) in found:
                found[r.configuration_id, r.flavour].add((r.positionerId, r.fiberType))
        return found

    stored = skies(fibers)
    now = skies(summaries.rerun(spark.createDataFrame([(n,) for n in names.values()], "name string"),
                                headers, fibers, catalog))
    want = {(*f, names[f], len(stored[f]), len(now[f]), len(stored[f] - now[f]), len(now[f] - stored[f]))
            for f in finished if stored[f] != now[f]}
    got = [tuple(r)[1:] for r in stale_files(headers, fibers, catalog).collect()]
    assert len(got) == len(want) and set(got) == want
