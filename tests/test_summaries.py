import math

import pytest

from obsops.functions.sky import ARCSEC
from obsops.operators.spatial import nearest_within, pairs_within, ranked_within
from obsops.plans import summaries as S
from obsops.plans.sql import sql_text
from oracle import assert_same


@pytest.mark.parametrize("dir_name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,key", [
    (S.pending_summaries, "pending_files", ["path"]),
    (S.assign_sky_fibers, "sky_fibers", ["configuration_id", "flavour", "positionerId", "fiberType"]),
    (S.sky_fiber_yield, "sky_yield", ["configuration_id", "flavour"]),
    (S.resolve_parent, "resolve_parents", ["path"]),
    (S.typed_summary_headers, "typed_headers", ["path", "key"]),
    (S.configuration_fiber_counts, "fiber_counts", ["configuration_id", "flavour", "fiberType"]),
    (S.field_revisits, "field_revisits", ["obs", "field_id"]),
])
def test_matches_reference_sql(spark, request, dir_name, job, sql, key):
    data_dir = request.getfixturevalue(dir_name)
    assert_same(job(spark, data_dir), sql_text(sql), data_dir, key)


def _brute(probes, stars, radius):
    out = set()
    for pid, ra1, dec1 in probes:
        for sid, ra2, dec2 in stars:
            d1, d2 = math.radians(dec1), math.radians(dec2)
            h = (math.sin((d2 - d1) / 2) ** 2
                 + math.cos(d1) * math.cos(d2) * math.sin(math.radians(ra2 - ra1) / 2) ** 2)
            if math.degrees(2 * math.asin(math.sqrt(min(1.0, h)))) <= radius:
                out.add((pid, sid))
    return out


def test_cell_join_equals_brute_force_at_pole_and_wrap(spark):
    import random
    rng = random.Random(7)
    pts = []
    for centre in [(0.0, 0.0), (359.9999, 0.0), (0.0, 89.9995), (123.0, -89.9996), (180.0, 45.0)]:
        for _ in range(120):
            pts.append(((centre[0] + rng.uniform(-0.003, 0.003)) % 360.0,
                        max(-90.0, min(90.0, centre[1] + rng.uniform(-0.0008, 0.0008)))))
    probes = [(i, ra, dec) for i, (ra, dec) in enumerate(pts[::2])]
    stars = [(i, ra, dec) for i, (ra, dec) in enumerate(pts[1::2])]
    radius = 3 * ARCSEC
    p = spark.createDataFrame(probes, "pid long, ra double, dec double")
    s = spark.createDataFrame(stars, "source_id long, star_ra double, star_dec double")
    got = {(r.pid, r.source_id) for r in pairs_within(p, s, radius).collect()}
    assert got == _brute(probes, stars, radius)
    assert len(got) > 0


def test_nearest_and_ranked(spark):
    # (359.9998, 0) and (0.0002, 0) are 1.44 arcsec apart across the RA wrap.
    p = spark.createDataFrame([(1, 359.9998, 0.0)], "pid long, ra double, dec double")
    s = spark.createDataFrame([(10, 0.0002, 0.0), (11, 0.0003, 0.0), (9, 0.0002, 0.0)],
                              "source_id long, star_ra double, star_dec double")
    best = nearest_within(p, s, 3 * ARCSEC, ["pid"]).collect()
    assert best[0].source_id == 9 and best[0].sep_deg / ARCSEC == pytest.approx(1.44, abs=1e-3)
    ranked = ranked_within(p, s, 3 * ARCSEC, ["pid"], k=2).orderBy("rank").collect()
    assert [r.source_id for r in ranked] == [9, 10]


def test_sky_job_changes_only_labels(spark, small_dir):
    out = S.assign_sky_fibers(spark, small_dir)
    fib = spark.read.parquet(f"{small_dir}/fibermap.parquet")
    assert out.count() == fib.join(S.pending_summaries(spark, small_dir),
                                   ["configuration_id", "flavour"], "left_semi").count()
    changed = out.where("sky_valid").select("firstcarton", "program", "category").distinct().collect()
    assert [tuple(r) for r in changed] == [tuple(S.SKY_LABELS.values())]


def test_fast_stars_and_odd_epochs_against_brute_force(spark):
    # Made-up stars: slow ones, one faster than any known, and one at a pole.
    import random
    rng = random.Random(11)
    stars = [("gaia_dr3_source", i, rng.uniform(10, 10.05), rng.uniform(-5, -4.95), rng.uniform(-40, 40),
              rng.uniform(-40, 40), 2016.0) for i in range(300)]
    stars += [("tycho2", 900, 10.02, -4.97, 90_000.0, -90_000.0, 1991.25), ("tycho2", 901, 100.0, 89.999, 300.0, 0.0, 2000.0),
              ("twomass_psc", 902, 10.01, -4.96, None, None, 2000.0)]
    epochs = [2024.0, 2024.3, 1900.0, 12_000.0]
    fibers = [(e, "", i, "APOGEE", rng.uniform(10, 10.05), rng.uniform(-5, -4.95), epochs[e]) for e in range(4) for i in range(200)]
    moved = lambda s, year: (s[2] + (s[4] or 0) / 3.6e6 * (year - s[6]) / math.cos(math.radians(s[3])),
                             s[3] + (s[5] or 0) / 3.6e6 * (year - s[6]))
    fibers += [(e, "", 500 + k, "APOGEE", *moved(stars[k - 3], epochs[e]), epochs[e]) for e in range(3) for k in range(3)]
    want = set()
    for e, year in enumerate(epochs):
        probes = [((e, f[2]), f[4], f[5]) for f in fibers if f[0] == e]
        want |= {p for p, _ in _brute(probes, [(s[1], *moved(s, year)) for s in stars], 3 * ARCSEC)}
    got = S.blocked_candidates(
        spark.createDataFrame(fibers, "configuration_id long, flavour string, positionerId int, fiberType string, "
                                      "ra double, dec double, epoch double"),
        spark.createDataFrame(stars, "catalogue string, source_id long, ra double, dec double, pmra double, pmdec double, "
                                     "ref_epoch double"))
    assert {(r.configuration_id, r.positionerId) for r in got.collect()} == want
    assert len(want) > 20
