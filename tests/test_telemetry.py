import pytest
from pyspark.sql import Row

from obsops.plans import telemetry as T
from obsops.plans.sql import sql_text
from oracle import assert_same

DIRS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("dir_name", DIRS)
@pytest.mark.parametrize("job,sql,key", [
    (T.load_telemetry, "calibrated_series", ["obs", "quantity", "mjd"]),
    (T.telemetry_series, "telemetry_series_all", ["obs", "panel", "quantity", "mjd"]),
    (T.telemetry_missing_quantities, "missing_quantities", ["obs", "day", "quantity"]),
    (T.telemetry_daily_stats, "daily_stats", ["obs", "quantity", "day"]),
    (T.telemetry_latest, "latest_reading", ["obs", "quantity"]),
    (T.telemetry_newest_files, "newest_files", ["obs", "rank"]),
    (T.telemetry_line_quality, "line_quality", ["path"]),
    (T.telemetry_time_regressions, "time_regressions", ["path", "line_no"]),
    (T.telemetry_gaps, "telemetry_gaps", ["obs", "quantity", "gap_end"]),
])
def test_matches_reference_sql(spark, request, dir_name, job, sql, key):
    data_dir = request.getfixturevalue(dir_name)
    assert_same(job(spark, data_dir), sql_text(sql), data_dir, key)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "obs string, path string, line_no long, line string")


def test_calibration_worked_cases(spark):
    # Made-up log lines for the test.
    lines = _lines(spark, [
        ("apo", "f1", 0, "2024-01-01 12:00:00 t 1 dewar.E2A0820-1.V 2.94"),
        ("apo", "f2", 0, "2024-01-01 12:00:00 t 1 tc.0_3-2 0.9963"),
        ("APO", "f3", 0, "2024-01-01 12:00:00 t 1 x.E1BEE20_0-3 0.9941"),
        ("lco", "f4", 0, "2024-01-01 12:00:00 t 1 AUX3424-01 1"),
        ("lco", "f5", 0, "2024-01-01 12:00:00\tt 1 nothing 1"),
    ])
    got = {(r.obs, r.quantity): (r.mjd, r.cal) for r in T.calibrated_series(lines).collect()}
    assert got[("apo", "ln2")][0] == 60310.5
    assert got[("apo", "ln2")][1] == pytest.approx(100.0)
    assert got[("apo", "TBoard")][1] == pytest.approx(-139.0)
    assert got[("apo", "CamAft")][1] == pytest.approx(78.0)
    assert got[("lco", "ln2")][1] == pytest.approx(77.8)
    assert len(got) == 4


def test_stride_counts_well_formed_lines_only(spark):
    rows = [("apo", "f", i, f"2024-01-01 00:00:0{i} a b tc.0_0-0 0.99") for i in range(7)]
    rows[1] = ("apo", "f", 1, "broken line")
    got = sorted(r.mjd for r in T.calibrated_series(_lines(spark, rows), stride=3).collect())
    assert [round((m - 60310) * 86400) for m in got] == [0, 4]


def test_stride_is_independent_of_blocks(spark):
    from obsops.operators.telemetry import stride_positions
    df = spark.range(0, 1000).selectExpr("'p' as path", "id * 3 as line_no")
    small = stride_positions(df, ["path"], "line_no", block_width=7, position_col="pos")
    assert sorted((r.line_no, r.pos) for r in small.collect()) == [(3 * i, i) for i in range(1000)]


def test_replays_change_nothing(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/telemetry_lines.parquet")
    once = T.calibrated_series(lines)
    twice = T.calibrated_series(lines.unionByName(lines))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_quantiles_within_rank_tolerance(spark, small_dir):
    import math
    series = T.load_telemetry(spark, small_dir).where("NOT isnan(cal)")
    q = T.daily_quantiles(series)
    vals = {}
    for r in series.selectExpr("obs", "quantity", "cast(floor(mjd) as int) day", "cal").collect():
        vals.setdefault((r.obs, r.quantity, r.day), []).append(r.cal)
    for r in q.collect():
        v = sorted(vals[(r.obs, r.quantity, r.day)])
        n = len(v)
        assert r.n == n
        for p, qq in ((r.p05, 0.05), (r.p50, 0.5), (r.p95, 0.95)):
            exact = max(1, math.ceil(qq * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


def test_gaps_match_brute_force_across_days(spark):
    # Made-up series: gaps inside a day, across day boundaries and several
    # empty days, a NaN reading (still a reading) and a single-reading quantity.
    rows = [("apo", "DetA", m, 1.0) for m in (100.0, 100.5, 100.52, 101.9, 101.95, 105.01)]
    rows += [("apo", "DetA", 100.9, float("nan")), ("apo", "TPG", 100.2, 2.0),
             ("lco", "DetA", 100.99, 3.0), ("lco", "DetA", 101.01, 3.0)]
    series = spark.createDataFrame(rows, "obs string, quantity string, mjd double, cal double")
    got = sorted((r.obs, r.quantity, r.gap_start, r.gap_end)
                 for r in T.gaps(series, min_gap_hours=0.5).collect())
    want = []
    for key in {(o, q) for o, q, _, _ in rows}:
        times = sorted(m for o, q, m, _ in rows if (o, q) == key)
        want += [(*key, a, b) for a, b in zip(times, times[1:]) if (b - a) * 24 > 0.5]
    assert got == sorted(want)
