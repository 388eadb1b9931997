import math

import pytest

from obsops.operators import keyed
from obsops.plans import keyed as keyed_plans
from obsops.plans import telemetry as T
from obsops.sinks import keyed_table


def _rows(df, key="k"):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: (r[key] is None, r[key]))


def test_upsert_overwrites_only_supplied_columns(spark):
    target = spark.createDataFrame([(1, 5.0, 6.0), (2, 7.0, 8.0)], "k long, a double, b double")
    changes = spark.createDataFrame([(1, None), (3, float("nan")), (None, 1.0)], "K long, A double")
    out = _rows(keyed.upsert(target, changes, ["k"]))
    assert out[0] == {"k": 1, "a": None, "b": 6.0}
    assert out[1] == {"k": 2, "a": 7.0, "b": 8.0}
    assert out[2]["k"] == 3 and math.isnan(out[2]["a"]) and out[2]["b"] is None
    assert out[3] == {"k": None, "a": 1.0, "b": None}


def test_upsert_is_idempotent_and_last_change_wins(spark):
    target = spark.createDataFrame([(1, 5.0)], "k long, a double")
    changes = spark.createDataFrame([(1, 1.0, 0), (1, 2.0, 1), (2, 3.0, 0)], "k long, a double, seq int")
    once = keyed.upsert(target, changes, ["k"], order_col="seq")
    twice = keyed.upsert(once, changes, ["k"], order_col="seq")
    assert _rows(once) == _rows(twice) == [{"k": 1, "a": 2.0}, {"k": 2, "a": 3.0}]


def test_repeated_keys_pick_by_order_against_brute_force(spark):
    # Made-up change sets: many repeats of few keys, NULL orders among them
    # (a NULL order is never last and always first), orders unique per key.
    import random

    rng = random.Random(3)
    changes, used = [], set()
    for i in range(400):
        k, seq = rng.randrange(1, 6), rng.choice([None, *range(12)])
        if (k, seq) not in used:
            used.add((k, seq))
            changes.append((k, float(i), seq))
    df = spark.createDataFrame(changes, "k long, a double, seq int")
    empty = spark.createDataFrame([], "k long, a double")

    def expected(last):
        out = []
        for k in sorted({c[0] for c in changes}):
            rows = [c for c in changes if c[0] == k]
            nulls = [c for c in rows if c[2] is None]
            valued = [c for c in rows if c[2] is not None]
            if last:
                pick = max(valued, key=lambda c: c[2]) if valued else nulls[0]
            else:
                pick = nulls[0] if nulls else min(valued, key=lambda c: c[2])
            out.append({"k": k, "a": pick[1]})
        return out

    assert _rows(keyed.upsert(empty, df, ["k"], order_col="seq")) == expected(last=True)
    assert _rows(keyed.insert_ignore(empty, df, ["k"], order_col="seq")) == expected(last=False)


def test_insert_ignore_update_delete(spark):
    target = spark.createDataFrame([(1, 5.0), (2, 6.0)], "k long, a double")
    changes = spark.createDataFrame([(2, 9.0), (3, 1.0), (None, 4.0)], "k long, a double")
    assert _rows(keyed.insert_ignore(target, changes, ["k"])) == [
        {"k": 1, "a": 5.0}, {"k": 2, "a": 6.0}, {"k": 3, "a": 1.0}, {"k": None, "a": 4.0}]
    assert len(_rows(keyed.insert_ignore(target, changes, None))) == 5
    assert _rows(keyed.update_by_key(target, changes)) == [{"k": 1, "a": 5.0}, {"k": 2, "a": 9.0}]
    assert _rows(keyed.delete_by_key(target, changes.select("k"))) == [{"k": 1, "a": 5.0}]


def test_repeated_names_are_numbered(spark):
    assert keyed.dedupe_names(["obs", "obs", "night", "obs"]) == ["obs", "obs2", "night", "obs3"]


def test_query_readers(spark, small_dir):
    t = keyed_plans.science_time_by_night(spark, small_dir)
    assert t.columns == ["obs", "night", "n_exposures", "exptime_sum"]
    q = keyed_plans.exposure_guide_coverage(spark, small_dir)
    assert q.columns == ["exposure_id", "obs", "obs2", "night", "night2", "n_frames"]
    assert q.where("obs <> obs2").count() == 0


def test_guide_coverage_pairs_no_exposure_with_single_frames(spark, tmp_path):
    exposures = [(i % 50 or None, "APO", 1 + i % 2) for i in range(100)] + [(900, "LCO", 1), (901, None, 1), (902, "APO", None)]
    frames = [("APO", 1, i % 30) for i in range(180)] + [("APO", 2, None), ("LCO", 2, 1), (None, 1, 1), ("APO", None, 1)]
    for name, rows, schema in (("exposures", exposures, "exposure_id long, obs string, night int"),
                               ("camera_frames", frames, "obs string, night int, indx int")):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    q = keyed_plans.exposure_guide_coverage(spark, str(tmp_path))
    want = {(e, obs, obs, night, night, len({i for o, n, i in frames if (o, n) == (obs, night) and i is not None}))
            for e, obs, night in exposures if (obs, night) in {("APO", 1), ("APO", 2)}}
    got = [tuple(r) for r in q.collect()]
    assert len(got) == len(want) and set(got) == want

    # A join row for each exposure, whatever the number of frames in its night.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = keyed_plans.exposure_guide_coverage(spark, str(tmp_path))._jdf.queryExecution().executedPlan()
        plan.executeCollectPublic()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    joined = []
    nodes = [plan]
    while nodes:
        node = nodes.pop()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if "Join" in node.nodeName():
            joined.append(node.metrics().apply("numOutputRows").value())
    assert joined == [100]


def test_persisted_upsert_fails_without_table_and_reloads_idempotently(spark, small_dir, tmp_path):
    path = str(tmp_path / "series")
    changes = spark.createDataFrame([(1, 1.0)], "k long, a double")
    with pytest.raises(keyed_table.TableMissing):
        keyed_table.upsert_into(spark, path, changes, ["k"])
    lines = spark.read.parquet(f"{small_dir}/telemetry_lines.parquet")
    T.load_telemetry_into(spark, lines, path, str(tmp_path / "rejects"))
    first = spark.read.parquet(path).select(*T.SERIES_COLUMNS).collect()
    T.load_telemetry_into(spark, lines, path, str(tmp_path / "rejects"))
    second = spark.read.parquet(path).select(*T.SERIES_COLUMNS).collect()
    expected = T.calibrated_series(lines).collect()
    key = lambda r: (r.obs, r.quantity, r.mjd)
    assert sorted(first, key=key) == sorted(second, key=key)
    assert [key(r) for r in sorted(second, key=key)] == [key(r) for r in sorted(expected, key=key)]
    assert spark.read.parquet(str(tmp_path / "rejects")).count() > 0
