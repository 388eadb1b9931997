import datetime

import pytest
from obsops.plans import retention as R
from obsops.plans.sql import sql_text
from oracle import assert_same


@pytest.mark.parametrize("dir_name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,key", [
    (R.retention_plan, "removal_manifest", ["obs", "path"]),
    (R.incomplete_exposures, "incomplete_exposures", ["obs", "night", "expnum"]),
    (R.reclaimable_bytes, "reclaimable", ["obs", "night"]),
])
def test_matches_reference_sql(spark, request, dir_name, job, sql, key):
    data_dir = request.getfixturevalue(dir_name)
    df = job(spark, data_dir)
    columns = [c for c in df.columns if c != "applied"]
    assert_same(df.select(*columns), sql_text(sql), data_dir, key, columns=columns)


def test_window_is_strict_and_needs_three_chips(spark):
    as_of = datetime.datetime(2024, 6, 1)
    day = datetime.timedelta(days=1)
    rows = []
    for age, exp in ((30, "00000001"), (31, "00000002"), (90, "00000003"), (89, "00000004")):
        for chip in "abc":
            rows.append(("apo", f"/data/apogee/apo/6{age}/apR-{chip}-{exp}.apz", as_of - age * day,
                         as_of - age * day, 10))
    rows.append(("apo", "/data/apogee/apo/650/apR-a-00000005.apz", as_of - 50 * day, as_of - 50 * day, 1))
    rows.append(("apo", "/data/apogee/apo/650/apR-b-00000005.apz", None, as_of - 50 * day, 0))
    files = spark.createDataFrame(
        rows, "obs string, path string, mtime timestamp, dir_mtime timestamp, size_bytes long")
    plan = R.manifest(R.removable(files, as_of))
    got = sorted({r.expnum for r in plan.collect()})
    assert got == ["00000002", "00000004"]
    assert plan.count() == 14
    inc = R.incomplete(files).collect()
    assert [(r.expnum, list(r.chips_present)) for r in inc] == [("00000005", ["a", "b"])]
