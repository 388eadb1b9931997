import pytest

from obsops.plans import plates as P
from obsops.plans.sql import sql_text
from oracle import assert_same


@pytest.mark.parametrize("dir_name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,key,rel", [
    (P.plate_rollup, "plate_rollup", ["obs", "night", "indx"], 1e-5),
    (P.probe_health, "probe_usage", ["obs", "night", "slot"], 1e-9),
    (P.plate_nightly_seeing, "plate_nightly_seeing", ["obs", "night"], 1e-5),
    (P.crossmatch_within, "holes_crossmatch", ["plugid", "row_no", "rank"], 1e-6),
    (P.fiber_photometry, "fiber_photometry", ["source", "id", "fiberId"], 1e-6),
])
def test_matches_reference_sql(spark, request, dir_name, job, sql, key, rel):
    data_dir = request.getfixturevalue(dir_name)
    assert_same(job(spark, data_dir), sql_text(sql), data_dir, key, rel=rel)


def test_synthetic_gri_worked_case(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0, 5.0], 14.0, 1.0, 1.0)],
                               "mag array<float>, g float, bp float, rp float")
    got = df.select(P.synthetic_gri(F.col("mag"), F.col("g"), F.col("bp"), F.col("rp"))).first()[0]
    assert got[0] == 1.0 and got[4] == 5.0
    assert got[1:4] == pytest.approx([13.86482, 14.12879, 14.29676], abs=1e-5)
