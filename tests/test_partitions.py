import os

import pytest
from pyspark.sql import functions as F

from obsops.plans import guiding, summaries
from obsops.sinks import keyed_table
from obsops.sinks.partitions import OutputExists, write_nightly, write_summaries


def test_summary_outputs_are_not_overwritten(spark, small_dir, tmp_path):
    headers, fibers, catalog = summaries.summary_inputs(spark, small_dir)
    rows = summaries.assign_sky(fibers, summaries.pending_files(headers), catalog)
    path = str(tmp_path / "summaries")
    write_summaries(rows, path)
    with pytest.raises(OutputExists):
        write_summaries(rows, path)
    assert spark.read.parquet(path).count() == rows.count()
    assert {r.bucket for r in spark.read.parquet(path).select("bucket").distinct().collect()} == {
        r.configuration_id // 1000 for r in rows.select("configuration_id").distinct().collect()}


def test_nightly_rollups_skip_existing_nights_unless_replaced(spark, small_dir, tmp_path):
    rollup = guiding.camera_rollup(spark, small_dir)
    path = str(tmp_path / "rollups")
    first_night = rollup.select("obs", "night").distinct().orderBy("obs", "night").limit(1)
    write_nightly(rollup.join(first_night, ["obs", "night"], "left_semi"), path)
    written = write_nightly(rollup, path)
    assert written.join(first_night, ["obs", "night"], "left_semi").count() == 0
    assert spark.read.parquet(path).count() == rollup.count()
    changed = rollup.withColumn("gdrms", F.lit(1.0).cast("float"))
    write_nightly(changed, path, replace=True)
    got = spark.read.parquet(path)
    assert got.count() == rollup.count() and got.where("gdrms <> 1.0").count() == 0


def test_rerun_replaces_only_listed_files(spark, small_dir, tmp_path):
    headers, fibers, catalog = summaries.summary_inputs(spark, small_dir)
    path = str(tmp_path / "summaries")
    pending = summaries.pending_files(headers)
    write_summaries(summaries.assign_sky(fibers, pending, catalog), path)
    before = spark.read.parquet(path).count()
    one = pending.orderBy("path").limit(1)
    names = one.select(F.element_at(F.split("path", "/"), -1).alias("name"))
    names = names.unionByName(names)
    rows = summaries.rerun_into(names, headers, fibers, catalog, path)
    assert spark.read.parquet(path).count() == before
    assert rows.select("configuration_id", "flavour").distinct().count() == 1
    with pytest.raises(summaries.UnknownSummary):
        summaries.rerun(spark.createDataFrame([("confSummary-999999.par",)], "name string"),
                        headers, fibers, catalog)


def test_rerun_matches_the_sky_job_on_pending_files(spark, small_dir):
    headers, fibers, catalog = summaries.summary_inputs(spark, small_dir)
    names = headers.where(F.col("flavour").isin("", "F")).select(
        F.element_at(F.split("path", "/"), -1).alias("name"))
    every = summaries.rerun(names, headers, fibers, catalog)
    pending = summaries.assign_sky_fibers(spark, small_dir)
    key = ["configuration_id", "flavour", "positionerId", "fiberType"]
    assert every.join(pending.select(*key), key, "left_semi").count() == pending.count()


def _spoil(folder):
    """Overwrite the data of the folder's files but not their footers, so that only a reader of rows fails."""
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(f"{folder}/{name}", "r+b") as f:
                data = f.read()
                end = len(data) - 8 - int.from_bytes(data[-8:-4], "little")
                f.seek(4)
                f.write(b"\xff" * (end - 4))
        elif name.endswith(".crc"):
            os.unlink(f"{folder}/{name}")


@pytest.fixture
def days(spark, tmp_path):
    """A stored table of three days of which only the second can be read."""
    path = str(tmp_path / "days")
    rows = spark.createDataFrame([("apo", d, k, float(k)) for d in (1, 2, 3) for k in range(50)],
                                 "obs string, day int, k int, v double")
    keyed_table.create_table(rows, path, ["obs", "day"])
    for day in (1, 3):
        _spoil(f"{path}/obs=apo/day={day}")
    return path


def test_changes_read_only_their_partitions(spark, days):
    change = spark.createDataFrame([("apo", 2, 7, -1.0), ("lco", 2, 0, -2.0)], "obs string, day int, k int, v double")
    keyed_table.upsert_into(spark, days, change, ["obs", "day", "k"], ["obs", "day"])
    keyed_table.insert_ignore_into(spark, days, change, ["obs", "day", "k"], ["obs", "day"])
    match = spark.createDataFrame([("apo", 2, k) for k in range(10, 50)], "obs string, day int, k int")
    keyed_table.replace_where(spark, days, change.limit(0), match, ["obs", "day"])
    got = spark.read.parquet(days).where("day = 2").select("obs", "k", "v").collect()
    assert sorted(map(tuple, got)) == [("apo", k, -1.0 if k == 7 else float(k)) for k in range(10)] + [("lco", 0, -2.0)]
    plan = keyed_table.touched(spark.read.parquet(days), change, ["obs", "day"])._jdf.queryExecution().toString()
    assert "= 2)" in plan.split("PartitionFilters: ")[1].split("]")[0]


def test_emptied_and_null_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "obs string, day int, k int"
    keyed_table.create_table(spark.createDataFrame([("a", 1, 1), (None, 1, 2), ("b", 2, 3)], schema), path, ["obs", "day"])
    keyed_table.replace_where(spark, path, spark.createDataFrame([], schema), spark.createDataFrame([(1,), (3,)], "k int"),
                              ["obs", "day"])
    assert [tuple(r) for r in spark.read.parquet(path).select("obs", "day", "k").collect()] == [(None, 1, 2)]
    changes = spark.createDataFrame([(None, 1, 4)], schema)
    assert keyed_table.touched(spark.read.parquet(path), changes, ["obs", "day"]).count() == 1
