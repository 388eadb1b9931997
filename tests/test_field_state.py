"""The field stream: state over batches and restarts, and late frames."""

import os

import pytest

from obsops.plans import guiding
from obsops.streaming.fields import field_state_stream


def _add(source, folder, table, name, where):
    """A file of the rows that arrive together."""
    os.makedirs(f"{folder}/{table}.parquet", exist_ok=True)
    part = f"{folder}/_{table}-{name}"
    source.where(where).coalesce(1).write.parquet(part)
    for file in os.listdir(part):
        if file.endswith(".parquet"):
            os.link(f"{part}/{file}", f"{folder}/{table}.parquet/{name}.parquet")


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    """Two nights of guide frames."""
    read = {t: spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("camera_frames", "detections", "star_catalog")}
    nights = read["camera_frames"].groupBy("obs", "night").count().orderBy("count", ascending=False).limit(2)
    nights = nights.select("obs", "night").checkpoint()
    return {t: df if t == "star_catalog" else df.join(nights, ["obs", "night"], "left_semi") for t, df in read.items()}


def test_state_outlives_batches_and_restarts(spark, tables, tmp_path):
    cameras, detections, catalog = tables["camera_frames"], tables["detections"], tables["star_catalog"]
    indx = sorted(r.indx for r in cameras.select("indx").distinct().collect())
    cuts = [indx[len(indx) * k // 4] for k in (1, 2, 3)]
    late = indx[len(indx) // 8]
    want = guiding.field_state(cameras, detections, catalog).select("obs", "night", "indx", "field_no", "zeropoint")
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = lambda df: sorted(map(repr, df.collect()))

    _add(detections, src, "detections", "all", "true")
    _add(cameras, src, "camera_frames", "a", f"indx < {cuts[0]} and indx <> {late}")
    _add(cameras, src, "camera_frames", "b", f"indx >= {cuts[0]} and indx < {cuts[1]}")
    field_state_stream(spark, src, out, catalog, max_files=1)
    on_time = f"indx < {cuts[1]} and indx <> {late}"
    part = guiding.field_state(cameras.where(on_time), detections, catalog).select(*want.columns)
    assert rows(spark.read.parquet(f"{out}/result").select(*want.columns)) == rows(part)
    assert not [name for name in os.listdir(f"{out}/late_frames") if name.startswith("epoch")]

    _add(cameras, src, "camera_frames", "c", f"indx >= {cuts[1]} and indx < {cuts[2]} or indx = {late}")
    field_state_stream(spark, src, out, catalog)
    _add(cameras, src, "camera_frames", "d", f"indx >= {cuts[2]}")
    assert rows(field_state_stream(spark, src, out, catalog)) == rows(want)
    assert {r.indx for r in spark.read.parquet(f"{out}/late_frames").collect()} == {late}
    assert rows(field_state_stream(spark, src, out, catalog)) == rows(want)
