"""Raw logs, folder trees, image headers and a stored star catalogue."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from obsops.functions.sky import ARCSEC
from obsops.operators.spatial import store_cells
from obsops.plans import guiding
from obsops.operators.zeropoint import gaia_stars, matched_detections, project_detections, wcs_solutions
from obsops.sources import fits
from obsops.sources.listing import list_files
from obsops.sources.logs import read_log_lines


@pytest.fixture
def small_splits(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = [spark.conf.get(n) for n in names]
    for n in names:
        spark.conf.set(n, "700")
    yield
    for n, v in zip(names, old):
        spark.conf.set(n, v)


def test_lines_are_numbered_over_splits(spark, tmp_path, small_splits):
    want = []
    for site, name, n in (("apo", "a.log", 900), ("LCO", "b.1.log", 3), ("lco", "c.log", 400)):
        os.makedirs(tmp_path / site, exist_ok=True)
        lines = [f"line {i} " + "x" * (i * 37 % 90) if i % 7 else "" for i in range(n)]
        (tmp_path / site / name).write_text("\n".join(lines) + "\n")
        want += [(site.lower(), f"{site}/{name}", i, line) for i, line in enumerate(lines)]
    got = read_log_lines(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert spark.read.option("recursiveFileLookup", True).text(str(tmp_path)).rdd.getNumPartitions() > 20


def test_files_are_listed_with_both_times(spark, tmp_path):
    for k, name in enumerate(["x/1/a.apz", "x/1/b.apz", "x/2/c.apz", "y/d.log", "e.apz"]):
        path = tmp_path / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(b"z" * k)
        os.utime(path, (1000 + k, 1000 + k))
    os.makedirs(tmp_path / "empty")
    os.utime(tmp_path / "x/1", (77, 77))
    got = {r.path[len(str(tmp_path)) + 1:]: (r.size_bytes, r.m, r.d) for r in list_files(spark, str(tmp_path), r"\.apz$").select(
        "path", "size_bytes", F.unix_timestamp("mtime").alias("m"), F.unix_timestamp("dir_mtime").alias("d")).collect()}
    assert {k: v[:2] for k, v in got.items()} == {
        "x/1/a.apz": (0, 1000), "x/1/b.apz": (1, 1001), "x/2/c.apz": (2, 1002), "e.apz": (4, 1004)}
    assert got["x/1/a.apz"][2] == 77


def test_image_headers_and_broken_images(spark, tmp_path):
    table = pd.DataFrame({"a": range(3000), "b": [1.5] * 3000})
    for name in "gst":
        fits.write_table(str(tmp_path / f"{name}.fits"), table)
    whole = (tmp_path / "s.fits").read_bytes()
    (tmp_path / "s.fits").write_bytes(whole[:9000])         # ends within the table
    (tmp_path / "t.fits").write_bytes(whole[:3000])         # ends within the second header
    name = F.element_at(F.split("path", "/"), -1).alias("name")
    headers = {r.name: r.header for r in fits.scan_headers(spark, str(tmp_path), 1).select(name, "header").collect()}
    assert headers["g.fits"]["NAXIS2"] == headers["s.fits"]["NAXIS2"] == "3000" and headers["t.fits"] is None
    assert headers["g.fits"]["TTYPE2"] == "b"
    first = fits.scan_headers(spark, str(tmp_path)).select("header").collect()
    assert [r.header["SIMPLE"] for r in first] == ["T"] * 3
    assert fits.scan_headers(spark, str(tmp_path), 2).where("header is not null").count() == 0
    rows = fits.scan_tables(spark, str(tmp_path), "a long, b double")
    assert rows.count() == 3000 and rows.select(F.sum("a")).first()[0] == sum(range(3000))
    assert {r.name: r.reason for r in fits.scan_rejects(spark, str(tmp_path)).select(name, "reason").collect()} == {
        "s.fits": "a table of 3000 rows ends early", "t.fits": "a header has no end"}


def test_a_stored_catalogue_is_not_shuffled(spark, small_dir):
    cameras, detections, catalog = (f(spark, small_dir) for f in (guiding.camera_table, guiding.detection_table, guiding.gaia_table))
    projected = project_detections(detections, wcs_solutions(cameras))
    stars = store_cells(gaia_stars(catalog), "guide_stars_of_test", 3 * ARCSEC, 8)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matched = matched_detections(projected, stars)
        plan = matched._jdf.queryExecution().executedPlan().toString()
        rows = lambda df: sorted(map(repr, df.select("obs", "night", "indx", "camera", "row_no", "source_id", "sep_deg").collect()))
        assert rows(matched) == rows(matched_detections(projected, gaia_stars(catalog)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.sql("DROP TABLE guide_stars_of_test")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(_cx" in line]
    assert len(exchanges) == 1 and "Bucketed: true" in plan
