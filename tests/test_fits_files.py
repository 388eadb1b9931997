import math

import numpy as np
import pandas as pd

from obsops.plans.files import export_rollups_to
from obsops.plans import guiding
from obsops.sources.fits import (block_file_name, export_groups, frame_block, read_tables, scan_tables,
                                 write_table)


def test_binary_table_round_trip(tmp_path):
    table = pd.DataFrame({"indx": np.array([1, 2], dtype=np.int64),
                          "gdrms": np.array([0.5, np.nan], dtype=np.float32),
                          "mjd": [60310.5, 60310.75],
                          "fwhm": [[1.0, 2.0, 0.0], [0.0, 0.0, 3.5]],
                          "nstars": [[1, 2, 3], [0, 0, 9]],
                          "date_obs": ["2024-01-01T12:00:00.000", ""]})
    path = str(tmp_path / "t.fits")
    write_table(path, table, {"date_obs": "date-obs"})
    raw = open(path, "rb").read()
    assert len(raw) % 2880 == 0
    (back,) = read_tables(raw)
    assert list(back.columns) == ["indx", "gdrms", "mjd", "fwhm", "nstars", "date-obs"]
    assert back["indx"].tolist() == [1, 2] and back["mjd"].tolist() == [60310.5, 60310.75]
    assert back["gdrms"][0] == np.float32(0.5) and math.isnan(back["gdrms"][1])
    assert back["fwhm"][1] == [0.0, 0.0, 3.5] and back["nstars"][1] == [0, 0, 9]
    assert back["date-obs"].tolist() == ["2024-01-01T12:00:00.000", ""]


def test_rollup_export_reads_back(spark, small_dir, tmp_path):
    out = str(tmp_path / "rollups")
    manifest = export_rollups_to(spark, small_dir, out)
    rollup = guiding.camera_rollup(spark, small_dir)
    rows = scan_tables(spark, out, "night long, indx long, gdrms float, fwhm array<float>")
    assert rows.count() == manifest.groupBy().sum("n_rows").first()[0]
    got = {(r.night, r.indx): (r.gdrms, list(r.fwhm)) for r in rows.collect()}
    for r in rollup.collect():
        g = got[(r.night, r.indx)]
        assert g[0] == r.gdrms and g[1] == list(r.fwhm)


def test_long_nights_are_written_as_several_files(spark, tmp_path):
    rows = spark.range(1000).selectExpr("'apo' AS obs", "60000 AS night", "id AS indx")
    files = export_groups(rows.withColumn("block", frame_block()), ["obs", "night", "block"], str(tmp_path),
                          block_file_name).collect()
    assert [r["n_rows"] for r in files] == [200] * 5
    assert scan_tables(spark, str(tmp_path), "indx long").select("indx").distinct().count() == 1000
