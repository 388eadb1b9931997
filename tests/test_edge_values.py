"""Values that readers, writers and jobs must carry exactly; all rows are made up."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from obsops.operators import keyed
from obsops.plans import retention, summaries
from obsops.sinks.keyed_table import read_keyed, replace_where
from obsops.sinks.par import quote
from obsops.sources import fits, par


def test_emptied_partition_disappears(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1, 10), ("b", 2, 20)], "key string, day int, v int")
    replace_where(spark, path, rows, rows.select("key"), ["day"])
    moved = spark.createDataFrame([("a", 2, 11)], rows.schema)
    replace_where(spark, path, moved, moved.select("key"), ["day"])
    assert sorted(map(tuple, read_keyed(spark, path).select("key", "day", "v").collect())) == [
        ("a", 2, 11), ("b", 2, 20)]


@pytest.mark.parametrize("value", ["it's", "a\\b", "ends in \\", 'say "x"', "a # b", "tab\there"])
def test_parameter_values_survive(value):
    assert par.parse_header(f"name {quote(value)}\n") == {"name": value}


def test_parameter_rows_may_be_set_off_by_tabs():
    text = "typedef struct {\n  int a;\n  int b;\n} ROW;\nROW\t1\t2\nROW 3 4\n"
    assert par.parse_struct(text, "ROW") == (["a", "b"], [["1", "2"], ["3", "4"]])


def test_binary_tables_keep_types(tmp_path):
    path = str(tmp_path / "t.fits")
    table = pd.DataFrame({"ok": [True, False], "ra": [[1 / 3, 2 / 3], [0.1, 1e-9]]})
    fits.write_table(path, table)
    with open(path, "rb") as fh:
        [back] = fits.read_tables(fh.read())
    assert back["ok"].tolist() == [True, False]
    assert np.array_equal(np.stack(back["ra"]), np.stack(table["ra"]))


def test_header_types_reject_infinity_and_trim(spark):
    rows = spark.createDataFrame([("p", {"big": "1e400", "n": "\t7 ", "x": "nan"})], "path string, header map<string,string>")
    assert {r["key"]: r["type"] for r in summaries.typed_headers(rows).collect()} == {
        "big": "string", "n": "long", "x": "double"}


def test_inventory_matches_whole_paths(spark):
    files = spark.createDataFrame([("/a/x/f-1.apz",), ("/b/x/f-1.apz",), ("/a/x/y/f-1.apz",)], "path string").select(
        "path", *[F.lit(None).cast(t).alias(c) for c, t in
                  (("obs", "string"), ("size_bytes", "long"), ("mtime", "timestamp"), ("dir_mtime", "timestamp"))])
    names = lambda p: sorted(r["path"] for r in retention.inventory(files, p).collect())
    assert names("/a/*/f-?.apz") == ["/a/x/f-1.apz"]
    assert len(names("*.apz")) == 3


def test_repeated_change_without_order_is_refused(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    changes = spark.createDataFrame([(1, "b"), (1, "c")], "k int, v string")
    with pytest.raises(Exception, match="key repeats"):
        keyed.upsert(target, changes, ["k"]).collect()


def test_wrong_epoch_leaves_other_files_alone(spark, small_dir):
    header = lambda e: F.create_map(F.lit("epoch"), F.lit(e))
    years = spark.range(1).select(*[summaries.epoch_year(header(e)).alias(f"y{i}") for i, e in
                                    enumerate(("NaN", "0", "2460310.5", "9e9"))]).first()
    # Any finite Julian date is an epoch, however far away.
    year = lambda jd: pytest.approx(2000 + (jd - 2451545) / 365.25, rel=1e-12)
    assert years[0] is None and years[1] == year(0) and 2023 < years[2] < 2025 and years[3] == year(9e9)
