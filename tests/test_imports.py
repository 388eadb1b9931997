"""Importing text summary files, broken ones among them."""

import os

import pytest

from obsops.plans import imports, summaries
from obsops.sinks.store import arrow_address

# Made-up files for the test, in the layout of the archive's text summaries.
HEADER = """configuration_id 7
MJD 60310
epoch 2460311.5
design_id none
ra 12.5
note "two words # no comment"
typedef enum { BOSS, APOGEE } FIBERTYPE;
typedef struct {
  int positionerId; FIBERTYPE fiberType; int fiberId; int spectrographId; int assigned; int on_target;
  double ra; double dec; char firstcarton[64]; char program[64]; char category[64]; float mag[5];
  float gaia_g_mag; float bp_mag; float rp_mag;
} FIBERMAP;
"""
ROW = 'FIBERMAP 1 APOGEE 5 2 1 0 nan -0.1 "" "a # b" sky_apogee { 1.5 nan 3 4 5 } 9.25 nan 1\n'


@pytest.fixture
def archive(tmp_path):
    folder = tmp_path / "in"
    files = {"apo/good.par": HEADER + ROW + ROW.replace("FIBERMAP 1", "FIBERMAP 2"), "apo/empty.par": "",
             "apo/other.par": "a b\n", "lco/short.par": HEADER + ROW + "FIBERMAP 3 BOSS 4",
             "lco/brace.par": HEADER + ROW[: ROW.index("}")], "lco/none.par": HEADER}
    for name, text in files.items():
        os.makedirs((folder / name).parent, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def test_broken_files_are_set_aside(spark, archive, tmp_path):
    table, rejects = str(tmp_path / "table"), str(tmp_path / "rejects")
    imports.import_summary_files(spark, archive, table, rejects)
    rows = sorted(imports.imported_fibers(spark, table).collect(), key=lambda r: r.positionerId)
    assert [(r.path, r.positionerId, r.configuration_id, r.MJD, r.design_id, r.epoch, r.parent_configuration)
            for r in rows] == [("apo/good.par", i, 7, 60310, None, 2460311.5, None) for i in (1, 2)]
    assert (rows[0].ra != rows[0].ra, rows[0].dec, rows[0].firstcarton, rows[0].program) == (True, -0.1, "", "a # b")
    assert rows[0].mag[0] == 1.5 and rows[0].mag[1] != rows[0].mag[1]
    whole = spark.read.parquet(table).first()
    assert (whole.hdr_ra, whole.note) == (12.5, "two words # no comment")
    assert {r.path: r.reason for r in spark.read.parquet(rejects).collect()} == {
        "apo/empty.par": "empty file", "apo/other.par": "no table FIBERMAP",
        "lco/short.par": "row 1 of FIBERMAP has 3 values for 15 fields", "lco/brace.par": "row 0 of FIBERMAP has an open brace"}


def test_header_keys_become_typed_columns(spark):
    headers = spark.createDataFrame([("p", {"a": " 1 ", "B": "1.5", "path": "x", "t": "7"}), ("q", {"a": "2", "b": "z", "t": "7x"})],
                                    "path string, header map<string,string>")
    out = summaries.header_columns(headers, ["a"]).orderBy("path")
    assert out.dtypes == [("path", "string"), ("B", "double"), ("hdr_a", "bigint"), ("hdr_b", "string"),
                          ("hdr_path", "string"), ("t", "string")]
    assert [tuple(r) for r in out.collect()] == [("p", 1.5, 1, None, "x", "7"), ("q", None, 2, "z", None, "7x")]


def test_addresses_of_stores():
    assert [arrow_address(a) for a in ("s3a://b/c", "dbfs:/x/y", "dbfs:///x", "file:/t", "/t", "hdfs://h/p")] == [
        "s3://b/c", "/dbfs/x/y", "/dbfs/x", "/t", "/t", "hdfs://h/p"]
