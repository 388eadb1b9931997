import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsops.plans.files import export_summaries_to
from obsops.sources.par import parse_header, parse_struct, scan_headers, scan_rows, typed_rows

# Made-up parameter file for the test, in the layout of the hand-written
# correction files: comments, pairs, a quoted value and a struct.
TEXT = """# header fixes
MJD 59570   # edit date
OBS apo
typedef struct {
  char fileroot[20];
  char keyword[20];
  char value[40];
} OPHDRFIX;
OPHDRFIX sdR-??-00400123 QUALITY bad
OPHDRFIX sdR-b1-00400124 FF "0 1 0 1"
"""


def test_parse_hand_written_text():
    assert parse_header(TEXT) == {"MJD": "59570", "OBS": "apo"}
    names, rows = parse_struct(TEXT, "OPHDRFIX")
    assert names == ["fileroot", "keyword", "value"]
    assert rows == [["sdR-??-00400123", "QUALITY", "bad"], ["sdR-b1-00400124", "FF", "0 1 0 1"]]


def test_summary_export_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path / "files")
    manifest = export_summaries_to(spark, small_dir, out)
    fib = spark.read.parquet(f"{small_dir}/fibermap.parquet")
    assert manifest.agg(F.sum("n_rows")).first()[0] == fib.count()
    schema = T.StructType([T.StructField("positionerId", T.IntegerType()),
                           T.StructField("fiberType", T.StringType()),
                           T.StructField("ra", T.DoubleType()),
                           T.StructField("category", T.StringType()),
                           T.StructField("mag", T.ArrayType(T.FloatType()))])
    rows = typed_rows(scan_rows(spark, out, "FIBERMAP"), schema)
    rows = rows.withColumn("configuration_id", F.regexp_extract("path", r"-([0-9]+)\.par$", 1).cast("long"))
    rows = rows.withColumn("flavour", F.regexp_extract("path", r"confSummary([A-Z]*)-", 1))
    key = ["configuration_id", "flavour", "positionerId", "fiberType"]
    got = {tuple(r[k] for k in key): r for r in rows.collect()}
    want = fib.select(*key, "ra", "category", "mag").collect()
    assert len(got) == len(want)
    for w in want:
        g = got[tuple(w[k] for k in key)]
        assert (math.isnan(w.ra) and math.isnan(g.ra)) or g.ra == w.ra
        assert g.category == w.category
        assert all((math.isnan(a) and math.isnan(b)) or a == b for a, b in zip(g.mag, w.mag))
    headers = {r.path.split("/")[-1]: r.header for r in scan_headers(spark, out).collect()}
    src = spark.read.parquet(f"{small_dir}/summary_headers.parquet").collect()
    for h in src:
        assert headers[h.path.split("/")[-1]] == h.header
