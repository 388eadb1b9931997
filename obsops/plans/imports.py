"""Loading the archive of legacy text summary files into one columnar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.functions.headers import as_double, as_long, exact_card
from obsops.plans.summaries import header_columns
from obsops.session import checkpoint_root
from obsops.sinks.par import FIBERMAP_FIELDS
from obsops.sources.par import headers_of, rejects_of, row_schema, rows_of, scan_files, typed_rows

# Header values that every table of summaries has, and how they are read.
HEADER_VALUES = {"configuration_id": as_long, "design_id": as_long, "field_id": as_long, "MJD": as_long,
                 "epoch": as_double, "parent_configuration": as_long}
FIBER_VALUES = ["positionerId", "fiberType", "fiberId", "assigned", "on_target", "ra", "dec", "firstcarton", "program",
                "category", "mag"]


def relative_path(root: str) -> F.Column:
    """A file's path below ``root``, which Spark names with its store."""
    folder = root.rstrip("/").split("://")[-1]
    return F.substring_index("path", f"{folder}/", -1)


def import_summary_files(spark: SparkSession, folder: str, table_path: str, rejects_path: str) -> None:
    """Write the fibres of all summary files below ``folder`` to a new table.

    Each row has its file's path below ``folder``, the fibre's values and the
    file's header, a typed column for each key; a header key named like a
    fibre column gets the prefix ``hdr_``.  Files that end early or hold no
    fibre table add nothing but their path and the reason to the rejects.
    """
    checkpoint_root(spark)
    files = scan_files(spark, folder, "FIBERMAP").withColumn("path", relative_path(folder)).checkpoint(eager=True)
    rejects_of(files).write.parquet(rejects_path)
    fibers = typed_rows(rows_of(files), row_schema(FIBERMAP_FIELDS))
    h = F.col("header")
    fixed = {name: read(exact_card(h, name)) for name, read in HEADER_VALUES.items()}
    others = F.map_filter(h, lambda key, _: ~key.isin(*fixed))
    headers = header_columns(headers_of(files).withColumns(fixed).withColumn("header", others), fibers.columns)
    fibers.join(headers, "path").write.parquet(table_path)


def imported_fibers(spark: SparkSession, table_path: str) -> DataFrame:
    """The imported table's main columns."""
    return spark.read.parquet(table_path).select("path", *HEADER_VALUES, *FIBER_VALUES)
