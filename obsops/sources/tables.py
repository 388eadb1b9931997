"""Reading the archive's Parquet tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Column
selection is passed straight to the scan so that only the needed columns are
read, and filters written after ``read_table`` are pushed into the scan by
Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Natural keys of the archive tables: two rows that agree on these columns are
# copies of the same record (for example a log line read twice).
TABLE_KEYS = {
    "telemetry_lines": ["path", "line_no"],
    "fibermap": ["configuration_id", "flavour", "positionerId", "fiberType"],
    "summary_headers": ["path"],
    "star_catalog": ["catalogue", "source_id"],
    "camera_frames": ["obs", "night", "indx", "camera"],
    "detections": ["obs", "night", "indx", "camera", "row_no"],
    "plate_frames": ["obs", "night", "indx"],
    "probes": ["obs", "night", "indx", "slot"],
    "plugmap": ["plugid", "row_no"],
    "exposures": ["exposure_id"],
    "header_fixes": ["obs", "night", "row_no"],
    "archive_files": ["path"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one archive table, optionally pruned to ``columns``.

    Records are unique in every table but the raw logs, whose loaders drop
    replayed lines themselves, so nothing is compared here.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df if columns is None else df.select(*columns)
