"""Keyed-table queries: caller-shaped reads over the archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsops.operators.keyed import query_sql, query_table
from obsops.sources.tables import read_table

# Open-shutter science time per site and night, through the generic
# project / filter / group reader.
SCIENCE_TIME_COLUMNS = "obs, night, count(*) AS n_exposures, sum(exptime) AS exptime_sum"
SCIENCE_TIME_FILTER = "exptime > 0"
SCIENCE_TIME_GROUPS = "obs, night"

# Guide-camera coverage of each exposure's night, through free SQL over two
# tables; both sides name ``obs`` and ``night``, which the reader renames.
# Frames are counted once per night, not once for each exposure of the night.
EXPOSURE_COVERAGE_SQL = """
SELECT DISTINCT e.exposure_id, e.obs, f.obs, e.night, f.night, f.n_frames
FROM exposures e
JOIN (SELECT obs, night, count(DISTINCT indx) AS n_frames FROM camera_frames GROUP BY obs, night) f
  ON e.obs = f.obs AND e.night = f.night
"""


def science_time_by_night(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_table(read_table(spark, data_dir, "exposures"), SCIENCE_TIME_COLUMNS,
                       SCIENCE_TIME_FILTER, SCIENCE_TIME_GROUPS)


def exposure_guide_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {"exposures": read_table(spark, data_dir, "exposures"),
              "camera_frames": read_table(spark, data_dir, "camera_frames")}
    return query_sql(spark, EXPOSURE_COVERAGE_SQL, tables)
