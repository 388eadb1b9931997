"""File exports of archive tables in the legacy formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsops.session import scratch_path
from obsops.sinks.par import export_summaries as write_summary_files
from obsops.sources.tables import read_table


def export_summaries_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every configuration summary as a parameter file under ``out_dir``.

    Returns the manifest (path, n_rows), one row per written file.
    """
    manifest = write_summary_files(read_table(spark, data_dir, "fibermap"),
                                   read_table(spark, data_dir, "summary_headers"), out_dir)
    return manifest.checkpoint(eager=True)


def export_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_summaries_to(spark, data_dir, scratch_path(spark, "summary-files"))


def export_rollups_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """One binary-table file per site and night holding that night's roll-up.

    Guide-camera nights get the camera roll-up and plate-era nights the plate
    roll-up; the date column is written as ``date-obs`` and missing floats as
    NaN.  Returns the manifest (path, n_rows).
    """
    from obsops.plans import guiding, plates
    from obsops.sources.fits import export_groups, nightly_file_name

    cam = guiding.camera_rollup(spark, data_dir).fillna({"date_obs": ""})
    plate = plates.plate_rollup(spark, data_dir).fillna({"date_obs": ""})
    names = {"date_obs": "date-obs"}
    a = export_groups(cam, ["obs", "night"], out_dir, nightly_file_name, names, ["indx"])
    b = export_groups(plate, ["obs", "night"], out_dir, nightly_file_name, names, ["indx"])
    return a.unionByName(b).checkpoint(eager=True)


def export_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_rollups_to(spark, data_dir, scratch_path(spark, "rollup-files"))
