"""Telemetry jobs: raw sensor logs to the calibrated series and its reports.

The series is keyed by (obs, quantity, mjd).  Loading is deterministic: the
same lines always give the same rows, so re-running a load (or replaying
lines) changes nothing once merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsops.functions.stats import not_nan
from obsops.functions.time import mjd_day
from obsops.operators.telemetry import (
    LOAD_STRIDE,
    LOG_SCALE_PANELS,
    PANELS,
    calibrate,
    latest_before,
    parse_lines,
    stride_positions,
    stride_sample,
)
from obsops.session import checkpoint_root
from obsops.sources.tables import read_table

SERIES_KEY = ["obs", "quantity", "mjd"]
SERIES_COLUMNS = ["obs", "quantity", "mjd", "cal"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, line_no): replayed copies of a line count once."""
    return lines.dropDuplicates(["path", "line_no"])


def calibrated_lines(lines: DataFrame, stride: int = LOAD_STRIDE) -> DataFrame:
    """Thinned, calibrated lines with their origin (path, line_no).

    Per path, the well-formed lines are numbered from 0 in line_no order and
    every ``stride``-th is kept; those whose sensor matches a site pattern and
    whose value and time parse become (obs, quantity, mjd, cal) rows.
    """
    parsed = parse_lines(distinct_lines(lines)).where("well_formed")
    thinned = stride_sample(parsed, ["path"], "line_no", stride) if stride > 1 else parsed
    return (
        calibrate(thinned)
        .where(F.col("rank").isNotNull() & F.col("raw").isNotNull() & F.col("mjd").isNotNull())
        .select("obs", "quantity", "mjd", "cal", "path", "line_no")
    )


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per series key; on a repeat the largest (path, line_no) wins."""
    order = F.struct("path", "line_no")
    return rows.groupBy(*SERIES_KEY).agg(F.max_by("cal", order).alias("cal"))


def calibrated_series(lines: DataFrame, stride: int = LOAD_STRIDE) -> DataFrame:
    """Raw log lines to the keyed series ``(obs, quantity, mjd, cal)``."""
    return latest_per_key(calibrated_lines(lines, stride)).select(*SERIES_COLUMNS)


def telemetry_rejects(lines: DataFrame) -> DataFrame:
    """Lines the loader cannot use, with the reason.

    ``malformed``: not six fields; ``bad_value``: value or time unparseable;
    ``unmatched``: sensor matches no pattern of the site.
    """
    cal = calibrate(parse_lines(distinct_lines(lines)))
    reason = (
        F.when(~F.col("well_formed"), F.lit("malformed"))
        .when(F.col("rank").isNull(), F.lit("unmatched"))
        .when(F.col("raw").isNull() | F.col("mjd").isNull(), F.lit("bad_value"))
    )
    return (cal.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("obs", "path", "line_no", "reason", "line"))


def line_quality(lines: DataFrame, stride: int = LOAD_STRIDE) -> DataFrame:
    """Per log file: rows, distinct lines, malformed, unmatched and loaded."""
    copies = (lines.withColumn("obs", F.lower(F.trim("obs")))
              .groupBy("path", "line_no")
              .agg(F.count(F.lit(1)).alias("copies"), F.first("obs").alias("obs"),
                   F.first("line").alias("line")))
    parsed = calibrate(parse_lines(copies))
    well = parsed.where("well_formed").select("path", "line_no")
    positions = stride_positions(well, ["path"], "line_no", position_col="pos")
    flagged = parsed.join(positions, ["path", "line_no"], "left")
    matched = F.col("well_formed") & F.col("rank").isNotNull()
    return flagged.groupBy("path").agg(
        F.first("obs").alias("obs"),
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(~F.col("well_formed")).alias("n_malformed"),
        F.count_if(F.col("well_formed") & F.col("rank").isNull()).alias("n_unmatched"),
        F.count_if(matched & (F.col("pos") % F.lit(stride) == 0)).alias("n_loaded"),
    ).select("obs", "path", "n_rows", "n_distinct", "n_malformed", "n_unmatched", "n_loaded")


def time_regressions(lines: DataFrame) -> DataFrame:
    """Well-formed lines whose time is earlier than an earlier line's time."""
    parsed = (parse_lines(distinct_lines(lines))
              .where(F.col("well_formed") & F.col("ts").isNotNull())
              .select("path", "line_no", "ts"))
    with_prev = latest_before(parsed, ["path"], "line_no", "ts", out="prev_max")
    lag = (F.unix_micros("prev_max") - F.unix_micros("ts")) / F.lit(1e6)
    return (with_prev.where(F.col("ts") < F.col("prev_max"))
            .select("path", "line_no", "ts", lag.alias("lag_seconds")))


def newest_files(lines: DataFrame, k: int = 5) -> DataFrame:
    """Per site the ``k`` log files with the latest well-formed timestamp."""
    parsed = parse_lines(lines.select("obs", "path", "line"))
    per_file = parsed.groupBy("obs", "path").agg(
        F.max(F.when(F.col("well_formed"), F.col("ts"))).alias("last_time"))
    w = Window.partitionBy("obs").orderBy(F.col("last_time").desc_nulls_last(), F.col("path"))
    return (per_file.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("obs", "path", "last_time", F.col("rank").cast("int")))


def _panel_table(spark: SparkSession) -> DataFrame:
    rows = [(site, panel, q, panel in LOG_SCALE_PANELS)
            for site, panels in PANELS.items()
            for panel, quantities in panels.items() for q in quantities]
    return spark.createDataFrame(
        rows, "obs string, panel string, quantity string, log_scale boolean")


def series_panels(series: DataFrame, obs: str | None = None, skip: int = 1) -> DataFrame:
    """The dashboard data: every ``skip``-th point per quantity, by panel.

    A panel quantity without points yields one row with NULL mjd and cal;
    quantities in no panel are left out.
    """
    spark = series.sparkSession
    panels = _panel_table(spark)
    if obs is not None:
        panels = panels.where(F.col("obs") == obs.lower())
        series = series.where(F.col("obs") == obs.lower())
    points = series.join(F.broadcast(panels.select("obs", "quantity")), ["obs", "quantity"],
                         "left_semi")
    if skip > 1:
        points = stride_sample(points, ["obs", "quantity"], "mjd", skip, block_width=1.0)
    # The points meet the panel list (a literal of a few dozen rows) in a
    # broadcast join, so no quantity's points are gathered into one task;
    # panel quantities without points come from the distinct (obs, quantity)
    # pairs, which are combined before the shuffle.
    cols = ["obs", "panel", "quantity", "mjd", "cal", "log_scale"]
    drawn = points.join(F.broadcast(panels), ["obs", "quantity"]).select(*cols)
    seen = points.select("obs", "quantity").distinct()
    empty = (panels.join(seen, ["obs", "quantity"], "left_anti")
             .withColumns({"mjd": F.lit(None).cast("double"), "cal": F.lit(None).cast("double")})
             .select(*cols))
    return drawn.unionByName(empty)


def _panel_quantities() -> Column:
    """Map from site to the distinct quantities drawn on its panels."""
    entries = []
    for site, panels in PANELS.items():
        quantities = list(dict.fromkeys(q for qs in panels.values() for q in qs))
        entries += [F.lit(site), F.array(*[F.lit(q) for q in quantities])]
    return F.create_map(*entries)


def missing_quantities(series: DataFrame) -> DataFrame:
    """Per site and UTC day with data, the panel quantities with no point.

    One grouped pass: the quantities seen on a day (at most the few dozen a
    site logs) are collected per (site, day) and taken from the site's panel
    list.
    """
    seen = (series.groupBy("obs", mjd_day(F.col("mjd")).alias("day"))
            .agg(F.collect_set("quantity").alias("_seen")))
    wanted = F.element_at(_panel_quantities(), F.col("obs"))
    return seen.select("obs", "day",
                       F.explode(F.array_except(wanted, F.col("_seen"))).alias("quantity"))


def daily_stats(series: DataFrame) -> DataFrame:
    cal = not_nan(F.col("cal"))
    return (series.withColumn("day", mjd_day(F.col("mjd")))
            .groupBy("obs", "quantity", "day")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.isnan("cal")).alias("n_nan"),
                 F.min(cal).alias("min_cal"), F.max(cal).alias("max_cal"),
                 F.avg(cal).alias("mean_cal")))


def latest_reading(series: DataFrame) -> DataFrame:
    return series.groupBy("obs", "quantity").agg(
        F.max("mjd").alias("mjd"), F.max_by("cal", "mjd").alias("cal"))


def gaps(series: DataFrame, min_gap_hours: float = 1.0) -> DataFrame:
    """Per site and quantity, the stretches longer than ``min_gap_hours``
    with no reading: logger or sensor outages.

    Each reading is paired with the one before it of the same quantity.  The
    previous time is found blockwise per day (:func:`latest_before`), so a
    quantity holding most of the rows is still spread over many tasks.
    """
    prev = latest_before(series.select("obs", "quantity", "mjd"), ["obs", "quantity"], "mjd",
                         "mjd", block_width=1.0, out="gap_start")
    hours = (F.col("mjd") - F.col("gap_start")) * F.lit(24.0)
    return (prev.where(hours > F.lit(min_gap_hours))
            .select("obs", "quantity", "gap_start", F.col("mjd").alias("gap_end"),
                    hours.alias("gap_hours")))


def refills(series: DataFrame, min_rise: float = 10.0) -> DataFrame:
    """Liquid-nitrogen refills of each site, with the hours since the one before.

    A refill is a maximal run of readings, each higher than the one before,
    that rises by at least ``min_rise``; the reading after the run must still
    be that high, so a lone spike is none.  NaN readings are left out.  Runs
    are found blockwise per day (:func:`latest_before`): at each reading that
    doesn't rise, the run before it goes from the last such reading to the
    reading just before.
    """
    level = series.where((F.col("quantity") == "ln2") & ~F.isnan("cal")).select("obs", "mjd", "cal")
    # An unknown level after each site's last reading ends its last run.
    end = level.groupBy("obs").agg((F.max("mjd") + 1).alias("mjd")).withColumn("cal", F.lit(None).cast("double"))
    points = level.unionByName(end).withColumn("point", F.struct("mjd", "cal"))
    paired = latest_before(points, ["obs"], "mjd", "point", block_width=1.0, out="top")
    rises = F.coalesce(F.col("cal") > F.col("top.cal"), F.lit(False))
    turns = paired.withColumn("turn", F.when(~rises, F.col("point")))
    runs = latest_before(turns, ["obs"], "mjd", "turn", block_width=1.0, out="foot").where(
        F.col("turn").isNotNull() & (F.col("top.mjd") > F.col("foot.mjd")))
    stays = F.coalesce(F.col("cal") - F.col("foot.cal") >= min_rise, F.lit(True))
    found = (runs.withColumn("rise", F.col("top.cal") - F.col("foot.cal"))
             .where((F.col("rise") >= min_rise) & stays)
             .select("obs", F.col("foot.mjd").alias("start_mjd"), F.col("top.mjd").alias("end_mjd"),
                     F.col("foot.cal").alias("start_level"), F.col("top.cal").alias("end_level"), "rise"))
    # About one refill a day, so a site's refills fit one window.
    before = F.lag("end_mjd").over(Window.partitionBy("obs").orderBy("start_mjd"))
    return found.withColumn("hours_since_previous", (F.col("start_mjd") - before) * F.lit(24.0))


def daily_quantiles(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily 5/50/95th percentiles (rank error <= n/accuracy)."""
    q = F.percentile_approx("cal", [0.05, 0.5, 0.95], accuracy)
    return (series.where(~F.isnan("cal"))
            .withColumn("day", mjd_day(F.col("mjd")))
            .groupBy("obs", "quantity", "day")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("obs", "quantity", "day", "n", F.col("q")[0].alias("p05"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")))


# Queries over an archive folder --------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_lines")


def load_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrated_series(_lines(spark, data_dir))


def telemetry_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_panels(load_telemetry(spark, data_dir))


def telemetry_newest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest_files(_lines(spark, data_dir))


def telemetry_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_quality(_lines(spark, data_dir))


def telemetry_time_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_regressions(_lines(spark, data_dir))


def telemetry_missing_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_quantities(load_telemetry(spark, data_dir))


def telemetry_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_stats(load_telemetry(spark, data_dir))


def telemetry_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_reading(load_telemetry(spark, data_dir))


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps(load_telemetry(spark, data_dir))


def telemetry_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_quantiles(load_telemetry(spark, data_dir))


def ln2_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refills of liquid nitrogen, from the raw log of the coolant level."""
    checkpoint_root(spark)
    # The thinned series is read several times, the raw log just for it.
    series = calibrated_series(read_table(spark, data_dir, "coolant_lines")).checkpoint(eager=True)
    return refills(series)


# Persisting the series ------------------------------------------------------

def stored_series(spark: SparkSession, series_path: str) -> DataFrame:
    """The series table that :func:`load_telemetry_into` keeps."""
    return (spark.read.schema("quantity string, mjd double, cal double, obs string, day int")
            .parquet(series_path).select(*SERIES_COLUMNS))


def reload_newest_into(spark: SparkSession, lines: DataFrame, series_path: str, k: int = 5) -> None:
    """Merge the readings of each site's ``k`` newest log files into the stored series.

    The job to run over and over while logs grow: only the days that these
    files touch are rewritten, and a second run changes nothing.
    """
    checkpoint_root(spark)
    newest = newest_files(lines, k).select("path").checkpoint(eager=True)
    load_telemetry_into(spark, lines.join(F.broadcast(newest), "path", "left_semi"), series_path)


def load_telemetry_into(spark: SparkSession, lines: DataFrame, series_path: str,
                        rejects_path: str | None = None, stride: int = LOAD_STRIDE) -> None:
    """Load log lines into the keyed series table at ``series_path``.

    The table is partitioned by (obs, day) and keyed by (obs, quantity, mjd);
    only the days the lines touch are rewritten.  Loading the same lines
    again leaves the table unchanged.  Rejected lines go to ``rejects_path``,
    keyed by (path, line_no).
    """
    from obsops.sinks.keyed_table import upsert_into

    series = calibrated_series(lines, stride).withColumn("day", mjd_day(F.col("mjd")))
    upsert_into(spark, series_path, series, SERIES_KEY, partition_by=["obs", "day"], create=True)
    if rejects_path is not None:
        upsert_into(spark, rejects_path, telemetry_rejects(lines), ["path", "line_no"],
                    partition_by=["obs"], create=True)
