"""What science exposures need to know: the instrument's state, and the arc that calibrates them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.functions.headers import as_double, exact_card
from obsops.operators.telemetry import latest_before
from obsops.plans.corrections import BAD_QUALITY, apply_fixes, scan_manual_calibrations
from obsops.plans.telemetry import load_telemetry
from obsops.sources.tables import read_table


def last_readings(exposures: DataFrame, series: DataFrame) -> DataFrame:
    """Per exposure and quantity of its site, the last reading at or before its start.

    Exposures are put among the readings in time order and look back, blockwise
    by day (:func:`latest_before`), so a busy quantity is spread over many
    tasks.  Without an earlier reading, value and age are NULL.
    """
    readings = series.where(~F.isnan("cal"))
    quantities = readings.select("obs", "quantity").distinct()
    wanted = (exposures.where(F.col("exptime") > 0).select("exposure_id", "obs", "night", F.col("mjd_obs").alias("mjd"))
              .join(quantities, "obs").withColumn("after", F.lit(1)))
    events = wanted.unionByName(readings.select("obs", "quantity", "mjd", F.struct("mjd", "cal").alias("reading"),
                                                F.lit(0).alias("after")), allowMissingColumns=True)
    found = latest_before(events, ["obs", "quantity"], "mjd", "reading", block_width=1.0, out="last", ties=["after"])
    return found.where("after = 1").select(
        "exposure_id", "obs", "night", "quantity", F.col("last.cal").alias("cal"),
        ((F.col("mjd") - F.col("last.mjd")) * 24.0).alias("age_hours"))


def _value(name: str) -> Column:
    return F.regexp_replace(exact_card(F.col("header"), name), r"^\s+|\s+$", "")


def choose_arcs(corrected: DataFrame, manual: DataFrame) -> DataFrame:
    """The arc exposure that calibrates each science exposure: the nearest good one of its night.

    ``corrected`` holds exposures with corrected headers and ``mjd_obs``,
    ``manual`` the calibrations chosen by hand; where one of these names an
    exposure for the arc's site, night and field, that is used instead.  A
    night has a few dozen arcs at most.
    """
    site, seconds = F.lower(F.trim("obs")), as_double(_value("EXPTIME"))
    good = ((seconds > 0) & (seconds < float("inf"))
            & ~F.coalesce(F.lower(_value("QUALITY")).isin(*BAD_QUALITY), F.lit(False)))
    kind, field = F.lower(_value("FLAVOR")), _value("FIELDID").try_cast("long")
    rows = corrected.withColumns({"site": site, "kind": kind, "good": good, "field_no": field})
    by_hand = (manual.where("type = 'arc'").groupBy(F.col("obs").alias("site"), F.col("night").cast("int").alias("night"),
                                                    F.col("field").try_cast("long").alias("field_no"))
               .agg(F.max("expid").alias("listed"), F.lit(True).alias("manual")))
    arcs = (rows.where("kind = 'arc' and good").join(by_hand, ["site", "night", "field_no"], "left")
            .select("site", "night", F.col("mjd_obs").alias("arc_mjd"), F.col("exposure_id").alias("arc_no"),
                    F.coalesce("listed", "exposure_id").alias("arc_id"), F.coalesce("manual", F.lit(False)).alias("manual")))
    apart = F.col("arc_mjd") - F.col("mjd_obs")
    arc = F.when(F.col("arc_no").isNotNull(), F.struct(
        F.abs(apart).alias("distance"), "arc_no", (apart * 1440.0).alias("minutes"), "arc_id", "manual"))
    return (rows.where("kind = 'science'").select("exposure_id", "obs", "site", "night", "mjd_obs")
            .join(arcs, ["site", "night"], "left").groupBy("exposure_id", "obs", "night").agg(F.min(arc).alias("arc"))
            .select("exposure_id", "obs", "night", "arc.arc_id", "arc.minutes", F.coalesce("arc.manual", F.lit(False)).alias("manual")))


def exposure_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of the instrument at the start of each exposure."""
    return last_readings(read_table(spark, data_dir, "exposures"), load_telemetry(spark, data_dir))


def assign_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arc that calibrates each science exposure."""
    exposures = read_table(spark, data_dir, "exposures")
    corrected = apply_fixes(exposures, read_table(spark, data_dir, "header_fixes")).join(
        exposures.select("exposure_id", "mjd_obs"), "exposure_id")
    return choose_arcs(corrected, scan_manual_calibrations(spark, data_dir))
