"""Fibre positioners over all configurations: hits and misses, and the sky fibres next to targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsops.functions.sky import separation_deg
from obsops.plans.summaries import FILE_KEY, SKY_LABELS, assign_sky_fibers
from obsops.sources.tables import read_table


def health(fibers: DataFrame) -> DataFrame:
    """Per positioner: configurations, uses, misses, and the longest and the present run of misses.

    A configuration counts by its ``F`` rows, else by its plain ones.  A
    positioner that is in use but has no assigned fibre on target misses.  A
    run goes on over configurations that don't use the positioner.
    """
    fibers = fibers.where(F.col("flavour").isin("", "F"))
    chosen = fibers.groupBy("configuration_id").agg(F.max("flavour").alias("flavour"))
    assigned = F.col("assigned") == 1
    seen = (fibers.join(chosen, FILE_KEY).groupBy("obs", "positionerId", "configuration_id")
            .agg(F.max(assigned).alias("used"), F.max(assigned & (F.col("on_target") == 1)).alias("hit")))
    # Misses since the same hit form a run; a positioner has a row for each configuration.
    order = Window.partitionBy("obs", "positionerId").orderBy("configuration_id")
    runs = (seen.withColumn("run", F.count_if("hit").over(order)).groupBy("obs", "positionerId", "run")
            .agg(F.count("*").alias("n"), F.count_if("used").alias("used"), F.count_if(F.col("used") & ~F.col("hit")).alias("missed")))
    return runs.groupBy("obs", "positionerId").agg(
        F.sum("n").alias("n_configurations"), F.sum("used").alias("n_used"), F.sum("missed").alias("n_missed"),
        F.max("missed").alias("longest_miss_run"), F.max_by("missed", "run").alias("current_miss_run"))


def nearest_skies(enriched: DataFrame) -> DataFrame:
    """For each science fibre of sky-enriched summaries, the nearest sky fibre of its file.

    A file has a few hundred fibres, so they are compared with each other.
    Science fibres of files without a sky fibre stay, without one.
    """
    ra, dec = F.col("ra"), F.col("dec")
    usable = enriched.where((F.col("fiberType") == "APOGEE") & (F.col("fiberId") > 0) & (ra >= 0) & (dec > -999)
                            & ~F.isnan(ra) & ~F.isnan(dec))
    is_sky = F.coalesce(F.col("category") == SKY_LABELS["category"], F.lit(False))
    skies = usable.where(is_sky).select(*FILE_KEY, F.col("positionerId").alias("sky"), ra.alias("sky_ra"), dec.alias("sky_dec"))
    science = usable.where(~is_sky & (F.col("assigned") == 1) & (F.col("on_target") == 1)).select(
        "obs", *FILE_KEY, "positionerId", "ra", "dec")
    pair = F.when(F.col("sky").isNotNull(), F.struct(separation_deg(ra, dec, F.col("sky_ra"), F.col("sky_dec")).alias("sep"), "sky"))
    return (science.join(skies, FILE_KEY, "left").groupBy("obs", *FILE_KEY, "positionerId").agg(F.min(pair).alias("best"))
            .select("obs", *FILE_KEY, "positionerId", F.col("best.sky").alias("sky_positioner"), F.col("best.sep").alias("sep_deg")))


def positioner_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reliably each positioner reaches its targets."""
    return health(read_table(spark, data_dir, "fibermap", [
        "obs", *FILE_KEY, "positionerId", "assigned", "on_target"]))


def nearest_sky_fibers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sky fibre that serves each APOGEE science fibre of the pending summaries."""
    return nearest_skies(assign_sky_fibers(spark, data_dir))
