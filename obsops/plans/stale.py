"""Finished configuration summaries whose sky fibres no longer fit the star catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.plans.summaries import FIBER_KEY, FILE_KEY, SKY_LABELS, assign_sky, summary_inputs


def stale_files(headers: DataFrame, fibers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Finished (S, FS) files that a rerun of their source would change.

    A sky is a row labelled as one; the finished file and the recomputed one
    are compared by positioner and fibre type.  ``source_name`` is the name to
    hand to :func:`obsops.plans.summaries.rerun`.  Files without a source are
    left out.  Only the skies of each file are shuffled, not all its fibres.
    """
    source = F.regexp_replace("flavour", "S$", "")
    inputs = headers.where(F.col("flavour").isin("", "F"))
    finished = (headers.where(F.col("flavour").isin("S", "FS"))
                .select("obs", *FILE_KEY, source.alias("source")).dropDuplicates(FILE_KEY)
                .join(inputs.select("configuration_id", F.col("flavour").alias("source")).distinct(),
                      ["configuration_id", "source"]))
    again = inputs.dropDuplicates(FILE_KEY).join(
        finished.select("configuration_id", F.col("source").alias("flavour")), FILE_KEY, "left_semi")

    is_sky = F.col("firstcarton") == SKY_LABELS["firstcarton"]
    stored = fibers.where(is_sky & F.col("flavour").isin("S", "FS")).select(
        *FIBER_KEY, F.lit(1).alias("stored"), F.lit(0).alias("now"))
    now = assign_sky(fibers, again, catalog).where(is_sky).select(
        *FIBER_KEY, F.lit(0).alias("stored"), F.lit(1).alias("now"))
    skies = stored.unionByName(now).groupBy(*FIBER_KEY).agg(F.max("stored").alias("stored"), F.max("now").alias("now"))
    counts = skies.groupBy(*FILE_KEY).agg(
        F.sum("stored").alias("n_stored"), F.sum("now").alias("n_now"),
        F.count_if(F.col("stored") > F.col("now")).alias("n_lost"),
        F.count_if(F.col("now") > F.col("stored")).alias("n_gained"))
    name = F.concat(F.lit("confSummary"), "source", F.lit("-"), F.col("configuration_id").cast("string"), F.lit(".par"))
    return (finished.join(counts, FILE_KEY).where("n_lost + n_gained > 0")
            .select("obs", *FILE_KEY, name.alias("source_name"), "n_stored", "n_now", "n_lost", "n_gained"))


def stale_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished summaries to rerun, with the skies lost and gained since."""
    return stale_files(*summary_inputs(spark, data_dir))
