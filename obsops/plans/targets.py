"""Science time that each targeted star has collected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsops.functions.headers import as_long, exact_card
from obsops.operators.spatial import nearest_within
from obsops.plans.corrections import science_exposures
from obsops.plans.summaries import resolve_parents

CATALOGUE = "gaia_dr3_source"
REACH_ARCSEC = 3.0


def targets_of(headers: DataFrame, fibers: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(configuration_id, source_id)`` for every star that a configuration has a fibre on.

    Taken from the plain summary files, or from their parents' where they name
    one.  A fibre's star is the nearest within 3 arcsec; fibres that are idle,
    off target or without a position have none.
    """
    ra, dec = F.col("ra"), F.col("dec")
    used = fibers.where((F.col("flavour") == "") & (F.col("assigned") == 1) & (F.col("on_target") == 1)
                        & (ra >= 0) & (dec > -999) & ~F.isnan(ra) & ~F.isnan(dec))
    stars = catalog.where(F.col("catalogue") == CATALOGUE).select(
        "source_id", F.col("ra").alias("star_ra"), F.col("dec").alias("star_dec"))
    # Configurations repeat their targets, so each position is looked up once.
    found = nearest_within(used.select("ra", "dec").distinct(), stars, REACH_ARCSEC / 3600.0, ["ra", "dec"])
    seen = (used.select(F.col("configuration_id").alias("resolved_id"), "ra", "dec")
            .join(found.select("ra", "dec", "source_id"), ["ra", "dec"]).select("resolved_id", "source_id").distinct())
    files = resolve_parents(headers.where(F.col("flavour") == "")).select("configuration_id", "resolved_id").distinct()
    return files.join(seen, "resolved_id").select("configuration_id", "source_id").distinct()


def target_totals(corrected: DataFrame, headers: DataFrame, fibers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per star, the good science exposures taken with a fibre on it, their nights and seconds.

    ``corrected`` holds exposures with corrected headers, whose ``CONFID``
    card names the configuration.  Exposures are added up by configuration
    and night before they meet the stars, a few hundred for each.
    """
    nights = (science_exposures(corrected).where("good")
              .groupBy(as_long(exact_card(F.col("header"), "CONFID")).alias("configuration_id"), "night")
              .agg(F.count("*").alias("n"), F.sum("seconds").alias("seconds")))
    return nights.join(targets_of(headers, fibers, catalog), "configuration_id").groupBy("source_id").agg(
        F.sum("n").alias("n_exposures"), F.count_distinct("night").alias("n_nights"),
        F.sum("seconds").alias("exptime_sum"), F.max("night").alias("last_night"))
