"""Configuration-summary jobs: find idle fibres on empty sky, and header checks.

A summary file is identified by (configuration_id, flavour).  Flavour ``''``
is the plain file, ``F`` the file after the fibre-view-camera loop; the sky
job writes ``S`` / ``FS`` companions.  All files are processed in one plan;
the star-catalogue test is the only large shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.functions.headers import as_double, as_long, exact_card
from obsops.functions.sky import ARCSEC, separation_deg
from obsops.operators.spatial import with_level_cells, with_levels_touched
from obsops.sources.tables import read_table

FILE_KEY = ["configuration_id", "flavour"]
FIBER_KEY = ["configuration_id", "flavour", "positionerId", "fiberType"]
SKY_RADIUS_ARCSEC = 3.0
# Labels given to an idle fibre found to point at empty sky.
SKY_LABELS = {
    "firstcarton": "ops_sky_apogee_best_unassigned",
    "program": "ops_sky",
    "category": "sky_apogee",
}
SKY_CATALOGUES = ("gaia_dr3_source", "twomass_psc", "tycho2", "twomass_xsc")
# Stars are classed by speed in mas a year: up to this one, up to eight times
# it, and so on.  They are also classed by the decade of their position.
SLOW_MAS = 50.0
SPEED_STEP = 8.0
OUTPUT_COLUMNS = ["obs", "configuration_id", "flavour", "positionerId", "fiberType", "fiberId",
                  "assigned", "on_target", "ra", "dec", "firstcarton", "program", "category",
                  "sky_valid"]


def output_flavour(flavour: Column) -> Column:
    """``''`` -> ``S`` and ``F`` -> ``FS``."""
    return F.concat(flavour, F.lit("S"))


def pending_files(headers: DataFrame, skip_dirs: list[str] | None = None) -> DataFrame:
    """Plain and ``F`` files with no ``S`` / ``FS`` file of the same id.

    ``skip_dirs`` lists path prefixes to leave out.
    """
    inputs = headers.where(F.col("flavour").isin("", "F"))
    for d in skip_dirs or []:
        inputs = inputs.where(~F.col("path").startswith(d))
    done = (headers.where(F.col("flavour").isin("S", "FS"))
            .select("configuration_id", F.col("flavour").alias("_out")).distinct())
    return (inputs.withColumn("_out", output_flavour(F.col("flavour")))
            .join(done, ["configuration_id", "_out"], "left_anti")
            .withColumn("out_path", F.regexp_replace(
                "path", r"(confSummary[A-Z]*)-([0-9]+\.par)$", "$1S-$2"))
            .drop("_out"))


def epoch_year(header: Column) -> Column:
    """The header's ``epoch`` (a Julian date) as a decimal year; NULL if absent or no finite number."""
    jd = as_double(exact_card(header, "epoch"))
    year = F.lit(2000.0) + (jd - F.lit(2451545.0)) / F.lit(365.25)
    return F.when(F.abs(year) < float("inf"), year)


def is_candidate() -> Column:
    """Idle APOGEE fibre with a usable position."""
    ra, dec = F.col("ra"), F.col("dec")
    return ((F.col("assigned") == 0) & (F.col("on_target") == 0)
            & (F.col("fiberType") == "APOGEE") & (F.col("fiberId") > 0)
            & (ra >= 0) & (dec > -999) & ~F.isnan(ra) & ~F.isnan(dec)
            & ra.isNotNull() & dec.isNotNull())


def _star_positions(catalog: DataFrame, catalogues=SKY_CATALOGUES) -> DataFrame:
    return (catalog.where(F.col("catalogue").isin(*catalogues))
            .select(F.col("catalogue"), F.col("source_id"),
                    F.col("ra").alias("star_ra"), F.col("dec").alias("star_dec"),
                    F.coalesce("pmra", F.lit(0.0)).alias("pmra"),
                    F.coalesce("pmdec", F.lit(0.0)).alias("pmdec"),
                    F.col("ref_epoch")))


def _moved(col_ra: Column, col_dec: Column, pmra: Column, pmdec: Column, dt: Column):
    """Linear proper motion over ``dt`` years (pmra already includes cos dec)."""
    mas = 1.0 / 3.6e6
    dec = col_dec + pmdec * F.lit(mas) * dt
    ra = col_ra + pmra * F.lit(mas) * dt / F.cos(F.radians(col_dec))
    return ra, dec


def star_classes(stars: DataFrame) -> DataFrame:
    """``stars`` with the ``decade`` of their position and their class of ``speed``."""
    # Never less than the distance moved in a year, also near the poles.
    speed = F.abs("pmdec") + F.abs("pmra") / F.cos(F.radians("star_dec"))
    above = F.ceil(F.log(speed / SLOW_MAS) / math.log(SPEED_STEP))
    return stars.withColumns({"decade": F.floor(F.col("ref_epoch") / 10).cast("int"),
                              "speed": F.greatest(F.coalesce(above, F.lit(0)), F.lit(0)).cast("int")})


def blocked_candidates(candidates: DataFrame, catalog: DataFrame,
                       radius_arcsec: float = SKY_RADIUS_ARCSEC) -> DataFrame:
    """Candidate keys with a star within the radius at the file's epoch.

    A candidate is compared with each class of stars by itself, within the
    radius and the way that stars of the class can have moved by its epoch;
    then the stars are moved there for the exact test.  So a fast star widens
    the search for its class alone, and an odd epoch that of its own file.
    """
    stars = star_classes(_star_positions(catalog))
    radius = radius_arcsec * ARCSEC
    # A few dozen rows: speeds and decades, not stars.
    classes = [tuple(r) for r in stars.select("decade", "speed").distinct().collect()]
    if not classes:
        return candidates.select(*FIBER_KEY).limit(0)
    listed = F.array(*[F.struct(F.lit(d).alias("decade"), F.lit(v).alias("speed")) for d, v in classes])
    start = F.col("decade") * 10
    years = F.greatest(F.abs(F.col("epoch") - start), F.abs(F.col("epoch") - start - 10))
    reach = F.lit(radius) + F.lit(SLOW_MAS / 3.6e6) * F.pow(F.lit(SPEED_STEP), F.col("speed")) * years
    probes = with_levels_touched(
        candidates.select(*FIBER_KEY, "ra", "dec", "epoch", F.inline(listed)), "ra", "dec", reach, 2 * radius)

    levels = probes.select("decade", "speed", "_level").distinct()
    placed = with_level_cells(stars.join(F.broadcast(levels), ["decade", "speed"]), "star_ra", "star_dec", 2 * radius)
    pairs = probes.join(placed, ["decade", "speed", "_level", "_cx", "_cy", "_cz"])
    moved = _moved(F.col("star_ra"), F.col("star_dec"), F.col("pmra"), F.col("pmdec"), F.col("epoch") - F.col("ref_epoch"))
    return (pairs.where(separation_deg(F.col("ra"), F.col("dec"), *moved) <= F.lit(radius))
            .select(*FIBER_KEY).distinct())


def assign_sky(fibers: DataFrame, files: DataFrame, catalog: DataFrame,
               radius_arcsec: float = SKY_RADIUS_ARCSEC) -> DataFrame:
    """Sky-enriched rows of the given files.

    ``files`` holds (configuration_id, flavour, header) of the files to
    enrich; every fibre row of those files is returned with the output
    flavour.  Valid skies are relabelled; ``sky_valid`` is NULL for
    non-candidates and for every row of a file without an epoch.
    """
    file_epoch = files.select(*FILE_KEY, epoch_year(F.col("header")).alias("epoch"))
    rows = fibers.join(file_epoch, FILE_KEY)
    cand = is_candidate() & F.col("epoch").isNotNull()
    candidates = rows.where(cand)
    blocked = blocked_candidates(candidates, catalog, radius_arcsec).withColumn("_blocked",
                                                                                 F.lit(True))
    out = (rows.join(blocked, FIBER_KEY, "left")
           .withColumn("sky_valid", F.when(cand, F.col("_blocked").isNull())))
    valid = F.coalesce(F.col("sky_valid"), F.lit(False))
    out = out.withColumns({c: F.when(valid, F.lit(v)).otherwise(F.col(c))
                           for c, v in SKY_LABELS.items()})
    return (out.withColumn("flavour", output_flavour(F.col("flavour")))
            .select(*OUTPUT_COLUMNS))


def sky_rejects(files: DataFrame) -> DataFrame:
    """Files that cannot be checked against the catalogues (no epoch)."""
    return (files.where(epoch_year(F.col("header")).isNull())
            .select("path", *FILE_KEY, F.lit("no epoch").alias("reason")))


def fiber_yield(enriched: DataFrame, files: DataFrame) -> DataFrame:
    """Per output file: candidates, valid skies, and whether it lacked an epoch."""
    no_epoch = files.select(output_flavour(F.col("flavour")).alias("flavour"),
                            "configuration_id",
                            epoch_year(F.col("header")).isNull().alias("no_epoch"))
    return (enriched.groupBy("obs", *FILE_KEY)
            .agg(F.count_if(is_candidate()).alias("n_candidates"),
                 F.count_if(F.col("sky_valid")).alias("n_valid"))
            .join(no_epoch, FILE_KEY)
            .select("obs", "configuration_id", "flavour", "n_candidates", "n_valid", "no_epoch"))


def resolve_parents(headers: DataFrame) -> DataFrame:
    """Which configuration's fibres and header each file should use (one hop)."""
    parent = as_long(exact_card(F.col("header"), "parent_configuration"))
    files = headers.select("path", *FILE_KEY, parent.alias("parent"))
    existing = headers.select(F.col("configuration_id").alias("parent"), "flavour",
                              F.lit(True).alias("_exists")).distinct()
    used = (F.col("parent") > 0) & F.col("_exists").isNotNull()
    return (files.join(existing, ["parent", "flavour"], "left")
            .select("path", "configuration_id", "flavour", "parent",
                    F.when(used, F.col("parent")).otherwise(F.col("configuration_id"))
                    .alias("resolved_id"),
                    F.coalesce(used, F.lit(False)).alias("used_parent")))


_LONG_RE = r"^[+-]?[0-9]+$"
_DOUBLE_RE = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[nN][aA][nN])$"


def _trimmed(value: Column) -> Column:
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def header_kinds(headers: DataFrame) -> DataFrame:
    """``key`` and ``type`` of every header key over all files.

    A key is ``long`` when every value is a whole number fitting 64 bits,
    else ``double`` when every value is a decimal number (or NaN), else
    ``string``.
    """
    v = _trimmed(F.col("value"))
    kinds = headers.select(F.explode("header").alias("key", "value")).groupBy("key").agg(
        F.bool_and(v.rlike(_LONG_RE) & v.try_cast("long").isNotNull()).alias("is_long"),
        F.bool_and(v.rlike(_DOUBLE_RE) & (F.abs(v.try_cast("double")) < float("inf")) | v.rlike(r"^[+-]?[nN][aA][nN]$"))
        .alias("is_double"))
    return kinds.select("key", F.when(F.col("is_long"), F.lit("long")).when(F.col("is_double"), F.lit("double"))
                        .otherwise(F.lit("string")).alias("type"))


def typed_headers(headers: DataFrame) -> DataFrame:
    """Each header value typed by its key's type over all files (:func:`header_kinds`)."""
    pairs, v = headers.select("path", F.explode("header").alias("key", "value")), _trimmed(F.col("value"))
    return (pairs.join(header_kinds(headers), "key")
            .select("path", "key", "type",
                    F.when(F.col("type") == "long", v.try_cast("long")).alias("value_long"),
                    F.when(F.col("type") == "double", v.try_cast("double")).alias("value_double"),
                    F.when(F.col("type") == "string", F.col("value")).alias("value_string")))


def header_columns(headers: DataFrame, taken: Sequence[str] = ()) -> DataFrame:
    """``headers`` with a typed column for each header key instead of the map.

    Names are compared without case, as Spark does; one that is ``taken`` or
    already there gets the prefix ``hdr_``, until it is free.
    """
    used = {c.lower() for c in [*taken, *headers.columns]}
    columns = []
    for key, kind in sorted(map(tuple, header_kinds(headers).collect())):     # one row for each column
        value, name = exact_card(F.col("header"), key), key
        while name.lower() in used:
            name = f"hdr_{name}"
        used.add(name.lower())
        columns.append((value if kind == "string" else _trimmed(value).try_cast(kind)).alias(name))
    return headers.select(*[c for c in headers.columns if c != "header"], *columns)


def fiber_counts(fibers: DataFrame) -> DataFrame:
    ra, dec = F.col("ra"), F.col("dec")
    bad = F.isnan(ra) | F.isnan(dec) | (ra < 0) | (dec <= -999)
    return fibers.groupBy("configuration_id", "flavour", "fiberType").agg(
        F.first("obs").alias("obs"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("assigned") == 1).alias("n_assigned"),
        F.count_if(F.col("on_target") == 1).alias("n_on_target"),
        F.count_if(bad).alias("n_bad_position"),
        F.count_if(F.col("fiberId") <= 0).alias("n_no_fiber"),
    ).select("obs", "configuration_id", "flavour", "fiberType", "n", "n_assigned",
             "n_on_target", "n_bad_position", "n_no_fiber")


def revisits(headers: DataFrame) -> DataFrame:
    h = F.col("header")
    plain = (headers.where(F.col("flavour") == "")
             .select("obs", "configuration_id",
                     as_long(exact_card(h, "field_id")).alias("field_id"),
                     as_long(exact_card(h, "MJD")).alias("mjd"))
             .where(F.col("field_id").isNotNull() & F.col("mjd").isNotNull()))
    return plain.groupBy("obs", "field_id").agg(
        F.count_distinct("configuration_id").alias("n_configurations"),
        F.count_distinct("mjd").alias("n_nights"),
        F.min("mjd").alias("first_night"), F.max("mjd").alias("last_night"))


# Queries over an archive folder --------------------------------------------

def summary_inputs(spark: SparkSession, data_dir: str):
    headers = read_table(spark, data_dir, "summary_headers")
    fibers = read_table(spark, data_dir, "fibermap")
    catalog = read_table(spark, data_dir, "star_catalog",
                         ["catalogue", "source_id", "ra", "dec", "pmra", "pmdec", "ref_epoch"])
    return headers, fibers, catalog


def assign_sky_fibers(spark: SparkSession, data_dir: str) -> DataFrame:
    headers, fibers, catalog = summary_inputs(spark, data_dir)
    return assign_sky(fibers, pending_files(headers), catalog)


def sky_fiber_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    headers, fibers, catalog = summary_inputs(spark, data_dir)
    files = pending_files(headers)
    return fiber_yield(assign_sky(fibers, files, catalog), files)


def pending_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = read_table(spark, data_dir, "summary_headers")
    return pending_files(headers).select("path", "obs", "configuration_id", "flavour", "out_path")


def typed_summary_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_headers(read_table(spark, data_dir, "summary_headers"))


def resolve_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_parents(read_table(spark, data_dir, "summary_headers"))


def configuration_fiber_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiber_counts(read_table(spark, data_dir, "fibermap"))


def field_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisits(read_table(spark, data_dir, "summary_headers"))


# Reruns ---------------------------------------------------------------------

_NAME = r"confSummary(F?)-([0-9]+)\.par$"


class UnknownSummary(ValueError):
    """A listed summary file name has no file in the archive."""


def resolve_names(names: DataFrame) -> DataFrame:
    """File names (plain or F flavour, optionally site-prefixed paths) to keys.

    Ids at or above 1,000,000 belong to lco, else apo.
    """
    name = F.col("name")
    cid = F.regexp_extract(name, _NAME, 2)
    return (names.select(name,
                         F.when(cid != "", cid.cast("long")).alias("configuration_id"),
                         F.regexp_extract(name, _NAME, 1).alias("flavour"))
            .withColumn("obs", F.when(F.col("configuration_id") >= 1_000_000, F.lit("lco"))
                        .otherwise(F.lit("apo"))))


def rerun(names: DataFrame, headers: DataFrame, fibers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sky-enriched rows for the listed files, pending or not.

    Raises :class:`UnknownSummary` (before anything is written) when a name
    matches no summary file.  Repeated names count once.
    """
    keys = resolve_names(names)
    files = headers.where(F.col("flavour").isin("", "F"))
    unknown = keys.join(files, FILE_KEY, "left_anti").limit(5).collect()
    if unknown:
        raise UnknownSummary(f"no such summary files: {[r.name for r in unknown]}")
    listed = files.join(keys.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi")
    return assign_sky(fibers, listed, catalog)


def rerun_into(names: DataFrame, headers: DataFrame, fibers: DataFrame, catalog: DataFrame,
               path: str) -> DataFrame:
    """Recompute the listed files first, then replace only their outputs."""
    from obsops.sinks.partitions import replace_summaries

    rows = rerun(names, headers, fibers, catalog).checkpoint(eager=True)
    files = rows.select("obs", "configuration_id", "flavour").distinct()
    replace_summaries(rows, files, path)
    return rows
