"""The single steps of the larger jobs, each run on its own over an archive.

Every function here takes ``(spark, data_dir)`` and returns one
intermediate table of a job — parsed log lines, matched sensors, idle
fibres, merged camera headers, companion file names and so on — computed
over the whole archive tables with the same operators the jobs use.  They
make each step inspectable and reusable on its own (for example to audit
which sensor pattern a line matched, or which frames an exposure used).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsops.functions.headers import as_long, exact_card, upper_keys
from obsops.functions.time import mjd_from_timestamp
from obsops.operators.guiding import (
    FRAME_KEY,
    camera_cards,
    detection_counts,
    merge_cameras,
    segment_fields as number_fields,
)
from obsops.operators.telemetry import (
    LOAD_STRIDE,
    flat_rules,
    calibrate,
    parse_lines,
    stride_positions,
)
from obsops.operators.zeropoint import (
    IMAGE_KEY,
    image_zeropoints,
    project_detections as projected,
    wcs_solutions,
)
from obsops.plans import guiding, plates, retention, summaries, telemetry
from obsops.session import scratch_path
from obsops.sources.tables import read_table

# Telemetry ------------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.distinct_lines(read_table(spark, data_dir, "telemetry_lines"))


def _well_formed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(_lines(spark, data_dir)).where("well_formed")


def scan_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct log line split into its whitespace-separated fields."""
    f = F.col("fields")
    return (parse_lines(_lines(spark, data_dir))
            .select("obs", "path", "line_no", F.size(f).alias("n_fields"),
                    F.try_element_at(f, F.lit(1)).alias("date"),
                    F.try_element_at(f, F.lit(2)).alias("time"),
                    F.try_element_at(f, F.lit(5)).alias("sensor"),
                    F.try_element_at(f, F.lit(6)).alias("value")))


def well_formed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with exactly six fields, the only ones the loader reads."""
    return _well_formed(spark, data_dir).select("obs", "path", "line_no", "line")


def stride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The well-formed lines the loader keeps: positions 0, 30, 60, ... per file."""
    numbered = stride_positions(_well_formed(spark, data_dir).select("obs", "path", "line_no"),
                                ["path"], "line_no", position_col="pos")
    return (numbered.where(F.col("pos") % F.lit(LOAD_STRIDE) == 0)
            .select("obs", "path", "line_no", "pos"))


def with_mjd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well-formed line's time as a UTC instant and a fractional MJD."""
    return (_well_formed(spark, data_dir)
            .select("obs", "path", "line_no", "ts", mjd_from_timestamp(F.col("ts")).alias("mjd")))


def _patterns() -> Column:
    return F.array(*[F.lit(rule[1]) for rule in flat_rules()])


def match_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines whose sensor contains a site pattern, with the winner."""
    cal = calibrate(_well_formed(spark, data_dir)).where(F.col("rank").isNotNull())
    return cal.select("obs", "path", "line_no", "sensor",
                      F.try_element_at(_patterns(), F.col("rank") + 1).alias("pattern"),
                      "quantity")


def calibrate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matched well-formed line (no thinning) as a physical quantity."""
    cal = calibrate(_well_formed(spark, data_dir))
    return (cal.where(F.col("rank").isNotNull() & F.col("raw").isNotNull()
                      & F.col("mjd").isNotNull())
            .select("obs", "path", "line_no", "quantity", "mjd", "raw", "cal"))


# Configuration summaries ----------------------------------------------------


def _summary_inputs(spark: SparkSession, data_dir: str):
    headers, fibers, catalog = summaries.summary_inputs(spark, data_dir)
    inputs = headers.where(F.col("flavour").isin("", "F"))
    return inputs, fibers, catalog


def scan_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fibre rows with their file's path, header and typed header values."""
    headers = read_table(spark, data_dir, "summary_headers")
    h = F.col("header")
    typed = headers.select(
        "path", *summaries.FILE_KEY, "header",
        as_long(exact_card(h, "design_id")).alias("design_id"),
        as_long(exact_card(h, "field_id")).alias("field_id"),
        as_long(exact_card(h, "MJD")).alias("mjd"),
        summaries.epoch_year(h).alias("epoch"))
    return read_table(spark, data_dir, "fibermap").join(typed, summaries.FILE_KEY)


def unassigned_fibers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle APOGEE fibres with a usable position: the sky candidates."""
    return (read_table(spark, data_dir, "fibermap").where(summaries.is_candidate())
            .select("obs", *summaries.FIBER_KEY, "fiberId", "ra", "dec"))


def validate_skies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sky candidates of every plain and F file, clear of all star catalogues?"""
    files, fibers, catalog = _summary_inputs(spark, data_dir)
    epochs = files.select(*summaries.FILE_KEY,
                          summaries.epoch_year(F.col("header")).alias("epoch"))
    cand = (fibers.join(epochs, summaries.FILE_KEY)
            .where(summaries.is_candidate() & F.col("epoch").isNotNull()))
    blocked = (summaries.blocked_candidates(cand, catalog)
               .withColumn("_blocked", F.lit(True)))
    return (cand.join(blocked, summaries.FIBER_KEY, "left")
            .select("obs", *summaries.FIBER_KEY, "ra", "dec", "epoch",
                    F.col("_blocked").isNull().alias("sky_valid")))


def patch_fibermap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plain and F file's fibres with valid skies relabelled, pending or not."""
    files, fibers, catalog = _summary_inputs(spark, data_dir)
    return summaries.assign_sky(fibers, files, catalog)


def relabel_skies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fibres given sky labels, with the labels they now carry."""
    return (patch_fibermap(spark, data_dir).where(F.col("sky_valid"))
            .select("obs", *summaries.FIBER_KEY, "firstcarton", "program", "category"))


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's fibres numbered in (positionerId, fiberType) order.

    The window covers one file (a few thousand fibres at most).
    """
    w = Window.partitionBy(*summaries.FILE_KEY).orderBy("positionerId", "fiberType")
    return (read_table(spark, data_dir, "fibermap", summaries.FIBER_KEY)
            .withColumn("row_no", F.row_number().over(w).cast("int")))


def summary_path(obs: Column, cid: Column, flavour: Column) -> Column:
    """``<obs>/summary_files/<NNN>XXX/<NNNN>XX/confSummary<flavour>-<id>.par``.

    The id is zero-padded to at least six digits before the last three (two)
    digits are replaced by ``XXX`` (``XX``).
    """
    padded = F.format_string("%06d", cid)
    return F.format_string("%s/summary_files/%s/%s/confSummary%s-%d.par", obs,
                           F.regexp_replace(padded, "...$", "XXX"),
                           F.regexp_replace(padded, "..$", "XX"), flavour, cid)


def resolve_summary_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each summary file's expected location, and its S/FS companion's."""
    headers = read_table(spark, data_dir, "summary_headers",
                         ["path", "configuration_id", "flavour"])
    cid = F.col("configuration_id")
    site = F.when(cid >= 1_000_000, F.lit("lco")).otherwise(F.lit("apo"))
    out = summaries.output_flavour(F.col("flavour"))
    existing = headers.select(F.col("path").alias("companion_path"),
                              F.lit(True).alias("companion_exists"))
    resolved = headers.select(
        "path", "configuration_id", "flavour", site.alias("obs"),
        summary_path(site, cid, F.col("flavour")).alias("expected_path"),
        F.when(F.col("flavour").isin("", "F"), summary_path(site, cid, out))
        .alias("companion_path"))
    return (resolved.join(existing, "companion_path", "left")
            .select("path", "configuration_id", "flavour", "obs", "expected_path",
                    (F.col("expected_path") == F.col("path")).alias("in_place"),
                    "companion_path",
                    F.coalesce("companion_exists", F.lit(False)).alias("companion_exists")))


def write_summary_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sky-enriched pending files as Parquet and read them back.

    Each fibre row carries its file's header, a typed column for each key; the
    dataset is partitioned by site and by thousands of configuration ids,
    below the session's shared checkpoint folder.
    """
    headers, fibers, catalog = summaries.summary_inputs(spark, data_dir)
    pending = summaries.pending_files(headers)
    rows = summaries.assign_sky(fibers, pending, catalog)
    header = summaries.header_columns(pending.select(
        "configuration_id", summaries.output_flavour(F.col("flavour")).alias("flavour"), "header"),
        [*rows.columns, "bucket"])
    out = (rows.join(header, summaries.FILE_KEY)
           .withColumn("bucket", F.floor(F.col("configuration_id") / 1000).cast("long")))
    path = scratch_path(spark, "summary-parquet")
    (out.repartition("obs", "bucket").sortWithinPartitions(*summaries.FIBER_KEY)
     .write.partitionBy("obs", "bucket").parquet(path))
    return spark.read.parquet(path)


# Plates ---------------------------------------------------------------------


def spectrograph_fibers(spark: SparkSession, data_dir: str, specid: int = 2) -> DataFrame:
    """One spectrograph's fibres (id 2 infrared, 1 optical, 0 guide) with a fibre."""
    return (read_table(spark, data_dir, "fibermap")
            .where((F.col("spectrographId") == specid) & (F.col("fiberId") > 0))
            .select("obs", *summaries.FIBER_KEY, "fiberId", "spectrographId", "ra", "dec",
                    "category", "mag"))


def classify_fibers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sky and standard flags for configuration fibres and plate holes."""
    conf = read_table(spark, data_dir, "fibermap").select(
        F.lit("configuration").alias("source"), F.col("configuration_id").alias("id"),
        "flavour", F.col("positionerId").alias("position"), "fiberType",
        (F.col("category") == "sky_boss").alias("is_sky"),
        F.col("category").contains("standard").alias("is_standard"))
    plate = read_table(spark, data_dir, "plugmap").select(
        F.lit("plate").alias("source"), F.col("plateId").cast("long").alias("id"),
        F.lit(None).cast("string").alias("flavour"), F.col("row_no").alias("position"),
        F.col("holeType").alias("fiberType"),
        (F.col("objType") == "SKY").alias("is_sky"),
        F.col("objType").contains("STD").alias("is_standard"))
    return conf.unionByName(plate)


def synthetic_gri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optical fibres of bright stars (G < 15) with g, r, i from Gaia colours."""
    f = read_table(spark, data_dir, "fibermap")
    bright = f.where((F.col("spectrographId") == 1)
                     & (F.col("gaia_g_mag") < plates.SYNTHETIC_G_LIMIT))
    return bright.select("obs", *summaries.FIBER_KEY, "gaia_g_mag", "bp_mag", "rp_mag",
                         F.col("mag").alias("catalogue_mag"),
                         plates.synthetic_gri(F.col("mag"), F.col("gaia_g_mag"),
                                              F.col("bp_mag"), F.col("rp_mag")).alias("mag"))


def object_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate-era guide frames of science targets (IMAGETYP contains ``object``)."""
    return plates.object_frames(read_table(spark, data_dir, "plate_frames"))


def usable_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe of an object frame: usable for guide RMS, for seeing?"""
    frames, probes, _ = plates.plate_inputs(spark, data_dir)
    obj = plates.object_frames(frames).select(*FRAME_KEY)
    return (probes.join(obj, FRAME_KEY, "left_semi")
            .select(*FRAME_KEY, "slot", plates.usable_for_rms().alias("usable_rms"),
                    plates.usable_for_seeing().alias("usable_seeing")))


def attach_guide_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object frame's guide holes from its plug map, by probe slot."""
    frames, _, plugmap = plates.plate_inputs(spark, data_dir)
    keyed = plates.frame_plugid(plates.object_frames(frames)).select(*FRAME_KEY, "plugid")
    return keyed.join(plates.guide_holes(plugmap), "plugid")


def _plate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return plates.plate_frame_rollup(*plates.plate_inputs(spark, data_dir), drop_last=False)


def guide_rms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object frame: guide RMS in arcsec over usable probes (0 if none)."""
    return _plate_frames(spark, data_dir).select(*FRAME_KEY, "gdrms")


def seeing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object frame: median and mean FWHM of usable in-focus probes."""
    return _plate_frames(spark, data_dir).select(*FRAME_KEY, "fwhm_median", "fwhm_mean")


def pack_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object frame: every probe measure as a 17-slot vector."""
    return _plate_frames(spark, data_dir).select(*FRAME_KEY, *plates.PROBE_MEASURES)


def probe_zeropoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object frame: guide star magnitude minus measured magnitude, per slot."""
    return _plate_frames(spark, data_dir).select(*FRAME_KEY, "zero")


def plate_frame_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object frame: time, cartridge, header seeing and airmass (-1 if absent)."""
    return _plate_frames(spark, data_dir).select(*FRAME_KEY, "date_obs", "mjd", "cartid",
                                                 "seeing", "airmass")


# Guide cameras --------------------------------------------------------------


def scan_fits_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each camera image's header with upper-case card names.

    Where a card appears in two spellings the first one is kept, as card
    lookups do.  Runs row by row, without a shuffle.
    """
    return (read_table(spark, data_dir, "camera_frames")
            .select(*IMAGE_KEY, upper_keys(F.col("header")).alias("header")))


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_cameras(camera_cards(guiding.camera_table(spark, data_dir)),
                         detection_counts(guiding.detection_table(spark, data_dir)))


def merge_camera_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per frame (last included), each card from the highest camera."""
    keep = [c for c in guiding.ROLLUP_COLUMNS if c not in ("nstars", "fwhm")]
    return _merged(spark, data_dir).select(*keep)


def pivot_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame: the six cameras' FWHM and detection counts (0 if absent)."""
    return _merged(spark, data_dir).select(*FRAME_KEY, "fwhm", "nstars")


def segment_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame: its pointing field number and whether it opens the field."""
    merged = merge_cameras(camera_cards(guiding.camera_table(spark, data_dir), with_pointing=False),
                           detection_counts(guiding.detection_table(spark, data_dir)),
                           with_pointing=False, with_field_inputs=True)
    return number_fields(merged)


def photometric_zeropoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera-2 zero point of every frame (10 < G < 17); frames without one are absent."""
    cams = guiding.camera_table(spark, data_dir)
    frames = cams.select(*FRAME_KEY).distinct()
    return image_zeropoints(frames, cams, guiding.detection_table(spark, data_dir),
                            guiding.gaia_table(spark, data_dir), *guiding.ROLLUP_G_RANGE)


def project_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sky position of every detection on an image with a WCS."""
    cams = guiding.camera_table(spark, data_dir)
    return (projected(guiding.detection_table(spark, data_dir), wcs_solutions(cams))
            .select(*IMAGE_KEY, "row_no", "x", "y", "ra", "dec"))


def instrumental_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """-2.5 log10(flux) of every detection; NULL where the flux is not positive."""
    flux = F.col("flux")
    return (guiding.detection_table(spark, data_dir)
            .select(*IMAGE_KEY, "row_no", "flux",
                    (F.lit(-2.5) * F.log10(F.when(flux > 0, flux))).alias("inst_mag")))


def _exposure_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return guiding.exposure_frames(spark, data_dir)


def frames_in_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guide frames taken strictly inside each exposure."""
    return _exposure_frames(spark, data_dir).where(F.col("inside"))


def nearest_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """For exposures with no frame inside, the frame nearest their start."""
    return _exposure_frames(spark, data_dir).where(~F.col("inside"))


def distinct_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct guide frames of each night, with their number of cameras."""
    return (read_table(spark, data_dir, "camera_frames", [*FRAME_KEY, "camera"])
            .groupBy(*FRAME_KEY).agg(F.count(F.lit(1)).alias("n_cameras")))


# Guide data before this night are plate-era frames.
PLATE_ERA_END = 59500
# From this night the astrometry files drop the ``proc-`` prefix and ``.fits``.
WCS_RENAME_NIGHT = 59626
# Plates from this id on have catalogue magnitude corrections.
CORRECTED_PLATE_MIN = 15000


def resolve_companion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The companion files each image and plate needs, relative to their roots.

    Camera images: the astrometric solution (``wcs``).  Plates: plug map,
    sorted plate holes, and magnitude corrections from plate 15000 on.
    """
    cams = read_table(spark, data_dir, "camera_frames",
                      ["obs", "night", "indx", "camera", "suffix"])
    night, indx, cam, sfx = F.col("night"), F.col("indx"), F.col("camera"), F.col("suffix")
    wcs = (F.when(night < WCS_RENAME_NIGHT,
                  F.format_string("%d/astrometry/proc-gimg-gfa%d%s-%04d.fits.wcs",
                                  night, cam, sfx, indx))
           .otherwise(F.format_string("%d/astrometry/gimg-gfa%d%s-%04d.wcs",
                                      night, cam, sfx, indx)))
    era = F.when(night < PLATE_ERA_END, F.lit("plate")).otherwise(F.lit("camera"))
    image_rows = cams.select(F.lit("wcs").alias("kind"), "obs", "night", "indx", "camera",
                             F.lit(None).cast("string").alias("plugid"),
                             F.lit(None).cast("int").alias("plateId"), era.alias("era"),
                             wcs.alias("path"))
    plugs = (read_table(spark, data_dir, "plugmap", ["plugid", "plateId", "designid"])
             .dropDuplicates(["plugid"]))
    plug_night = F.split_part(F.col("plugid"), F.lit("-"), F.lit(3))
    plate = F.col("plateId")
    files = F.array(
        F.struct(F.lit("plugmap").alias("kind"),
                 F.format_string("%s/%s.par", plug_night, F.col("plugid")).alias("path")),
        F.struct(F.lit("holes").alias("kind"),
                 F.format_string("plates/%04dXX/%06d/plateHolesSorted-%06d.par",
                                 F.floor(plate / 100).cast("int"), plate, plate).alias("path")),
        F.struct(F.lit("corrections").alias("kind"),
                 F.when(plate >= CORRECTED_PLATE_MIN,
                        F.format_string("catfiles/Corrected_values_plate%d_design%d.fits",
                                        plate, F.col("designid"))).alias("path")))
    plate_rows = (plugs.select("plugid", "plateId", F.inline(files))
                  .where(F.col("path").isNotNull())
                  .select("kind", F.lit(None).cast("string").alias("obs"),
                          plug_night.cast("int").alias("night"),
                          F.lit(None).cast("long").alias("indx"),
                          F.lit(None).cast("int").alias("camera"), "plugid", "plateId",
                          F.lit("plate").alias("era"), "path"))
    return image_rows.unionByName(plate_rows)


# Archive retention ------------------------------------------------------------


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files")


def parse_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive chip files split into night, prefix, chip and exposure number."""
    return retention.chip_files(_archive(spark, data_dir)).select(
        "obs", "path", "night", "prefix", "chip", "expnum")


def retention_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per night directory: its age at the listing's time and whether it lies
    strictly inside the site's retention window."""
    files = _archive(spark, data_dir)
    as_of = retention.listing_time(files)
    nights = (retention.chip_files(files).groupBy("obs", "night")
              .agg(F.max("dir_mtime").alias("dir_mtime")))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("dir_mtime")) / F.lit(
        86400e6)
    return nights.select("obs", "night", "dir_mtime", age.alias("age_days"),
                         F.coalesce(retention.in_window(as_of), F.lit(False)).alias("in_window"))


def complete_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures with all three chip files, whatever their age."""
    return retention.complete_exposures(retention.chip_files(_archive(spark, data_dir)))


def cleanup_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven derived paths of every complete exposure, whatever its age."""
    return retention.manifest(complete_exposures(spark, data_dir))


# Header fixes -------------------------------------------------------------------


def scan_header_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All header-fix rules as written, with the site name lower-cased."""
    return (read_table(spark, data_dir, "header_fixes")
            .select(F.lower(F.trim("obs")).alias("obs"), "night", "row_no", "fileroot",
                    "keyword", "value"))
