"""Guide-camera jobs: nightly roll-ups, zero points, exposures and checks.

Frames are keyed by (obs, night, indx).  The roll-up merges the six camera
headers of a frame; the zero-point roll-up adds a photometric zero point
measured on the first frame of each pointing field and carried over it.
Each night's last frame is left out of the roll-ups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsops.functions.headers import as_double, card
from obsops.functions.sky import ARCSEC
from obsops.functions.stats import not_nan
from obsops.functions.time import mjd_from_text
from obsops.operators.guiding import (
    FRAME_KEY,
    N_CAMERAS,
    camera_cards,
    detection_counts,
    drop_last_frame,
    merge_cameras,
    segment_fields,
)
from obsops.operators.keyed import group_offsets
from obsops.operators.spatial import pairs_within
from obsops.operators.zeropoint import (
    IMAGE_KEY,
    gaia_stars,
    image_zeropoints,
    matched_detections,
    project_detections,
    wcs_solutions,
)
from obsops.session import checkpoint_root
from obsops.sources.tables import read_table

ROLLUP_COLUMNS = ["obs", "night", "indx", "date_obs", "mjd", "ra", "dec", "az", "alt", "ipa",
                  "focus", "gdrms", "dRA", "dDec", "dRot", "dScale", "corrRA", "corrDec",
                  "corrRot", "corrScale", "nstars", "fwhm"]
ZP_ROLLUP_COLUMNS = [c for c in ROLLUP_COLUMNS if c not in ("az", "alt", "ipa", "focus")] + [
    "zeropoint"]
CONE_RADIUS_DEG = 0.1
# Catalogue magnitude windows for zero points: roll-ups and exposure throughput.
ROLLUP_G_RANGE = (10.0, 17.0)
THROUGHPUT_G_RANGE = (13.0, 17.0)


def rollup(cameras: DataFrame, detections: DataFrame, drop_last: bool = True) -> DataFrame:
    """One row per frame with pointing, guiding offsets and per-camera values."""
    frames = merge_cameras(camera_cards(cameras), detection_counts(detections))
    if drop_last:
        frames = drop_last_frame(frames, cameras.select(*FRAME_KEY))
    return frames.select(*ROLLUP_COLUMNS)


def field_state(cameras: DataFrame, detections: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every frame (last included) with its field number and field zero point.

    Field 0 holds frames before the night's first field test; its zero point
    is NULL, as is a field whose first frame gave no zero point.
    """
    merged = merge_cameras(camera_cards(cameras, with_pointing=False),
                           detection_counts(detections), with_pointing=False,
                           with_field_inputs=True)
    # The numbered frames feed both the first-frame zero points and the
    # result; a reliable checkpoint (in the shared checkpoint folder) merges
    # the headers and runs the per-night segmentation once.
    checkpoint_root(cameras.sparkSession)
    framed = merged.join(segment_fields(merged), FRAME_KEY).checkpoint(eager=True)
    firsts = framed.where("field_start").select(*FRAME_KEY, "field_no")
    zps = image_zeropoints(firsts, cameras, detections, catalog, *ROLLUP_G_RANGE)
    field_zp = (firsts.join(zps, FRAME_KEY, "left")
                .select("obs", "night", "field_no", "zeropoint"))
    return (framed.join(field_zp, ["obs", "night", "field_no"], "left")
            .withColumn("zeropoint", F.col("zeropoint").cast("float")))


def rollup_with_zeropoint(cameras: DataFrame, detections: DataFrame, catalog: DataFrame,
                          drop_last: bool = True) -> DataFrame:
    frames = field_state(cameras, detections, catalog)
    if drop_last:
        frames = drop_last_frame(frames, cameras.select(*FRAME_KEY))
    return frames.select(*ZP_ROLLUP_COLUMNS, "field_no")


def fwhm_median(fwhm) -> F.Column:
    """Median of six slots, zeros included: mean of the 3rd and 4th smallest."""
    s = F.array_sort(fwhm)
    return ((s[2] + s[3]) / F.lit(2.0)).cast("float")


def guider_points(frames: DataFrame) -> DataFrame:
    return frames.select("obs", "night", "indx", "mjd", "gdrms", "dRA", "dDec", "dScale",
                         fwhm_median(F.col("fwhm")).alias("fwhm_median"))


def fwhm_by_night(cameras: DataFrame) -> DataFrame:
    v = as_double(card(F.col("header"), "FWHM"))
    good = cameras.withColumn("_f", v).where(
        F.col("_f").isNotNull() & ~F.isnan("_f") & (F.col("_f") > 0)
        & (F.col("_f") != float("inf")))
    return good.groupBy("obs", "night", "camera").agg(
        F.count(F.lit(1)).alias("n"), F.median("_f").alias("median_fwhm"))


def focus_trend(cameras: DataFrame) -> DataFrame:
    """Per night and camera: how the focus moved and how FWHM followed it.

    Uses each camera row's own FOCUS, FWHM and DATE-OBS cards (keys in any
    case).  Rows without a finite focus or a readable time are left out.
    ``focus_drift_per_hour`` is the least-squares slope of focus against
    hours since the start of the night's MJD; ``focus_fwhm_corr`` is the
    Pearson correlation over rows that also have a finite, positive FWHM.
    Both are NULL when their inputs do not vary.  Everything is a plain
    grouped aggregate, so it is combined map-side before the shuffle.
    """
    h = F.col("header")
    fwhm = not_nan(as_double(card(h, "FWHM")))
    rows = (cameras.select(
        "obs", "night", "camera", "indx",
        not_nan(as_double(card(h, "FOCUS"))).alias("focus"),
        ((mjd_from_text(card(h, "DATE-OBS")) - F.col("night")) * F.lit(24.0)).alias("hour"),
        F.when((fwhm > 0) & (fwhm != float("inf")), fwhm).alias("fwhm"))
        .where(F.col("focus").isNotNull() & (F.abs("focus") != float("inf"))
               & F.col("hour").isNotNull()))
    paired = F.col("fwhm").isNotNull()
    pf, pw = F.when(paired, F.col("focus")), F.col("fwhm")
    order = F.struct("hour", "indx")
    agg = rows.groupBy("obs", "night", "camera").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.min_by("focus", order).alias("focus_first"),
        F.max_by("focus", order).alias("focus_last"),
        F.min("focus").alias("focus_min"), F.max("focus").alias("focus_max"),
        F.when(F.min("hour") < F.max("hour"), F.regr_slope("focus", "hour"))
        .alias("focus_drift_per_hour"),
        F.count(pw).alias("n_fwhm"), F.avg(pw).alias("mean_fwhm"),
        F.when((F.min(pf) < F.max(pf)) & (F.min(pw) < F.max(pw)), F.corr(pf, pw))
        .alias("focus_fwhm_corr"))
    return agg.select("obs", "night", F.col("camera").cast("int"), "n_frames", "focus_first",
                      "focus_last", "focus_min", "focus_max", "focus_drift_per_hour",
                      "n_fwhm", "mean_fwhm", "focus_fwhm_corr")


def availability(cameras: DataFrame, detections: DataFrame) -> DataFrame:
    """Per night and camera 1-6: frames, frames with the camera, a WCS, stars."""
    frames = cameras.select(*FRAME_KEY).distinct()
    per_night = frames.groupBy("obs", "night").agg(F.count(F.lit(1)).alias("n_frames"))
    grid = per_night.withColumn("camera", F.explode(F.sequence(F.lit(1), F.lit(N_CAMERAS))))
    with_stars = detections.select(*IMAGE_KEY).distinct().withColumn("_stars", F.lit(True))
    present = (cameras.groupBy(*IMAGE_KEY)
               .agg(F.max(F.col("wcs").isNotNull()).alias("_wcs"))
               .join(with_stars, IMAGE_KEY, "left"))
    counts = present.groupBy("obs", "night", "camera").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if("_wcs").alias("n_wcs"),
        F.count_if(F.col("_stars").isNotNull()).alias("n_with_stars"))
    zero = F.lit(0).cast("long")
    return (grid.join(counts, ["obs", "night", "camera"], "left")
            .select("obs", "night", F.col("camera").cast("int"), "n_frames",
                    F.coalesce("n_present", zero).alias("n_present"),
                    F.coalesce("n_wcs", zero).alias("n_wcs"),
                    F.coalesce("n_with_stars", zero).alias("n_with_stars")))


def field_centres(cameras: DataFrame) -> DataFrame:
    w = wcs_solutions(cameras)
    return w.select(*IMAGE_KEY, F.col("CRVAL1").alias("ra"), F.col("CRVAL2").alias("dec"))


def cone(cameras: DataFrame, catalog: DataFrame, radius_deg: float = CONE_RADIUS_DEG) -> DataFrame:
    pairs = pairs_within(field_centres(cameras), gaia_stars(catalog, require_g=True), radius_deg)
    return pairs.select(*IMAGE_KEY, "source_id", (F.col("sep_deg") / F.lit(ARCSEC))
                        .alias("sep_arcsec"), F.col("g_mag").alias("phot_g_mean_mag"))


def crossmatch(cameras: DataFrame, detections: DataFrame, catalog: DataFrame) -> DataFrame:
    projected = project_detections(detections, wcs_solutions(cameras))
    matched = matched_detections(projected, gaia_stars(catalog))
    inst = F.lit(-2.5) * F.log10(F.when(F.col("flux") > 0, F.col("flux")))
    return matched.select(*IMAGE_KEY, "row_no", "ra", "dec", "source_id",
                          (F.col("sep_deg") / F.lit(ARCSEC)).alias("sep_arcsec"),
                          inst.alias("inst_mag"))


def star_brightness(cameras: DataFrame, detections: DataFrame, catalog: DataFrame, min_stars: int = 3) -> DataFrame:
    """Median magnitude and scatter of each guide star over all its images.

    An image's zero point is the median of G minus the instrumental magnitude
    over its matched stars of 10 < G < 17; images with fewer than
    ``min_stars`` of these are left out.
    """
    low, high = ROLLUP_G_RANGE
    matched = matched_detections(project_detections(detections, wcs_solutions(cameras)), gaia_stars(catalog))
    good = (matched.where((F.col("flux") > 0) & ~F.isnan("flux") & (F.col("g_mag") > low) & (F.col("g_mag") < high))
            .select(*IMAGE_KEY, "source_id", "g_mag", (F.lit(-2.5) * F.log10("flux")).alias("inst_mag")))
    images = (good.groupBy(*IMAGE_KEY).agg(F.count("*").alias("n"), F.median(F.col("g_mag") - F.col("inst_mag")).alias("zero"))
              .where(F.col("n") >= min_stars).drop("n"))
    mag = F.col("inst_mag") + F.col("zero")
    return good.join(images, IMAGE_KEY).groupBy("source_id").agg(
        F.first("g_mag").alias("phot_g_mean_mag"), F.count_distinct(*IMAGE_KEY).alias("n_images"),
        F.count("*").alias("n_matches"), F.round(F.median(mag), 4).alias("median_mag"),
        F.round(F.stddev_samp(mag), 4).alias("scatter"))


def match_rate(cameras: DataFrame, detections: DataFrame, catalog: DataFrame) -> DataFrame:
    with_wcs = wcs_solutions(cameras).select(*IMAGE_KEY)
    dets = detections.join(with_wcs, IMAGE_KEY, "left_semi")
    n_det = dets.groupBy(*IMAGE_KEY).agg(F.count_distinct("row_no").alias("n_det"))
    n_matched = (crossmatch(cameras, detections, catalog)
                 .groupBy(*IMAGE_KEY).agg(F.count(F.lit(1)).alias("n_matched")))
    return (n_det.join(n_matched, IMAGE_KEY, "left")
            .withColumn("n_matched", F.coalesce("n_matched", F.lit(0)).cast("long"))
            .withColumn("rate", F.col("n_matched") / F.col("n_det")))


def field_stars(cameras: DataFrame, detections: DataFrame, catalog: DataFrame,
                radius_deg: float = CONE_RADIUS_DEG) -> DataFrame:
    """Per field (field_no >= 1) the distinct Gaia stars near any camera-2 centre."""
    fields = field_state(cameras, detections, catalog).select(*FRAME_KEY, "field_no")
    centres = (field_centres(cameras.where(F.col("camera") == 2))
               .join(fields.where(F.col("field_no") >= 1), FRAME_KEY)
               .select("obs", "night", "field_no", "ra", "dec").distinct())
    pairs = pairs_within(centres, gaia_stars(catalog, require_g=True), radius_deg)
    return (pairs.groupBy("obs", "night", "field_no", "source_id")
            .agg(F.first("star_ra").alias("ra"), F.first("star_dec").alias("dec"),
                 F.first("g_mag").alias("phot_g_mean_mag")))


EXPOSURE_BUCKET_SECONDS = 600.0


def frames_for_exposures(exposures: DataFrame, frames: DataFrame,
                         bucket_seconds: float = EXPOSURE_BUCKET_SECONDS) -> DataFrame:
    """Guide frames taken during each exposure, else the nearest frame.

    Inside: same (obs, night) and ``mjd_obs < mjd < mjd_obs + exptime/86400``.
    The interval test is an equi-join on (obs, night, time bucket), so no
    exposure meets every frame of its night.  Exposures with no frame inside
    take the frame nearest to their start (ties: lowest indx), found with
    two ordered windows over the night's frames and exposures: the last frame
    at or before the start and the first frame after it.  That first frame
    after the start also tells whether any frame lies inside, so ``frames``
    is read by just the interval join and the windows.
    """
    per_day = 86400.0 / bucket_seconds
    exp = (exposures.where(F.col("exptime") > 0)
           .select("exposure_id", "obs", "night", "mjd_obs",
                   (F.col("mjd_obs") + F.col("exptime") / F.lit(86400.0)).alias("mjd_end")))
    fr = frames.select("obs", "night", "indx", "mjd")
    exp_b = exp.withColumn("_b", F.explode(F.sequence(
        F.floor(F.col("mjd_obs") * per_day).cast("long"),
        F.floor(F.col("mjd_end") * per_day).cast("long"))))
    fr_b = fr.withColumn("_b", F.floor(F.col("mjd") * per_day).cast("long"))
    inside = (exp_b.join(fr_b, ["obs", "night", "_b"])
              .where((F.col("mjd") > F.col("mjd_obs")) & (F.col("mjd") < F.col("mjd_end")))
              .select("exposure_id", "obs", "night", "indx", "mjd", "mjd_obs",
                      F.lit(True).alias("inside")))
    no_frame = F.lit(None).cast("struct<mjd:double,indx:bigint>")
    events = (fr.select("obs", "night", F.col("mjd").alias("t"), F.lit(0).alias("kind"),
                        F.struct("mjd", "indx").alias("frame"),
                        F.lit(None).cast("long").alias("exposure_id"),
                        F.lit(None).cast("double").alias("mjd_end"))
              .unionByName(exp.select("obs", "night", F.col("mjd_obs").alias("t"),
                                      F.lit(1).alias("kind"), no_frame.alias("frame"),
                                      "exposure_id", "mjd_end")))
    # Frames at an exposure's start time sort before it in both windows, so
    # _prev may sit at the start and _next is strictly after it.
    before = (Window.partitionBy("obs", "night")
              .orderBy(F.col("t"), F.col("kind"), F.col("frame.indx").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = (Window.partitionBy("obs", "night")
             .orderBy(F.col("t"), F.col("kind"), F.col("frame.indx"))
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    near = (events.withColumn("_prev", F.last("frame", ignorenulls=True).over(before))
            .withColumn("_next", F.first("frame", ignorenulls=True).over(after))
            .where(F.col("kind") == 1)
            .where(~F.coalesce(F.col("_next.mjd") < F.col("mjd_end"), F.lit(False))))
    dp = F.abs(F.col("_prev.mjd") - F.col("t"))
    dn = F.abs(F.col("_next.mjd") - F.col("t"))
    take_prev = F.col("_next").isNull() | (
        F.col("_prev").isNotNull() & ((dp < dn) | ((dp == dn) & (F.col("_prev.indx") < F.col("_next.indx")))))
    chosen = F.when(take_prev, F.col("_prev")).otherwise(F.col("_next"))
    nearest = (near.withColumn("_c", chosen).where(F.col("_c").isNotNull())
               .select("exposure_id", "obs", "night", F.col("_c.indx").alias("indx"),
                       F.col("_c.mjd").alias("mjd"), F.col("t").alias("mjd_obs"),
                       F.lit(False).alias("inside")))
    both = inside.unionByName(nearest)
    return both.select("exposure_id", "obs", "night", "indx", "inside",
                       ((F.col("mjd") - F.col("mjd_obs")) * F.lit(86400.0)).alias("dt_seconds"))


def throughput(exposures: DataFrame, cameras: DataFrame, detections: DataFrame,
               catalog: DataFrame) -> DataFrame:
    """Per exposure (exptime > 0): zero-point median and quartiles of its frames.

    No frame with a zero point: (20, 30, 0).  One: (z, z-5, z+5).  More:
    linearly interpolated 50th, 25th and 75th percentiles.
    """
    frames = rollup(cameras, detections)
    # The (exposure, frame) pairs feed both the zero-point frame list and the
    # final join; a reliable checkpoint (in the shared checkpoint folder)
    # keeps the camera headers from being merged twice.
    checkpoint_root(exposures.sparkSession)
    chosen = frames_for_exposures(exposures, frames).checkpoint(eager=True)
    zps = image_zeropoints(chosen.select(*FRAME_KEY), cameras, detections, catalog,
                           *THROUGHPUT_G_RANGE)
    return exposure_quartiles(exposures, chosen, zps)


def exposure_quartiles(exposures: DataFrame, chosen: DataFrame, zeropoints: DataFrame) -> DataFrame:
    """Zero-point median and quartiles of each exposure's frames.

    ``chosen`` comes from :func:`frames_for_exposures`, ``zeropoints`` holds
    FRAME_KEY and ``zeropoint`` of the frames that have one.
    """
    key = ["obs", "night", "exposure_id"]
    per_exp = (chosen.join(zeropoints, FRAME_KEY)
               .groupBy(*key)
               .agg(F.count(F.lit(1)).alias("n"),
                    F.percentile("zeropoint", [0.5, 0.25, 0.75]).alias("q"),
                    F.first("zeropoint").alias("z")))
    exp = exposures.where(F.col("exptime") > 0).select(*key)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")

    def pick(i, none, one_offset):
        return (F.when(n == 0, F.lit(none)).when(n == 1, F.col("z") + F.lit(one_offset))
                .otherwise(F.col("q")[i]))

    return (exp.join(per_exp, key, "left")
            .select(*key, n.alias("n_frames"),
                    pick(0, 20.0, 0.0).alias("zp50"), pick(1, 30.0, -5.0).alias("zp25"),
                    pick(2, 0.0, 5.0).alias("zp75")))


def exposure_guiding_quality(exposures: DataFrame, cameras: DataFrame,
                             detections: DataFrame) -> DataFrame:
    """Per exposure (exptime > 0): how well it was guided.

    The frames are those :func:`frames_for_exposures` picks (inside the
    exposure, else the nearest one).  Returns the frame count, whether they
    were inside, the median and largest guide RMS (0 and NaN left out) and
    the median seeing (each frame's median camera FWHM, 0 left out).
    Exposures on a night without guide frames are absent.
    """
    # Both the frame choice and the final join read the per-frame points; a
    # reliable checkpoint merges the camera headers once.
    checkpoint_root(exposures.sparkSession)
    points = guider_points(rollup(cameras, detections)).checkpoint(eager=True)
    chosen = frames_for_exposures(exposures, points)
    g = F.col("gdrms").cast("double")
    rms = F.when(~F.isnan(g) & (g != 0), g)
    seeing = F.when(F.col("fwhm_median") > 0, F.col("fwhm_median").cast("double"))
    return (chosen.join(points, FRAME_KEY)
            .groupBy("exposure_id", "obs", "night")
            .agg(F.count(F.lit(1)).alias("n_frames"), F.min("inside").alias("inside"),
                 F.median(rms).alias("median_gdrms"), F.max(rms).alias("max_gdrms"),
                 F.median(seeing).alias("median_fwhm")))


def guiding_summary(cameras: DataFrame, detections: DataFrame, catalog: DataFrame) -> DataFrame:
    frames = rollup_with_zeropoint(cameras, detections, catalog)
    g = F.col("gdrms")
    med_f = fwhm_median(F.col("fwhm"))
    return frames.groupBy("obs", "night").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count_distinct(F.when(F.col("field_no") >= 1, F.col("field_no"))).alias("n_fields"),
        F.median(F.when(~F.isnan(g) & (g != 0), g.cast("double"))).alias("median_gdrms"),
        F.median(F.when(med_f > 0, med_f.cast("double"))).alias("median_fwhm"),
        F.median(F.col("zeropoint").cast("double")).alias("median_zeropoint"))


def transparency(exposures: DataFrame, cameras: DataFrame, detections: DataFrame,
                 catalog: DataFrame) -> DataFrame:
    rows = throughput(exposures, cameras, detections, catalog).where(F.col("n_frames") > 0)
    return rows.groupBy("obs", "night").agg(F.count(F.lit(1)).alias("n_exposures"),
                                            F.median("zp50").alias("median_zp50"))


# Queries over an archive folder --------------------------------------------

def camera_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "camera_frames")


def detection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detections")


def gaia_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "star_catalog",
                      ["catalogue", "source_id", "ra", "dec", "phot_g_mean_mag"])


def camera_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup(camera_table(spark, data_dir), detection_table(spark, data_dir))


def camera_rollup_zeropoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_with_zeropoint(camera_table(spark, data_dir), detection_table(spark, data_dir),
                                 gaia_table(spark, data_dir)).drop("field_no")


def field_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return (field_state(camera_table(spark, data_dir), detection_table(spark, data_dir),
                        gaia_table(spark, data_dir))
            .select(*FRAME_KEY, "field_no", "zeropoint"))


def guider_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return guider_points(camera_rollup(spark, data_dir))


def camera_fwhm_by_night(spark: SparkSession, data_dir: str) -> DataFrame:
    return fwhm_by_night(camera_table(spark, data_dir))


def camera_focus_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return focus_trend(read_table(spark, data_dir, "camera_frames",
                                  ["obs", "night", "indx", "camera", "header"]))


def camera_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability(camera_table(spark, data_dir), detection_table(spark, data_dir))


def group_index(spark: SparkSession, data_dir: str) -> DataFrame:
    dets = read_table(spark, data_dir, "detections")
    return group_offsets(dets, ["obs", "night", "indx", "camera"], ["obs", "night"])


def cone_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return cone(camera_table(spark, data_dir), gaia_table(spark, data_dir))


def crossmatch_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return crossmatch(camera_table(spark, data_dir), detection_table(spark, data_dir),
                      gaia_table(spark, data_dir))


def detection_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_rate(camera_table(spark, data_dir), detection_table(spark, data_dir),
                      gaia_table(spark, data_dir))


def guide_star_photometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brightness of every guide star over all its images."""
    return star_brightness(camera_table(spark, data_dir), detection_table(spark, data_dir), gaia_table(spark, data_dir))


def field_star_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_stars(camera_table(spark, data_dir), detection_table(spark, data_dir),
                       gaia_table(spark, data_dir))


def exposure_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    exposures = read_table(spark, data_dir, "exposures")
    return frames_for_exposures(exposures, camera_rollup(spark, data_dir))


def exposure_guiding(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure_guiding_quality(read_table(spark, data_dir, "exposures"),
                                    camera_table(spark, data_dir),
                                    detection_table(spark, data_dir))


def exposure_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return throughput(read_table(spark, data_dir, "exposures"), camera_table(spark, data_dir),
                      detection_table(spark, data_dir), gaia_table(spark, data_dir))


def nightly_guiding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return guiding_summary(camera_table(spark, data_dir), detection_table(spark, data_dir),
                           gaia_table(spark, data_dir))


def nightly_transparency(spark: SparkSession, data_dir: str) -> DataFrame:
    return transparency(read_table(spark, data_dir, "exposures"), camera_table(spark, data_dir),
                        detection_table(spark, data_dir), gaia_table(spark, data_dir))
