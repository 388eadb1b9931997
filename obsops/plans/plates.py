"""Plate-era guiding and fibre photometry.

Plate-era guide frames carry 17 guide-probe measurements each.  The roll-up
packs them into 17-slot vectors per frame and adds guide RMS, seeing and
airmass; guide-star positions and magnitudes come from the frame's plug map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.functions.headers import as_double, as_int, exact_card
from obsops.functions.sky import ARCSEC
from obsops.functions.time import mjd_from_text
from obsops.operators.guiding import FRAME_KEY, drop_last_frame, segment_fields
from obsops.operators.spatial import nearest_within, ranked_within
from obsops.operators.zeropoint import gaia_stars
from obsops.plans.guiding import THROUGHPUT_G_RANGE, exposure_quartiles, frames_for_exposures
from obsops.session import checkpoint_root
from obsops.sources.tables import read_table

N_SLOTS = 17
PROBE_MEASURES = ["xFocal", "yFocal", "focusOffset", "xstar", "ystar", "xCenter", "yCenter",
                  "dx", "dy", "dRA", "dDec", "fwhm", "flux", "mag", "sky", "skymag"]
PLUG_PREFIX = "plPlugMapM-"
HOLE_MATCH_ARCSEC = 0.1
HOLE_MATCH_LIMIT = 500
PROBE_MATCH_ARCSEC = 3.0
PLATE_G_RANGE = (10.0, 17.0)


def object_frames(frames: DataFrame) -> DataFrame:
    """Frames whose IMAGETYP contains ``object`` (case-sensitive)."""
    return frames.where(exact_card(F.col("header"), "IMAGETYP").contains("object"))


def usable_for_rms() -> Column:
    return F.col("enabled") & (F.col("gprobebits") == 0) & ~F.isnan("dx")


def usable_for_seeing() -> Column:
    return (F.col("enabled") & (F.col("gprobebits") == 0) & (F.col("focusOffset") == 0)
            & ~F.isnan("fwhm"))


def guide_holes(plugmap: DataFrame) -> DataFrame:
    """GUIDE holes as (plugid, slot, hole_ra, hole_dec, hole_mag)."""
    return (plugmap.where(F.col("holeType") == "GUIDE")
            .select("plugid", (F.col("fiberId") - 1).alias("slot"),
                    F.col("ra").alias("hole_ra"), F.col("dec").alias("hole_dec"),
                    F.col("mag").alias("hole_mag"))
            .dropDuplicates(["plugid", "slot"]))


def frame_plugid(frames: DataFrame) -> DataFrame:
    return frames.withColumn("plugid", F.concat(F.lit(PLUG_PREFIX),
                                                exact_card(F.col("header"), "NAME")))


def _slot_array(m: Column, field: str, typ: str) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(N_SLOTS - 1)),
                       lambda s: F.coalesce(F.try_element_at(m, s)[field], F.lit(0)).cast(typ))


def plate_frame_rollup(frames: DataFrame, probes: DataFrame, plugmap: DataFrame,
                       drop_last: bool = True) -> DataFrame:
    """One row per object frame: RMS, seeing, airmass and 17-slot vectors."""
    obj = frame_plugid(object_frames(frames))
    keyed = obj.select(*FRAME_KEY, "plugid")
    holes = guide_holes(plugmap)
    p = (probes.join(keyed, FRAME_KEY)
         .join(holes, ["plugid", "slot"], "left")
         .withColumn("zero", F.when(F.col("hole_mag").isNotNull(),
                                    F.col("hole_mag")[2] - F.col("mag"))))
    rms_term = F.when(usable_for_rms(), F.col("dx") ** 2 + F.col("dy") ** 2)
    seeing = F.when(usable_for_seeing(), F.col("fwhm").cast("double"))
    per_frame = p.groupBy(*FRAME_KEY).agg(
        F.count(rms_term).alias("_n_rms"), F.avg(rms_term).alias("_ms"),
        F.median(seeing).alias("_fmed"), F.avg(seeing).alias("_fmean"),
        F.map_from_entries(F.collect_list(F.struct(
            "slot", F.struct(*PROBE_MEASURES, "zero", "hole_ra", "hole_dec"))))
        .alias("_m"))
    # Guide-hole positions do not need a probe row.
    hole_pos = (keyed.join(holes, "plugid").groupBy(*FRAME_KEY)
                .agg(F.map_from_entries(F.collect_list(F.struct(
                    "slot", F.struct("hole_ra", "hole_dec")))).alias("_h")))
    h = F.col("header")
    platscal = as_double(exact_card(h, "PLATSCAL"))
    airmass = F.coalesce(as_double(exact_card(h, "AIRMASS")), as_double(exact_card(h, "ARMASS")),
                         F.lit(-1.0))
    zero = F.lit(0.0)
    gdrms = (F.when((F.coalesce(F.col("_n_rms"), F.lit(0)) == 0) | platscal.isNull() | (platscal == 0), zero)
             .otherwise(F.sqrt("_ms") * F.try_divide(F.lit(3600.0), platscal)))
    out = (obj.join(per_frame, FRAME_KEY, "left").join(hole_pos, FRAME_KEY, "left")
           .select(*FRAME_KEY,
                   F.trim(exact_card(h, "DATE-OBS")).alias("date_obs"),
                   F.coalesce(mjd_from_text(exact_card(h, "DATE-OBS")), zero).alias("mjd"),
                   as_int(exact_card(h, "CARTID")).alias("cartid"),
                   gdrms.cast("float").alias("gdrms"),
                   as_double(exact_card(h, "SEEING")).cast("float").alias("seeing"),
                   F.coalesce("_fmed", zero).cast("float").alias("fwhm_median"),
                   F.coalesce("_fmean", zero).cast("float").alias("fwhm_mean"),
                   airmass.cast("float").alias("airmass"),
                   _slot_array(F.col("_h"), "hole_ra", "double").alias("ra"),
                   _slot_array(F.col("_h"), "hole_dec", "double").alias("dec"),
                   _slot_array(F.col("_m"), "zero", "float").alias("zero"),
                   *[_slot_array(F.col("_m"), c, "float").alias(c) for c in PROBE_MEASURES]))
    if drop_last:
        out = drop_last_frame(out, keyed)
    return out


def probe_usage(frames: DataFrame, probes: DataFrame) -> DataFrame:
    obj = object_frames(frames).select(*FRAME_KEY)
    return (probes.join(obj, FRAME_KEY, "left_semi")
            .groupBy("obs", "night", "slot")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(usable_for_rms()).alias("n_rms"),
                 F.count_if(usable_for_seeing()).alias("n_seeing")))


def nightly_seeing(rollup: DataFrame) -> DataFrame:
    g, f, a = (F.col(c).cast("double") for c in ("gdrms", "fwhm_median", "airmass"))
    return rollup.groupBy("obs", "night").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.median(F.when((g > 0) & ~F.isnan(g), g)).alias("median_gdrms"),
        F.median(F.when(f > 0, f)).alias("median_fwhm"),
        F.median(F.when(a > 0, a)).alias("median_airmass"))


def field_zeropoints(frames: DataFrame, probes: DataFrame, plugmap: DataFrame,
                     catalog: DataFrame) -> DataFrame:
    """Per plate field: median probe zero point on the field's first frame.

    Fields follow slot 0's guide-hole position.  Each guide hole of the first
    frame is matched to its nearest Gaia star within 3 arcsec; a probe with
    10 < G < 17 and flux > 0 gives G + 2.5 log10(flux).
    """
    obj = frame_plugid(object_frames(frames)).select(*FRAME_KEY, "plugid")
    holes = guide_holes(plugmap)
    slot0 = holes.where(F.col("slot") == 0).select("plugid", "hole_ra", "hole_dec")
    pointing = (obj.join(slot0, "plugid", "left")
                .select(*FRAME_KEY, F.coalesce("hole_ra", F.lit(0.0)).alias("ra_early"),
                        F.coalesce("hole_dec", F.lit(0.0)).alias("dec_early"),
                        F.lit(True).alias("has_cam2")))
    firsts = segment_fields(pointing).where("field_start").select(*FRAME_KEY)
    per_field = frame_zeropoints(firsts.join(obj, FRAME_KEY), probes, holes, catalog, *PLATE_G_RANGE)
    return (firsts.join(per_field, FRAME_KEY, "left")
            .select("obs", "night", F.col("indx").alias("first_indx"),
                    F.coalesce("n_probes", F.lit(0)).alias("n_probes"), "zeropoint"))


def frame_zeropoints(frames: DataFrame, probes: DataFrame, holes: DataFrame, catalog: DataFrame,
                     g_min: float, g_max: float) -> DataFrame:
    """Median G + 2.5 log10(flux) over the guide holes of each frame.

    ``frames`` holds FRAME_KEY and ``plugid``.  A hole is matched to its
    nearest Gaia star once per plug map, not once per frame.  Frames without
    a good probe are absent.
    """
    places = holes.select("plugid", "slot", F.col("hole_ra").alias("ra"), F.col("hole_dec").alias("dec"))
    stars = nearest_within(places, gaia_stars(catalog), PROBE_MATCH_ARCSEC * ARCSEC, ["plugid", "slot"])
    flux = F.col("flux").cast("double")
    good = (frames.join(stars.where((F.col("g_mag") > g_min) & (F.col("g_mag") < g_max))
                        .select("plugid", "slot", "g_mag"), "plugid")
            .join(probes.select(*FRAME_KEY, "slot", "flux"), [*FRAME_KEY, "slot"])
            .where(~F.isnan("flux") & (F.col("flux") > 0)))
    return good.groupBy(*FRAME_KEY).agg(F.count(F.lit(1)).cast("int").alias("n_probes"),
                                       F.median(F.col("g_mag") + F.lit(2.5) * F.log10(flux)).alias("zeropoint"))


def plate_throughput(exposures: DataFrame, frames: DataFrame, probes: DataFrame, plugmap: DataFrame,
                     catalog: DataFrame) -> DataFrame:
    """Per plate-era exposure: zero-point median and quartiles of its guide frames.

    Frames and the values for exposures without any are chosen as for the
    guide cameras (:func:`obsops.plans.guiding.throughput`).
    """
    start = F.coalesce(mjd_from_text(exact_card(F.col("header"), "DATE-OBS")), F.lit(0.0))
    obj = frame_plugid(object_frames(frames)).select(*FRAME_KEY, "plugid", start.alias("mjd"))
    checkpoint_root(exposures.sparkSession)
    chosen = frames_for_exposures(exposures, drop_last_frame(obj)).checkpoint(eager=True)
    used = obj.select(*FRAME_KEY, "plugid").join(chosen, FRAME_KEY, "left_semi")
    return exposure_quartiles(exposures, chosen, frame_zeropoints(
        used, probes, guide_holes(plugmap), catalog, *THROUGHPUT_G_RANGE))


def holes_crossmatch(plugmap: DataFrame, catalog: DataFrame,
                     radius_arcsec: float = HOLE_MATCH_ARCSEC, k: int = HOLE_MATCH_LIMIT):
    holes = plugmap.select("plugid", "row_no", "ra", "dec")
    stars = catalog.select("source_id", F.col("ra").alias("star_ra"),
                           F.col("dec").alias("star_dec"))
    ranked = ranked_within(holes, stars, radius_arcsec * ARCSEC, ["plugid", "row_no"], k)
    return ranked.select("plugid", "row_no", "source_id",
                         (F.col("sep_deg") / F.lit(ARCSEC)).alias("sep_arcsec"),
                         F.col("rank").cast("int"))


# Colour terms turning Gaia G and BP-RP colour x into g, r, i (slots 1-3):
# slot = G - (c0 + c1 x + c2 x^2 + c3 x^3).
SYNTHETIC_GRI = {
    1: (0.13518, -0.46245, -0.25171, 0.021349),
    2: (-0.12879, 0.24662, -0.027464, -0.049465),
    3: (-0.29676, 0.64728, -0.10141, 0.0),
}
SYNTHETIC_G_LIMIT = 15.0


def synthetic_gri(mag: Column, g: Column, bp: Column, rp: Column) -> Column:
    """Replace slots 1-3 of ``mag`` by colour-polynomial magnitudes."""
    x = bp.cast("double") - rp.cast("double")
    gd = g.cast("double")

    def poly(c):
        return gd - (F.lit(c[0]) + F.lit(c[1]) * x + F.lit(c[2]) * x * x + F.lit(c[3]) * x * x * x)

    return F.transform(mag, lambda m, i: F.when(i == 1, poly(SYNTHETIC_GRI[1]).cast("float"))
                       .when(i == 2, poly(SYNTHETIC_GRI[2]).cast("float"))
                       .when(i == 3, poly(SYNTHETIC_GRI[3]).cast("float"))
                       .otherwise(m))


def photometry(fibers: DataFrame, plugmap: DataFrame, specid: int = 1) -> DataFrame:
    """One spectrograph's fibres of configurations (flavour F) and plates."""
    conf = fibers.where((F.col("flavour") == "F") & (F.col("spectrographId") == specid)
                        & (F.col("fiberId") > 0))
    mag = F.col("mag")
    if specid == 1:
        mag = F.when(F.col("gaia_g_mag") < SYNTHETIC_G_LIMIT,
                     synthetic_gri(F.col("mag"), F.col("gaia_g_mag"), F.col("bp_mag"),
                                   F.col("rp_mag"))).otherwise(F.col("mag"))
    conf_rows = conf.select(F.lit("configuration").alias("source"),
                            F.col("configuration_id").alias("id"), "fiberId", "ra", "dec",
                            (F.col("category") == "sky_boss").alias("is_sky"),
                            F.col("category").contains("standard").alias("is_standard"),
                            mag.alias("mag"))
    plate_rows = (plugmap.where((F.col("holeType") == "OBJECT")
                                & (F.col("spectrographId") == specid))
                  .select(F.lit("plate").alias("source"), F.col("plateId").cast("long").alias("id"),
                          "fiberId", "ra", "dec", (F.col("objType") == "SKY").alias("is_sky"),
                          F.col("objType").contains("STD").alias("is_standard"), "mag"))
    return conf_rows.unionByName(plate_rows)


# Queries over an archive folder --------------------------------------------

def plate_inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "plate_frames"), read_table(spark, data_dir, "probes"),
            read_table(spark, data_dir, "plugmap"))


def plate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return plate_frame_rollup(*plate_inputs(spark, data_dir))


def probe_health(spark: SparkSession, data_dir: str) -> DataFrame:
    frames, probes, _ = plate_inputs(spark, data_dir)
    return probe_usage(frames, probes)


def plate_nightly_seeing(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly_seeing(plate_rollup(spark, data_dir))


def plate_field_zeropoint(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_table(spark, data_dir, "star_catalog",
                         ["catalogue", "source_id", "ra", "dec", "phot_g_mean_mag"])
    return field_zeropoints(*plate_inputs(spark, data_dir), catalog)


def crossmatch_within(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_table(spark, data_dir, "star_catalog", ["catalogue", "source_id", "ra", "dec"])
    return holes_crossmatch(read_table(spark, data_dir, "plugmap"), catalog)


def fiber_photometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return photometry(read_table(spark, data_dir, "fibermap"),
                      read_table(spark, data_dir, "plugmap"))


# Hole magnitudes and corrections -------------------------------------------

def _nearest_hole(fibres: DataFrame, holes: DataFrame, radius_arcsec: float) -> DataFrame:
    """Each fibre with its nearest hole of the same plate within the radius."""
    probes = fibres.select("plugid", "row_no", F.col("plateId").alias("plate"), "ra", "dec")
    targets = holes.select(F.col("row_no").alias("hole_row"), "plate",
                           F.col("target_ra").alias("star_ra"), F.col("target_dec").alias("star_dec"))
    pairs = nearest_within(probes, targets, radius_arcsec * ARCSEC, ["plugid", "row_no"],
                           star_id="hole_row", scope=["plate"])
    return pairs.select("plugid", "row_no", "hole_row", F.col("plate").alias("hole_plate"))


def attach_hole_mags(plugmap: DataFrame, holes: DataFrame,
                     radius_arcsec: float = HOLE_MATCH_ARCSEC) -> DataFrame:
    """APOGEE fibres (spectrograph 2) take the hole's H magnitude; guide fibres
    (spectrograph 0) take the hole's whole magnitude vector.

    ``holes``: (plate, row_no, target_ra, target_dec, catalogid, tmass_h, mag).
    Holes are matched within the radius on the same plate; fibres without a
    hole keep a missing H magnitude and their own magnitudes.
    """
    fibres = plugmap.where(F.col("spectrographId").isin(0, 2))
    near = _nearest_hole(fibres, holes, radius_arcsec)
    h = holes.select(F.col("plate").alias("hole_plate"), F.col("row_no").alias("hole_row"),
                     "tmass_h", F.col("mag").alias("hole_mag"), "catalogid")
    m = fibres.join(near, ["plugid", "row_no"], "left").join(h, ["hole_plate", "hole_row"], "left")
    return m.select("plugid", "row_no", "plateId", "fiberId", "spectrographId",
                    F.when(F.col("spectrographId") == 2, F.col("tmass_h")).alias("h_mag"),
                    F.when((F.col("spectrographId") == 0) & F.col("hole_mag").isNotNull(),
                           F.col("hole_mag")).otherwise(F.col("mag")).alias("mag"),
                    "catalogid")


CORRECTED_PLATE_MIN = 15000


def correct_mags(plugmap: DataFrame, holes: DataFrame, corrections: DataFrame,
                 radius_arcsec: float = HOLE_MATCH_ARCSEC) -> DataFrame:
    """BOSS fibres of plates >= 15000: g, r, i, z from the matched correction.

    The fibre is matched to a hole and to a correction (each within the
    radius, same plate) and the correction applies only when the hole's
    catalogid equals the correction's original catalogue id.  Returns every
    BOSS fibre with ``corrected`` telling whether its magnitudes changed and
    ``mag_change`` the correction's own flag (reported, not a filter).
    """
    fibres = plugmap.where(F.col("spectrographId") == 1)
    near = _nearest_hole(fibres, holes, radius_arcsec)
    h = holes.select(F.col("plate").alias("hole_plate"), F.col("row_no").alias("hole_row"),
                     "catalogid")
    corr = corrections.select(F.col("row_no").alias("hole_row"), F.col("plate").alias("hole_plate"),
                              F.col("RA").alias("target_ra"), F.col("DEC").alias("target_dec"),
                              "Original_CatalogID", "Mag_Change", "gmag", "rmag", "imag", "zmag")
    near_corr = _nearest_hole(fibres, corr.withColumnRenamed("hole_row", "row_no")
                              .withColumnRenamed("hole_plate", "plate"), radius_arcsec)
    c = corr.select(F.col("hole_plate").alias("corr_plate"), F.col("hole_row").alias("corr_row"),
                    "Original_CatalogID", "Mag_Change", "gmag", "rmag", "imag", "zmag")
    m = (fibres.join(near, ["plugid", "row_no"], "left").join(h, ["hole_plate", "hole_row"], "left")
         .join(near_corr.select("plugid", "row_no", F.col("hole_row").alias("corr_row"),
                                F.col("hole_plate").alias("corr_plate")), ["plugid", "row_no"], "left")
         .join(c, ["corr_plate", "corr_row"], "left"))
    ok = ((F.col("plateId") >= CORRECTED_PLATE_MIN) & (F.col("hole_plate") == F.col("plateId"))
          & (F.col("corr_plate") == F.col("plateId"))
          & (F.col("catalogid") == F.col("Original_CatalogID")))
    ok = F.coalesce(ok, F.lit(False))
    new_mag = F.array(F.col("mag")[0], F.col("gmag").cast("float"), F.col("rmag").cast("float"),
                      F.col("imag").cast("float"), F.col("zmag").cast("float"))
    return m.select("plugid", "row_no", "plateId", "fiberId",
                    F.when(ok, new_mag).otherwise(F.col("mag")).alias("mag"),
                    ok.alias("corrected"), F.when(ok, F.col("Mag_Change")).alias("mag_change"))


def attach_hole_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """APOGEE and guide fibres with the magnitudes of their drilled holes."""
    return attach_hole_mags(read_table(spark, data_dir, "plugmap"), read_table(spark, data_dir, "plate_holes"))


def correct_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """BOSS fibres with the magnitudes that were corrected afterwards."""
    return correct_mags(read_table(spark, data_dir, "plugmap"), read_table(spark, data_dir, "plate_holes"),
                        read_table(spark, data_dir, "mag_corrections"))
