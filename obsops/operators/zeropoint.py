"""Photometric zero points of guide images against a star catalogue.

Detections are put on the sky with their camera's TAN WCS, matched to the
nearest catalogue star, and the zero point of an image is the median of
``G + 2.5 log10(flux)`` over good matches.  All steps are joins and grouped
aggregates; the star match is the cell join of :mod:`obsops.operators.spatial`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsops.functions.headers import as_double, card
from obsops.functions.sky import ARCSEC, separation_deg, tan_to_sky
from obsops.operators.spatial import nearest_within, pairs_within

FRAME_KEY = ["obs", "night", "indx"]
IMAGE_KEY = FRAME_KEY + ["camera"]
MATCH_RADIUS_DEG = 3 * ARCSEC
FIELD_RADIUS_DEG = 0.1
WCS_CARDS = ["CRPIX1", "CRPIX2", "CRVAL1", "CRVAL2", "CD1_1", "CD1_2", "CD2_1", "CD2_2"]


def wcs_solutions(cameras: DataFrame) -> DataFrame:
    """(image key, WCS terms as doubles) for camera rows with a WCS map."""
    w = F.col("wcs")
    return (cameras.where(w.isNotNull())
            .select(*IMAGE_KEY, *[as_double(card(w, c)).alias(c) for c in WCS_CARDS])
            .dropDuplicates(IMAGE_KEY))


def project_detections(detections: DataFrame, wcs: DataFrame) -> DataFrame:
    """Detections with sky positions (``ra``, ``dec``) from their image's WCS."""
    joined = detections.join(wcs, IMAGE_KEY)
    ra, dec = tan_to_sky(F.col("x"), F.col("y"), F.col("CRPIX1"), F.col("CRPIX2"),
                         F.col("CRVAL1"), F.col("CRVAL2"), F.col("CD1_1"), F.col("CD1_2"),
                         F.col("CD2_1"), F.col("CD2_2"))
    return joined.withColumns({"ra": ra, "dec": dec})


def gaia_stars(catalog: DataFrame, require_g: bool = False) -> DataFrame:
    stars = catalog.where(F.col("catalogue") == "gaia_dr3_source")
    if require_g:
        stars = stars.where(F.col("phot_g_mean_mag").isNotNull())
    return stars.select("source_id", F.col("ra").alias("star_ra"),
                        F.col("dec").alias("star_dec"),
                        F.col("phot_g_mean_mag").alias("g_mag")).dropDuplicates(["source_id"])


def matched_detections(projected: DataFrame, stars: DataFrame,
                       radius_deg: float = MATCH_RADIUS_DEG,
                       field_radius_deg: float | None = None) -> DataFrame:
    """Each projected detection with its nearest star within ``radius_deg``.

    With ``field_radius_deg``, only stars within that distance of the image's
    reference point (CRVAL1, CRVAL2) are eligible.
    """
    probes = projected.select(*IMAGE_KEY, "row_no", "ra", "dec", "flux", "CRVAL1", "CRVAL2")
    if field_radius_deg is None:
        return nearest_within(probes, stars, radius_deg, [*IMAGE_KEY, "row_no"])
    pairs = pairs_within(probes, stars, radius_deg, sep_col="sep_deg")
    pairs = pairs.where(separation_deg(F.col("CRVAL1"), F.col("CRVAL2"),
                                       F.col("star_ra"), F.col("star_dec"))
                        <= F.lit(field_radius_deg))
    best = F.min_by(F.struct("source_id", "star_ra", "star_dec", "g_mag", "sep_deg"),
                    F.struct("sep_deg", "source_id"))
    return (pairs.groupBy(*IMAGE_KEY, "row_no")
            .agg(F.first("ra").alias("ra"), F.first("dec").alias("dec"),
                 F.first("flux").alias("flux"), best.alias("_b"))
            .select(*IMAGE_KEY, "row_no", "ra", "dec", "flux", "_b.*"))


def image_zeropoints(frames: DataFrame, cameras: DataFrame, detections: DataFrame,
                     catalog: DataFrame, g_min: float, g_max: float,
                     camera: int = 2) -> DataFrame:
    """Zero point of one camera's image on each of the given frames.

    ``frames`` holds FRAME_KEY.  Detections of that camera are projected,
    matched to the nearest Gaia star within 3 arcsec among stars within 0.1
    degree of the image's reference point, kept when ``g_min < G < g_max``
    and flux > 0, and the zero point is the median of G + 2.5 log10(flux).
    Frames without the camera, a WCS or any good star are absent.
    """
    wanted = frames.select(*FRAME_KEY).distinct()
    wcs = wcs_solutions(cameras.where(F.col("camera") == camera)).join(wanted, FRAME_KEY,
                                                                         "left_semi")
    dets = (detections.where(F.col("camera") == camera)
            .join(wanted, FRAME_KEY, "left_semi"))
    matched = matched_detections(project_detections(dets, wcs), gaia_stars(catalog),
                                 field_radius_deg=FIELD_RADIUS_DEG)
    good = (matched.where((F.col("g_mag") > g_min) & (F.col("g_mag") < g_max)
                          & ~F.isnan("flux") & (F.col("flux") > 0)))
    zp = F.col("g_mag") + F.lit(2.5) * F.log10("flux")
    return (good.groupBy(*FRAME_KEY)
            .agg(F.median(F.nanvl(zp, F.lit(None).cast("double"))).alias("zeropoint"))
            .where(F.col("zeropoint").isNotNull()))
