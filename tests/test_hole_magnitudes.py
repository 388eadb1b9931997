"""Magnitudes from plate holes and their corrections, on made-up plates."""

import pytest

from obsops.plans import plates

ARCSEC = 1 / 3600
OWN = [1.0, 2.0, 3.0, 4.0, 5.0]
HOLE = [11.0, 12.0, 13.0, 14.0, 15.0]


def _plugmap(spark, rows):
    """Rows of (row_no, plate, spectrograph, ra)."""
    return spark.createDataFrame(
        [(f"plug-{plate}", row, plate, spec, row + 1, ra, 0.0, OWN) for row, plate, spec, ra in rows],
        "plugid string, row_no int, plateId int, spectrographId int, fiberId int, ra double, dec double, mag array<float>")


def _holes(spark, rows):
    """Rows of (plate, row_no, ra, catalogid)."""
    return spark.createDataFrame([(*r[:3], 0.0, r[3], 9.5, HOLE) for r in rows],
                                 "plate long, row_no int, target_ra double, target_dec double, catalogid long, "
                                 "tmass_h float, mag array<float>")


def test_fibres_take_the_magnitudes_of_their_hole(spark):
    plug = _plugmap(spark, [(0, 7, 2, 10.0), (1, 7, 0, 11.0), (2, 7, 0, 12.0), (3, 7, 1, 13.0), (4, 8, 2, 10.0)])
    # The third fibre's hole is too far off, the last one's lies on another plate.
    holes = _holes(spark, [(7, 5, 10.0 + 0.05 * ARCSEC, 1), (7, 6, 11.0, 2), (7, 7, 12.0 + 0.2 * ARCSEC, 3)])
    got = {r.row_no: (r.h_mag, r.mag) for r in plates.attach_hole_mags(plug, holes).collect()}
    assert got == {0: (9.5, OWN), 1: (None, HOLE), 2: (None, OWN), 4: (None, OWN)}


def test_corrections_need_a_new_plate_and_equal_ids(spark):
    plug = _plugmap(spark, [(0, 15000, 1, 10.0), (1, 15000, 1, 11.0), (2, 15000, 1, 12.0), (3, 14999, 1, 10.0),
                            (4, 15000, 2, 10.0)])
    holes = _holes(spark, [(15000, 0, 10.0, 1), (15000, 1, 11.0, 2), (15000, 2, 12.0, 3), (14999, 0, 10.0, 1)])
    corrections = spark.createDataFrame(
        [(plate, row, ra, 0.0, cat, True, 21.0, 22.0, 23.0, 24.0) for plate, row, ra, cat in
         [(15000, 0, 10.0, 1), (15000, 1, 11.0, 99), (15000, 2, 12.0 + 0.2 * ARCSEC, 3), (14999, 0, 10.0, 1)]],
        "plate long, row_no int, RA double, DEC double, Original_CatalogID long, Mag_Change boolean, "
        "gmag float, rmag float, imag float, zmag float")
    got = {r.row_no: (r.corrected, r.mag) for r in plates.correct_mags(plug, holes, corrections).collect()}
    assert got == {0: (True, [1.0, 21.0, 22.0, 23.0, 24.0]), 1: (False, OWN), 2: (False, OWN), 3: (False, OWN)}


@pytest.mark.parametrize("dir_name", ["small_dir", "odd_dir"])
def test_every_fibre_stays_once(spark, request, dir_name):
    data_dir = request.getfixturevalue(dir_name)
    plug = spark.read.parquet(f"{data_dir}/plugmap.parquet")
    assert plates.attach_hole_magnitudes(spark, data_dir).count() == plug.where("spectrographId IN (0, 2)").count()
    corrected = plates.correct_magnitudes(spark, data_dir)
    assert corrected.count() == plug.where("spectrographId = 1").count()
    assert corrected.where("corrected AND plateId < 15000").count() == 0
