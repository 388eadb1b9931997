"""Exposure time of targets, worked out by hand."""

from obsops.plans import targets


def test_totals_of_made_up_exposures(spark):
    # Made up for the test: configuration 2 takes its fibres from 1, and both fibres of 1 near ra 0 hit star 7.
    headers = spark.createDataFrame(
        [("a", 1, "", {}), ("b", 2, "", {"parent_configuration": "1"}), ("c", 3, "", {})],
        "path string, configuration_id long, flavour string, header map<string,string>")
    fibers = spark.createDataFrame(
        [(1, "", 1, 1, 0.0002, 10.0), (1, "", 1, 1, 359.9999, 10.0), (1, "", 1, 0, 50.0, 10.0), (1, "F", 1, 1, 50.0, 10.0),
         (2, "", 1, 1, 50.0, 10.0), (3, "", 1, 1, 0.0, 10.0), (3, "", 1, 1, 80.0, 20.0), (3, "", 1, 1, -999.0, -999.0)],
        "configuration_id long, flavour string, assigned int, on_target int, ra double, dec double")
    stars = spark.createDataFrame(
        [("gaia_dr3_source", 7, 0.0, 10.0), ("gaia_dr3_source", 8, 50.0, 10.0), ("gaia_dr3_source", 9, 80.0, 20.0002),
         ("gaia_dr3_source", 10, 80.0, 20.0001), ("tycho2", 11, 80.0, 20.0)],
        "catalogue string, source_id long, ra double, dec double")
    shot = lambda n, night, conf, **cards: ("apo", night, n, {"FLAVOR": "science", "EXPTIME": "900", "CONFID": conf} | cards)
    exposures = spark.createDataFrame(
        [shot(1, 100, "1"), shot(2, 100, "2"), shot(3, 101, "3", EXPTIME="450.5"), shot(4, 102, "3", QUALITY="bad"),
         shot(5, 103, "1", FLAVOR="arc"), shot(6, 104, "99"), shot(7, 105, "3", EXPTIME="nan")],
        "obs string, night int, exposure_id long, header map<string,string>")
    got = sorted(map(tuple, targets.target_totals(exposures, headers, fibers, stars).collect()))
    assert got == [(7, 3, 2, 2250.5, 101), (10, 1, 1, 450.5, 101)]
