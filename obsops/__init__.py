"""Observatory operations on Spark.

DataFrame-in, DataFrame-out jobs for the operations data of a two-site
observatory: telemetry calibration, sky-fibre assignment, guide-camera
roll-ups and zero points, plate-era guiding, archive retention, header
corrections and keyed-table maintenance.  Every job works on a whole archive
at once; inputs and outputs are Spark DataFrames, and readers and writers sit
at the edges in ``obsops.sources`` and ``obsops.sinks``.
"""

__version__ = "0.1.0"
