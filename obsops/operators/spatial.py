"""Spatial joins on the sphere as equi-joins on 3-D cells.

Every position becomes a unit vector.  The catalogue side gets exactly one
cubic cell of width ``w`` per row; each probe row is copied into every cell
that its search ball (radius = chord of the search angle) touches, at most 8
because ``w`` is at least twice the chord.  An equi-join on the cell (plus
any scope keys) then yields each candidate pair exactly once, and an exact
haversine test keeps the pairs within the angle.  The poles and the RA wrap
need no special case.

The join is a plain shuffle (or broadcast, when Catalyst's size estimate or
adaptive execution proves a side small) on the cell key; crowded cells are
split by adaptive skew-join handling, and the cell width is a parameter.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsops.functions.sky import chord, separation_deg, unit_vector

CELL_FACTOR = 8.0


def _cell_width(radius_deg: float, cell_factor: float) -> float:
    return max(chord(radius_deg) * cell_factor, 1e-9)


def _cell_of(v: Column, w: float) -> Column:
    return F.floor(v / F.lit(w)).cast("long")


def with_cell(df: DataFrame, ra: str, dec: str, radius_deg: float,
              cell_factor: float = CELL_FACTOR) -> DataFrame:
    """Catalogue side: add the one cell ``(_cx, _cy, _cz)`` holding each row."""
    w = _cell_width(radius_deg, cell_factor)
    x, y, z = unit_vector(F.col(ra), F.col(dec))
    return df.withColumns({"_cx": _cell_of(x, w), "_cy": _cell_of(y, w), "_cz": _cell_of(z, w)})


def with_cells_touched(df: DataFrame, ra: str, dec: str, radius_deg: float,
                       cell_factor: float = CELL_FACTOR) -> DataFrame:
    """Probe side: one row per cell the search ball around the row touches."""
    w = _cell_width(radius_deg, cell_factor)
    c = chord(radius_deg) * (1 + 1e-9) + 1e-15
    x, y, z = unit_vector(F.col(ra), F.col(dec))
    lo_hi = [(_cell_of(v - F.lit(c), w), _cell_of(v + F.lit(c), w)) for v in (x, y, z)]
    combos = [
        F.struct(a.alias("_cx"), b.alias("_cy"), d.alias("_cz"))
        for a, b, d in itertools.product(*lo_hi)
    ]
    return (df.withColumn("_cell", F.explode(F.array_distinct(F.array(*combos))))
            .withColumns({"_cx": F.col("_cell._cx"), "_cy": F.col("_cell._cy"),
                          "_cz": F.col("_cell._cz")})
            .drop("_cell"))


def store_cells(stars: DataFrame, table: str, radius_deg: float, buckets: int,
                star_pos: tuple[str, str] = ("star_ra", "star_dec"), cell_factor: float = CELL_FACTOR) -> DataFrame:
    """Store a catalogue as a table bucketed by sky cell, for searches of one radius.

    Jobs that read it join their probes to it without shuffling the stars.
    Take about one bucket per 128 MB of stars, and no fewer than the shuffle
    partitions of these jobs.
    """
    cells = ["_cx", "_cy", "_cz"]
    (with_cell(stars, *star_pos, radius_deg, cell_factor).repartition(buckets, *cells)
     .write.bucketBy(buckets, *cells).sortBy(*cells).saveAsTable(table))
    return stars.sparkSession.table(table)


_LEVEL_STEP = 4.0           # cells of a level are this much wider than those of the level below


def with_levels_touched(df: DataFrame, ra: str, dec: str, radius_deg: Column, least_deg: float) -> DataFrame:
    """Probe side of a search where each row has a radius of its own.

    Adds ``_level`` and one row per cell that the search ball touches: at most
    8, as the level's cells are at least eight times as wide as the ball.
    Level 0 serves radii up to ``least_deg``.
    """
    least = _cell_width(least_deg, CELL_FACTOR)
    c = 2 * F.sin(F.radians(F.least(radius_deg, F.lit(180.0))) / 2) * (1 + 1e-9) + 1e-15
    level = F.greatest(F.lit(0), F.ceil(F.log(c * F.lit(CELL_FACTOR / least)) / F.lit(math.log(_LEVEL_STEP)))).cast("int")
    sized = df.withColumn("_c", c).withColumn("_level", level).withColumn("_w", _level_width(least))
    lo_hi = [(F.floor((v - F.col("_c")) / F.col("_w")), F.floor((v + F.col("_c")) / F.col("_w")))
             for v in unit_vector(F.col(ra), F.col(dec))]
    combos = [F.struct(a.alias("_cx"), b.alias("_cy"), d.alias("_cz")) for a, b, d in itertools.product(*lo_hi)]
    return (sized.withColumn("_cell", F.explode(F.array_distinct(F.array(*combos))))
            .select("*", "_cell.*").drop("_cell", "_c", "_w"))


def with_level_cells(df: DataFrame, ra: str, dec: str, least_deg: float) -> DataFrame:
    """Catalogue side of :func:`with_levels_touched`: the cell of each row on its ``_level``."""
    x, y, z = (F.floor(v / F.col("_w")) for v in unit_vector(F.col(ra), F.col(dec)))
    least = _cell_width(least_deg, CELL_FACTOR)
    return df.withColumn("_w", _level_width(least)).withColumns({"_cx": x, "_cy": y, "_cz": z}).drop("_w")


def _level_width(least: float) -> Column:
    return F.lit(least) * F.pow(F.lit(_LEVEL_STEP), F.col("_level"))


def pairs_within(probes: DataFrame, stars: DataFrame, radius_deg: float,
                 probe_pos: tuple[str, str] = ("ra", "dec"),
                 star_pos: tuple[str, str] = ("star_ra", "star_dec"),
                 scope: list[str] | None = None,
                 sep_col: str = "sep_deg",
                 cell_factor: float = CELL_FACTOR) -> DataFrame:
    """All (probe, star) pairs at most ``radius_deg`` apart, boundary inclusive.

    Column names of the two sides must not clash (rename the star side).
    ``scope`` columns, present on both sides, must also be equal.  ``stars``
    may come from :func:`store_cells` with the same radius and factor.
    """
    scope = scope or []
    left = with_cells_touched(probes, *probe_pos, radius_deg, cell_factor)
    right = stars if "_cx" in stars.columns else with_cell(stars, *star_pos, radius_deg, cell_factor)
    joined = left.join(right, [*scope, "_cx", "_cy", "_cz"]).drop("_cx", "_cy", "_cz")
    sep = separation_deg(F.col(probe_pos[0]), F.col(probe_pos[1]),
                         F.col(star_pos[0]), F.col(star_pos[1]))
    return joined.withColumn(sep_col, sep).where(F.col(sep_col) <= F.lit(radius_deg))


def nearest_within(probes: DataFrame, stars: DataFrame, radius_deg: float,
                   probe_key: list[str], star_id: str = "source_id",
                   probe_pos: tuple[str, str] = ("ra", "dec"),
                   star_pos: tuple[str, str] = ("star_ra", "star_dec"),
                   scope: list[str] | None = None,
                   sep_col: str = "sep_deg") -> DataFrame:
    """For each probe, the closest star within the radius (ties: lower id).

    Probes without a star drop out.  Returns the probe columns plus the star
    columns of the winner.  The choice is a grouped ``min_by``, which Spark
    aggregates partially before the shuffle.
    """
    pairs = pairs_within(probes, stars, radius_deg, probe_pos, star_pos, scope, sep_col)
    probe_cols = [c for c in probes.columns]
    star_cols = [c for c in stars.columns if c not in [*probe_cols, "_cx", "_cy", "_cz"]]
    best = F.min_by(F.struct(*[F.col(c) for c in star_cols + [sep_col]]),
                    F.struct(F.col(sep_col), F.col(star_id)))
    others = [c for c in probe_cols if c not in probe_key]
    return (pairs.groupBy(*probe_key)
            .agg(*[F.first(c).alias(c) for c in others], best.alias("_best"))
            .select(*probe_key, *others, "_best.*"))


def ranked_within(probes: DataFrame, stars: DataFrame, radius_deg: float,
                  probe_key: list[str], k: int, star_id: str = "source_id",
                  probe_pos: tuple[str, str] = ("ra", "dec"),
                  star_pos: tuple[str, str] = ("star_ra", "star_dec"),
                  sep_col: str = "sep_deg") -> DataFrame:
    """Up to ``k`` stars per probe within the radius, nearest first, ranked 1..k."""
    pairs = pairs_within(probes, stars, radius_deg, probe_pos, star_pos, None, sep_col)
    w = Window.partitionBy(*probe_key).orderBy(F.col(sep_col), F.col(star_id))
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
