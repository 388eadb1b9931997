"""Telemetry operators: parse raw log lines, thin them, calibrate them.

A raw log line has six whitespace-separated fields::

    date time logger channel sensor value

Everything here is a Column expression or a plain DataFrame transform; the
sensor match is a CASE chain over a fixed rule list that indexes a literal
coefficient table (no join at all), so the
whole path from scan to calibrated value runs inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsops.functions.time import mjd_from_timestamp, utc_timestamp

# Sensor calibration per site.  Entries are in match-list order (rank 1
# first); a sensor name matches a pattern when it contains it, case-sensitive,
# and the highest-ranked matching pattern decides the quantity.
# Each entry is (pattern, quantity, formula, a, b, c); with v the raw reading:
#   raw:        cal = v
#   ratio:      cal = (v - a) / b
#   scale:      cal = v * a + b
#   thermistor: cal = (a - v) * b + 78 + c
CALIBRATION_RULES: dict[str, list[tuple[str, str, str, float, float, float]]] = {
    "apo": [
        ("E2A0820-1", "ln2", "ratio", 0.588, 0.02352, 0.0),
        ("TPG261-Vacuum", "TPG", "raw", 0.0, 0.0, 0.0),
        ("VacPressure", "MKS", "raw", 0.0, 0.0, 0.0),
        ("CCPressure", "MKS_CC", "raw", 0.0, 0.0, 0.0),
        ("E1BEE20_1-1", "Tent", "thermistor", 0.9971, 377.87, 0.0),
        ("E1BEE20_1-2", "DetPole", "thermistor", 0.9973, 379.83, 0.0),
        ("E1BEE20_0-3", "CameraAft", "thermistor", 0.9941, 382.665, 0.0),
        ("LS340-TempA", "DetA", "raw", 0.0, 0.0, 0.0),
        ("LS340-TempB", "DetB", "raw", 0.0, 0.0, 0.0),
        ("LS340-TempC", "DetC", "raw", 0.0, 0.0, 0.0),
        ("0_0-0", "VPH", "thermistor", 0.9955, 380.33, 0.0),
        ("0_1-0", "CPMid", "thermistor", 0.9967, 379.14, 0.0),
        ("0_2-0", "CPHang", "thermistor", 0.9986, 377.87, 0.0),
        ("0_2-1", "CPCorner", "thermistor", 0.9956, 379.30, 0.0),
        ("0_2-2", "Coll", "thermistor", 0.9933, 383.50, 0.0),
        ("0_2-3", "RadE", "thermistor", 0.9963, 379.50, 0.0),
        ("0_3-2", "TBoard", "thermistor", 0.9963, 381.01, -217.0),
        ("0_0-1", "CamFwd", "thermistor", 0.9980, 378.33, 0.0),
        ("0_0-2", "CamMid", "thermistor", 1.0000, 378.20, 0.0),
        ("0_0-3", "CamAft", "thermistor", 0.9941, 382.665, 0.0),
    ],
    # The site's list names 3424-05 twice; both entries calibrate as Tent, so
    # the separate DPB calibration can never be reached and is not listed.
    "lco": [
        ("LS218ATEMP", "DetT", "raw", 0.0, 0.0, 0.0),
        ("3424-01", "CamFwd", "thermistor", 0.4312018563, 453.5483725, 0.0),
        ("3424-02", "CamMid", "thermistor", 0.4311467087, 453.1854964, 0.0),
        ("3424-03", "CamAft", "thermistor", 0.4312375198, 453.7772908, 0.0),
        ("3424-04", "CPMid", "thermistor", 0.4310049009, 453.3089586, 0.0),
        ("3424-05", "Tent", "thermistor", 0.431192618, 453.8104834, 0.0),
        ("3424-08", "CPHang", "thermistor", 0.4309846833, 453.4413494, 0.0),
        ("3424-09", "CPCorner", "thermistor", 0.4309548678, 453.4724764, 0.0),
        ("AUX3424-0", "ln2", "scale", 26.0, 51.8, 0.0),
        ("VacPressure", "MKS", "raw", 0.0, 0.0, 0.0),
        ("CCPressure", "MKS_CC", "raw", 0.0, 0.0, 0.0),
        ("TPG261-Vacuum", "TPG", "raw", 0.0, 0.0, 0.0),
    ],
}

# Dashboard panels per site: panel name -> quantities.  Only Vacuum is drawn
# on a log scale.
PANELS: dict[str, dict[str, list[str]]] = {
    "apo": {
        "ln2": ["ln2"],
        "Camera": ["CamFwd", "CamMid", "CamAft", "DetA", "DetB", "DetC", "Coll"],
        "ColdPlate": ["CPMid", "CPHang", "CPCorner", "VPH", "Tent", "RadE"],
        "Vacuum": ["TPG", "MKS", "MKS_CC"],
    },
    "lco": {
        "ln2": ["ln2"],
        "Cam": ["CamFwd", "CamMid", "CamAft", "DetT"],
        "Vacuum": ["TPG", "MKS", "MKS_CC"],
        "ColdPlate": ["CPMid", "CPHang", "CPCorner"],
    },
}
LOG_SCALE_PANELS = ("Vacuum",)

LOAD_STRIDE = 30


def split_fields(line: Column) -> Column:
    """The whitespace-separated fields of a line (runs of spaces or tabs)."""
    return F.regexp_extract_all(line, F.lit(r"[^ \t]+"), 0)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields``, ``well_formed`` and the parsed date, sensor and value.

    ``obs`` is lower-cased (some files carry upper-case site names).

    The split is produced by exploding a one-element array, so it is computed
    once per line: a filter written later (on the sensor match, say) cannot be
    rewritten by the optimizer into one copy of the regex split per
    reference, which it would otherwise do when pushing the filter down.
    """
    f = F.col("fields")
    return (
        lines.withColumn("obs", F.lower(F.trim("obs")))
        .withColumn("fields", F.explode(F.array(split_fields(F.col("line")))))
        .withColumn("well_formed", F.size(f) == 6)
        .withColumn("ts", F.when(F.col("well_formed"),
                                 utc_timestamp(F.concat_ws(" ", f[0], f[1]))))
        .withColumn("sensor", F.when(F.col("well_formed"), f[4]))
        .withColumn("raw", F.when(F.col("well_formed"), F.trim(f[5]).try_cast("double")))
    )


def flat_rules() -> list[tuple[str, str, str, str, float, float, float]]:
    return [(site, *rule) for site, rules in CALIBRATION_RULES.items() for rule in rules]


def rule_index(obs: Column, sensor: Column) -> Column:
    """Index into :func:`flat_rules` of the winning pattern, or NULL.

    Patterns are tested from the highest rank down, so the first hit is the
    highest-ranked pattern the sensor contains.
    """
    expr = None
    flat = flat_rules()
    for i in range(len(flat) - 1, -1, -1):
        cond = (obs == F.lit(flat[i][0])) & sensor.contains(flat[i][1])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def _rule_table() -> Column:
    """The rules as a literal array of structs, indexed by :func:`rule_index`."""
    return F.array(*[
        F.struct(F.lit(q).alias("quantity"), F.lit(kind).alias("kind"),
                 F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
        for _, _, q, kind, a, b, c in flat_rules()
    ])


def apply_formula(rule: Column, v: Column) -> Column:
    a, b, c = rule["a"], rule["b"], rule["c"]
    return (
        F.when(rule["kind"] == "raw", v)
        .when(rule["kind"] == "ratio", (v - a) / b)
        .when(rule["kind"] == "scale", v * a + b)
        .otherwise((a - v) * b + F.lit(78.0) + c)
    )


def calibrate(parsed: DataFrame) -> DataFrame:
    """Attach ``rank`` (rule index), ``quantity``, ``mjd`` and ``cal``.

    Like the line split, the rule index is a generated column so that the
    pattern chain runs once per line however often later steps refer to it.
    """
    rule = F.try_element_at(_rule_table(), F.col("rank") + 1)
    return (
        parsed.withColumn("rank", F.explode(F.array(rule_index(F.col("obs"), F.col("sensor")))))
        .withColumn("_rule", rule)
        .withColumn("quantity", F.col("_rule")["quantity"])
        .withColumn("cal", apply_formula(F.col("_rule"), F.col("raw")))
        .withColumn("mjd", mjd_from_timestamp(F.col("ts")))
        .drop("_rule")
    )


def _block_of(order: Column, block_width: float) -> Column:
    return F.floor(order / F.lit(block_width)).cast("long")


def stride_positions(df: DataFrame, group: list[str], order: str,
                     block_width: float = 1 << 16,
                     position_col: str = "pos") -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in ``order``.

    No task sees a whole group: rows are numbered inside fixed ``order``
    ranges of ``block_width``, and each range is offset by the row count of
    the earlier ranges (a prefix sum over one row per range).  A group holding
    a third of all rows is therefore spread over many tasks.  ``order`` must
    be unique within a group.
    """
    with_block = df.withColumn("_block", _block_of(F.col(order), block_width))
    counts = with_block.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    w_prefix = Window.partitionBy(*group).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(w_prefix), F.lit(0))).drop("_n")
    w_local = Window.partitionBy(*group, "_block").orderBy(order)
    return (
        with_block.withColumn("_local", F.row_number().over(w_local) - 1)
        .join(offsets, [*group, "_block"])
        .withColumn(position_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_block", "_local", "_offset")
    )


def stride_sample(df: DataFrame, group: list[str], order: str, n: int,
                  block_width: float = 1 << 16) -> DataFrame:
    """Keep rows 0, n, 2n, ... of each group in ``order``."""
    numbered = stride_positions(df, group, order, block_width, "_pos")
    return numbered.where(F.col("_pos") % F.lit(n) == 0).drop("_pos")


def latest_before(df: DataFrame, group: list[str], order: str, value: str,
                  block_width: float = 1 << 16, out: str = "prev_max", ties: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over earlier rows of the group.

    Rows of equal ``order`` are ordered by the ``ties`` columns.

    Computed blockwise like :func:`stride_positions`, so a hot group does not
    end up in one task.
    """
    with_block = df.withColumn("_block", _block_of(F.col(order), block_width))
    block_max = with_block.groupBy(*group, "_block").agg(F.max(value).alias("_bmax"))
    w_prefix = Window.partitionBy(*group).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = block_max.withColumn("_pmax", F.max("_bmax").over(w_prefix)).drop("_bmax")
    w_local = Window.partitionBy(*group, "_block").orderBy(order, *ties).rowsBetween(
        Window.unboundedPreceding, -1)
    return (
        with_block.withColumn("_lmax", F.max(value).over(w_local))
        .join(prefix, [*group, "_block"])
        .withColumn(out, F.greatest("_pmax", "_lmax"))
        .drop("_block", "_lmax", "_pmax")
    )
