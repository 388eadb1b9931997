"""Exact order over all rows, without gathering them in one task."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from obsops.llm.common import staged

_ROW = (1 << 33) - 1        # the part of Spark's increasing ids that counts a partition's rows
_SAMPLES = 1 << 18          # sampled keys that reach the driver, about


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with ``at``, their place from 0 in their group, and the group's ``size``.

    Rows are dealt to ranges of (group, order) and stored in that order; a
    place is that in its range after the group's rows in earlier ranges.  A
    group of any size is spread over many tasks.  ``group`` columns must not
    be null; null ``order`` values come first.
    """
    keys = [*group, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "_id", F.monotonically_increasing_id())
    stored = staged(placed.withColumn("_range", F.shiftright("_id", 33)), "ordered")
    within = F.col("_id").bitwiseAND(_ROW)
    runs = stored.groupBy(*group, "_range").agg(F.min(within).alias("_low"), F.count("*").alias("_n"))
    of_group = W.partitionBy(*group)
    earlier = F.sum("_n").over(of_group.orderBy("_range")) - F.col("_n")
    starts = runs.select(*group, "_range", (earlier - F.col("_low")).alias("_shift"),
                         F.sum("_n").over(of_group).alias("size"))
    return (stored.join(starts, [*group, "_range"]).withColumn("at", within + F.col("_shift"))
            .drop("_id", "_range", "_shift"))


def regular_splitters(rows: DataFrame, keys: Sequence[str], pieces: int, n_rows: int) -> list[tuple]:
    """Keys that cut ``rows`` into about ``pieces`` pieces of near-equal size.

    Each partition is sorted by itself and gives every ``stride``-th of its
    keys; the merged samples give the splitters, again at equal distances.
    """
    stride = max(1, min(16, n_rows // (4 * pieces)), n_rows // _SAMPLES)
    runs = rows.select(*keys).sortWithinPartitions(*keys)
    at = F.monotonically_increasing_id().bitwiseAND(_ROW)
    sample = sorted(tuple(r) for r in runs.withColumn("_at", at).filter(
        F.col("_at") % stride == stride // 2).select(*keys).collect())
    return sorted({sample[len(sample) * i // pieces] for i in range(1, pieces)}) if sample else []


def piece_of(splitters: list[tuple], keys: Sequence[str]) -> Column:
    """The piece, from 0, that holds a row; a splitter is the last key of its piece."""

    @F.pandas_udf("int")
    def find(*columns: pd.Series) -> pd.Series:
        return pd.Series([bisect_left(splitters, key) for key in zip(*(c.tolist() for c in columns))], dtype="int32")

    return find(*keys)
