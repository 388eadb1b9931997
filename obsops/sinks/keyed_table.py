"""Persisting keyed tables stored as Parquet datasets.

Plain Parquet has no MERGE, so a change is applied as a transform
(:mod:`obsops.operators.keyed`) over the part of the table it can touch, the
result is checkpointed to the cluster's checkpoint folder (which cuts the
lineage back to the files about to be replaced), and then written with
Spark's overwrite.  A partitioned table only rewrites the partitions the
change set touches (dynamic partition overwrite), and only these are read: their
values are listed first and become a filter on the partition columns.  The
list is never longer than the one of all folders that Spark keeps for the
table anyway.  This is single-writer and not atomic across partitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.operators import keyed
from obsops.session import checkpoint_root


class TableMissing(RuntimeError):
    """The target table does not exist."""


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise TableMissing(f"no table at {path}") from exc


def partition_filter(columns: Sequence[str], values: Iterable[tuple]) -> Column:
    """True in the listed partitions; refers to partition columns alone, so others aren't read."""
    by_value = defaultdict(list)
    for first, *rest in values:
        by_value[first].append(tuple(rest))
    column, out = F.col(columns[0]), F.lit(False)
    if len(columns) == 1:
        known = [v for v in by_value if v is not None]
        return (column.isin(known) if known else out) | (column.isNull() if None in by_value else out)
    for value, rest in by_value.items():
        own = column.isNull() if value is None else column == value
        out = out | own & partition_filter(columns[1:], rest)
    return out


def partition_values(df: DataFrame, columns: Sequence[str]) -> set[tuple]:
    return {tuple(r) for r in df.select(*columns).distinct().toLocalIterator()}


def _frozen(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _write(frozen: DataFrame, path: str, partition_by: Sequence[str] | None) -> None:
    """Replace the partitions that ``frozen`` has rows for."""
    writer = frozen.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def create_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def touched(target: DataFrame, changes: DataFrame, partition_by: Sequence[str] | None) -> DataFrame:
    """The partitions of ``target`` that ``changes`` has rows for."""
    if not partition_by:
        return target
    return target.where(partition_filter(partition_by, partition_values(keyed.lower_names(changes), partition_by)))


def upsert_into(spark: SparkSession, path: str, changes: DataFrame, key: Sequence[str],
                partition_by: Sequence[str] | None = None, order_col: str | None = None,
                create: bool = False) -> None:
    """Merge ``changes`` into the table at ``path`` (insert or overwrite supplied columns).

    Partition columns must be part of the key, so a key never moves between
    partitions.  With ``create`` a missing table is created from the changes.
    """
    try:
        target = read_keyed(spark, path)
    except TableMissing:
        if not create:
            raise
        create_table(keyed.lower_names(changes).drop(*([order_col] if order_col else [])),
                     path, partition_by)
        return
    changes = _frozen(changes)
    merged = keyed.upsert(touched(target, changes, partition_by), changes, key, order_col)
    _write(_frozen(merged), path, partition_by)


def insert_ignore_into(spark: SparkSession, path: str, changes: DataFrame,
                       key: Sequence[str] | None, partition_by: Sequence[str] | None = None,
                       order_col: str | None = None) -> None:
    target = read_keyed(spark, path)
    changes = _frozen(changes)
    merged = keyed.insert_ignore(touched(target, changes, partition_by), changes, key, order_col)
    _write(_frozen(merged), path, partition_by)


def update_into(spark: SparkSession, path: str, changes: DataFrame,
                order_col: str | None = None) -> None:
    target = read_keyed(spark, path)
    _write(_frozen(keyed.update_by_key(target, changes, order_col)), path, None)


def delete_from(spark: SparkSession, path: str, keys: DataFrame) -> None:
    target = read_keyed(spark, path)
    _write(_frozen(keyed.delete_by_key(target, keys)), path, None)


def replace_where(spark: SparkSession, path: str, rows: DataFrame, match: DataFrame,
                  partition_by: Sequence[str]) -> None:
    """Replace the rows whose ``match`` columns appear in ``match`` by ``rows``.

    Only the partitions holding old or new rows are rewritten; the other rows
    of those partitions survive.  A partition left without rows is overwritten
    by an empty file.  Give ``match`` the partition columns too where they are
    known: then other partitions aren't searched for old rows.
    """
    try:
        target = read_keyed(spark, path)
    except TableMissing:
        create_table(rows, path, partition_by)
        return
    partition_by, match, rows = list(partition_by), _frozen(match), _frozen(rows.select(*target.columns))
    known = [c for c in partition_by if c in match.columns]
    old = match
    if known != partition_by:
        near = target.where(partition_filter(known, partition_values(match, known))) if known else target
        old = near.join(match, match.columns, "left_semi")
    parts = partition_values(rows, partition_by) | partition_values(old, partition_by)
    if not parts:
        return
    kept = _frozen(target.where(partition_filter(partition_by, parts)).join(match, match.columns, "left_anti"))
    written = kept.unionByName(rows)
    _write(written, path, partition_by)
    emptied = parts - partition_values(written, partition_by)
    if emptied:
        folders = (target.where(partition_filter(partition_by, emptied))
                   .select(F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")).distinct())
        nothing = spark.createDataFrame([], target.drop(*partition_by).schema)
        for row in folders.collect():
            nothing.write.mode("overwrite").parquet(row["folder"])


def table_keys(spark: SparkSession, path: str, key: Sequence[str], rows: DataFrame,
               partition_by: Sequence[str]) -> DataFrame | None:
    """The distinct keys stored at ``path`` in the partitions of ``rows``, or None without a table."""
    try:
        return touched(read_keyed(spark, path), rows, partition_by).select(*key).distinct()
    except TableMissing:
        return None


def count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]
