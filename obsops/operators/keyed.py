"""Keyed-table maintenance as pure DataFrame transforms.

Each function takes the current table and a change set and returns the new
table.  Joins are on the key only, so Spark shuffles both sides once by key
(or broadcasts a change set that adaptive execution finds small).  NULL keys
never match anything: a NULL-keyed change is inserted as its own row and a
NULL key in a delete list deletes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def lower_names(df: DataFrame) -> DataFrame:
    """Column names lower-cased (names are matched case-insensitively)."""
    return df.toDF(*[c.lower() for c in df.columns])


def _check_columns(target: DataFrame, changes: DataFrame) -> None:
    unknown = [c for c in changes.columns if c not in target.columns]
    if unknown:
        raise ValueError(f"change set columns not in the table: {unknown}")


def _unique_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The changes, failing if a key repeats: without an order none of them is the last."""
    others = [c for c in changes.columns if c not in key]
    nonnull = F.forall(F.array(*[F.col(k).isNotNull() for k in key]), lambda x: x)
    kept = F.struct(*others) if others else F.struct(F.lit(1))
    single = (changes.where(nonnull).groupBy(*key)
              .agg(F.count(F.lit(1)).alias("_n"), F.any_value(kept).alias("_c"))
              .where(F.when(F.col("_n") == 1, True).otherwise(
                  F.raise_error(F.lit("a key repeats in the change set; give an order column")).cast("boolean"))))
    chosen = single.select(*key, *[F.col("_c")[c].alias(c) for c in others])
    return chosen.select(*changes.columns).unionByName(changes.where(~nonnull))


def _one_per_key(changes: DataFrame, key: Sequence[str], order_col: str | None,
                 keep: str) -> DataFrame:
    """One change per non-NULL key: the last (``keep='last'``) or first in order.

    A grouped ``max_by``/``min_by`` picks the change, so repeats of a key are
    combined in each task before the shuffle and a key repeated across much
    of the change set is never gathered into one task.  Rows with a NULL key
    part are kept as they are.
    """
    key = list(key)
    if order_col is None:
        return _unique_changes(changes, key)
    others = [c for c in changes.columns if c not in key and c != order_col]
    nonnull = F.lit(True)
    for k in key:
        nonnull = nonnull & F.col(k).isNotNull()
    pick = F.max_by if keep == "last" else F.min_by
    # NULL orders rank below every value: never last, always first.
    order = F.struct(F.col(order_col).isNotNull(), F.col(order_col))
    if others:
        chosen = (changes.where(nonnull).groupBy(*key)
                  .agg(pick(F.struct(*others), order).alias("_c"))
                  .select(*key, *[F.col("_c")[c].alias(c) for c in others]))
    else:
        chosen = changes.where(nonnull).select(*key).distinct()
    kept = changes.where(~nonnull).drop(order_col)
    cols = [c for c in changes.columns if c != order_col]
    return chosen.select(*cols).unionByName(kept.select(*cols))


def upsert(target: DataFrame, changes: DataFrame, key: Sequence[str],
           order_col: str | None = None) -> DataFrame:
    """Insert new keys; on existing keys overwrite only the supplied columns.

    A supplied NULL overwrites (a presence flag, not ``coalesce``, decides).
    ``order_col`` orders repeated keys in the change set; the last wins.
    """
    key = [k.lower() for k in key]
    target = lower_names(target)
    changes = lower_names(changes)
    ordered = order_col.lower() if order_col else None
    _check_columns(target, changes.drop(ordered) if ordered else changes)
    changes = _one_per_key(changes, key, ordered, "last")
    supplied = [c for c in changes.columns if c not in key]
    t = target.select(*[F.col(c).alias("t_" + c) for c in target.columns], F.lit(True).alias("_t"))
    c = changes.select(*[F.col(x).alias("c_" + x) for x in changes.columns], F.lit(True).alias("_c"))
    cond = None
    for k in key:
        eq = F.col("t_" + k) == F.col("c_" + k)
        cond = eq if cond is None else cond & eq
    joined = t.join(c, cond, "full_outer")
    out = []
    for col in target.columns:
        if col in key:
            out.append(F.when(F.col("_t"), F.col("t_" + col)).otherwise(F.col("c_" + col)).alias(col))
        elif col in supplied:
            out.append(F.when(F.col("_c"), F.col("c_" + col)).otherwise(F.col("t_" + col)).alias(col))
        else:
            out.append(F.col("t_" + col).alias(col))
    return joined.select(*out)


def insert_ignore(target: DataFrame, changes: DataFrame, key: Sequence[str] | None,
                  order_col: str | None = None) -> DataFrame:
    """Append the change rows whose key is absent; without a key, append all."""
    target = lower_names(target)
    changes = lower_names(changes)
    ordered = order_col.lower() if order_col else None
    if not key:
        return target.unionByName(changes.drop(ordered) if ordered else changes,
                                  allowMissingColumns=True)
    key = [k.lower() for k in key]
    fresh = _one_per_key(changes, key, ordered, "first")
    _check_columns(target, fresh)
    fresh = fresh.join(target.select(*key), key, "left_anti")
    return target.unionByName(fresh, allowMissingColumns=True)


def update_by_key(target: DataFrame, changes: DataFrame, order_col: str | None = None) -> DataFrame:
    """Set the supplied columns on rows whose key (first change column) matches."""
    target = lower_names(target)
    changes = lower_names(changes)
    ordered = order_col.lower() if order_col else None
    key = changes.columns[0]
    changes = _one_per_key(changes, [key], ordered, "last")
    _check_columns(target, changes)
    supplied = [c for c in changes.columns if c != key]
    c = changes.select(*[F.col(x).alias("c_" + x) for x in changes.columns], F.lit(True).alias("_c"))
    joined = target.join(c, target[key] == c["c_" + key], "left")
    return joined.select(*[
        F.when(F.col("_c"), F.col("c_" + col)).otherwise(F.col(col)).alias(col)
        if col in supplied else F.col(col) for col in target.columns])


def delete_by_key(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the rows whose key appears in the first column of ``keys``."""
    target = lower_names(target)
    k = lower_names(keys)
    name = k.columns[0]
    return target.join(k.select(name).distinct(), name, "left_anti").select(*target.columns)


def group_offsets(rows: DataFrame, keys: Sequence[str], coarse: Sequence[str]) -> DataFrame:
    """Row count and inclusive global offsets ``lo``/``hi`` per key, in key order.

    Offsets are prefix sums over the sorted groups.  They are computed in two
    levels so no task holds the whole table: totals per ``coarse`` prefix of
    the key are summed in one small window (one row per coarse key), and the
    groups inside each coarse key are summed per coarse key.
    """
    keys, coarse = list(keys), list(coarse)
    fine = [k for k in keys if k not in coarse]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*coarse).agg(F.sum("n").alias("_total"))
    w_all = Window.orderBy(*coarse).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("_start", F.coalesce(F.sum("_total").over(w_all), F.lit(0)))
    w_in = Window.partitionBy(*coarse).orderBy(*fine).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_local", F.coalesce(F.sum("n").over(w_in), F.lit(0)))
    return (local.join(starts.select(*coarse, "_start"), coarse)
            .withColumn("lo", (F.col("_start") + F.col("_local")).cast("long"))
            .withColumn("hi", F.col("lo") + F.col("n") - 1)
            .select(*keys, "n", "lo", "hi"))


def query_table(table: DataFrame, cols: str | Sequence[str] = "*", where: str | None = None,
                groupby: str | Sequence[str] | None = None) -> DataFrame:
    """Project, filter and group a table by caller-supplied SQL fragments.

    With ``groupby``, the output has the grouping expressions followed by the
    other ``cols`` expressions (aggregates).
    """
    df = table.where(where) if where else table
    exprs = _split_top_level(cols) if isinstance(cols, str) else list(cols)
    exprs = [e.strip() for e in exprs]
    if not groupby:
        return df.selectExpr(*exprs)
    groups = _split_top_level(groupby) if isinstance(groupby, str) else list(groupby)
    groups = [g.strip() for g in groups]
    return df.groupBy(*[F.expr(g) for g in groups]).agg(
        *[F.expr(e) for e in exprs if e not in groups])


def _split_top_level(text: str) -> list[str]:
    """Split a comma-separated SQL list, ignoring commas inside parentheses."""
    out, depth, cur = [], 0, []
    for ch in text:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def dedupe_names(names: Sequence[str]) -> list[str]:
    """Repeated output names become x, x2, x3, ... (the first keeps its name)."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        seen[n] = seen.get(n, 0) + 1
        out.append(n if seen[n] == 1 else f"{n}{seen[n]}")
    return out


def query_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
              args: dict | None = None) -> DataFrame:
    """Run caller SQL over the given tables (registered as temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(sql, args=args) if args else spark.sql(sql)
    return result.toDF(*dedupe_names(result.columns))
