"""Comparing the members of hash buckets with each other, in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS = "id long, links long, root long"
_GROUP = ("bucket", "lo", "hi")
_MEMBER = {"bucket": "long", "lo": "int", "hi": "int", "own": "int", "id": "long"}


def deal_blocks(members: DataFrame, buckets: DataFrame, most: int, how: str = "inner") -> DataFrame:
    """Deal bucket members to pairs of blocks so that no group outgrows a task.

    ``members``: ``bucket``, ``id`` and payload; ``buckets``: ``bucket`` and
    ``weight``, the sum over its members.  A bucket of up to ``most`` weight
    is one block; a heavier one is split by a hash of the id, and each row
    goes once to every pair of blocks that holds its own.  With ``how="left"``,
    a bucket that isn't listed is one block.
    """
    n = F.greatest(F.lit(1), F.ceil(F.col("weight") / F.lit(most))).cast("int")
    return (members.join(buckets.select("bucket", n.alias("n_blocks")), "bucket", how)
            .withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
            .withColumn("own", F.expr("cast(pmod(xxhash64(id), n_blocks) as int)"))
            .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
            .withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other"))
            .drop("other", "n_blocks"))


def link_blocks(dealt: DataFrame,
                matches: Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]],
                ) -> DataFrame:
    """Compare the members of every block pair; summarise the links found.

    ``matches(rows, left, right)`` yields index pairs of linked rows, each
    pair in one bucket only.  Result per id and block pair: ``links``, the
    documents linked (weighted by ``copies``), and ``root``, the smallest id
    that its links reach within the block pair.  The pairs themselves stay in
    the task, so the output grows with the members, not with their square.
    """

    def compare(group: pa.Table) -> pa.RecordBatch | None:
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
        by_rank = np.argsort(rank)
        for i, j in matches(group, *_sides(group)):
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            a, b = rank[i], rank[j]
            while True:
                x, y = root[a], root[b]
                if (x == y).all():
                    break
                np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
                while (root != root[root]).any():
                    root = root[root]
        if not links.any():
            return None
        hit = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[hit]), pa.array(links[hit]), pa.array(ids[by_rank[root[rank[hit]]]])],
            names=["id", "links", "root"])

    return _each_pair(dealt, compare, LINKS)


def linked_members(dealt: DataFrame,
                   matches: Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]],
                   ) -> DataFrame:
    """The members that ``matches`` links within a block pair, as ``id`` and their place.

    A first pass with small, rough payloads leaves few rows for
    :func:`link_blocks` to compare exactly.
    """

    def compare(group: pa.Table) -> pa.RecordBatch | None:
        linked = np.zeros(group.num_rows, bool)
        for i, j in matches(group, *_sides(group)):
            linked[i] = linked[j] = True
        at = np.flatnonzero(linked)
        return pa.RecordBatch.from_arrays(
            [pa.array(group[c].to_numpy()[at]) for c in _MEMBER], names=list(_MEMBER)) if len(at) else None

    return _each_pair(dealt, compare, ", ".join(f"{c} {t}" for c, t in _MEMBER.items()))


def _sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the two blocks of a pair; the same array twice for a block with itself."""
    own, lo, hi = (group[c].to_numpy() for c in ("own", "lo", "hi"))
    left = np.flatnonzero(own == lo[0])
    return left, left if lo[0] == hi[0] else np.flatnonzero(own == hi[0])


def _each_pair(dealt: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """``compare`` applied to the rows of every block pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
            if not rows.num_rows:
                continue
            keys = [rows[c].to_numpy() for c in _GROUP]
            new = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
            edges = [0, *new.tolist()]
            for start, end in zip(edges, edges[1:]):
                if end - start > 1 and (out := compare(rows.slice(start, end - start))):
                    yield out
            rest = rows.slice(edges[-1])
        if rest is not None and rest.num_rows > 1 and (out := compare(rest)):
            yield out

    return (dealt.repartition(*_GROUP).sortWithinPartitions(*_GROUP).mapInArrow(run, schema))
