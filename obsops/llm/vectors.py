"""Near-duplicate embeddings by random-hyperplane hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.llm.blocks import deal_blocks, link_blocks, linked_members
from obsops.llm.common import staged
from obsops.llm.components import connected_components
from obsops.sources.tables import table_path

COSINE = 0.9
RECALL = 0.9999
BUCKET = 1024               # vectors a bucket holds on average
BLOCK = 4096                # vectors in each of the two blocks that a task compares
STEP = 2 ** 21              # table keys compared at once


def table_shape(n_vectors: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Sign bits of a table, and tables needed for ``recall`` at exactly ``cosine``.

    Bits grow with the logarithm of the number of vectors, so buckets keep
    their size and the work stays near-linear.
    """
    bits = max(1, round(math.log2(max(2, n_vectors / BUCKET))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - together))


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, without overflow."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _matrix(column: pa.ChunkedArray | pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix) for every length of vector."""
    arr = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    arr = arr.chunk(0) if isinstance(arr, pa.ChunkedArray) else arr
    ends, flat = arr.offsets.to_numpy(), arr.values.to_numpy(zero_copy_only=False)
    size = np.diff(ends)
    return [(at := np.flatnonzero(size == d), flat[ends[at][:, None] + np.arange(d)]) for d in np.unique(size)]


def _coarse(vectors: np.ndarray) -> np.ndarray:
    """Each vector's direction in whole numbers from -127 to 127."""
    v = vectors.astype(np.float64)
    return np.rint(v / np.abs(v).max(axis=1, keepdims=True) * 127).astype(np.int8)


def _coarse_limit(coarse: np.ndarray, cosine: float) -> float:
    """Least cosine of two coarse vectors whose exact cosine is ``cosine`` or more.

    Rounding moves a vector by half a unit in each component at most, which
    turns it by a small angle.
    """
    moved = math.sqrt(coarse.shape[1]) / 2
    length = np.sqrt(np.square(coarse, dtype=np.float64).sum(axis=1).min()) - moved
    turned = math.asin(moved / length) if length > moved else math.pi / 2
    return math.cos(min(math.pi, math.acos(cosine) + 2 * turned)) - 1e-5


def _buckets(coarse: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Bucket of each coarse vector in every table.

    The planes are whole numbers too, so sums are exact and a vector's buckets
    are the same wherever they are computed.
    """
    d = coarse.shape[1]
    planes = np.rint(np.random.default_rng(d).standard_normal((d, tables * bits)) * 1000)
    found = np.empty((len(coarse), tables), np.int64)
    for at in range(0, len(coarse), 1024):
        side = (coarse[at: at + 1024].astype(np.float64) @ planes > 0).reshape(-1, tables, bits)
        found[at: at + 1024] = (side << np.arange(bits, dtype=np.int64)).sum(axis=2)
    return found + ((d * tables + np.arange(tables)) << bits)


def _hashed(bits: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, coarse = np.zeros((batch.num_rows, tables), np.int64), np.empty(batch.num_rows, object)
            for at, rows in _matrix(batch.column("vector")):
                small = _coarse(rows)
                slots[at] = _buckets(small, bits, tables)
                coarse[at] = [x.tobytes() for x in small]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(coarse, pa.binary()), pa.ListArray.from_arrays(
                    np.arange(0, slots.size + 1, tables, dtype=np.int32), slots.ravel())],
                names=["id", "coarse", "slots"])

    return run


def _close(cosine: float, bits: int, tables: int):
    """Matches of a block pair, each in the first table that joins it.

    Compares ``vector`` exactly if the rows have it, else ``coarse`` ones,
    which finds the same pairs and a few below the limit.
    """

    def matches(rows: pa.Table, left: np.ndarray, right: np.ndarray):
        if "vector" in rows.column_names:
            [(_, vectors)] = _matrix(rows["vector"])
            coarse, unit, limit = _coarse(vectors), _units(vectors), cosine
        else:
            coarse = np.frombuffer(b"".join(rows["coarse"].to_pylist()), np.int8).reshape(len(rows), -1)
            unit, limit = _units(coarse).astype(np.float32), _coarse_limit(coarse, cosine)
        slots, known = np.zeros((len(rows), tables), np.int64), np.zeros(len(rows), bool)
        bucket = rows["bucket"][0].as_py()
        step = max(1, STEP // (tables * max(1, len(right))))
        for at in range(0, len(left), step):
            i = left[at: at + step]
            a, b = np.nonzero(unit[i] @ unit[right].T >= limit)
            a, b = i[a], right[b]
            if left is right:
                a, b = a[a < b], b[a < b]
            if not len(a):
                continue
            new = np.zeros(len(rows), bool)
            new[a] = new[b] = True
            new &= ~known
            slots[new] = _buckets(coarse[new], bits, tables)
            known |= new
            first = slots[a, (slots[a] == slots[b]).argmax(1)] == bucket
            yield a[first], b[first]

    return matches


def near_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of float or double).
    Two vectors are linked if their cosine is at least ``cosine``; a pair at
    exactly that cosine is found with probability ``recall``, closer ones more
    surely, and no pair below it is linked.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest vec_id reachable
    by links, ``kept`` marks that one.

    Equal vectors are compared as one and count as links of each other.
    Vectors that are null, empty, all zero, or hold a null, NaN or infinite
    component link with nothing, nor do vectors of different lengths.

    What is shuffled once for every table is a coarse copy of each vector, one
    byte for a component; whole vectors follow only where these are close.
    """
    usable = F.expr("""size(vector) > 0 and exists(vector, x -> x != 0)
        and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    distinct = staged(rows.filter(usable).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    ).filter("id is not null"), "vectors")
    bits, tables = table_shape(distinct.count(), cosine, recall)
    hashed = distinct.select("id", "vector").mapInArrow(
        _hashed(bits, tables), "id long, coarse binary, slots array<long>")
    crowded = staged(hashed.select(F.explode("slots").alias("bucket")).groupBy("bucket")
                     .agg(F.count("*").alias("weight")).filter(F.col("weight") > BLOCK), "crowded-buckets")
    members = hashed.select(F.explode("slots").alias("bucket"), "id", "coarse")
    close = _close(cosine, bits, tables)
    likely = linked_members(deal_blocks(members, crowded, BLOCK, "left"), close)
    links = staged(link_blocks(likely.join(distinct, "id"), close), "near-links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups, "id", "left"))
    classes = found.select("vector", "copies", "links", F.coalesce("component_id", "id").alias("component_id"))
    first = F.coalesce("component_id", "vec_id")
    return rows.join(classes, "vector", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        first.alias("component_id"), F.col("vec_id").eqNullSafe(first).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding, whatever its label."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
