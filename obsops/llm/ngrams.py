"""Near-duplicate documents: a similarity join on word n-grams.

Every text becomes the set of its five-word windows.  MinHash signatures are
cut into bands; documents that agree on a band meet in a bucket, where their
full n-gram sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.llm.blocks import deal_blocks, link_blocks
from obsops.llm.common import read_documents, staged
from obsops.llm.components import connected_components

N_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
ROWS = 4                    # rows of a band: few enough for short signatures
SLICE = 1 << 20             # bytes hashed at once
BLOCK = 2_000_000           # n-grams compared in one task at most
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.empty(0, np.uint64)


def band_count(similarity: float = SIMILARITY, rows: int = ROWS, recall: float = RECALL) -> int:
    """Bands needed so that a pair at ``similarity`` shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, np.uint64(base))]))


_UP = _powers(int(_BASE), SLICE)
_DOWN = _powers(pow(int(_BASE), -1, 1 << 64), SLICE)


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the white-space separated words, in order."""
    out, at = [], 0
    while at < len(text):
        end = min(len(text), at + SLICE)
        if end < len(text):                       # cut after white space, else within a giant word
            cut = max(text.rfind(c, at, end) for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
            end = cut + 1 if cut >= at else end
        b = np.frombuffer(text, np.uint8, end - at, at)
        inside = np.concatenate([[False], (b != 32) & ((b < 9) | (b > 13)), [False]])
        turn = np.flatnonzero(inside[1:] != inside[:-1])
        start, stop = turn[::2], turn[1::2]
        total = np.concatenate([[np.uint64(0)], np.cumsum((b + np.uint64(1)) * _UP[: len(b)])])
        out.append(_mix((total[stop] - total[start]) * _DOWN[start]))
        at = end
    return np.concatenate([*out, _NONE])


def ngram_set(text: str | None, n_words: int = N_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a whole text.

    A text of fewer words is one n-gram; null and wordless texts have none.
    """
    w = word_hashes((text or "").encode())
    if not len(w):
        return w
    n = min(n_words, len(w))
    h = np.full(len(w) - n + 1, np.uint64(n))
    for k in range(n):
        h = _mix(h * _BASE + w[k: len(w) - n + 1 + k])
    return np.unique(h)


def _signatures(n_words: int, bands: int, rows: int):
    draw = np.random.default_rng(20)
    times = draw.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    plus = draw.integers(0, 1 << 63, bands * rows, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = 500
            for at in range(0, batch.num_rows, part):
                rows_ = batch.slice(at, part)
                sets = [ngram_set(t.as_py(), n_words) for t in rows_.column(1)]
                size = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(size)
                keys = np.zeros((len(sets), bands), np.int64)
                ident = np.zeros((2, len(sets)), np.int64)
                if len(full):
                    flat = np.concatenate([sets[i] for i in full])
                    start = np.concatenate([[0], np.cumsum(size[full])[:-1]])
                    ident[0, full] = np.add.reduceat(flat, start).view(np.int64)
                    ident[1, full] = np.bitwise_xor.reduceat(_mix(flat), start).view(np.int64)
                    for b in range(bands):
                        key = np.full(len(full), np.uint64(b + 1))
                        for k in range(b * rows, (b + 1) * rows):
                            key = _mix(key * _BASE + np.minimum.reduceat(flat * times[k] + plus[k], start))
                        keys[full, b] = key.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows_.column(0), rows_.column(2), pa.array(ident[0]), pa.array(ident[1]), pa.array(size),
                     pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel())],
                    names=["doc_id", "row", "set_a", "set_b", "size", "bands"])

    return run


def _sets(n_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                sets = [ngram_set(t.as_py(), n_words) for t in rows.column(1)]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                total = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(total),
                     pa.ListArray.from_arrays(ends, np.concatenate([*sets, _NONE]).view(np.int64))],
                    names=["id", "set_a", "ngrams"])

    return run


def _similar(similarity: float):
    """Matches of a block pair by exact Jaccard similarity, each in its first common bucket."""

    def matches(rows: pa.Table, left: np.ndarray, right: np.ndarray):
        sets = rows["ngrams"].combine_chunks()
        sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
        ends = sets.offsets.to_numpy()
        size = np.diff(ends)
        doc = np.repeat(np.arange(len(size)), size)
        gram = sets.values.to_numpy()[ends[0]: ends[-1]]
        _, gram, seen = np.unique(gram, return_inverse=True, return_counts=True)
        shared = seen[gram] > 1                   # others can't be in an intersection
        doc, gram = doc[shared], gram[shared]
        column = np.cumsum(seen > 1) - 1
        gram, n_grams = column[gram], int((seen > 1).sum())
        order = np.argsort(gram, kind="stable")
        doc, gram = doc[order], gram[order]
        slots = np.stack(rows["slots"].to_pylist()) if len(rows) else None
        bucket = rows["bucket"][0].as_py()
        for at in range(0, len(left), 256):
            i = left[at: at + 256]
            common = np.zeros((len(i), len(right)), np.float32)
            for g in range(0, n_grams, 8192):
                lo, hi = np.searchsorted(gram, [g, g + 8192])
                has = np.zeros((len(size), min(8192, n_grams - g)), np.float32)
                has[doc[lo:hi], gram[lo:hi] - g] = 1
                common += has[i] @ has[right].T
            a, b = np.nonzero(common >= similarity / (1 + similarity) * (size[i][:, None] + size[right]) - 0.01)
            both = common[a, b].astype(np.int64)
            a, b = i[a], right[b]
            ok = both >= similarity * (size[a] + size[b] - both) - 1e-9
            if left is right:
                ok &= a < b
            a, b = a[ok], b[ok]
            for s in range(0, len(a), 100_000):
                x, y = a[s: s + 100_000], b[s: s + 100_000]
                same = (slots[x] == slots[y]) & (slots[x] != 0)
                first = slots[x, same.argmax(1)] == bucket
                yield x[first], y[first]

    return matches


def _row(docs: DataFrame) -> Column:
    """What tells documents apart, as several may have one doc_id, or none."""
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"])


def _classes(docs: DataFrame, n_words: int = N_WORDS, similarity: float = SIMILARITY,
             recall: float = RECALL) -> DataFrame:
    """The result of :func:`near_duplicates` with the ``row`` and n-gram set ``size`` of each document."""
    bands = band_count(similarity, ROWS, recall)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"), _row(docs).alias("row"))
    signed = staged(texts.mapInArrow(
        _signatures(n_words, bands, ROWS),
        "doc_id long, row long, set_a long, set_b long, size long, bands array<long>"), "signatures")
    sets = staged(signed.filter("size > 0").groupBy("set_a", "set_b").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("lead"),
        F.count("*").alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands"))
        .withColumn("id", F.col("lead.row")), "sets")

    met = sets.select("id", "size", F.explode("bands").alias("bucket"))
    buckets = (met.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.sum("size").alias("weight"),
                    F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("y"))
               .filter("n > 1")
               # Buckets of equal membership need one comparison only.
               .groupBy("n", "weight", "x", "y").agg(F.min("bucket").alias("bucket"))
               .select("bucket", "weight"))
    buckets = staged(buckets, "buckets")
    in_use = met.join(buckets, "bucket").groupBy("id").agg(F.collect_list("bucket").alias("used"))
    members = staged(sets.join(in_use, "id").select(
        "id", "set_a", "copies", "used",
        F.expr("transform(bands, b -> if(array_contains(used, b), b, 0L))").alias("slots")), "members")
    # The number of members follows the corpus, so they are merged, never broadcast.
    ngrams = (texts.join(members.select(F.col("id").alias("row")).hint("merge"), "row", "left_semi").select("row", "text")
              .mapInArrow(_sets(n_words), "id long, set_a long, ngrams array<long>")
              .groupBy("id", "set_a").agg(F.first("ngrams").alias("ngrams")))
    rows = members.join(ngrams, ["id", "set_a"]).select(
        F.explode("used").alias("bucket"), "id", "copies", "slots", "ngrams")
    links = staged(link_blocks(deal_blocks(rows, buckets, BLOCK), _similar(similarity)), "near-links")

    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    leads = staged(groups.join(sets.select("id", "lead"), "id").groupBy("component_id")
                   .agg(F.min("lead").alias("first")), "leads")
    led = staged(groups.join(leads, "component_id").select("id", "first"), "led")
    classes = (sets.select("set_a", "set_b", "id", "copies", "lead")
               .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(led, "id", "left")
               .select("set_a", "set_b", "copies", "links", F.coalesce("first", "lead").alias("first")))
    alone = F.col("first").isNull()
    return (signed.join(classes, ["set_a", "set_b"], "left")
            .select("doc_id", "row", "size", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
                    F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                    (alone | (F.col("row") == F.col("first.row"))).alias("kept")))


def near_duplicates(docs: DataFrame, n_words: int = N_WORDS, similarity: float = SIMILARITY,
                    recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links``, ``kept``.

    Two documents are linked if the Jaccard similarity of their n-gram sets
    is at least ``similarity``; a linked pair at exactly that similarity is
    found with probability ``recall``, closer pairs more surely.  ``class_id``
    is the smallest doc_id reachable by links, ``n_links`` counts the other
    documents linked directly, and ``kept`` marks the one that stays for its
    class.

    Documents with equal sets are compared once, as one, and count as links
    of each other.  A text of one to four words is a single n-gram; null,
    empty and white-space texts link with nothing.  Rows that share a doc_id,
    or have none, count as separate documents and share a class only if their
    texts are linked; ``class_id`` is null if no document of a class has an
    id.  Other columns of ``docs`` are ignored.
    """
    return _classes(docs, n_words, similarity, recall).select("doc_id", "class_id", "n_links", "kept")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with one left of each near-duplicate class.

    Documents without words are no duplicates of each other, so all stay.
    """
    kept = staged(_classes(docs).filter("kept").groupBy("row").agg(F.count("*").alias("n"), F.max("size").alias("size")),
                  "kept")
    among = lambda rows: docs.join(rows.hint("merge"), _row(docs) == rows["row"], "left_semi")
    repeated = kept.filter("n > 1 and size > 0")
    if not repeated.limit(1).count():
        return among(kept)
    return among(kept.filter("n = 1 or size = 0")).union(among(repeated).dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_documents(spark, data_dir))
