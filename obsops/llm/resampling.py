"""Drawing documents that resemble a target collection.

Word n-grams are hashed to buckets.  A bucket gains by being more frequent in
the target than in the corpus, a document's weight is the sum of its n-grams'
gains, and the highest noisy weights are drawn: importance resampling without
replacement.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from obsops.llm.common import read_documents, staged
from obsops.llm.ordering import piece_of, regular_splitters
from obsops.sources.tables import table_path

BUCKETS = 10_000
N_WORDS = 3                 # n-grams of one word up to this many
LEAST_WORDS = 20            # of a document that may be drawn
PERCENT = 5                 # of these documents that are drawn
SEED = 42
SLICE = 1 << 21             # bytes hashed at once
PIECE = 1 << 14             # rows ranked together at least
LONG_WORD = 48

# Upper-case ASCII letters count as lower-case ones; words are runs of ASCII
# letters, digits and all other characters beyond ASCII.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def _crc_steps() -> np.ndarray:
    """How each byte changes a CRC-32 register."""
    c = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        c = np.where(c & 1, (c >> 1) ^ np.uint32(0xEDB88320), c >> 1)
    return c


_STEP = _crc_steps()


def _extend(crc: np.ndarray, data: np.ndarray, start: np.ndarray, length: np.ndarray, order: np.ndarray,
            longer: np.ndarray) -> np.ndarray:
    """Each CRC-32 continued over its own slice of ``data``; ``order`` has the longest slices first."""
    register, begin = ~crc[order], start[order]
    for k, n in enumerate(longer):
        seen = register[:n]
        register[:n] = _STEP[(seen ^ data[begin[:n] + k]) & 255] ^ (seen >> 8)
    out = np.empty_like(crc)
    out[order] = ~register
    for i in np.flatnonzero(length > LONG_WORD):
        out[i] = zlib.crc32(data[start[i]: start[i] + length[i]], int(crc[i]))
    return out


def _hashed(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text and n-gram buckets of each word of texts that end at ``ends``.

    Buckets have a row for each n-gram length, of the n-gram that ends with
    the word; ``BUCKETS`` stands for none.
    """
    data = _FOLD[data]
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    turn = inside[1:] != inside[:-1]
    # A word also ends with its text.
    edge = ends[(ends > 0) & (ends < len(data))]
    edge = np.unique(edge[inside[edge] & inside[edge + 1]])
    turns = np.sort(np.concatenate([np.flatnonzero(turn), edge, edge]))
    start, stop = turns[::2], turns[1::2]
    length = stop - start
    text = np.searchsorted(ends, start, side="right")
    short = np.where(length > LONG_WORD, 0, length)
    order = np.argsort(-short, kind="stable")
    longer = len(short) - np.cumsum(np.bincount(short, minlength=1))[:-1]

    buckets = np.full((N_WORDS, len(start)), BUCKETS, np.int64)
    crc = np.zeros(len(start), np.uint32)
    for n in range(N_WORDS):
        if n:                                     # continue the shorter n-gram that ends a word earlier
            before = ~np.concatenate([[np.uint32(0)], crc[:-1]])[: len(crc)]
            crc = ~(_STEP[(before ^ 32) & 255] ^ (before >> 8))
        crc = _extend(crc, data, start, length, order, longer)
        whole = text[n:] == text[: max(0, len(text) - n)]
        buckets[n, n:][whole] = crc[n:][whole] % BUCKETS
    return start, text, buckets


def _slices(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and n-gram buckets of all words, in slices of bounded size."""
    first = 0
    while first < len(texts):
        last, size = first + 1, len(texts[first])
        while last < len(texts) and size + len(texts[last]) <= SLICE:
            size += len(texts[last])
            last += 1
        if size <= SLICE:
            part = texts[first:last]
            _, text, buckets = _hashed(np.frombuffer(b"".join(part), np.uint8), np.cumsum([len(t) for t in part]))
            yield text + first, buckets
        else:                                     # one long text: slices overlap by the words an n-gram needs
            giant, at, seen, reach = texts[first], 0, 0, SLICE
            while at < len(giant):
                gap = _GAP.search(giant, min(len(giant), at + reach))
                end = gap.start() if gap else len(giant)
                start, text, buckets = _hashed(np.frombuffer(giant, np.uint8, end - at, at), np.array([end - at]))
                if len(start) < N_WORDS and end < len(giant):
                    reach *= 2
                    continue
                yield text[seen:] + first, buckets[:, seen:]
                seen, reach = N_WORDS - 1, SLICE
                at = at + int(start[-seen]) if end < len(giant) else end
        first = last


def _bytes(column: pa.Array) -> list[bytes]:
    return column.fill_null("").cast(pa.binary()).to_pylist()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for _, buckets in _slices(_bytes(batch.column(0))):
            total += np.bincount(buckets.ravel(), minlength=BUCKETS + 1)
    used = np.flatnonzero(total[:BUCKETS])
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """N-grams of all texts by bucket: the sums are as many as there are buckets."""
    sums = (texts.select(F.col("text").cast("string")).mapInArrow(_count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in sums.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and corpus."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((float(t) + 1) * all_corpus / ((float(s) + 1) * all_target)))
                     for s, t in zip(corpus, target)], np.int64)


def _weigh(gains: np.ndarray):
    gains = np.append(gains, 0).astype(float)     # no n-gram, no gain

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            words, features, weight = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
            for text, buckets in _slices(_bytes(batch.column(1))):
                words += np.bincount(text, minlength=n)
                features += np.bincount(text, (buckets < BUCKETS).sum(0), n).astype(np.int64)
                weight += np.bincount(text, gains[buckets].sum(0), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(features), pa.array(weight.astype(np.int64))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return run


def first_ranks(rows: DataFrame, keys: list[str], most: int, n_rows: int) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3 ... of the ``most`` lowest by ``keys``, null for the others.

    Parallel sorting by regular sampling: locally sorted runs give regular
    splitters, rows are exchanged by the pieces between these and sorted
    there, and the sizes of the pieces before give exact ranks.  Pieces
    beyond the last rank aren't exchanged.
    """
    pieces = min(1 << 13, n_rows // PIECE) + 1
    placed = staged(rows.withColumn("piece", piece_of(regular_splitters(rows, keys, pieces, n_rows), keys)), "pieces")
    sizes, before, total = dict(placed.groupBy("piece").count().collect()), [], 0     # a row for each piece
    for piece in sorted(sizes):
        if total < most:
            before.append((piece, total))
        total += sizes[piece]
    starts = rows.sparkSession.createDataFrame(before, "piece int, before long")
    rank = F.col("before") + F.row_number().over(W.partitionBy("piece").orderBy(*keys))
    drawn = placed.join(F.broadcast(starts), "piece").withColumn("rank", rank.cast("long"))
    last = before[-1][0] if before else -1
    return (drawn.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank"))).drop("before", "piece")
            .unionByName(placed.filter(F.col("piece") > last).drop("piece").withColumn("rank", F.lit(None).cast("long"))))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED) -> DataFrame:
    """Weight, score and rank of every document: one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` a ``text``.  Of the
    documents with at least ``least_words`` words, ``percent`` % are drawn, by
    weight plus noise that depends on ``seed`` and doc_id alone; ``rank``
    orders them, equal scores by doc_id, and is null for the others.

    Null, empty and wordless texts have no n-grams, weigh 0 and are never
    drawn.  Rows that share a doc_id and text share their score and get ranks
    of their own; a null doc_id counts as an empty one and comes first among
    equal scores.  An empty target only smooths the corpus' own shares.
    Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                                      .cast("binary"), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.ln(-F.ln((noise + 0.5) / F.lit(4294967296.0)))).cast("long")
    scored = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
                    .mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + gumbel), "scores")
    eligible = F.col("n_words") >= least_words
    able = (scored.filter(eligible).withColumn("low", -F.col("score"))
            .withColumn("id", F.coalesce("doc_id", F.lit(-(1 << 63)))))
    n = able.count()
    ranked = first_ranks(able, ["low", "id"], percent * n // 100, n).drop("low", "id")
    return ranked.unionByName(scored.filter(~eligible).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the rank of those drawn."""
    target = spark.read.parquet(table_path(data_dir, "benchmark"))
    return resample(read_documents(spark, data_dir), target).select("doc_id", "n_features", "weight", "score", "rank")
