"""Fingerprints of documents by their Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the shortest run of
bytes that isn't a phrase yet.  Texts that share phrases would compress well
together, so the overlap of their phrase sets measures how alike they are.  A
fingerprint keeps the smallest hash in each of 128 slots of that set.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.llm.common import read_documents
from obsops.llm.ordering import regular_splitters

SLOTS = 128
PIECE = 1 << 10             # documents that are read in order together at least
_EMPTY = np.uint32(0xFFFFFFFF)
_LEAST = -(1 << 63)


class Phrases:
    """The phrases of a text read so far; a copy can read on in another way."""

    def __init__(self):
        self.children: dict[int, int] = {}        # phrase number and next byte: number of the longer phrase
        self.at, self.open, self.ends = 0, 0, []  # the text read, the phrase that it ends within, phrase ends

    def copy(self) -> Phrases:
        other = Phrases()
        other.children, other.at, other.open, other.ends = self.children.copy(), self.at, self.open, self.ends.copy()
        return other

    def read(self, data: bytes) -> Phrases:
        children, phrase, ends = self.children, self.open, self.ends
        known = children.get
        for at, byte in enumerate(data, self.at + 1):
            step = phrase << 8 | byte
            phrase = known(step, 0)
            if not phrase:
                children[step] = len(children) + 1
                ends.append(at)
        self.at, self.open = self.at + len(data), phrase
        return self

    def signature(self, text: bytes) -> np.ndarray:
        """Smallest hash of each slot; ``text`` is all that was read."""
        hashes = np.array([zlib.crc32(text[a:b]) for a, b in zip([0, *self.ends], self.ends)], np.uint64)
        hashes = (hashes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        out = np.full(SLOTS, _EMPTY)
        np.minimum.at(out, (hashes % np.uint64(SLOTS)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.uint32))
        return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the phrases of both texts that they have in common; 1 for two empty texts."""
    used = (a != _EMPTY) | (b != _EMPTY)
    return float((a == b)[used].mean()) if used.any() else 1.0


def to_text(signature: np.ndarray) -> str:
    return signature.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def fingerprint(text: str | None) -> str:
    """Fingerprint of a whole text; null counts as empty."""
    data = (text or "").encode()
    return to_text(Phrases().read(data).signature(data))


def with_fingerprint(docs: DataFrame, column: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each ``text`` in ``column``, which is replaced if it exists."""
    return docs.withColumn(column, F.udf(fingerprint, "string", useArrow=True)("text"))


def followed(docs: DataFrame) -> DataFrame:
    """``piece, guest, doc_id, text``: documents dealt to pieces, to be read by descending doc_id.

    In each piece the document that follows its last one comes at the end once
    more, as a guest; the first document of all follows the last.  So each
    task sees every document with its successor, and no text moves twice.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LEAST))
    rows = docs.select(key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    n, top = rows.agg(F.count("*"), F.max("key")).first()
    splitters = [] if top is None else sorted(
        {*[k for k, in regular_splitters(rows, ["key"], min(1 << 16, n // PIECE) + 1, n)], top})

    @F.pandas_udf("piece int, last boolean")
    def place(keys: pd.Series) -> pd.DataFrame:
        piece = np.searchsorted(splitters, keys.to_numpy())
        return pd.DataFrame({"piece": piece.astype(np.int32), "last": np.array(splitters, np.int64)[piece] == keys})

    piece, own = F.col("place.piece"), F.struct(F.col("place.piece").alias("piece"), F.lit(False).alias("guest"))
    again = F.struct(((piece + 1) % max(1, len(splitters))).alias("piece"), F.lit(True).alias("guest"))
    return (rows.withColumn("place", place("key"))
            .withColumn("at", F.explode(F.when(F.col("place.last"), F.array(own, again)).otherwise(F.array(own))))
            .select("at.*", "key", "doc_id", "text").repartition("piece")
            .sortWithinPartitions("piece", "guest", F.desc("key"), F.xxhash64("text")).drop("key"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    before = None                                 # the row before: piece, guest, doc_id, text, what its halves gave
    for batch in batches:
        out = []
        for start in range(0, batch.num_rows, 100):
            for piece, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.slice(start, 100).columns)):
                if guest and before and before[0] == piece and before[1]:
                    continue                      # a copy of the guest's doc_id
                text = text or ""
                cut = len(text) - len(text) // 2
                head, tail = text[:cut].encode(), text[cut:].encode()
                half = Phrases().read(head)
                own = half.copy().read(tail).signature(head + tail)
                if before and before[0] == piece:
                    _, _, last_id, last_text, last_head, last_half, last_own = before
                    end = text[: len(last_text) // 2].encode()
                    edited = last_half.read(end).signature(last_head + end)
                    out.append((last_id, len(last_text), hashlib.sha256(last_head + end).hexdigest(), to_text(last_own),
                                to_text(edited), likeness(last_own, edited), likeness(last_own, own)))
                before = piece, guest, doc_id, text, head, half, own
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def compare_edited(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of an edited text and of the next document.

    The edited text ends in the beginning of the next document, by descending
    doc_id, instead of its own second half; if that document is shorter, the
    text gets shorter.  The first document follows the last.

    Null texts count as empty.  Rows that share a doc_id are ordered by text;
    a null doc_id comes last.  A single document is its own next one.  An
    empty table gives an empty result.  Other columns are ignored.
    """
    return followed(docs).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike its edited text and the next document are."""
    return compare_edited(read_documents(spark, data_dir))
