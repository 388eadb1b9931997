"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

The ids equal those of the sentencepiece library for a byte-pair model.  Such
an encoding is the only sequence of pieces in which every neighbouring pair is
encoded as itself.  So a giant text can be cut anywhere: the pieces that may
cover a cut are the states there, a chunk gives a matrix that says from which
state at its left cut which state at its right cut can be reached (0, or minus
infinity), max-plus products of these matrices find the path, and each chunk
is then encoded on its own between the states found.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.llm.common import read_documents, staged

CHUNK = 32_768              # characters; longer texts are encoded in chunks
SEARCH = 256                # characters looked through for the cut with the fewest states
NO_PATH = -np.inf

State = tuple[int, int]     # start and end of the piece that covers a cut; equal if none can cross it


class Pieces:
    """A sentencepiece model and the spans of its pieces."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or spec.precompiled_charsmap:
            raise ValueError("only byte-pair models that leave the text as it is can be encoded in chunks")
        self.whole = SentencePieceProcessor(model_proto=model)
        self.prefix = " " if spec.add_dummy_prefix else ""
        spec.add_dummy_prefix = False
        self.inner = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.pieces = {p.piece.replace("▁", " ") for p in proto.pieces if p.type == p.NORMAL}
        self.longest = max(map(len, self.pieces))
        # Characters that each id covers; the later bytes of a character cover none.
        self.covers = np.array([len(p.piece) if p.type != p.BYTE else int(not 0x80 <= int(p.piece[3:5], 16) < 0xC0)
                                for p in proto.pieces])

    def states(self, text: str, cut: int) -> list[State]:
        """Pieces of ``text`` that may cover the character before ``cut``."""
        plain = text.replace("▁", " ")
        found = [(i, j) for i in range(max(0, cut - self.longest), cut)
                 for j in range(cut, min(len(text), i + self.longest) + 1) if plain[i:j] in self.pieces]
        if all(j == cut for _, j in found):
            return [(cut, cut)]
        return sorted({*found, (cut - 1, cut)})

    def cut(self, text: str, near: int, after: int) -> tuple[int, list[State]]:
        """The cut with the fewest states among those shortly before ``near``, but beyond ``after``."""
        best = (near, self.states(text, near))
        for cut in range(near - 1, max(after, near - SEARCH), -1):
            if len(best[1]) == 1:
                break
            if len(found := self.states(text, cut)) < len(best[1]):
                best = cut, found
        return best

    def between(self, text: str, left: State, right: State) -> np.ndarray | None:
        """Ids from the end of ``left`` to the end of ``right``; None if these states don't go together."""
        ids = np.asarray(self.inner.encode_as_numpy(text[left[0]: right[1]]))
        ends = left[0] + np.cumsum(self.covers[ids])
        skip = int(np.searchsorted(ends, left[1], "right")) if left[1] > left[0] else 0
        if skip and (ends[0] != left[1]):
            return None
        if right[1] > right[0]:
            starts = ends - self.covers[ids]
            if starts[self.covers[ids] > 0][-1] != right[0]:
                return None
        return ids[skip:]


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def split_text(model: Pieces, text: str, chunk: int = CHUNK) -> Iterator[tuple[str, list[State], list[State]]]:
    """Chunks with their left and right states, each span relative to the chunk's text."""
    text = model.prefix + text
    at, left = 0, [(0, 0)]
    while at < len(text):
        end, right = (len(text), [(len(text), len(text))]) if at + chunk >= len(text) else model.cut(text, at + chunk, at + chunk // 2)
        low, high = min(i for i, _ in left), max(j for _, j in right)
        yield text[low:high], [(i - low, j - low) for i, j in left], [(i - low, j - low) for i, j in right]
        at, left = end, right


def transfer(model: Pieces, text: str, left: list[State], right: list[State]) -> np.ndarray:
    """Max-plus matrix of a chunk: 0 where a right state can follow a left state."""
    if len(left) == len(right) == 1:
        return np.zeros((1, 1))
    return np.array([[NO_PATH if model.between(text, a, b) is None else 0.0 for b in right] for a in left])


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product; associative, so chunks may be combined in any grouping."""
    return (a[:, :, None] + b[None]).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """State at every cut, first to last, of the best path through all chunks."""
    ahead = [np.zeros((1, 1))]
    for m in matrices:
        ahead.append(product(ahead[-1], m))
    path = [0]
    for m, before in zip(reversed(matrices), reversed(ahead[:-1])):
        path.append(int((before[0] + m[:, path[-1]]).argmax()))
    return path[::-1]


_KEY = ["k1", "k2"]
_SPANS = pa.list_(pa.int32())
_CHOSEN = pa.schema({"k1": pa.int64(), "k2": pa.int64(), "n": pa.int64(), "a": pa.int32(), "b": pa.int32()})


def _chunks(definition: bytes, chunk: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _pieces(definition)
        for row in (r for b in batches for r in zip(*(c.to_pylist() if i < 2 else c for i, c in enumerate(b.columns)))):
            for n, (text, left, right) in enumerate(split_text(model, row[2].as_py(), chunk)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[0]]), pa.array([row[1]]), pa.array([n]), pa.array([text]),
                     pa.array([[x for s in left for x in s]], _SPANS), pa.array([[x for s in right for x in s]], _SPANS)],
                    names=[*_KEY, "n", "text", "left", "right"])

    return run


def _spans(flat: list[int]) -> list[State]:
    return list(zip(flat[::2], flat[1::2]))


def _matrices(definition: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _pieces(definition)
        for b in batches:
            rows = zip(b["text"], b["left"].to_pylist(), b["right"].to_pylist())
            m = [transfer(model, t.as_py(), _spans(x), _spans(y)).ravel().tolist() for t, x, y in rows]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:3], pa.array([len(x) // 2 for x in b["left"].to_pylist()], pa.int32()),
                 pa.array(m, pa.list_(pa.float64()))], names=[*_KEY, "n", "n_left", "matrix"])

    return run


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chosen = []
        for k1, k2, chunks in zip(*(c.to_pylist() for c in batch.columns)):
            path = best_states([np.reshape(c["matrix"], (c["n_left"], -1)) for c in chunks])
            chosen += [{"k1": k1, "k2": k2, "n": c["n"], "a": a, "b": b} for c, a, b in zip(chunks, path, path[1:])]
        yield pa.RecordBatch.from_pylist(chosen, _CHOSEN)


def _backtrace(definition: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _pieces(definition)
        for b in batches:
            rows = zip(b["text"], b["left"].to_pylist(), b["right"].to_pylist(), b["a"].to_pylist(), b["b"].to_pylist())
            ids = [model.between(t.as_py(), _spans(x)[i], _spans(y)[j]) for t, x, y, i, j in rows]
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(ids, pa.list_(pa.int32()))],
                                             names=[*_KEY, "n", "ids"])

    return run


PART = 100                  # texts encoded at once; their ids take much room as Python numbers


def _whole(definition: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _pieces(definition).whole
        for batch in batches:
            for at in range(0, batch.num_rows, PART):
                doc_id, text = (c.slice(at, PART) for c in batch.columns)
                texts = text.fill_null("").to_pylist()
                ids = model.encode(texts, num_threads=1)
                exact = [a == b for a, b in zip(model.decode(ids, num_threads=1), texts)]
                yield pa.RecordBatch.from_arrays(
                    [doc_id, pa.array(ids, pa.list_(pa.int32())), pa.array(exact)], names=["doc_id", "ids", "exact"])

    return run


def encode_documents(docs: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``exact`` of every document.

    ``model`` is the content of a sentencepiece byte-pair model.  The ids are
    those of the sentencepiece library, without begin and end marks; ``exact``
    says whether they decode to the text.  Texts of more than ``chunk``
    characters are encoded in chunks spread over the cluster; equal ones once.
    Null and empty texts have no ids, and are exact.  Repeated rows are
    encoded each; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = rows.filter(~giant).mapInArrow(_whole(model), "doc_id long, ids array<int>, exact boolean")
    keyed = rows.filter(giant).select("doc_id", F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"),
                                      F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), "text")
    chunks = staged(keyed.select(*_KEY, "text").dropDuplicates(_KEY).mapInArrow(
        _chunks(model, chunk), "k1 long, k2 long, n long, text string, left array<int>, right array<int>")
        .repartition(*_KEY, "n"), "chunks")
    chosen = (chunks.mapInArrow(_matrices(model), "k1 long, k2 long, n long, n_left int, matrix array<double>")
              .groupBy(*_KEY).agg(F.array_sort(F.collect_list(F.struct("n", "n_left", "matrix"))).alias("chunks"))
              .mapInArrow(_choose, "k1 long, k2 long, n long, a int, b int"))
    parts = chunks.join(chosen, [*_KEY, "n"]).select(*_KEY, "n", "text", "left", "right", "a", "b").mapInArrow(
        _backtrace(model), "k1 long, k2 long, n long, ids array<int>")
    whole = staged(parts.groupBy(*_KEY).agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("n", "ids"))), lambda p: p["ids"])).alias("ids")), "giant-ids")
    back = whole.withColumn("back", F.crc32(F.encode(decoded(F.col("ids"), model), "UTF-8")))
    return short.union(keyed.drop("text").join(back, _KEY).select(
        "doc_id", "ids", (F.col("back") == F.col("text_crc32")).alias("exact")))


def decoded(ids: Column, model: bytes) -> Column:
    """The text of an array of ids; empty for null.  U+2581 comes back as a space."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        texts: list[str] = []
        for at in range(0, len(column), PART):
            part = column.slice(at, PART).to_pylist()
            texts += _pieces(model).whole.decode([ids or [] for ids in part], num_threads=1)
        return pa.array(texts, pa.string())

    return decode(ids)


def encode_with_model(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``exact`` with the model in a file.

    By default that is the 32,000-piece model in the folder that TOKENIZER_DIR names.
    """
    definition = Path(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
    return encode_documents(docs, definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "exact")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encode_with_model(read_documents(spark, data_dir))
