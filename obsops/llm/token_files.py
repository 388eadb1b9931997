"""Token ids of a corpus as ORC files.

ORC packs the integers by run length, keeps row indexes and Bloom filters on
``doc_id``, and its stripes are read in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from obsops.llm.common import read_documents, staged
from obsops.session import scratch_path

END = 1
MOST_WORDS = 600_000        # words that a worker remembers
DOCUMENTS = 1000            # whose ids are gathered at once
BORDER = "\x01"             # stands between words that are encoded in one text
# Marks at the end of a word, which is then looked up without them.
MARKS = r'(\pL)([!#$%&*,.:;?)"-]+)([\t-\r ]|$)'
ORC = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": "2000",
       "orc.stripe.size": str(32 << 20)}


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that drop white space, and whose tokens cross neither it
    nor the border between a word's letters and the marks after them; others
    are refused.
    """

    def __init__(self, definition: str, end: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        rule = self.tokenizer.normalizer
        self.lowers = rule is not None and rule.normalize_str(ascii_uppercase) == ascii_lowercase
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        border = self.tokenizer.encode(BORDER, add_special_tokens=False).ids
        self.border = border[0] if len(border) == 1 else -1
        # The known words and their ids, 4 bytes each.  White space at either end of a text gives an empty
        # word; a space, which no word holds, stands for the end of a text.
        self.words = pa.array(["", " "])
        self.ids = pa.array([b"", np.uint32(end).tobytes()], pa.large_binary())
        sample = "One word,  two (words)...\nÉté!? it's 42.\t"
        whole = self.tokenizer.encode(sample, add_special_tokens=False).ids
        if [ids.tolist() for ids, _ in self.encode(pa.array([sample]))] != [[*whole, end]]:
            raise ValueError("the tokens of this tokenizer don't keep within words")

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), np.cumsum(sizes)

    def _learn(self, words: pa.StringArray) -> None:
        """Encode new words, many in one text, which costs less than a text for each."""
        for at in range(0, len(words), 10_000):
            part = words.slice(at, 10_000).to_pylist()
            ids, _ = self._ids([f" {BORDER} ".join([*part[k: k + 50], ""]) for k in range(0, len(part), 50)])
            borders = np.flatnonzero(ids == self.border)
            if len(borders) == len(part):
                ids, ends = np.delete(ids, borders), borders - np.arange(len(part))
            else:                                 # a word holds the border's character
                ids, ends = self._ids(part)
            self.ids = pa.concat_arrays([self.ids, pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(part), [None, pa.py_buffer(4 * np.concatenate([[0], ends])), pa.py_buffer(ids)])])
        self.words = pa.concat_arrays([self.words, words])

    def _lowered(self, texts: pa.StringArray) -> pa.StringArray:
        """Where the tokenizer lower-cases anyway, words that differ in case alone are learned once."""
        if not self.lowers:
            return texts
        lowered = pc.ascii_lower(texts)
        special = any(pc.any(pc.match_substring(lowered, s)).as_py() for s in self.special)
        return texts if special else lowered      # special tokens are told by their case

    def encode(self, texts: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each ``DOCUMENTS`` texts, all ids in order and the number of each text's, with the end id."""
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(self._lowered(texts), MARKS, r"\1 \2\3"))
        ends = split.offsets.to_numpy() - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        del split
        distinct, indices = words.dictionary, words.indices.to_numpy()
        number = pc.fill_null(pc.index_in(distinct, self.words), -1).to_numpy().copy()
        new = number < 0
        number[new] = len(self.words) + np.arange(new.sum())
        self._learn(distinct.filter(pa.array(new)))
        for k in range(0, len(texts), DOCUMENTS):
            part = ends[k: k + DOCUMENTS + 1]
            places = np.insert(number[indices[part[0]: part[-1]]], part[1:] - part[0], 1)
            ids = self.ids.take(pa.array(places))
            starts = np.frombuffer(ids.buffers()[1], np.int64)[part - part[0] + np.arange(len(part))] // 4
            yield np.frombuffer(ids.buffers()[2], np.uint32, starts[-1]), np.diff(starts)
        if len(self.words) > MOST_WORDS:          # those of the last texts stay
            kept = np.union1d(number, [0, 1])
            self.words, self.ids = self.words.take(pa.array(kept)), self.ids.take(pa.array(kept))


@lru_cache(maxsize=1)
def _encoder(definition: str, end: int) -> WordEncoder:
    """One per worker, so that its words serve later tasks too."""
    return WordEncoder(definition, end)


def _encode(definition: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        at = 0
        for batch in batches:
            done = 0
            for ids, sizes in _encoder(definition, end).encode(batch.column(1).fill_null("")):
                offset = at + np.cumsum(sizes) - sizes
                doc_ids = batch.column(0).slice(done, len(sizes))
                at, done = at + len(ids), done + len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(offset), pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), ids.view(np.int32))],
                    names=["doc_id", "file_offset", "ids"])

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = END) -> None:
    """Encode whole texts and write them to the new folder ``path``, by ascending doc_id.

    ``tokenizer`` is a definition file of the tokenizers library whose tokens
    keep within words, as :class:`WordEncoder` checks.  Each document ends with the id ``end``; null and empty
    texts hold that alone.  Files follow each other in the order of doc_id,
    null first; ``file_offset`` is the number of ids before a document in its
    file.  Repeated rows are written each.  Other columns are ignored.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encode(definition, end), "doc_id long, file_offset long, ids array<int>")
     .write.options(**ORC).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document.

    A filter on doc_id skips files, stripes and row groups by their indexes.
    """
    rows = spark.read.schema("doc_id long, file_offset long, ids array<int>").orc(path)
    file = F.col("_metadata.file_name")
    files = rows.groupBy(file.alias("file")).agg(
        F.min("doc_id").alias("first"), F.max(F.col("file_offset") + F.size("ids")).alias("n"))
    # A short row for each file; stored, so that Spark knows its size and spares the ids a shuffle if it can.
    before = staged(files.select("file", (F.sum("n").over(W.orderBy("first")) - F.col("n")).alias("before")), "file-starts")
    return rows.withColumn("file", file).join(before, "file").select(
        "doc_id", (F.col("before") + F.col("file_offset")).alias("start"), "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(2)
        ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, from the files written."""
    path = scratch_path(spark, "tokens")
    write_tokens(read_documents(spark, data_dir), path,
                 tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
