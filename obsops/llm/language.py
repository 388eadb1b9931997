"""Language identification with a small bidirectional recurrent network over bytes.

The network reads UTF-8 bytes in windows, forwards and backwards, labels every
position, and a document's probabilities are the mean over its positions.  It
is trained in numpy on a bounded sample and applied to whole texts in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsops.llm.common import read_documents

WINDOW = 64                 # bytes that the network reads in one go
HIDDEN = 8
SAMPLE = 500                # documents a language is learned from at most, on average
PIECES = 12                 # windows taken from each of them, spread over the text
STEPS = 250
UNKNOWN = "und"


@dataclass
class Network:
    """Input, recurrent and output weights; gates in the order update, reset, candidate."""

    languages: list[str]
    inputs: list[np.ndarray]        # per direction (3 * hidden, 256)
    recurrent: list[np.ndarray]     # per direction (3 * hidden, hidden)
    output: np.ndarray              # (languages, 2 * hidden)
    bias: np.ndarray                # (languages, 1)

    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.recurrent, self.output, self.bias]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def _step(given: np.ndarray, recurrent: np.ndarray, h: np.ndarray):
    """One position of the gated recurrence for all windows (columns)."""
    n = len(h)
    u = recurrent @ h
    gates = _sigmoid(given[: 2 * n] + u[: 2 * n])
    z, r = gates[:n], gates[n:]
    c = 2 * _sigmoid(2 * (given[2 * n:] + r * u[2 * n:])) - 1
    return c + z * (h - c), (z, r, c, u[2 * n:])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=0))
    return e / e.sum(axis=0)


def _order(direction: int, length: int) -> range:
    return range(length) if direction == 0 else range(length - 1, -1, -1)


def gradients(net: Network, text: np.ndarray, inside: np.ndarray, label: np.ndarray):
    """Mean cross-entropy over all positions, and its gradients through time.

    ``text`` (length, windows) bytes, ``inside`` which of them are text,
    ``label`` the language number of each window.
    """
    length, n = text.shape
    hidden = net.recurrent[0].shape[1]
    states = np.zeros((2, length, hidden, n), net.bias.dtype)
    kept: list[dict] = [{}, {}]
    for d in (0, 1):
        h = np.zeros((hidden, n), net.bias.dtype)
        for t in _order(d, length):
            before = h
            h, parts = _step(net.inputs[d][:, text[t]], net.recurrent[d], h)
            h = np.where(inside[t], h, before)
            states[d, t], kept[d][t] = h, (before, *parts)
    grads = [np.zeros_like(w) for w in net.weights()]
    back = np.zeros_like(states)
    loss, total = 0.0, inside.sum()
    for t in range(length):
        both = np.concatenate([states[0, t], states[1, t]])
        p = _softmax(net.output @ both + net.bias)
        loss -= (np.log(p[label, np.arange(n)] + 1e-30) * inside[t]).sum()
        p[label, np.arange(n)] -= 1
        p *= inside[t] / total
        grads[4] += p @ both.T
        grads[5] += p.sum(axis=1, keepdims=True)
        back[:, t] = (net.output.T @ p).reshape(2, hidden, n)
    for d in (0, 1):
        dh = np.zeros((hidden, n), net.bias.dtype)
        into = np.zeros((3 * hidden, length, n), net.bias.dtype)
        for t in reversed(_order(d, length)):
            before, z, r, c, u = kept[d][t]
            dh = dh + back[d, t]
            live = dh * inside[t]
            dc = live * (1 - z) * (1 - c * c)
            given = np.concatenate([live * (before - c) * z * (1 - z), dc * u * r * (1 - r), dc])
            through = np.concatenate([given[: 2 * hidden], dc * r])
            into[:, t] = given
            grads[2 + d] += through @ before.T
            dh = dh * ~inside[t] + live * z + net.recurrent[d].T @ through
        for k in range(3 * hidden):
            grads[d][k] = np.bincount(text.ravel(), into[k].ravel(), 256)
    return loss / total, grads


def fit(windows: np.ndarray, inside: np.ndarray, labels: list[str], hidden: int = HIDDEN,
        steps: int = STEPS, batch: int = 256, seed: int = 7) -> Network:
    """Train on ``windows`` (n, length) by Adam; every language weighs the same."""
    languages = sorted(set(labels))
    draw = np.random.default_rng(seed)
    init = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
    net = Network(languages, [init(3 * hidden, 256), init(3 * hidden, 256)],
                  [init(3 * hidden, hidden), init(3 * hidden, hidden)],
                  init(len(languages), 2 * hidden), np.zeros((len(languages), 1), np.float32))
    label = np.array([languages.index(x) for x in labels])
    weight = (1 / np.bincount(label))[label]
    weight /= weight.sum()
    first, second = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    for step in range(1, steps + 1):
        pick = draw.choice(len(label), batch, p=weight)
        _, grads = gradients(net, windows[pick].T, inside[pick].T, label[pick])
        rate = 0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
        for w, g, m, v in zip(net.weights(), grads, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return net


def label_windows(net: Network, windows: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Language probabilities summed over each window's positions: (languages, windows)."""
    text, inside = np.ascontiguousarray(windows.T), inside.T
    length, n = text.shape
    hidden = net.recurrent[0].shape[1]
    ahead = np.empty((length, hidden, n), np.float32)
    total = np.zeros((len(net.languages), n), np.float32)
    for d in (0, 1):
        h = np.zeros((hidden, n), np.float32)
        for t in _order(d, length):
            new, _ = _step(np.take(net.inputs[d], text[t], axis=1), net.recurrent[d], h)
            h = new if inside[t].all() else np.where(inside[t], new, h)
            if d == 0:
                ahead[t] = h
            else:
                p = _softmax(net.output[:, :hidden] @ ahead[t] + net.output[:, hidden:] @ h + net.bias)
                total += p if inside[t].all() else p * inside[t]
    return total


def document_probabilities(net: Network, texts: pa.Array, window: int = WINDOW) -> np.ndarray:
    """(documents, languages): mean over all byte positions of each whole text; 0 for no text."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    count = -(-np.diff(ends) // window)
    doc = np.repeat(np.arange(len(texts)), count)
    start = ends[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * window
    sums = np.zeros((len(texts), len(net.languages)))
    for at in range(0, len(doc), 4096):
        own = doc[at: at + 4096]
        where = start[at: at + 4096, None] + np.arange(window)
        inside = where < ends[own + 1][:, None]
        np.add.at(sums, own, label_windows(net, data[np.minimum(where, len(data) - 1)], inside).T)
    return sums / np.maximum(1, np.diff(ends))[:, None]


def held_out() -> Column:
    """Whether a document is kept from training, by its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, sample: int = SAMPLE) -> Network | None:
    """Learn from up to about ``sample`` documents of each language; None if there is none.

    Rows are chosen by a hash of doc_id, so that reruns agree.  Held-out and
    unlabelled rows are never used.
    """
    usable = docs.select("doc_id", "text", "lang").filter(
        ~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in
              docs.filter(~held_out() & F.col("lang").isNotNull()).groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    rate = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample / n))])
    chosen = usable.filter(F.expr("shiftrightunsigned(xxhash64(doc_id, 7), 11) / 9007199254740992D") < rate[F.col("lang")])
    pieces = chosen.select("lang", F.explode(F.expr(f"""transform(sequence(0, {PIECES - 1}), i ->
        substring(text, cast(1 + i * greatest(0, length(text) - {WINDOW}) / {PIECES - 1} as int), {WINDOW}))""")).alias("piece"))
    rows = [(r["lang"], r["piece"].encode()[:WINDOW]) for r in pieces.distinct().collect()]
    if not rows:
        return None
    rows.sort()
    windows = np.frombuffer(b"".join(p.ljust(WINDOW, b"\0") for _, p in rows), np.uint8).reshape(-1, WINDOW)
    inside = np.arange(WINDOW) < np.array([[len(p)] for _, p in rows])
    return fit(windows, inside, [k for k, _ in rows])


def predict(docs: DataFrame, net: Network | None) -> DataFrame:
    """``docs`` as one struct column ``row``, with ``lang_pred`` and ``score`` (0 to 1).

    Null texts, texts without a letter, and all texts if nothing could be
    learned, are ``und`` with score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part.column(0).field("text")
                if net is None:
                    best, score = np.zeros(len(texts), int), np.zeros(len(texts))
                else:
                    p = document_probabilities(net, texts.fill_null(""))
                    best, score = p.argmax(axis=1), np.clip(p.max(axis=1), 0, 1)
                names = pa.array(net.languages if net else [UNKNOWN]).take(pa.array(best))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), names, pa.array(score), part.column(1)],
                    names=["row", "lang_pred", "score", "known"])

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if net else F.lit(False)
    given = docs.select(row.alias("row"), known.alias("known"))
    out = given.mapInArrow(run, T.StructType([
        given.schema["row"], T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("known", T.BooleanType())]))
    return out.select("row", F.when(F.col("known"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                      F.when(F.col("known"), F.col("score")).otherwise(0.0).alias("score"))


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents, all columns, whose language is recognised with ``least`` probability."""
    known = predict(docs, train(docs)).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least))
    return known.select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with its probability."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    found = predict(docs.select("doc_id", "text"), train(docs))
    return found.select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
