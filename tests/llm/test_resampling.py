"""Importance resampling against a brute-force version."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from obsops.llm import ordering, resampling

SCHEMA = "doc_id long, text string, score string, rank string"


def _features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    grams = [" ".join(words[i: i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]


def expected(docs, targets):
    """doc_id: n_features, weight, score, rank of documents with distinct ids."""
    found = {i: _features(t) for i, t in docs}
    s, t = (Counter(b for _, grams in x for b in grams) for x in (found.values(), map(_features, targets)))
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000)))) for b in range(10_000)]
    out = {}
    for i, (_, grams) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in grams)
        out[i] = (len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-out[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(able[: 5 * len(able) // 100])}
    return {i: (*v, rank.get(i)) for i, v in out.items()}


def _rows():
    draw = np.random.default_rng(3)
    words = ["".join(draw.choice(list("abXYé9"), 3)) for _ in range(60)]
    texts = [draw.choice([" ", "-", "\n"]).join(draw.choice(words, draw.integers(1, 60))) for _ in range(300)]
    texts += [None, "", "...", "a" * 200 + " B b", "Aé-9_z`q{", " ".join(words) * 40, "word " * 500]
    return list(enumerate(texts))


def test_resampling(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", 20)
    rows, targets = _rows(), ["abX Y9é abX", None, "word word B"]
    docs = spark.createDataFrame([(i, t, "s", "r") for i, t in rows], SCHEMA)
    out = resampling.resample(docs, spark.createDataFrame([(t,) for t in targets], "text string")).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in out} == expected(rows, targets)


def test_slices_of_a_long_text(monkeypatch):
    text = ("ab " * 5 + "." * 90 + "cd E" + "f" * 130 + " x y ").encode() * 3
    whole = np.concatenate([b for _, b in resampling._slices([text])], axis=1)
    monkeypatch.setattr(resampling, "SLICE", 17)
    sliced = np.concatenate([b for _, b in resampling._slices([text])], axis=1)
    assert (whole == sliced).all()
    assert sorted(whole[whole < resampling.BUCKETS]) == sorted(_features(text.decode())[1])


def test_no_documents_and_repeated_rows(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    assert resampling.resample(spark.createDataFrame([], SCHEMA), target).count() == 0
    same = spark.createDataFrame([(None if i % 2 else 7, "a b c d " * 9, None, None) for i in range(80)], SCHEMA)
    out = resampling.resample(same, target.limit(0)).collect()
    assert len(out) == 80 and sorted(r["rank"] for r in out if r["rank"]) == [1, 2, 3, 4]


def test_places_in_groups(spark):
    rows = [(g, i * 7 % 100) for g, n in (("a", 90), ("b", 1), ("c", 40)) for i in range(n)]
    out = ordering.numbered(spark.createDataFrame(rows, "g string, i int").repartition(5), ["g"], ["i"]).collect()
    for g in "abc":
        own = sorted((r["at"], r.i) for r in out if r.g == g)
        assert [a for a, _ in own] == list(range(len(own)))
        assert [i for _, i in own] == sorted(i for h, i in rows if h == g)
        assert {r["size"] for r in out if r.g == g} == {len(own)}
