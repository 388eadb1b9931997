"""Lempel-Ziv fingerprints against a brute-force parse, and the order of documents."""

import hashlib

import numpy as np

from obsops.llm import fingerprints

SCHEMA = "doc_id long, text string, fingerprint string, piece string"


def _phrases(text):
    known, start, data = set(), 0, text.encode()
    for end in range(1, len(data) + 1):
        if data[start:end] not in known:
            known.add(data[start:end])
            start = end
    return known


def _rows():
    draw = np.random.default_rng(5)
    words = ["".join(draw.choice(list("abcdefghé "), 6)) for _ in range(300)]
    texts = [" ".join(draw.choice(words, draw.integers(0, 150))) for _ in range(120)]
    texts += [None, "", "a", "é", "日本語", "a" * 5000, texts[0], texts[0]]
    return [(i * 3 % 1000 - 50, t) for i, t in enumerate(texts)]


def test_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PIECE", 10)
    rows = sorted(_rows(), reverse=True)
    docs = spark.createDataFrame([(i, t, "f", "p") for i, t in rows], SCHEMA).repartition(4)
    out = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    assert len(out) == len(rows)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following, half = text or "", following or "", len(text or "") // 2
        edited = text[: len(text) - half] + following[:half]
        r = out[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == fingerprints.fingerprint(text)
        assert r.edited_fingerprint == fingerprints.fingerprint(edited)
        for found, other in ((r.near_edited, edited), (r.near_next, following)):
            a, b = _phrases(text), _phrases(other)
            true = len(a & b) / len(a | b) if a | b else 1.0
            assert abs(found - true) < 0.2
            if text == other:
                assert found == 1


def test_phrases_are_those_of_a_plain_parse():
    for _, text in _rows():
        data = (text or "").encode()
        ends = fingerprints.Phrases().read(data[:7]).copy().read(data[7:]).ends
        assert {data[a:b] for a, b in zip([0, *ends], ends)} == _phrases(text or "")


def test_few_and_repeated_rows(spark):
    make = lambda rows: fingerprints.compare_edited(spark.createDataFrame(rows, SCHEMA)).collect()
    assert make([]) == []
    alone, = make([(4, "abcd", None, None)])
    assert alone.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and alone.near_next == 1
    same = make([(4, "abcd", None, None)] * 3 + [(None, "xy", None, None)] * 2 + [(1, None, None, None)])
    assert sorted((str(r.doc_id), r.n_chars) for r in same) == [("1", 0), *[("4", 4)] * 3, *[("None", 2)] * 2]


def test_column(spark):
    docs = spark.createDataFrame([(1, "abc abc", "old", None), (2, None, "old", None)], SCHEMA)
    out = {r.doc_id: r.fingerprint for r in fingerprints.with_fingerprint(docs).collect()}
    assert out == {1: fingerprints.fingerprint("abc abc"), 2: fingerprints.fingerprint("")}
