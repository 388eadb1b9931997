"""The corpus operators against brute-force versions on small made-up rows."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from obsops.llm import (components, language, licences, lines, mixing, ngrams, pieces, quality, shards,
                        token_files, vectors)

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, size long, kept string, start string, row string"
MODEL = open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb").read()


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(1)
    words = ["".join(draw.choice(list("abcdeéß"), 4)) for _ in range(400)]
    text = lambda n: " ".join(draw.choice(words, n))
    texts = [text(60) + "\nAll rights reserved.\n" + text(20) for _ in range(30)]
    for base in texts[:3]:                        # near copies, in a group larger than a block
        for _ in range(6):
            w = base.split(" ")
            w[draw.integers(len(w))] = "changed"
            texts.append(" ".join(w))
    texts += texts[:4] + [None, "", " \n\t", "one", "one", "a b c", "日本語 text　x", "word " * 3000, "x" * 500]
    out = [(i, t, (None, "en", "de")[i % 3], f"s{i % 12}" if i % 13 else None, 1, "k", "s", "r")
           for i, t in enumerate(texts)]
    return out + [out[5]]                         # a repeated row


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _classes(ids, linked):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(found[a], found[b])
            if found[a] != least or found[b] != least:
                found[a] = found[b] = least
                changed = True
    return found


def test_near_duplicates(docs, rows, monkeypatch):
    monkeypatch.setattr(ngrams, "BLOCK", 300)
    sets = []
    for i, t, *_ in rows:
        w = (t or "").split()
        sets.append((i, set(zip(*[w[k:] for k in range(min(5, len(w)))])) if w else set()))
    linked = [(x, y) for x in range(len(sets)) for y in range(len(sets)) if x != y
              and sets[x][1] and len(sets[x][1] & sets[y][1]) >= 0.8 * len(sets[x][1] | sets[y][1])]
    n = Counter(x for x, _ in linked)
    found = _classes({i for i, _ in sets}, [(sets[x][0], sets[y][0]) for x, y in linked])
    want = sorted((i, found[i], n[x], found[i] == i) for x, (i, _) in enumerate(sets))
    assert sorted(map(tuple, ngrams.near_duplicates(docs).collect())) == want


def test_one_document_of_each_class_stays(docs):
    left = ngrams.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(r["doc_id"] for r in left.collect()) == Counter(
        r["doc_id"] for r in ngrams.near_duplicates(docs).filter("kept").distinct().collect())


def test_unrelated_documents_with_one_id_stay(spark):
    texts = [" ".join(f"{topic}{i}" for i in range(40)) for topic in ("sea", "hill", "town", "road")]
    near = texts[0] + " end"
    data = [(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (None, near), (None, texts[2]), (9, near),
            (None, ""), (None, "")]
    left = ngrams.drop_near_duplicates(spark.createDataFrame(data, "doc_id long, text string"))
    assert Counter(map(tuple, left.collect())) == Counter(data[:4] + data[7:])


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    draw = np.random.default_rng(2)
    v = draw.standard_normal((120, 16))
    v[40:80] = v[0] + draw.standard_normal((40, 16)) * 0.25
    v[80:90] = v[1]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [float("inf")] * 16]
    data = [(i, [float(np.float32(x)) for x in r]) for i, r in enumerate(v)] + [(200 + i, o) for i, o in enumerate(odd)]
    unit = np.array([r for _, r in data[:120]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    found = _classes({i for i, _ in data}, list(zip(*map(lambda x: x.tolist(), np.nonzero(close)))))
    want = [(i, int(close[i].sum()) if i < 120 else 0, found[i], found[i] == i) for i, _ in data]
    got = vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>"))
    assert sorted(map(tuple, got.collect())) == want


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 70), (70, 70)], "a long, b long")
    assert dict(map(tuple, components.connected_components(links).collect())) == {
        **dict.fromkeys(range(51), 0), 70: 70, 90: 70}


@pytest.mark.parametrize("text", ["unbelievableinternationalisation" * 9, "a  b   c" * 40, "日本語テキスト" * 30, "\n\tx😀y " * 40])
def test_chunks_join_to_the_library_encoding(text):
    model = pieces.Pieces(MODEL)
    parts = list(pieces.split_text(model, text, 50))
    path = pieces.best_states([pieces.transfer(model, *p) for p in parts])
    ids = [i for (t, a, b), x, y in zip(parts, path, path[1:]) for i in model.between(t, a[x], b[y])]
    assert len(parts) > 3 and ids == model.whole.encode(text)


def test_max_plus_product_is_associative():
    a, b, c = (np.random.default_rng(i).choice([0.0, -np.inf], (3, 3)) for i in range(3))
    assert np.array_equal(pieces.product(pieces.product(a, b), c), pieces.product(a, pieces.product(b, c)))


def test_encoding_equals_the_library(docs, rows):
    whole = pieces.Pieces(MODEL).whole
    got = pieces.encode_documents(docs, MODEL, chunk=200).collect()
    assert all(r["exact"] for r in got)
    assert sorted((r["doc_id"], r["ids"]) for r in got) == sorted((i, whole.encode(t or "")) for i, t, *_ in rows)


def test_token_files(spark, docs, rows, tmp_path):
    file = os.path.join(FOLDER, "word_bpe_49k.json")
    token_files.write_tokens(docs, str(tmp_path / "ids"), file)
    own, at = Tokenizer.from_file(file), 0
    got = token_files.read_tokens(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert len(got) == len(rows)
    for r, (i, t, *_) in zip(got, sorted(rows, key=lambda r: r[0])):
        assert (r["doc_id"], r["start"], r["ids"]) == (i, at, own.encode(t or "", add_special_tokens=False).ids + [1])
        at += len(r["ids"])


def test_words_are_learned_once_and_encode_like_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "DOCUMENTS", 3)
    monkeypatch.setattr(token_files, "MOST_WORDS", 12)
    own = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    encoder = token_files.WordEncoder(own.to_str(), 1)
    learned, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.extend(words.to_pylist()), learn(words)))
    # Made-up texts with control characters, special tokens in both cases, and letters that change when lower-cased.
    for texts in (["The house, the garden.", "", " \t", "a b c d e f g h"], ["THE House", "the GARDEN."], ["x\x01y \x01 \x01\x01 z"],
                  ["one <|ENDOFTEXT|> Two", "One<|endoftext|>two", "İı ẞß É E\u0301 \u0301x ǅ K"], [], ["", "The end"]):
        parts = list(encoder.encode(pa.array(texts, pa.string())))
        ids, sizes = ([x for part in parts for x in part[i].tolist()] for i in (0, 1))
        want = [own.encode(t, add_special_tokens=False).ids + [1] for t in texts]
        assert sizes == [len(w) for w in want] and ids == [i for w in want for i in w]
    assert learned.count("house") == learned.count("garden") == 1 and "House" not in learned


def _targets(sources, total, most):
    """Targets by name of (name, size, weight), shared anew each time that one is capped."""
    out, free = {}, list(sources)
    while free:
        left, weight = total - sum(out.values()), sum(w for *_, w in free)
        full = [(s, n) for s, n, w in free if left * w / weight > most * n]
        if not full:
            return out | {s: left * w / weight for s, n, w in free}
        out |= {s: most * n for s, n in full}
        free = [x for x in free if x[0] not in out]
    return out


@pytest.mark.parametrize("total", [0, 90, 150, 400, 1000])
def test_targets_are_capped_and_reshared(spark, total):
    sources = [("a", 10, 3.0), ("b", 100, 1.0), ("c", 100, 2.0), ("d", 20, 2.0), ("e", 0, 1.0)]
    got = mixing.fill_targets(spark.createDataFrame(sources, "source string, size long, weight double"), total, 2.0)
    assert {r.source: r.target for r in got.collect()} == pytest.approx(_targets(sources, total, 2))


def test_mix_meets_targets(docs, rows):
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    size = {i: len([w for w in re.split(r"[ \t-\r]", t or "") if w]) for i, t, *_ in rows}
    names = sorted({r[3] for r in rows}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(size[r[0]] for r in rows if r[3] == s) for s in names}
    want = _targets([(s, sizes[s], (3, 1, 2)[k % 3]) for k, s in enumerate(names)], 1.5 * sum(sizes.values()), 2)
    for s in names:
        own = [r for r in got if r["source"] == s]
        assert all((r["source_size"], r["target"]) == (sizes[s], pytest.approx(want[s])) for r in own)
        assert abs(sum(r["taken"] for r in own) - want[s]) <= max(r["size"] for r in own) / 2 + 1
    assert all(r["size"] == size[r["doc_id"]] and r["taken"] == r["copies"] * r["size"] <= 2 * r["size"] for r in got)
    taken = Counter()
    for r in got:
        taken[r["doc_id"]] += r["copies"]
    again = Counter(r["doc_id"] for r in mixing.repeat_documents(docs).collect())
    assert again == Counter({k: v for k, v in taken.items() if v})


def test_mix_repeats_each_of_many_equal_rows_by_itself(spark):
    docs = spark.createDataFrame([(1, "a b", "x")] * 40 + [(2, "c " * 60, "y")], "doc_id long, text string, source string")
    taken = sum(r["copies"] for r in mixing.mix(docs).collect() if r["doc_id"] == 1)
    assert mixing.repeat_documents(docs).filter("doc_id = 1").count() == taken


def test_boilerplate(docs, rows):
    line = "All rights reserved."
    first = min(i for i, t, *_ in rows if line in (t or "").split("\n"))
    for r in lines.remove_boilerplate(docs).collect():
        own = next(t for i, t, *_ in rows if i == r["doc_id"])
        want = own if own is None or r["doc_id"] == first else "\n".join(x for x in own.split("\n") if x != line)
        assert r["text"] == want and r["size"] == 1


def test_smallest_capacity():
    draw = np.random.default_rng(3)
    for _ in range(30):
        sizes, shards_ = draw.integers(1, 50, draw.integers(1, 12)).tolist(), int(draw.integers(1, 6))
        best = {0: 0}                             # fewest bytes a shard must hold, by groups placed
        for _ in range(shards_):
            best = {j: min(max(m, sum(sizes[i:j])) for i, m in best.items() if i <= j) for j in range(len(sizes) + 1)}
        assert shards.smallest_capacity(sizes, shards_) == best[len(sizes)]
        cuts = [0, *shards.cut(sizes, shards_), len(sizes)]
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best[len(sizes)]


def test_shards(docs, rows):
    got = shards.assign_shards(docs, 5).collect()
    assert len(got) == len(rows)
    for k in range(5):
        slots = sorted(r["slot"] for r in got if r["shard"] == k)
        assert slots == list(range(len(slots)))
    place = {}
    for r in got:
        text = next(t for i, t, *_ in rows if i == r["doc_id"])
        assert (r["size"], r["text_crc32"]) == (len((text or "").encode()) + 16, zlib.crc32((text or "").encode()))
        assert place.setdefault(text, r["shard"]) == r["shard"]


def _text_counts(text):
    """Counts of the quality rules, one word after the other."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_counts_match_a_plain_count(spark, rows):
    draw = np.random.default_rng(9)
    # Made up for the test: few different words, so windows repeat and overlap.
    odd = [None, "", " \n\t", "a", "a a a a", "a b a b a b", "x\u00a0y é😀# \n\n x\u00a0y é😀# ", "a\r\nb\na\r\n"] + [
        "".join(draw.choice(["a", "b", "cd", "#", "é"]) + draw.choice([" ", "\n", "  "]) for _ in range(n)) for n in (5, 60, 3000)]
    texts = dict(enumerate(odd)) | {1000 + i: r[1] for i, r in enumerate(rows)}
    data = spark.createDataFrame([(i, t, "en", "s") for i, t in texts.items()], "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
           for r in quality.text_statistics(data).collect()}
    assert got == {i: _text_counts(t) for i, t in texts.items()}


def test_quality_rejects_symbol_noise(spark):
    draw = np.random.default_rng(4)
    word = lambda: "".join(draw.choice(list("abcdefgh"), draw.integers(3, 8)))
    clean = [" ".join(word() for _ in range(200)) for _ in range(80)]
    noise = [" ".join(word() + "###" for _ in range(200)) for _ in range(10)]
    data = [(i, t, "en", "s") for i, t in enumerate(clean + noise + ["a b c " * 60, None])]
    got = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(data, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i]["kept"] == (i < 80) for i in got) and [i for i in got if got[i]["base_failed"]] == [90, 91]
    assert got[90]["n_repeat_words"] == 180


def test_quality_rejects_noise_that_fills_much_of_a_source(spark):
    draw = np.random.default_rng(6)
    word = lambda: "".join(draw.choice(list("abcdefgh"), draw.integers(3, 8)))
    clean = lambda n: [" ".join(word() for _ in range(200)) for _ in range(n)]
    noise = lambda n: [" ".join(word() + "###" for _ in range(200)) for _ in range(n)]      # made up for the test
    groups = [("s", clean(60), noise(40)), ("few", clean(2), noise(3)), (None, clean(3), [])]
    data = [(t, s, ok) for s, good, bad in groups for ok, texts in ((True, good), (False, bad)) for t in texts]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (t, s, _) in enumerate(data)],
                                 "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r["kept"] for r in quality.judge_quality(docs).collect()}
    assert got == {i: ok for i, (_, _, ok) in enumerate(data)}


def test_quality_verdicts_change_smoothly_with_a_source(spark):
    draw = np.random.default_rng(8)
    word = lambda: "".join(draw.choice(list("abcdefgh"), draw.integers(3, 8)))
    texts = [" ".join(word() + "#" * (draw.random() < 0.02) for _ in range(100)) for _ in range(151)]
    found = []
    for n in (49, 50, 51):
        docs = [(i, t, "en", "s" if i < n else "rest") for i, t in enumerate(texts[:n] + texts[51:])]
        got = quality.judge_quality(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"))
        found.append({r["doc_id"]: r["distance"] for r in got.collect() if r["doc_id"] < 49})
    for a, b in zip(found, found[1:]):
        assert max(abs(a[i] - b[i]) / (1 + a[i]) for i in a) < 0.5


def test_licences(spark):
    data = [(0, "x.\nReleased under the MIT License.\nAll rights reserved."), (1, None), (2, "Licensed under the Apache\nLicense."),
            (3, "Licensed under the Apache License, Version 2.0.\nYou may not use this file except in compliance\nwith the License.")]
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert got == {0: ["MIT", "All-Rights-Reserved"], 1: [], 2: [], 3: ["Apache-2.0"]}


def test_gradients_match_differences():
    draw = np.random.default_rng(5)
    make = lambda *s: draw.normal(0, 0.5, s)
    net = language.Network(["a", "b"], [make(9, 256), make(9, 256)], [make(9, 3), make(9, 3)], make(2, 6), make(2, 1))
    text, inside, label = draw.integers(0, 9, (5, 4)), np.ones((5, 4), bool), np.array([0, 1, 1, 0])
    inside[3:, 1] = False
    _, grads = language.gradients(net, text, inside, label)
    for w, g in zip(net.weights(), grads):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old, step, loss = w[at], 1e-5, []
        for sign in (1, -1):
            w[at] = old + sign * step
            loss.append(language.gradients(net, text, inside, label)[0])
        w[at] = old
        assert g[at] == pytest.approx((loss[0] - loss[1]) / (2 * step), rel=1e-4)


def test_held_out_languages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = language.document_languages(spark, small_dir).join(docs, "doc_id").filter("held_out and lang is not null")
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


@pytest.mark.parametrize("job", [
    ngrams.drop_near_duplicates, mixing.mix, mixing.repeat_documents, lines.drop_boilerplate, shards.assign_shards,
    quality.judge_quality, licences.find_licences, language.keep_identified,
    lambda d: pieces.encode_documents(d, MODEL),
    lambda d: vectors.near_vectors(d.select(F.col("doc_id").alias("vec_id"), F.lit(None).cast("array<float>").alias("embedding")))])
def test_empty_table(docs, job):
    assert job(docs.limit(0)).count() == 0
