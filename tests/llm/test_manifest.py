"""The Merkle manifest against a tree built in one piece."""

import zlib
from hashlib import sha256

from obsops.llm import manifest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree string"


def _digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root, and the siblings on each node's way to it."""
    above, owner = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, owners = [], []
        for k in range(0, len(nodes), 16):
            run = nodes[k: k + 16]
            for j, leaves in enumerate(owner[k: k + 16]):
                for i in leaves:
                    above[i].append((run[:j], run[j + 1:]))
            upper.append(_digest(run))
            owners.append([i for leaves in owner[k: k + 16] for i in leaves])
        nodes, owner = upper, owners
    return nodes[0], above


def expected(rows):
    """doc_id: leaf, subroot, root, proof, folded root, for (doc_id, source, lang, n_chars, text)."""
    leaf = lambda row: _digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    lower = lambda t: t and "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    built = {s: _tree([leaf(r) for r in trees[s]]) for s in sources}
    root, above_sources = _tree([built[s][0] for s in sources])
    out = {}
    for s, higher in zip(sources, above_sources):
        for row, above in zip(trees[s], built[s][1]):
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0
            node = leaf((*row[:4], lower(row[4])) if changed else row)
            for left, right in above + higher:
                node = _digest([*left, node, *right])
            proof = _digest(d for left, right in above + higher for d in left + right)
            out[row[0]] = (leaf(row), built[s][0], root, proof, node, node == root)
    return out


def test_manifest(spark, tmp_path):
    rows = [(i, f"s{i % 20}" if i % 8 == 0 else "hot", "en", i, f"Text é {i}" if i % 4 else "no capitals")
            for i in range(5000)]                 # the hot source has two pages
    rows += [(6000, None, None, None, None), (6001, "", "", 0, ""), (6002, "é", "A", 1, "X" * 5000)]
    rows += [(7000 + i, f"t{i}", None, i, "T") for i in range(300)]
    spark.createDataFrame([(*r, "d", "t") for r in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    out = manifest.verified_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in out} == expected(rows)
    assert len(out) == len(rows) and any(not r.verified for r in out)


def test_few_and_repeated_leaves(spark):
    schema = "doc_id long, source string, digest string, given string"
    assert manifest.verify(spark.createDataFrame([], schema)).count() == 0
    alone, = manifest.verify(spark.createDataFrame([(1, "a", "x", None)], schema)).collect()
    assert (alone.leaf, alone.subroot, alone.root, alone.folded_root, alone.verified) == (*["x"] * 4, True)
    assert alone.proof_sha256 == _digest([])
    same = manifest.verify(spark.createDataFrame([(None, None, "x", None)] * 40 + [(None, None, "x", "y")], schema))
    assert same.filter("verified").count() == 40 and same.select("root").distinct().count() == 1


def test_leaf(spark):
    row = spark.range(1).select(manifest.leaf_digest(F.lit(12), F.lit(None), F.lit("é"), F.lit("")).alias("d"))
    assert row.first().d == sha256("2:12-2:é0:".encode()).hexdigest()
