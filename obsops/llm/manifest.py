"""A Merkle manifest of a corpus: one hash that vouches for every document.

Documents are the leaves of a tree for each source, and the sources' roots
are the leaves of one more tree.  A node is the SHA-256 of its children's hex
digests in order.  While a node is hashed, a copy of the hash state is kept
before each child, so that a changed child needs only itself and the children
to its right to be hashed again.

Trees are built in pages of three levels.  A page holds at most 4,096 nodes,
whatever the size of a tree; only the tops of pages go on to the next tier.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.llm.common import read_documents, staged
from obsops.llm.ordering import numbered

ARITY = 16
LEVELS = 3                  # of a page
PAGE = ARITY ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_ABOVE = "array<struct<left:string,right:string>>"


def _page() -> Column:
    return F.floor(F.col("at") / PAGE)


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values that can't run into each other: their length in bytes, a colon and the value; ``-`` if null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


def height(size: int) -> int:
    """Levels above ``size`` leaves until one node is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


class Page:
    """Up to three levels of a tree, with the hash state before each child."""

    def __init__(self, digests: list[str], size: int):
        nodes, self.levels = [d.encode() for d in digests], []
        for _ in range(min(LEVELS, height(size))):
            states, parents = [], []
            for at in range(0, len(nodes), ARITY):
                state = sha256()
                for node in nodes[at: at + ARITY]:
                    states.append(state.copy())
                    state.update(node)
                parents.append(state.hexdigest().encode())
            self.levels.append((nodes, states))
            nodes = parents
        self.top = nodes[0].decode()

    def siblings(self, at: int) -> Iterator[tuple[bytes, bytes]]:
        """What stands left and right of the node's ancestors, from itself up to the page's top."""
        for nodes, _ in self.levels:
            first = at - at % ARITY
            yield b"".join(nodes[first:at]), b"".join(nodes[at + 1: first + ARITY])
            at //= ARITY

    def fold(self, at: int, digest: bytes) -> bytes:
        """The page's top if ``digest`` stood at ``at``."""
        for nodes, states in self.levels:
            state = states[at].copy()
            state.update(digest)
            state.update(b"".join(nodes[at + 1: at - at % ARITY + ARITY]))
            digest, at = state.hexdigest().encode(), at // ARITY
        return digest


def _tops(key: tuple, nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    size = nodes["size"][0].as_py()
    return pa.table({"tree": [key[0].as_py()], "at": pa.array([key[1].as_py()], pa.int64()),
                     "size": pa.array([-(-size // PAGE)], pa.int64()), "digest": [Page(nodes["digest"].to_pylist(), size).top]})


def _ascend(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, at, size, digest), then the tops of their pages, and so on to one node a tree."""
    most, tiers = nodes.agg(F.max("size")).first()[0] or 0, [nodes]
    while most > 1:
        paged = tiers[-1].select("tree", _page().alias("page"), "at", "size", "digest")
        tiers.append(staged(paged.groupBy("tree", "page").applyInArrow(
            _tops, "tree string, at long, size long, digest string"), "tree-tops"))
        most = -(-most // PAGE)
    return tiers


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Siblings of every node of a page and of all its ancestors."""
    nodes = nodes.sort_by("at")
    page, rest = Page(nodes["digest"].to_pylist(), nodes["size"][0].as_py()), above["above"][0].as_py()
    own = [[{"left": a.decode(), "right": b.decode()} for a, b in page.siblings(i)] + rest for i in range(len(nodes))]
    return pa.table({"tree": nodes["tree"], "at": nodes["at"], "above": pa.array(own, above["above"].type)})


def _with_pages(nodes: DataFrame, above: DataFrame):
    """Each page's nodes beside the row of ``above`` for their page."""
    return (nodes.withColumn("page", _page()).groupBy("tree", "page")
            .cogroup(above.withColumnRenamed("at", "page").groupBy("tree", "page")))


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Siblings above the nodes of the lowest of ``tiers``, given those above its highest."""
    for tier in reversed(tiers[:-1]):
        above = staged(_with_pages(tier.select("tree", "at", "size", "digest"), above).applyInArrow(
            _paths, f"tree string, at long, above {_ABOVE}"), "tree-paths")
    return above


def _check(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and folded root of every leaf of a page."""
    leaves = leaves.sort_by("at")
    page = Page(leaves["digest"].to_pylist(), leaves["size"][0].as_py())
    higher = [(sha256(run["left"].encode()), run["right"].encode()) for run in above["above"][0].as_py()]
    proof_end = "".join(run["left"] + run["right"] for run in above["above"][0].as_py()).encode()
    proofs, folded = [], []
    for at, (digest, given) in enumerate(zip(leaves["digest"].to_pylist(), leaves["given"].to_pylist())):
        proof = sha256(b"".join(side for sides in page.siblings(at) for side in sides))
        proof.update(proof_end)
        proofs.append(proof.hexdigest())
        top = page.fold(at, (given or digest).encode())
        for before, right in higher:
            state = before.copy()
            state.update(top)
            state.update(right)
            top = state.hexdigest().encode()
        folded.append(top.decode())
    return pa.table({"tree": leaves["tree"], "doc_id": leaves["doc_id"], "leaf": leaves["digest"],
                     "subroot": pa.array([above["subroot"][0].as_py()] * len(leaves), pa.string()),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def verify(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check what was found later against it.

    ``leaves``: ``doc_id``, ``source``, the ``digest`` on record, and the
    digest ``given`` now, null if it is the same.  Returns ``doc_id, leaf,
    subroot, root, proof_sha256, folded_root, verified``: the hash of all
    siblings on the way to the root, and the root that the given digest and
    these siblings lead to.

    Leaves are ordered by doc_id, null first, and equal ones by digest, so
    repeated rows are leaves of their own.  Rows without a source form a tree
    that comes first.  An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    nodes = numbered(leaves.select(tree, F.col("doc_id").cast("long").alias("doc_id"), "digest", "given"),
                     ["tree"], ["doc_id", "digest"])
    tiers = _ascend(nodes)

    # The roots of all trees are the leaves of one more.
    subroots = numbered(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["tree"], ["of"])
    last = _ascend(subroots.select("tree", "at", "size", "digest"))
    top = last[-1].first()                        # one node
    nothing_above = last[-1].select("tree", "at", F.array().cast(_ABOVE).alias("above"))
    above_trees = subroots.join(_descend(last, nothing_above), ["tree", "at"]).select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "above", F.col("digest").alias("subroot"))
    above_pages = _descend(tiers[1:], above_trees.drop("subroot")).join(above_trees.select("tree", "subroot"), "tree")
    root = F.lit(top and top["digest"]).cast("string")
    return (_with_pages(nodes, above_pages)
            .applyInArrow(_check, "tree string, doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
            .select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == root).alias("verified")))


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked after upper-case letters of some were lowered.

    That is done to the ASCII letters of the texts whose doc_id has a CRC-32
    that 5 divides, to show that each change is found.
    """
    values = [F.col(c) for c in FIELDS]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return verify(read_documents(spark, data_dir).select(
        "doc_id", "source", leaf_digest(*values).alias("digest"),
        F.when(changed, leaf_digest(*values[:-1], lowered)).alias("given")))
