"""Mixing document sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from obsops.llm.common import WORD, read_documents, staged
from obsops.llm.ordering import numbered

SHARE = 1.5                 # words of the mix, as a share of all words
MAX_EPOCHS = 2.0            # a source is repeated this often at most
WEIGHTS = (3, 1, 2)         # of the sources in order, over and over
BLOCKS = 1 << 12            # blocks that a source is ordered in


def size_in_words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Share ``total`` among ``sources`` by weight, none above ``max_epochs`` times its size.

    Adds ``target`` to ``size`` and ``weight``.  Sources above their cap are
    clamped to it, and what they can't take is shared anew among the others
    by their weights, until no target is above its cap.  If all are capped the
    mix stays below ``total``.  Only sums leave the tasks.
    """
    cap, level, n_full = F.col("size") * max_epochs, 0.0, -1
    while True:                                   # the level, in words for each unit of weight, only rises
        full = F.col("weight") * level > cap
        n, taken, weight = sources.agg(F.count_if(full), F.sum(F.when(full, cap)),
                                       F.sum(F.when(~full, F.col("weight").cast("double")))).first()
        if n == n_full or not weight:
            break
        level, n_full = (total - (taken or 0.0)) / weight, n
    return sources.withColumn("target", F.least(cap, F.col("weight") * level).cast("double"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        max_epochs: float = MAX_EPOCHS, seed: int = 0, keep: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs``.

    Returns ``doc_id, size, source, source_size, target, copies, taken`` and
    the columns to ``keep``.  Sources in code-point order, null last, get
    ``weights`` in turn.  A target of 1.4 times its source takes every document
    once and a seeded 40 % of the words once more.  The seeded order depends on
    doc_id and text only, so reruns agree; the last document chosen is the one
    that brings the source nearest to its target.

    Null and blank texts have size 0 and are taken in whole repetitions only.
    Repeated rows count each for themselves.  An empty table gives an empty
    result.
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), F.xxhash64("text"))
    rows = staged(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        size_in_words().alias("size"), place.alias("place"), *keep)
        .withColumn("block", F.shiftrightunsigned("place", 52).cast("int")), "sizes")
    sums = rows.groupBy("source").agg(F.sum("size").alias("words")).withColumn("last", F.col("source").isNull())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("at") % len(weights) + 1).cast("int"))
    sources = staged(numbered(sums, [], ["last", "source"]).select("source", F.col("words").alias("size"), turn.alias("weight")),
                     "sources")
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).cast("int")
    plan = staged(fill_targets(sources, total, max_epochs).select(
        F.col("source").alias("p_source"), F.col("size").alias("source_size"), "target", whole.alias("whole")), "targets")

    # Words before each document in the seeded order: before its block, plus within it.
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    before = blocks.select(
        F.col("source").alias("b_source"), F.col("block").alias("b_block"),
        (F.sum("words").over(W.partitionBy("source").orderBy("block")) - F.col("words")).alias("before"))
    within = F.sum("size").over(W.partitionBy("source", "block").orderBy("place", "doc_id", "size")
                                .rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    placed = (rows.withColumn("within", within)
              .join(before, F.col("source").eqNullSafe(F.col("b_source")) & (F.col("block") == F.col("b_block")))
              .join(plan, F.col("source").eqNullSafe(F.col("p_source"))))
    more = F.col("target") - F.col("whole") * F.col("source_size")
    extra = (F.col("before") + F.col("within") + F.col("size") / 2 < more) & (F.col("size") > 0)
    copies = F.col("whole") + extra.cast("int")
    return placed.select("doc_id", "size", "source", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).cast("long").alias("taken"), *keep)


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row, all columns, as often as :func:`mix` takes it."""
    rows = staged(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
                  .withColumn("row_no", F.monotonically_increasing_id()), "numbered")
    times = (mix(rows.select("row.doc_id", "row.source", "row.text", "row_no"), keep=["row_no"])
             .filter("copies > 0").select("row_no", "copies").hint("merge"))
    return (rows.join(times, "row_no")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's target."""
    return mix(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
