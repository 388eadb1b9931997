"""Cutting a corpus into shards of near-equal bytes."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from obsops.llm.common import read_documents, staged

SHARDS = 40
GROUP_BITS = 16             # texts are dealt to 65,536 ordered groups
ROW_BYTES = 16              # a row's size besides its text


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """Least bytes a shard must hold so that ``shards`` contiguous runs take all groups."""
    ends = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
        return at == len(sizes)

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut(sizes: Sequence[int], shards: int) -> list[int]:
    """First group of each shard after the first.

    No shard exceeds the smallest capacity.  Within that, each ends as near as
    it can to an equal share of what is left, so the last ones aren't starved.
    """
    capacity, ends = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    earliest, at = [], len(sizes)       # where the last, second last ... shard may begin
    for _ in range(shards - 1):
        at = bisect_left(ends, ends[at] - capacity)
        earliest.append(at)
    starts, at = [], 0
    for k, least in enumerate(reversed(earliest)):
        aim = ends[at] + (ends[-1] - ends[at]) / (shards - k)
        near = bisect_right(ends, aim) - 1
        if near + 1 < len(ends) and ends[near + 1] - aim < aim - ends[near]:
            near += 1
        at = min(max(near, least, at), bisect_right(ends, ends[at] + capacity) - 1)
        starts.append(at)
    return starts


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of each row: ``doc_id, size, text_crc32, shard, slot``.

    Rows of equal text share a shard.  Texts are ordered by hash and gathered
    into 65,536 groups; only the groups' sizes reach the planning step, which
    finds the smallest shard capacity by binary search and cuts there.
    ``slot`` numbers a shard's rows from 0 without gaps.  A group that holds
    many rows is numbered in blocks, so no task gets all of it.

    Null texts count as no bytes and have checksum 0.  Equal rows get slots of
    their own.  With fewer groups than shards some shards stay empty.
    """
    rows = staged(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0)).cast("long").alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("text"), 64 - GROUP_BITS).cast("int").alias("text_group")), "row-sizes")
    groups = rows.groupBy("text_group").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    known = sorted(groups.collect())                     # 65,536 rows at most
    starts = [known[i][0] if i < len(known) else 1 << GROUP_BITS for i in cut([g[1] for g in known], shards)]
    shard = F.size(F.filter(F.array(*[F.lit(s) for s in starts]).cast("array<int>"),
                            lambda s: s <= F.col("text_group")))

    per_block = max(1, sum(g[2] for g in known) >> GROUP_BITS)
    split = rows.sparkSession.createDataFrame(
        [(g, -(-n // per_block)) for g, _, n in known if n > per_block], "text_group int, n_blocks long")
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    dealt = (rows.join(F.broadcast(split), "text_group", "left")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), n_blocks)).withColumn("shard", shard))
    before = (dealt.groupBy("shard", "text_group", "block").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(W.partitionBy("shard").orderBy("text_group", "block")) - F.col("n"))
              .drop("n", "shard"))
    within = F.row_number().over(W.partitionBy("text_group", "block").orderBy("doc_id", "text_crc32", "size")) - 1
    return (dealt.withColumn("within", within).join(before, ["text_group", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).cast("long").alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    return assign_shards(read_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
