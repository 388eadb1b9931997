"""Connected components of a link table, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsops.llm.common import staged


def _pointed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger id to the smaller."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a > b").distinct())


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Hang each id's larger neighbours under the least of its neighbours and itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _pointed(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _to_least_parent(links: DataFrame) -> DataFrame:
    """Hang each id and its smaller neighbours under the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _pointed(moved.union(least.select("a", F.col("m").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id of ``links`` (a long, b long).

    Returns ``(id, component_id)`` for every id with a link to another one.
    Links are rewired by alternating the two star steps until nothing
    changes; the number of links never grows, the steps needed rise with the
    logarithm of the largest component, and an id with very many links is
    handled by map-side minima and a join that adaptive execution can split.
    """
    links = staged(_pointed(links), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if not state[0] or state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                links.select("b", "b").distinct())
        before = state
        links = staged(_to_least_neighbour(links), "links")
        links = staged(_to_least_parent(links), "links")
