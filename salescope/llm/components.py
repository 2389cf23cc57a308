"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.sources.storage import free_shuffle_files, remove_folder, stored_table


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links``, a table
    of undirected links in columns ``a`` and ``b``.

    In each round every node joins that one of its neighbours and itself which comes first in a random order, and
    nodes that joined the same one become one node. So links get fewer by a large part each round, also along
    chains, and no round reads the links of earlier ones again. Neighbours are never gathered."""
    spark = links.sparkSession
    edges, folder = stored_table(_undirected(links), name)
    rounds: list[DataFrame] = []
    folders = [folder]
    while not edges.isEmpty():
        free_shuffle_files(spark)
        joined, folder = stored_table(_first_neighbours(edges, len(rounds)), name)
        rounds.append(joined)
        ends = [joined.select(F.col("node").alias(end), F.col("joined").alias(f"new_{end}")) for end in ("a", "b")]
        moved = edges.join(ends[0], "a").join(ends[1], "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges, edges_folder = stored_table(_undirected(moved), name)
        remove_folder(spark, folders.pop())  # the links of the round before
        folders += [folder, edges_folder]
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:  # nodes follow the one that they joined
        later = found.select(F.col("node").alias("joined"), F.col("joined").alias("last"))
        found = rounds.pop().join(later, "joined", "left").select("node", F.coalesce("last", "joined").alias("joined"))
    found, _ = stored_table(found, name)
    for folder in folders:
        remove_folder(spark, folder)
    lowest, _ = stored_table(found.groupBy("joined").agg(F.min("node").alias("component")), name)
    return found.join(lowest, "joined").select("node", "component")


def _undirected(links: DataFrame) -> DataFrame:
    """Each link between two nodes once, whichever way it is given."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _first_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Each ``node`` and the one it has ``joined``: the first of its neighbours and itself in the order of ``seed``."""

    def order(node: str) -> Column:
        return F.xxhash64(node, F.lit(seed))

    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy("a").agg(F.min_by("b", order("b")).alias("b"))
    return first.select(F.col("a").alias("node"), F.when(order("b") < order("a"), F.col("b")).otherwise(F.col("a")).alias("joined"))
