"""Connected components of a link table that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is
    named by its smallest node.

    Each round hangs every node's larger neighbours below the smallest node
    near it, then does the same with its smaller ones.  Links thereby turn
    into stars within a few rounds, however long the chains are.  Rounds are
    checkpointed, so a lost executor costs one round at most.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                         F.least("a", "b").alias("to")).distinct().checkpoint()
    before = None
    while (state := _state(stars)) != before:
        before = state
        both = stars.union(stars.select("to", "node"))
        large = _hang(both, F.col("to") > F.col("node"))
        stars = _hang(large, F.lit(True), keep_centre=True).checkpoint()
    roots = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return stars.select("node", F.col("to").alias("component")).union(roots)


def _hang(links: DataFrame, which, keep_centre: bool = False) -> DataFrame:
    """Link the chosen neighbours of each node to the smallest node near it."""
    smallest = links.groupBy("node").agg(F.min("to").alias("near"))
    smallest = smallest.select("node", F.least("node", "near").alias("smallest"))
    moved = links.where(which).join(smallest, "node").select(F.col("to").alias("node"), "smallest")
    if keep_centre:
        moved = moved.union(smallest)
    return moved.where("node <> smallest").select("node", F.col("smallest").alias("to")).distinct()


def _state(links: DataFrame) -> tuple:
    """Changes whenever the links do."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to")),
                           F.sum(F.pmod(F.xxhash64("node", "to"), F.lit(1 << 31)))).first())
