"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gridspike.llm.staging import staged


def _scrambled(vertex: Column) -> Column:
    """A one-to-one mix of the 64 bits, so that a chain of rising ids is no chain of rising keys."""
    mix = vertex.bitwiseXOR(F.shiftleft(vertex, 13))
    mix = mix.bitwiseXOR(F.shiftrightunsigned(mix, 7))
    return mix.bitwiseXOR(F.shiftleft(mix, 17))


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every vertex of ``links`` (a, b); the component is its smallest vertex.

    Each round moves every vertex to its smallest neighbour and drops links that
    became loops, so the graph shrinks by a constant factor. Vertices with very many
    links are aggregated before they are shuffled.
    """
    keyed = staged(links.where("a <> b").select(_scrambled(F.col("a")).alias("x"), _scrambled(F.col("b")).alias("y"), "a", "b"), "links")
    placed = keyed.select(F.col("a").alias("id"), F.col("x").alias("place")).union(keyed.select("b", "y")).distinct()
    open_links = keyed.select("x", "y")
    while not open_links.isEmpty():
        both = open_links.union(open_links.select("y", "x"))
        moves = staged(both.groupBy("x").agg(F.least("x", F.min("y")).alias("to")), "component-moves")
        placed = staged(placed.join(moves, F.col("place") == F.col("x")).select("id", F.col("to").alias("place"))
                        .unionByName(placed.join(moves, F.col("place") == F.col("x"), "left_anti")), "component-places")
        left = moves.select("x", F.col("to").alias("left"))
        right = moves.select(F.col("x").alias("y"), F.col("to").alias("right"))
        open_links = staged(open_links.join(left, "x").join(right, "y").where(F.col("left") != F.col("right"))
                            .select(F.least("left", "right").alias("x"), F.greatest("left", "right").alias("y"))
                            .distinct(), "component-links")
    smallest = placed.groupBy("place").agg(F.min("id").alias("component_id"))
    return placed.join(smallest, "place").select("id", "component_id")
