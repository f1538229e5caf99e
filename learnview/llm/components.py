"""Connected components of a graph held in a DataFrame.

Alternates two steps: every node links its larger neighbours to the smallest
node it knows, then its smaller neighbours to that same node.  Stars grow until
each component is one star around its smallest node, which takes a number of
rounds that grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnview.session import checkpoint_root


def _state(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first())


def _linked_to_smallest(pairs: DataFrame) -> DataFrame:
    """For pairs ``(u, v)``: each ``v`` linked to the smallest of ``u`` and its neighbours.

    The minimum is pre-aggregated before the shuffle, and the join back is an
    ordinary one that adaptive execution can split for a very busy node.
    """
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = pairs.join(smallest, "u").select(F.col("v").alias("big"), F.col("m").alias("small"))
    own = smallest.select(F.col("u").alias("big"), F.col("m").alias("small"))
    return linked.unionByName(own).where(F.col("big") > F.col("small")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with an edge; ``component`` is the smallest node reachable.

    Edges with a null end and self-loops are ignored; repeated edges and either
    direction count once.  Each round is checkpointed to the shared folder.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.select(F.greatest(left, right).alias("big"), F.least(left, right).alias("small"))
    stars = stars.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("big") > F.col("small")))
    stars = stars.distinct().checkpoint()
    before = _state(stars)
    while before[0]:
        both = stars.select(F.col("big").alias("u"), F.col("small").alias("v")).unionByName(
            stars.select(F.col("small").alias("u"), F.col("big").alias("v"))
        )
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where(F.col("v") > F.col("u")).join(smallest, "u")
        large = larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        stars = _linked_to_smallest(large).checkpoint()
        now = _state(stars)
        if now == before:
            break
        before = now
    roots = stars.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    return stars.select(F.col("big").alias("node"), F.col("small").alias("component")).unionByName(roots)
