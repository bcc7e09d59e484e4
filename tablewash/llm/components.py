"""Connected components of a link table, by alternating star contractions.

Every round hangs the neighbours of a node onto the smallest node it knows.
Trees of links become stars in a few rounds, also when they are long chains.
Only joins and aggregates are used, and each round is written to the shared
folder, so a component of any size stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.staging import staged


def _downward(edges: DataFrame) -> DataFrame:
    """Edges from the larger node ``u`` to the smaller node ``v``, once each."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every linked node that is not itself the smallest of its component.

    ``component`` is the smallest node that can be reached.  Links with a null
    end are left out; no links give an empty result.
    """
    def state(edges):
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges = staged(_downward(links.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()), "links")
    now = state(edges)
    while now[0]:
        # Hang the larger neighbours of every node onto its smallest neighbour (or itself).
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        # Then hang every node and its smaller neighbours onto the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
        edges = staged(_downward(small), "links")
        before, now = now, state(edges)
        if now == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
