"""Connected components of an edge list, as iterated DataFrame joins.

Each round runs the two star steps of Kiveris et al. (2014) over links from a
larger node to a smaller one.  The large step links every larger neighbour of
a node to the smallest node around it; the small step links a node and its
smaller neighbours to the smallest of them.  Components keep their nodes, the
number of links never grows, and trees flatten into stars in a number of
rounds that grows with the logarithm of the longest chain.

The smallest neighbour comes from a partial aggregation.  Telling it to all links
of a node is a join on the node, so the links of one with very many fill one task
unless adaptive execution splits it.  Links are checkpointed each round to
the shared checkpoint folder, which cuts the lineage.  Only two numbers per
round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrecon.session import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    around = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    lowest = around.groupBy("u").agg(F.min("v").alias("m"))
    return (around.where(F.col("v") > F.col("u")).join(lowest, "u")
            .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("hi").agg(F.min("lo").alias("m"))
    others = (links.join(lowest, "hi").where(F.col("lo") != F.col("m"))
              .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return others.unionByName(lowest.select("hi", F.col("m").alias("lo"))).distinct()


def components_with_rounds(edges: DataFrame) -> tuple[DataFrame, int]:
    """As :func:`connected_components`, with the number of rounds it took."""
    ensure_checkpoint_dir(edges.sparkSession)
    known = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).checkpoint()
    links = (known.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct())
    state, rounds = None, 0
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        rounds += 1
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    nodes = known.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component")), rounds


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (src, dst) of any ordered node type to (node, component), labelled by the smallest node.

    Edges with a null end are ignored; a node linked only to itself is its own component.
    """
    return components_with_rounds(edges)[0]
