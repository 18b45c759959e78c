"""Connected components of a graph given as links, for graphs of any size and shape.

Every round rewires each node to the smallest neighbour it can see: first each node hangs its larger
neighbours onto its smallest neighbour, then its smaller ones (star contraction).  Chains halve from round
to round, so the rounds grow with the logarithm of the longest chain.  Both steps are a grouped minimum,
combined before the shuffle, and a join that adaptive execution can split for a node with very many
neighbours; no pairs of neighbours are ever formed.  Each round's links are written to the shared folder,
which keeps the plan short and lets a lost executor be replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.storage import store


def _rewire(links: DataFrame, larger: bool) -> DataFrame:
    """One half of a round over (a, b): hang the larger or the smaller neighbours of each node onto its minimum."""
    if larger:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    joined = both.join(lowest, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): component is the smallest node connected to it.

    Links are undirected and may repeat; links with a NULL end and links of a node to itself are ignored,
    and a node without other links does not appear.
    """
    current = store(links.select("a", "b").where(F.col("a") != F.col("b")).distinct())
    state = None
    while True:
        current = store(_rewire(_rewire(current, larger=True), larger=False))
        # Once every node hangs on its minimum, a round returns the same links.
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(edges: DataFrame, entity: str = "entity", attribute: str = "attribute") -> DataFrame:
    """(entity, component) of entities that share attributes, directly or through others.

    Entities of an attribute are linked to its smallest entity, one link each, so an attribute that very
    many entities share stays linear in their number.
    """
    edges = edges.select(entity, attribute).distinct()
    centres = edges.groupBy(attribute).agg(F.min(entity).alias("b"))
    components = linked_components(edges.join(centres, attribute).select(F.col(entity).alias("a"), "b"))
    entities = edges.select(entity).distinct()
    return entities.join(components.withColumnRenamed("node", entity), entity, "left").select(
        entity, F.coalesce("component", F.col(entity)).alias("component"))
