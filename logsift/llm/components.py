"""Connected components of a large graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.sources.tables import stored


def _hook_to_smallest(edges: DataFrame) -> DataFrame:
    """Link the smallest neighbour of each node ``a`` (or ``a`` itself) to the node's other neighbours.

    The smallest neighbours are stored before the join so that a node with very
    many neighbours is split over tasks.
    """
    smallest = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "components")
    return edges.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component, as (node, root).

    ``links`` has two columns of comparable node ids; order, repeats and links of a
    node to itself don't matter, and links holding a null are left out. Nodes
    without a link to another node are not listed.

    Alternates two steps until nothing changes: every node passes its larger
    neighbours to its smallest one, then its smaller neighbours. Both keep
    components intact and turn each into a star around its smallest node after
    about log(n) repeats. Each step is a grouped minimum and a join.
    """
    first, second = links.columns
    edges = stored(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where((F.col(first) != F.col(second)))
        .distinct(),
        "components",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hook_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = stored(larger.where("a != b").distinct(), "components")
        hooked = _hook_to_smallest(larger)
        smaller = hooked.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            hooked.select("a", F.col("root").alias("b"))
        )
        edges = stored(smaller.where("a != b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
