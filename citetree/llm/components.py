"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citetree.llm.scratch import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    In each round every node moves to its smallest neighbour, and from there two
    steps on; what is left of the edges joins the places reached. Stars and short
    chains end in one round. An edge from a node to itself only names the node."""
    edges = checkpointed(edges.select("a", "b").distinct())
    places = checkpointed(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")))
    edges = edges.where("a != b")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = checkpointed(both.groupBy(F.col("a").alias("from")).agg(F.min("b").alias("to")).withColumn("to", F.least("from", "to")))
        for _ in range(2):
            after = step.select(F.col("from").alias("to"), F.col("to").alias("next"))
            step = step.join(after, "to").select("from", F.col("next").alias("to"))
        step = checkpointed(step)
        for end in ("a", "b"):
            edges = edges.join(step.withColumnRenamed("from", end), end).drop(end).withColumnRenamed("to", end)
        edges = checkpointed(edges.select("a", "b").where("a != b").distinct())
        places = places.join(step.withColumnRenamed("from", "component"), "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        places = checkpointed(places)
    return places
