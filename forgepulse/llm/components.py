"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.tables import save


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one number per component) for every node of ``edges`` (``a``, ``b``).

    Each pass gives every node the smallest number next to it and contracts
    the graph; passes end when no edge is left. Links and components stay in
    tables, and a hub with very many edges is summed up before it is shuffled.
    """
    edges = save(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.unionAll(edges.select("b", "a"))
        parent = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("of"), F.least("a", "b").alias("parent"))
        parent = save(parent, "parents")
        labels = save(
            labels.join(parent, F.col("component") == F.col("of"), "left")
            .select("node", F.coalesce("parent", "component").alias("component")),
            "labels",
        )
        edges = edges.join(parent, F.col("a") == F.col("of")).select(F.col("parent").alias("a"), "b")
        edges = edges.join(parent, F.col("b") == F.col("of")).select("a", F.col("parent").alias("b"))
        edges = save(edges.where("a <> b").distinct(), "edges")
    return labels
