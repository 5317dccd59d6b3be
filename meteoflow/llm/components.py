"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.work import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``node`` and ``root``.

    ``links`` has the columns ``a`` and ``b``. In turns, each node's larger and smaller
    neighbours are linked to its smallest one, until every component is a star. All
    steps are aggregations and joins, so a node may have any number of neighbours.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        links = stored(links, "links")
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        smaller, larger = F.count_if(F.col("other") < F.col("node")), F.count_if(F.col("other") > F.col("node"))
        # In a star, all nodes but the smallest have one neighbour.
        nodes = stored(
            ends.groupBy("node").agg(
                F.least(F.min("other"), "node").alias("root"),
                ((smaller == 0) | ((smaller == 1) & (larger == 0))).alias("settled"),
            ),
            "link-nodes",
        )
        if not nodes.where("not settled").count():
            return nodes.select("node", "root")
        larger = links.join(nodes.withColumnRenamed("node", "b"), "b").select("a", F.col("root").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()
