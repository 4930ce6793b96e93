"""Connected teams of agents: agents are linked when they work on the same sale.

The sale-agent relation is turned into edges from each agent of a sale to
that sale's smallest agent name (a star per sale, so no sale emits all pairs
of its agents). Components are then found by iterated min-label
propagation with pointer jumping: each round gives every agent the smallest
label among itself and its neighbours, then replaces each label by the
label of the agent it names. Each round's labels are written as a table in
a new folder under the shared checkpoint folder and read back, which cuts
the lineage: a lost executor replays at most one round.
"""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import run_folder


def sale_agent_edges(pairs: DataFrame) -> DataFrame:
    """Undirected edges ``(a, b)`` linking each agent of a sale to the sale's smallest agent."""
    smallest = pairs.groupBy("reference_id").agg(F.min("sales_agent_name").alias("hub"))
    star = pairs.join(smallest, "reference_id").select(
        F.col("sales_agent_name").alias("a"), F.col("hub").alias("b")
    ).filter(F.col("a") != F.col("b"))
    return star.union(star.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from each node (itself included).

    ``nodes`` has a column ``node``; ``edges`` has ``a, b`` in both directions.
    Rounds go on until no label changes.
    """
    spark = nodes.sparkSession
    folder = run_folder(spark, "connected_components")

    def materialise(df: DataFrame, step: int) -> DataFrame:
        path = os.path.join(folder, f"round={step}")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    labels = materialise(nodes.select("node").distinct().withColumn("label", F.col("node")), 0)
    for step in count(1):
        from_neighbours = edges.join(labels.withColumnRenamed("node", "b"), "b").select(
            F.col("a").alias("node"), "label"
        )
        spread = labels.unionByName(from_neighbours).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: take the label of the node the label names.
        jumped = spread.join(
            spread.select(F.col("node").alias("label"), F.col("label").alias("label2")), "label", "left"
        ).select("node", F.least("label", F.coalesce("label2", "label")).alias("label"))
        jumped = materialise(jumped, step)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def agent_components(staged: DataFrame) -> DataFrame:
    """``sales_agent_name, component``: each agent's team, named by its smallest agent name."""
    pairs = staged.select("reference_id", "sales_agent_name").distinct()
    nodes = pairs.select(F.col("sales_agent_name").alias("node")).distinct()
    comps = connected_components(nodes, sale_agent_edges(pairs))
    return comps.select(F.col("node").alias("sales_agent_name"), "component")
