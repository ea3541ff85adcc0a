"""Connected components using alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from statmill.storage.scratch import Materializer


def connected_components(input_edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return `node` and `component` (smallest reachable node id) for every node with a neighbour.

    `input_edges` must have two columns of non-null ids. The iteration count grows with the
    logarithm of the component size, and each iteration is materialized to truncate lineage. A
    node's neighbours are only aggregated to their minimum or joined with it, so no task has to
    hold a large component.
    """
    edges = checkpoint(
        _canonicalize_edges(input_edges, *map(F.col, input_edges.columns))
    )
    while True:
        symmetric_edges = edges.union(edges.select("low", "high"))
        nodes = symmetric_edges.groupBy(F.col("high").alias("node")).agg(
            F.least(F.col("node"), F.min("low")).alias("component"),
            F.count("*").alias("degree"),
        )
        # At convergence, each component is a star: non-root nodes are adjacent only to the root.
        observation = Observation()
        n_unconverged = F.count_if(
            (F.col("component") < F.col("node")) & (F.col("degree") > 1)
        )
        nodes = checkpoint(
            nodes.observe(observation, n_unconverged.alias("unfinished"))
        ).drop("degree")
        if not observation.get["unfinished"]:
            return nodes
        # Large-star: replace each edge's lower endpoint with the minimum of its neighbourhood.
        large_star = edges.join(nodes, F.col("low") == F.col("node"))
        large_star = large_star.select("high", F.col("component").alias("low"))
        # Small-star: connect each higher endpoint and its lower neighbours to the smallest of them.
        min_neighbours = checkpoint(
            large_star.groupBy("high").agg(F.min("low").alias("least"))
        )
        endpoint = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = checkpoint(
            _canonicalize_edges(
                large_star.join(min_neighbours, "high"), endpoint, F.col("least")
            )
        )


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return edges.filter("high > low").distinct()
