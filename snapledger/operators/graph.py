"""Connected components and PageRank on an undirected graph, given as distinct edges (a, b)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from snapledger.operators.joins import skew_aware_join
from snapledger.session import shuffle_partitions
from snapledger.workspace import Written, materialize, write_intermediate

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node with an edge; a component's id is its minimum node.

    Alternates large-star and small-star steps until every component is a star. The iteration count
    is logarithmic in the length of the longest path (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). Duplicate edges are allowed. Each iteration's intermediate files
    are deleted once the next is written.
    """
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    current = write_intermediate(ordered)
    while True:
        nodes = write_intermediate(
            _find_min_neighbours(_symmetrize_edges(current.rows))
        )
        component = least("a", "lowest")
        not_converged = (col("lowest") < col("a")) & (col("lowest") < col("highest"))
        if nodes.rows.filter(not_converged).isEmpty():
            current.release()
            return nodes.rows.select(
                col("a").alias("node"), component.alias("component")
            )
        joined = skew_aware_join(current.rows, nodes, ["a"], "degree", spread_by=["b"])
        large_star = joined.select(col("b").alias("a"), component.alias("b"))
        targets = write_intermediate(_find_min_neighbours(large_star))
        previous = current
        current = write_intermediate(_link_to_min_neighbour(large_star, targets))
        for intermediate in (previous, nodes, targets):
            intermediate.release()


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    arcs_per_shard: int = 10_000,
) -> DataFrame:
    """Return (node, links, score) for each node with an edge after exactly `iterations` updates."""
    arcs = _symmetrize_edges(materialize(edges))
    degrees = write_intermediate(arcs.groupBy("a").agg(count("*").alias("links")))
    node_count, max_degree = degrees.rows.agg(count("*"), F.max("links")).first()
    uniform_score = 1 / max(node_count, 1)

    # Shard the arcs of high-degree nodes and replicate their scores to each shard. Without such
    # nodes, scores and arcs are already co-partitioned, saving one of two shuffles per iteration.
    num_shards = ceil(col("links") / arcs_per_shard)
    join_keys = ["a", "shard"] if node_count and max_degree > arcs_per_shard else ["a"]
    sharded = (
        skew_aware_join(arcs, degrees, ["a"], weight="links")
        .withColumn("shard", pmod(xxhash64("b"), num_shards))
        .select(*join_keys, "b")
        .repartition(shuffle_partitions(edges.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    contribution_cols = [
        "a",
        explode(sequence(lit(0), num_shards - 1)).alias("shard"),
        (col("score") / col("links")).alias("share"),
    ]
    new_score = F.sum("share") * damping + (1 - damping) * uniform_score

    scores = degrees.rows.withColumn("score", lit(uniform_score))
    try:
        # Populate the cache so the optimizer can see its partitioning and sort order.
        sharded.count()
        for iteration in range(1, iterations + 1):
            contributions = scores.select(*contribution_cols).join(
                sharded.hint("merge"), join_keys
            )
            scores = contributions.groupBy(col("b").alias("a")).agg(
                count("*").alias("links"), new_score.alias("score")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        sharded.unpersist()
    return scores.withColumnRenamed("a", "node")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select("b", "a"))


def _find_min_neighbours(arcs: DataFrame) -> DataFrame:
    bounds = F.min("b").alias("lowest"), F.max("b").alias("highest")
    return arcs.groupBy("a").agg(*bounds, count("*").alias("degree"))


def _link_to_min_neighbour(arcs: DataFrame, min_neighbours: Written) -> DataFrame:
    """Link each node and its targets to its minimum target (the small-star step).

    `arcs` must point from higher to lower nodes.
    """
    joined = skew_aware_join(arcs, min_neighbours, ["a"], "degree", spread_by=["b"])
    endpoint = when(col("b") == col("lowest"), col("a")).otherwise(col("b"))
    return joined.select(col("lowest").alias("a"), endpoint.alias("b")).distinct()
