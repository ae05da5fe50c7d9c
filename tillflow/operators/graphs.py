"""Graph algorithms built on iterative joins. Lineage is truncated by writing tables to the shared scratch space."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tillflow.operators.columns import cached
from tillflow.sources.scratch import Scratch, materialize

_PASSES_PER_TABLE = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the undirected edges ``(a, b)``, labelling each component by its minimum node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so the number of iterations
    grows with the logarithm of a component's size rather than with its diameter.
    """
    with Scratch(edges.sparkSession) as scratch:
        links = edges.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
        links = scratch.keep(links.filter(col("high") != col("low")).distinct())
        while not _is_star_forest(links):
            links = scratch.keep(
                _small_star(scratch.keep(_large_star(links, scratch)), scratch)
            )
        members = links.select(
            explode(array("high", "low")).alias("node"), col("low").alias("component")
        )
        return materialize(members.distinct())


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    min_neighbours = scratch.keep(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))
    )
    joined = edges.join(min_neighbours, col("low") == col("node"), "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = scratch.keep(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    leaf = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(leaf.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank ``(node, score)`` for distinct ``nodes`` and directed edges ``(source, target, share)``.

    Each source's shares must sum to 1, and ``nodes`` must flag dangling nodes (no outgoing edges) as ``dead_end``.
    The random walk follows an edge with probability ``damping``; otherwise, or from a dangling node, it teleports
    to a random node. Scores sum to 1 and are within ``tolerance`` of the limit in L1 distance.

    Uses power iteration. Edges are partitioned and sorted once, so each iteration shuffles only the partial
    sums per target. Scores are materialized and checked for convergence every few iterations.
    """
    node_count, dangling_count = nodes.agg(count("*"), count_if("dead_end")).first()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("score"))

    # Zero-weight self-loops retain nodes with no incoming edges and carry node attributes between iterations.
    self_loops = nodes.select(
        col("node").alias("source"),
        col("node").alias("target"),
        lit(0.0).alias("share"),
    )
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges_by_source = (
        edges.unionByName(self_loops)
        .repartition(num_partitions, "source")
        .sortWithinPartitions("source")
    )
    contraction = damping**_PASSES_PER_TABLE
    with Scratch(nodes.sparkSession) as scratch, cached(edges_by_source):
        scores = nodes.select("node", "dead_end", lit(1.0).alias("score"))
        total_mass, dangling_mass = node_count, dangling_count
        while True:
            # Teleportation adds 1 per node. Rescale so that mass lost equals mass added, which speeds up convergence.
            scaled = col("score") * (
                node_count / ((1 - damping) * total_mass + damping * dangling_mass)
            )
            scores = scores.withColumns({"score": scaled, "before": scaled})
            for _ in range(_PASSES_PER_TABLE):
                scores = _propagate_scores(scores, edges_by_source, damping)
            scores = scratch.keep(scores)
            total_mass, dangling_mass, l1_delta = scores.agg(
                F.sum("score"),
                F.sum(when(col("dead_end"), col("score")).otherwise(0.0)),
                F.sum(F.abs(col("score") - col("before"))),
            ).first()
            if 2 * l1_delta * contraction / (1 - contraction) <= tolerance * total_mass:
                return materialize(
                    scores.select("node", (col("score") / total_mass).alias("score"))
                )


def _propagate_scores(scores: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    incoming = edges.join(scores.withColumnRenamed("node", "source"), "source").groupBy(
        col("target").alias("node")
    )
    is_self_loop = col("source") == col("target")
    return incoming.agg(
        (1 + damping * F.sum(col("score") * col("share"))).alias("score"),
        *[
            F.max(when(is_self_loop, col(name))).alias(name)
            for name in ("dead_end", "before")
        ],
    )
