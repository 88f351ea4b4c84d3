"""Connected components and PageRank using joins and aggregations, with lineage truncated via shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.numbers import sum_columns
from wardhouse.operators.frames import match, union_all
from wardhouse.session import written

_STEPS_PER_CHECK = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``src``-``dst`` edges with the minimum node id of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its minimum node. Long
    chains halve in length with each iteration, and adjacency lists are never collected.
    """
    oriented_edges = edges.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    oriented_edges = written(oriented_edges.where("high <> low").distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = written(_small_star(_large_star(oriented_edges)))
    return oriented_edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, or to the node itself if none is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return match(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = match(edges, _find_min_neighbours(edges), ["high"])
    return edges_with_min.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.where("is_high = 1 AND links > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over weighted ``src``, ``dst``, ``weight`` edges.

    Dangling nodes teleport uniformly, so the scores are proportional to the solution of
    ``mass = 1 + damping * inflow``. Any mass vector solves that equation exactly for some other per-node
    teleport term in place of the 1. Mass is monotonic in that term, so once the largest term exceeds the
    smallest by no more than the relative ``tolerance``, every score is guaranteed to be that close to its limit.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transition_weight = damping * F.col("weight") / F.col("outflow")
    transitions = written(
        match(edges, out_weights, ["src"]).select(
            "src", "dst", transition_weight.alias("share")
        )
    )
    teleport_masses = nodes.select("node", F.lit(1.0).alias("mass"))

    def compute_contributions(masses: DataFrame) -> DataFrame:
        edge_masses = match(
            transitions, masses.withColumnRenamed("node", "src"), ["src"]
        )
        return union_all(
            [
                teleport_masses,
                edge_masses.selectExpr("dst AS node", "mass * share AS mass"),
            ]
        )

    masses = nodes.select("node", F.lit(1 / (1 - damping)).alias("mass"))
    teleport_term = F.col("was") - F.col("mass") + 1
    while True:
        for _ in range(_STEPS_PER_CHECK - 1):
            masses = (
                compute_contributions(masses).groupBy("node").agg(*sum_columns("mass"))
            )
        last_iteration = union_all(
            [compute_contributions(masses), masses.withColumnRenamed("mass", "was")]
        )
        state = written(last_iteration.groupBy("node").agg(*sum_columns("mass", "was")))
        min_term, max_term, mean_term, total_mass = state.agg(
            F.min(teleport_term),
            F.max(teleport_term),
            F.avg(teleport_term),
            F.sum("was"),
        ).first()
        if total_mass is None or max_term <= min_term * (1 + tolerance):
            return state.select("node", (F.col("was") / total_mass).alias("score"))
        # Rescale the mean teleport term to 1 to remove the slowest-decaying error component.
        masses = state.select(
            "node", (1 + (F.col("mass") - 1) / mean_term).alias("mass")
        )
