"""Graph algorithms implemented as iterative joins. Each runs to convergence and stages intermediate results."""

from itertools import pairwise
from operator import itemgetter, mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns, total
from tillhouse.operators.joins import lookup
from tillhouse.storage import ScratchDir, stage

_CONVERGENCE_CHECK_INTERVAL = 8

# Column i holds each node's random-walk mass i steps after the last convergence check.
_WALKER_COLUMNS = [f"walkers_{step}" for step in range(_CONVERGENCE_CHECK_INTERVAL + 1)]


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges (`a`, `b`), return each `node` with the smallest node in its component as `root`.

    Root nodes have no output row. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), so even long chains converge in few
    iterations, and a node's neighbours are aggregated without being collected into a list.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        oriented_edges = edges.select(
            *alias_columns(high=F.greatest("a", "b"), low=F.least("a", "b"))
        )
        oriented_edges = scratch.stage(
            oriented_edges.filter(F.col("high") != F.col("low")).distinct()
        )
        while not _is_star_forest(oriented_edges):
            oriented_edges = scratch.stage(
                _small_star(scratch.stage(_large_star(oriented_edges)))
            )
        return stage(oriented_edges.toDF("node", "root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that endpoint's minimum neighbour, if it is smaller."""
    joined_df = lookup(
        edges, _get_min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, _get_min_neighbours(edges), ["high"])
        .select(*alias_columns(high=new_high, low=F.col("lowest")))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that is the `high` endpoint of an edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        *alias_columns(points=F.max("points"), link_ct=F.count("*"))
    )
    return nodes.filter((F.col("points") == 1) & (F.col("link_ct") > 1)).isEmpty()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute PageRank over distinct edges (`source`, `target`, `weight`).

    Returns `node`, `in_weight`, `out_weight` and `score`. Scores sum to 1, with an L1 error of at most
    `tolerance`. Uniform teleportation restarts the random walk, so a node's score is proportional to its
    expected visits when one walk starts at every node and stops at its first teleport. Counting those
    visits needs no global aggregation between steps.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        edges = scratch.stage(edges)
        nodes = scratch.stage(_compute_weighted_degrees(edges))
        moves = scratch.stage(_build_transition_probabilities(edges, nodes, damping))
        walk = nodes.select(
            "node", F.lit(0.0).alias("visits"), F.lit(1.0).alias(_WALKER_COLUMNS[0])
        )
        while True:
            for current_col, next_col in pairwise(_WALKER_COLUMNS):
                walk = _step(walk, moves, current_col, next_col)
            walk, total_visits, residual_norm = _extrapolate(scratch.stage(walk))
            if 2 * residual_norm <= tolerance * (1 - damping) * total_visits:
                scores = walk.select(
                    "node", (F.col("visits") / (total_visits or 1.0)).alias("score")
                )
                return stage(nodes.join(scores, "node"))


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        "weight", F.posexplode(F.array("source", "target")).alias("is_target", "node")
    )
    in_weight = F.col("weight") * F.col("is_target")
    return endpoints.groupBy("node").agg(
        *alias_columns(
            in_weight=F.sum(in_weight), out_weight=F.sum(F.col("weight") - in_weight)
        )
    )


def _build_transition_probabilities(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return damped transition probabilities, plus self-loops with a null `chance` that preserve each node's state."""
    out_edges = lookup(
        edges.withColumnRenamed("source", "node"), nodes, ["node"], "inner"
    )
    transitions = out_edges.select(
        "node",
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("chance"),
    )
    return transitions.unionByName(
        nodes.select("node", F.col("node").alias("target")), allowMissingColumns=True
    )


def _step(walk: DataFrame, moves: DataFrame, here: str, there: str) -> DataFrame:
    """Propagate the random-walk mass in column `here` by one step, and add the result as column `there`."""
    state_cols = (
        F.sum(F.when(F.col("chance").isNull(), F.col(name))).alias(name)
        for name in walk.drop("node").columns
    )
    by_target = lookup(moves, walk, ["node"], "inner").groupBy(
        F.col("target").alias("node")
    )
    return by_target.agg(*state_cols, total(F.col(here) * F.col("chance")).alias(there))


def _extrapolate(walk: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the next walk state, the sum of its `visits`, and the L1 norm of its residual.

    Standard iteration adds each step's mass to the visits with weight 1. Any other weights leave a known,
    possibly negative residual to propagate next. This fits the weights that minimise the residual (reduced rank
    extrapolation), and falls back to unit weights if they do better. Only aggregates are collected to the driver.
    """
    masses = [F.col(name) for name in _WALKER_COLUMNS]
    deltas = [current_mass - next_mass for current_mass, next_mass in pairwise(masses)]
    dot_products = walk.agg(
        *(total(delta * other) for delta in deltas for other in (*deltas, masses[0]))
    ).first()
    normal_equations = np.reshape(dot_products, (len(deltas), -1))
    fitted_weights = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=None
    )[0].tolist()

    def apply_weights(weights: list[float]) -> tuple[Column, Column]:
        return F.col("visits") + sum(map(mul, masses, weights)), masses[0] - sum(
            map(mul, deltas, weights)
        )

    candidates = [apply_weights(fitted_weights), apply_weights([1.0] * len(deltas))]
    totals = walk.agg(
        *(
            F.array(total(F.abs(residual)), total(visits))
            for visits, residual in candidates
        )
    ).first()
    (visits, residual), (residual_norm, total_visits) = min(
        zip(candidates, totals), key=itemgetter(1)
    )
    return (
        walk.select("node", visits.alias("visits"), residual.alias(_WALKER_COLUMNS[0])),
        total_visits,
        residual_norm,
    )
