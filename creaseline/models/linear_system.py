"""Solve a large sparse linear system stored as node and edge DataFrames."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.errors import ConvergenceError
from creaseline.runtime.scratch import IterationCheckpoint, materialize

STEPS_PER_CYCLE = 8
MOST_CYCLES = 200
LINKS_PER_SHARD = 200_000


def _get_search_directions(stride: int) -> dict[str, str]:
    """Map each search direction's SQL expression to the amount it subtracts from ``step0``."""
    step_cols = [f"step{n}" for n in range(STEPS_PER_CYCLE + 1)]
    directions = {
        f"({' + '.join(step_cols[n : n + stride])})": f"({step_cols[n]} - {step_cols[n + stride]})"
        for n in range(0, STEPS_PER_CYCLE, stride)
    }
    return directions | {"last_move": "last_effect"}


def _start(nodes: DataFrame, hubs: DataFrame) -> DataFrame:
    """Initialise every value to 0, so the first correction, ``step0``, is constant / diagonal."""
    return nodes.join(hubs, F.expr("node = hub"), "left").selectExpr(
        "node",
        "coalesce(shards, 1) AS shards",
        "double(diagonal) AS diagonal",
        "0D AS value",
        "0D AS last_move",
        "0D AS last_effect",
        "constant / double(diagonal) AS step0",
    )


def _build_adjacency_lists(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Build one adjacency list per source node, or one per shard for high-degree nodes (hubs)."""
    return (
        links.join(hubs, F.expr("source = hub"), "left")
        .groupBy("source", F.expr("pmod(hash(target), coalesce(shards, 1)) AS shard"))
        .agg(F.expr("collect_list((target, double(weight) AS weight)) AS links"))
    )


def _propagate_correction(
    state: DataFrame, adjacency: DataFrame, step: int
) -> DataFrame:
    """Run one Jacobi step by sending each node's latest non-zero correction along its edges.

    A self-loop on each node carries its existing columns forward, so ``state`` is referenced only
    once and the query plan grows linearly with the number of steps.
    """
    agg_exprs = {
        name: f"max(if(weight IS NULL, {name}, NULL))" for name in state.columns[1:]
    }
    agg_exprs[f"step{step}"] = (
        f"coalesce(sum(weight * step{step - 1}), 0) / {agg_exprs['diagonal']}"
    )
    fields = ", ".join(f"{expr} AS {name}" for name, expr in agg_exprs.items())
    self_loop = "array((node AS target, double(NULL) AS weight))"
    out_edges = f"if(step{step - 1} != 0 AND links IS NOT NULL, concat({self_loop}, links), {self_loop})"
    return (
        state.selectExpr("*", "explode(sequence(0, shards - 1)) AS copy")
        .join(adjacency, F.expr("node = source AND copy = shard"), "left")
        .selectExpr(*state.columns, f"inline({out_edges})")
        .groupBy("target")
        .agg(F.expr(f"({fields}) AS state"))
        .selectExpr("target AS node", "state.*")
    )


def _compute_inner_products(state: DataFrame, columns: Sequence[str]) -> np.ndarray:
    upper = np.triu_indices(len(columns))
    sum_exprs = ", ".join(
        f"sum(diagonal * {columns[i]} * {columns[j]})" for i, j in zip(*upper)
    )
    gram = np.zeros((len(columns), len(columns)))
    gram[upper] = gram[upper[::-1]] = state.selectExpr(f"array({sum_exprs})").first()[0]
    return gram


def _best_mix(state: DataFrame, stride: int) -> np.ndarray:
    """Return the search direction coefficients that minimise the residual."""
    gram = _compute_inner_products(
        state, ["step0", *_get_search_directions(stride).values()]
    )
    residual_sq = gram[0, 0]
    rhs = gram[0, 1:]
    normal_matrix = gram[1:, 1:]
    scale = np.sqrt(np.where(normal_matrix.diagonal() > 0, normal_matrix.diagonal(), 1))
    coeffs = (
        np.linalg.lstsq(
            normal_matrix / np.outer(scale, scale), rhs / scale, rcond=1e-13
        )[0]
        / scale
    )
    # Restarted minimal-residual methods can stall. Fall back to Jacobi, which is slower but can't.
    has_stalled = coeffs @ rhs < 0.01 * residual_sq
    return np.append(np.ones(len(coeffs) - 1), 0) if has_stalled else coeffs


def _apply_update(state: DataFrame, coeffs: np.ndarray, stride: int) -> DataFrame:
    def weighted_sum(terms: Iterable[str]) -> str:
        return " + ".join(
            f"{coeff!r}D * {term}" for coeff, term in zip(coeffs.tolist(), terms)
        )

    directions = _get_search_directions(stride)
    return state.selectExpr(
        "node",
        "shards",
        "diagonal",
        f"value + {weighted_sum(directions)} AS value",
        f"{weighted_sum(directions)} AS last_move",
        f"{weighted_sum(directions.values())} AS last_effect",
        f"step0 - ({weighted_sum(directions.values())}) AS step0",
    )


def solve(
    nodes: DataFrame,
    links: DataFrame,
    tolerance: float,
    shard_size: int = LINKS_PER_SHARD,
    two_sided: bool = False,
) -> DataFrame:
    """Solve for each ``node``'s ``value`` so that every equation holds to within ``tolerance``::

        diagonal * value = constant + sum(weight * value of source, over links with this target)

    ``nodes`` has columns ``node, diagonal, constant`` and ``links`` has ``source, target, weight``.
    The system must be diagonally dominant, by rows or by columns.

    Each cycle chains several Jacobi steps in one Spark job and checkpoints them to shared storage.
    It then applies the linear combination of those steps and the previous cycle's update that
    minimises the residual. This is LGMRES (Baker, Jessup and Manteuffel, 2005). Only a few dozen
    inner products are collected to the driver.

    Set ``two_sided`` if the graph is bipartite and all constants on one side are 0. Steps are then
    combined in pairs, one in each direction. This keeps that side's equations satisfied, so each
    step uses only half of the edges.
    """
    stride = 2 if two_sided else 1
    hubs = (
        links.groupBy(F.col("source").alias("hub"))
        .agg(F.expr(f"int(ceil(count(*) / {shard_size})) AS shards"))
        .where("shards > 1")
    )
    state = _start(nodes, hubs)
    adjacency = materialize(_build_adjacency_lists(links, hubs), "routes")
    checkpoint = IterationCheckpoint(nodes.sparkSession, "solver")
    for _ in range(MOST_CYCLES):
        max_residual = state.selectExpr("max(abs(diagonal * step0))").first()[0]
        if max_residual is None or max_residual <= tolerance:
            return state.select("node", "value")
        for step in range(1, STEPS_PER_CYCLE + 1):
            state = _propagate_correction(state, adjacency, step)
        state = checkpoint.advance(state)
        state = _apply_update(state, _best_mix(state, stride), stride)
    raise ConvergenceError(
        f"An equation is still off by {max_residual:g} after {MOST_CYCLES} cycles."
    )
