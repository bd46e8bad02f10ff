"""Weighted PageRank, iterated to convergence."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from paxledger.sources.scratch import MaterializedResult

_STEPS_PER_CHECKPOINT = 10
_STEP_PAIRS = list(
    itertools.combinations_with_replacement(range(_STEPS_PER_CHECKPOINT), 2)
)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from ``source``, ``target`` and ``weight`` columns.

    Ranks sum to 1, with an L1 error of at most ``tolerance``. Dangling nodes (no outgoing edges)
    distribute their rank uniformly, which is equivalent to solving
    ``score = 1 + damping * inflow`` and normalising.

    Plain iteration converges slowest on hub-and-spoke networks, where rank oscillates between hubs
    and spokes. To accelerate it, every few steps the scores are replaced by the linear combination
    of those iterates that minimises the residual (reduced rank extrapolation). Only the small
    matrix needed to solve for the weights is collected to the driver.
    """
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    share = damping * F.col("weight") / F.col("outflow")
    transitions = edges.join(outflow, "source").select(
        "source", "target", share.alias("share")
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("source")
    ).distinct()
    # Self-loops with a null share carry each node's score history into the next iteration.
    self_loops = nodes.withColumn("target", F.col("source"))
    graph = MaterializedResult(
        transitions.unionByName(self_loops, allowMissingColumns=True)
    )

    scores = graph.rows.filter(F.col("share").isNull()).select(
        "source", F.lit(1.0).alias("score")
    )
    if graph.rows.isEmpty():
        return scores.toDF("node", "rank")

    metrics = _convergence_metrics()
    history = MaterializedResult(_iterate(scores, graph.rows))
    while True:
        weights, total, residual = _solve_extrapolation_weights(
            history.rows.agg(*metrics).first()
        )
        score = sum(
            F.col("scores")[i + 1] * float(weight) for i, weight in enumerate(weights)
        )
        scores = history.rows.select("source", score.alias("score"))
        if 2 * residual * damping / (1 - damping) <= tolerance * total:
            graph.release()
            return scores.select("source", F.col("score") / total).toDF("node", "rank")
        history = history.replaced_by(_iterate(scores, graph.rows))


def _iterate(scores: DataFrame, graph: DataFrame) -> DataFrame:
    """Return a ``scores`` array per node: the initial score, then one per iteration."""
    inflow = F.coalesce(F.sum(F.col("share") * F.element_at("scores", -1)), F.lit(0.0))
    previous_scores = F.first(
        F.when(F.col("share").isNull(), F.col("scores")), ignorenulls=True
    )
    # Exact scores are at least 1, so clamping an extrapolated score can only reduce its error.
    history = scores.select(
        "source", F.array(F.greatest("score", F.lit(1.0))).alias("scores")
    )
    for _ in range(_STEPS_PER_CHECKPOINT):
        history = (
            history.join(graph, "source")
            .groupBy("target")
            .agg(F.array_append(previous_scores, 1 + inflow))
            .toDF("source", "scores")
        )
    return history


def _convergence_metrics() -> list[Column]:
    """Build aggregates for score totals, weighted inner products of deltas and the L1 residual."""
    delta = "(scores[{0} + 1] - scores[{0}])".format
    last = _STEPS_PER_CHECKPOINT
    metrics = {f"total_{step}": f"sum(scores[{step + 1}])" for step in range(last)}
    for i, j in _STEP_PAIRS:
        metrics[f"product_{i}_{j}"] = f"sum({delta(i)} * {delta(j)} / scores[{last}])"
    metrics["last_change"] = f"sum(abs{delta(last - 1)})"
    return [F.expr(f"{metric} AS {name}") for name, metric in metrics.items()]


def _solve_extrapolation_weights(metrics: Row) -> tuple[np.ndarray, float, float]:
    """Return the iterate weights, the extrapolated score total and a bound on the L1 residual."""
    totals = np.array(
        [metrics[f"total_{step}"] for step in range(_STEPS_PER_CHECKPOINT)]
    )
    best_weights = np.eye(_STEPS_PER_CHECKPOINT)[-1]
    residual = metrics["last_change"]
    gram_matrix = np.empty((_STEPS_PER_CHECKPOINT, _STEPS_PER_CHECKPOINT))
    for i, j in _STEP_PAIRS:
        gram_matrix[i, j] = gram_matrix[j, i] = metrics[f"product_{i}_{j}"]
    if residual > 0:
        # Ridge regularisation absorbs rounding error and keeps the matrix non-singular.
        gram_matrix += 1e-13 * np.diag(gram_matrix.diagonal())
        weights = np.linalg.solve(gram_matrix, np.ones(_STEPS_PER_CHECKPOINT))
        weights /= weights.sum()
        bound = np.sqrt(abs(weights @ gram_matrix @ weights) * totals[-1])
        # Extrapolate only if it provably lowers the residual, so convergence stays guaranteed.
        if bound < residual:
            best_weights, residual = weights, bound
    return best_weights, float(best_weights @ totals), float(residual)
