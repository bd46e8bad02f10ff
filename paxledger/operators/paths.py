"""Multi-source shortest paths using iterative joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxledger.sources.scratch import MaterializedResult

_STEPS_PER_CHECKPOINT = 5


def propagate_min_labels(
    start_nodes: DataFrame, edges: DataFrame, extend: Callable[[Column], Column]
) -> DataFrame:
    """Return the minimum ``label`` for each reachable ``node``, omitting unreachable nodes.

    ``start_nodes`` has ``node`` and ``label`` columns; ``edges`` has ``source`` and ``target``.
    ``extend`` maps the source's label to a candidate label for the target, using any edge column,
    or to null if the edge cannot be traversed. It must never decrease a label and must be
    monotonic: a smaller input never gives a worse result. Hop counts, distances and arrival times
    all qualify.

    Uses Bellman-Ford, iterating until no label improves, with no limit on path length.
    """
    labels = MaterializedResult(
        start_nodes.groupBy("node").agg(F.min("label").alias("label"))
    )
    # Self-loops carry each node's label into the next iteration. Each iteration then references
    # the previous one only once, so several fit into a single query plan.
    nodes = edges.select("target").union(labels.rows.select("node")).distinct()
    self_loops = nodes.withColumns({"source": F.col("target"), "is_loop": F.lit(True)})
    graph = MaterializedResult(edges.unionByName(self_loops, allowMissingColumns=True))

    previous_label = F.when(F.col("is_loop"), F.col("label"))
    candidate_label = previous_label.otherwise(extend(F.col("label")))
    has_improved = ~F.col("label").eqNullSafe(F.col("previous"))
    while True:
        df = labels.rows
        for _ in range(_STEPS_PER_CHECKPOINT):
            df = (
                df.select(F.col("node").alias("source"), "label")
                .join(graph.rows, "source")
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.min(candidate_label).alias("label"),
                    F.min(previous_label).alias("previous"),
                )
                .filter(F.col("label").isNotNull())
            )
        labels = labels.replaced_by(df)
        if labels.rows.filter(has_improved).isEmpty():
            graph.release()
            return labels.rows.select("node", "label")
