"""Community detection on weighted graphs by greedy modularity optimization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxledger.operators.paths import propagate_min_labels
from paxledger.sources.scratch import MaterializedResult


def detect_communities(edges: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community``, labelled by its smallest member.

    ``edges`` has ``source``, ``target`` and ``weight`` columns and no self-loops; weights in both
    directions are summed. Each node starts in the community of its highest-weight neighbour.
    Communities are then merged and nodes moved until no change improves modularity by more than
    ``min_gain`` and every community is connected. Changes within an iteration affect disjoint
    communities, so their gains are additive. Modularity is bounded, so the loop terminates.
    """
    directions = F.array(
        F.struct("source", "target"),
        F.struct(F.col("target").alias("source"), F.col("source").alias("target")),
    )
    symmetric_edges = edges.select(F.inline(directions), "weight")
    graph = MaterializedResult(
        symmetric_edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    (total_weight,) = graph.rows.agg(F.sum("weight").cast("double")).first()
    top_neighbour = F.min(F.struct(-F.col("weight"), "target"))["target"]
    nodes = graph.rows.groupBy("source").agg(
        F.sum("weight").alias("degree"), top_neighbour.alias("target")
    )
    degrees = nodes.select(F.col("source").alias("node"), "degree")
    members = MaterializedResult(
        _assign_components(degrees, nodes.select(F.inline(directions)))
    )

    may_be_disconnected = False
    while total_weight:
        proposals = _propose_moves(graph.rows, members.rows, total_weight)
        changes = MaterializedResult(
            _select_non_conflicting_moves(proposals.filter(F.col("gain") > min_gain))
        )
        num_changes, num_node_moves = changes.rows.agg(
            F.count("*"), F.count("mover")
        ).first()
        if num_changes:
            members = members.replaced_by(_apply_moves(members.rows, changes.rows))
            may_be_disconnected |= num_node_moves > 0
        elif may_be_disconnected:
            # Moving a node can disconnect its old community. Splitting that into connected
            # components never lowers modularity, and may enable further gains.
            internal_edges = _join_memberships(graph.rows, members.rows).filter(
                F.col("community") == F.col("into")
            )
            members = members.replaced_by(_assign_components(degrees, internal_edges))
            may_be_disconnected = False
        else:
            break
        changes.release()
    graph.release()

    labels = members.rows.groupBy("community").agg(F.min("node").alias("name"))
    labelled = members.rows.join(labels, "community")
    return labelled.select("node", "degree", F.col("name").alias("community"))


def _assign_components(degrees: DataFrame, edges: DataFrame) -> DataFrame:
    """Set each node's ``community`` to the smallest node in its connected component."""
    initial_labels = degrees.select("node", F.col("node").alias("label"))
    components = propagate_min_labels(
        initial_labels, edges.select("source", "target"), extend=lambda label: label
    )
    return degrees.join(components.withColumnRenamed("label", "community"), "node")


def _join_memberships(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Add the source's ``degree`` and ``community``, and the target's community as ``into``."""
    targets = members.select(
        F.col("node").alias("target"), F.col("community").alias("into")
    )
    return edges.join(members.withColumnRenamed("node", "source"), "source").join(
        targets, "target"
    )


def _propose_moves(
    edges: DataFrame, members: DataFrame, total_weight: float
) -> DataFrame:
    """Compute the modularity ``gain`` of moving node ``mover`` to the adjacent community ``into``.

    A null ``mover`` means merging the whole ``community``. Moves to a new singleton community are
    never proposed, because some adjacent community always has a higher gain.
    """
    volumes = members.groupBy("community").agg(
        (F.sum("degree") / total_weight).alias("volume")
    )
    weights = (
        _join_memberships(edges, members)
        .withColumn("mover", F.explode(F.array("source", F.lit(None))))
        .groupBy("mover", "community", "into")
        .agg((F.sum("weight") / total_weight).alias("tie"))
        .join(volumes, "community")
        .join(volumes.toDF("into", "volume_into"), "into")
    )
    # Each window partition has one row per adjacent community, including the mover's own.
    mover_window = Window.partitionBy("mover", "community")
    is_internal = F.col("community") == F.col("into")
    mover_volume = F.sum("tie").over(mover_window)
    internal_weight = F.sum(F.when(is_internal, F.col("tie")).otherwise(0.0)).over(
        mover_window
    )

    def modularity_delta(weight: Column, volume: Column) -> Column:
        return 2 * (weight - mover_volume * volume)

    removal_cost = F.when(
        F.col("mover").isNotNull(),
        modularity_delta(internal_weight, F.col("volume") - mover_volume),
    )
    gain = modularity_delta(
        F.col("tie"), F.col("volume_into")
    ) - removal_cost.otherwise(0.0)
    # Round so that floating-point summation order does not break ties between equal gains.
    proposals = weights.select(
        "mover", "community", "into", F.round(gain, 12).alias("gain")
    )
    return proposals.filter(~is_internal)


def _select_non_conflicting_moves(proposals: DataFrame) -> DataFrame:
    """Keep proposals with the highest gain for both their source and target communities."""
    return (
        proposals.withColumn("touched", F.explode(F.array("community", "into")))
        .groupBy("touched")
        .agg(F.max(F.struct("gain", "mover", "community", "into")).alias("best"))
        .groupBy("best")
        .count()
        .filter(F.col("count") == 2)
        .select("best.*")
    )


def _apply_moves(members: DataFrame, changes: DataFrame) -> DataFrame:
    should_move = F.col("mover").isNull() | (F.col("mover") == F.col("node"))
    community = F.coalesce(F.when(should_move, F.col("into")), "community")
    joined = members.join(changes, "community", "left")
    return joined.select("node", "degree", community.alias("community"))
