"""Graph algorithms as repeated joins. Passes are written to scratch space to cut their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators.joins import (
    fits_broadcast,
    lookup_join,
    lookup_join_all,
    union_all,
)
from clickstar.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_and_count,
)

# Broadcast joins need no shuffle, so several hops can run in one iteration.
_HOPS_PER_PASS = 3
_CHECKPOINT_INTERVAL = 7


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph (`source`, `target`) as (`node`, `component`).

    The label is an arbitrary node in the component. Nodes with no edge to another node are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges nodes into
    local leaders, shrinking the graph by a constant factor. The number of iterations is
    logarithmic in component size, regardless of diameter.
    """
    checkpointer = IterationCheckpointer("components")
    graph, edge_count = checkpointer.materialize_and_count(
        _to_undirected(edges, "source", "target")
    )
    contractions = []
    while edge_count:
        leaders = materialize(
            _find_local_leaders(graph, seed=len(contractions)), "leaders"
        )
        contractions.append(leaders)
        lookups = [
            (leaders.toDF(endpoint, f"new_{endpoint}"), [endpoint])
            for endpoint in ("source", "target")
        ]
        contracted = _to_undirected(
            lookup_join_all(graph, lookups), "new_source", "new_target"
        )
        graph, edge_count = checkpointer.materialize_and_count(contracted)

    # Unwind the contractions in reverse order. If there are none, the empty graph provides the schema.
    labels = contractions.pop() if contractions else graph
    for leaders in reversed(contractions):
        joined = lookup_join(leaders, labels.toDF("leader", "component"), ["leader"])
        label = F.coalesce("component", "leader").alias("component")
        labels = checkpointer.materialize(joined.select("node", label))
    return labels.toDF("node", "component")


def find_tree_roots(edges: DataFrame) -> DataFrame:
    """Resolve acyclic (`node`, `parent`) edges to their roots, as (`node`, `root`, `depth`).

    Uses pointer jumping: each iteration multiplies the distance a pointer covers, and only
    pointers that have not reached a root are advanced in the next iteration.
    """
    pending = edges.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).alias("depth"),
        F.lit(False).alias("done"),
    )
    resolved: list[DataFrame] = []
    pending_count = None
    while pending_count != 0:
        next_hops = union_all([pending, *resolved]).toDF(
            "root", "_root", "_depth", "_done"
        )
        for _ in range(_HOPS_PER_PASS if fits_broadcast(next_hops) else 1):
            pending = lookup_join(pending, next_hops, ["root"]).select(
                "node",
                F.coalesce("_root", "root").alias("root"),
                (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
                F.coalesce("_done", F.lit(True)).alias("done"),
            )
        pointers, pending_count = materialize_and_count(
            pending, "pointers", where=~F.col("done")
        )
        resolved.append(pointers.filter("done"))
        pending = pointers.filter(~F.col("done"))
    return union_all(resolved).drop("done")


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank (`node`, `score`) from (`source`, `target`, `weight`) edges.

    Rank mass distributed uniformly by teleportation and dangling nodes is held in a virtual
    pool node with a null ID. Each iteration is then one join and one aggregation, and needs
    no global sum from the previous iteration.
    """
    nodes, node_count = materialize_and_count(nodes, "nodes")
    transitions = materialize(
        _build_transitions(nodes, edges, damping, node_count), "transitions"
    )
    can_broadcast = fits_broadcast(nodes)

    pool_id = F.lit(None).cast(nodes.schema["node"].dataType)
    single_row = nodes.sparkSession.range(1, numPartitions=1)
    ranks = single_row.select(pool_id.alias("node"), F.lit(1.0).alias("amount"))
    checkpointer = IterationCheckpointer("scores")
    for iteration in range(1, iterations + 1):
        source_ranks = F.broadcast(ranks) if can_broadcast else ranks
        ranks = (
            transitions.join(source_ranks, F.col("source").eqNullSafe(F.col("node")))
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("amount") * F.col("portion")).alias("amount"))
        )
        # Spark's skew join optimization handles hub nodes only if both sides are freshly shuffled.
        if (
            not can_broadcast
            or iteration % _CHECKPOINT_INTERVAL == 0
            or iteration == iterations
        ):
            ranks = checkpointer.materialize(ranks)

    pool_mass = ranks.filter(F.col("node").isNull()).select(F.sum("amount")).scalar()
    score = F.coalesce("amount", F.lit(0.0)) + pool_mass / node_count
    return nodes.join(ranks, "node", "left").select("node", score.alias("score"))


def _to_undirected(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    endpoints = (
        F.least(source_col, target_col).alias("source"),
        F.greatest(source_col, target_col).alias("target"),
    )
    return (
        edges.filter(F.col(source_col) != F.col(target_col))
        .select(*endpoints)
        .distinct()
    )


def _find_local_leaders(graph: DataFrame, seed: int) -> DataFrame:
    """Pick each node's leader by lowest hash within two hops, so stars contract in one iteration."""
    symmetric_edges = graph.union(graph.select("target", "source"))
    priorities = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("source", "target")
    ]
    one_hop = symmetric_edges.groupBy("target").agg(
        F.min(F.least(*priorities)).alias("best")
    )
    two_hop = lookup_join(symmetric_edges, one_hop, ["target"]).groupBy(
        F.col("source").alias("node")
    )
    return two_hop.agg(F.min("best")["leader"].alias("leader"))


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Build the transition probabilities (`portion`) from each node and the pool to each `target`."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edge_transitions = lookup_join(edges, out_weights, ["source"]).select(
        "source",
        "target",
        (F.col("weight") / F.col("total") * damping).alias("portion"),
    )
    teleport_prob = (
        F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping).alias("portion")
    )
    to_pool = (
        nodes.toDF("source")
        .join(out_weights, "source", "left")
        .select("source", teleport_prob)
    )
    from_nodes = union_all([edge_transitions, to_pool])
    # The pool's mass is shared equally by all nodes, so its transitions are the average of theirs.
    from_pool = from_nodes.groupBy("target").agg(
        (F.sum("portion") / node_count).alias("portion")
    )
    return union_all([from_nodes, from_pool])
