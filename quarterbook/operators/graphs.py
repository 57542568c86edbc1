"""Graph algorithms as iterative joins. Each iteration is materialized to truncate lineage and limit recomputation."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.operators.columns import union_all
from quarterbook.operators.joins import Lookup, lookup_join
from quarterbook.session import checkpoint, materialize_observed

# Depths are reported as INT. Longer paths only arise from cycles that are unreachable from any root.
_MAX_PATH_LENGTH = 2**31 - 1


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``edges(a, b)`` with the smallest node in its component.

    Returns ``(node, component)``; self-loops are ignored. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): every node merges into the node with the smallest hash among itself and its neighbours. The
    graph shrinks by a constant factor per iteration, so a chain of n nodes needs O(log n) iterations. The first
    iteration compares node ids instead of hashes, which immediately resolves stars centred on their smallest node.
    """
    merge_history = []
    edges, metrics = materialize_observed(_normalize_edges(edges), edges=F.count("*"))
    while metrics["edges"]:
        merges = Lookup(_choose_merge_targets(edges, seed=len(merge_history)), "node")
        merge_history.append(merges.table)
        contracted = _relabel_endpoint(
            _relabel_endpoint(edges, merges, "a"), merges, "b"
        )
        edges, metrics = materialize_observed(
            _normalize_edges(contracted), edges=F.count("*")
        )

    if not merge_history:
        return edges.toDF("node", "component")

    # Propagate labels from merge targets in reverse order, so the joins start small and grow with the graph.
    labels = merge_history.pop()
    for merges in reversed(merge_history):
        joined = lookup_join(
            merges, labels.toDF("into", "label"), "into", "left", spread_by="node"
        )
        labels = joined.select("node", F.coalesce("label", "into").alias("into"))
    component_ids = labels.groupBy("into").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, "into", "inner", spread_by="node").select(
        "node", "component"
    )


def nearest_roots(edges: DataFrame) -> DataFrame:
    """Find each node's nearest root and its distance in edges, breaking ties by smallest root.

    ``edges(source, target, from_root)`` are directed, and roots must have no incoming edges. Returns
    ``(node, depth, root)`` for the nodes reachable from a root.

    The state is a set of paths from ``via`` to ``node`` of length ``hops``. Once a node's path is settled,
    it is prepended to the paths that start at that node. Path lengths double per iteration along trees and
    chains, so a folder tree of depth d needs O(log d) iterations, and no graph needs more than d.
    """
    direct_paths = edges.filter("source <> target").selectExpr(
        "target AS node", "source AS via", "1L AS hops", "from_root"
    )
    paths = checkpoint(direct_paths)
    for iteration in count(1):
        paths, metrics = materialize_observed(
            _extend_paths(paths, iteration),
            newly_rooted=F.count_if("newly_rooted"),
            still_open=F.expr("count_if(NOT from_root)"),
        )
        if not metrics["newly_rooted"] or not metrics["still_open"]:
            break
    shortest_paths = (
        paths.filter("from_root")
        .groupBy("node")
        .agg(F.expr("min(struct(hops, via)) AS best"))
    )
    return shortest_paths.selectExpr(
        "node", "int(best.hops) AS depth", "best.via AS root"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's merge target from itself and its neighbours, returning ``(node, into)``."""
    candidates = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, choice)")
    merge_target = (
        F.min_by("choice", F.xxhash64("choice", F.lit(seed)))
        if seed
        else F.min("choice")
    )
    return candidates.groupBy("node").agg(merge_target.alias("into"))


def _relabel_endpoint(edges: DataFrame, merges: Lookup, endpoint_col: str) -> DataFrame:
    """Replace one endpoint of each edge with its merge target."""
    joined = merges.join_to(
        edges.withColumn("node", F.col(endpoint_col)), "inner", spread_by=["a", "b"]
    )
    return joined.withColumn(endpoint_col, F.col("into")).select("a", "b")


def _extend_paths(paths: DataFrame, iteration: int) -> DataFrame:
    """Keep each resolved node's final path, and prepend the settled path of ``via`` to each unresolved path."""
    settled = Lookup(_settled_paths(paths, iteration), "node")
    resolved = settled.table.filter("settled_from_root").toDF(
        "node", "via", "hops", "from_root"
    )
    unresolved = settled.join_to(
        paths, "left_anti", spread_by="via", condition=F.col("settled_from_root")
    )
    keyed_by_via = unresolved.selectExpr(
        "node AS target", "via AS node", "hops", "from_root"
    )
    extended = (
        settled.join_to(keyed_by_via, "left", spread_by="target")
        .selectExpr(
            "target AS node",
            "coalesce(settled_via, node) AS via",
            "hops + coalesce(settled_hops, 0) AS hops",
            "coalesce(settled_from_root, from_root) AS from_root",
        )
        .filter(f"node <> via AND hops <= {_MAX_PATH_LENGTH}")
    )
    return union_all(extended.withColumn("newly_rooted", F.col("from_root")), resolved)


def _settled_paths(paths: DataFrame, iteration: int) -> DataFrame:
    """Return the settled path of each node that has one.

    The best path from a root is settled if no open (not yet rooted) path can beat it, or if it has at most
    ``iteration`` hops, since all paths that short are already known. An open path is settled if it goes through
    the node's only predecessor.
    """
    summary = paths.groupBy("node").agg(
        F.expr("min(struct(hops, via)) FILTER (WHERE from_root) AS rooted"),
        F.expr("min(struct(hops, via)) FILTER (WHERE NOT from_root) AS open"),
        F.expr("min(via) = max(via) AS one_way_in"),
    )
    return summary.filter(
        f"one_way_in OR open IS NULL OR rooted.hops <= greatest(open.hops, {iteration})"
    ).selectExpr(
        "node",
        "coalesce(rooted.via, open.via) AS settled_via",
        "coalesce(rooted.hops, open.hops) AS settled_hops",
        "rooted IS NOT NULL AS settled_from_root",
    )
