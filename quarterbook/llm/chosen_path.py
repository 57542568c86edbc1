"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is routed through several independent trees. A node samples MinHash tokens using its own hash and partitions
its sets by their values, so similar sets tend to share a child. Small nodes are compared exhaustively. Only
connected components are needed, not all similar pairs, so a node is pruned once its sets are known to be connected.
This keeps the cost linear for large clusters of near-duplicates. Pairs just below the threshold stay unresolved in
every tree, so their leaves are pooled and compared once.

This module uses only ids and signatures. It outputs ``cells``: bounded groups of sets for one task to compare.
"""

from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.shingles import MINWISE_TOKENS, TOKEN_BYTES
from quarterbook.operators.columns import union_all
from quarterbook.operators.joins import Lookup
from quarterbook.session import materialize

_BRANCHING_FACTOR = 2
_MAX_TOKENS_PER_STEP = 8
# If a child retains more than this fraction of its parent's unresolved pairs, its sets are too similar to be
# worth splitting further.
_DENSE_SHARE = 1 / 3


@dataclass(frozen=True)
class ForestConfig:
    """Tree parameters for a given similarity threshold.

    A pair at the threshold shares a node at ``max_depth`` with probability ``recall``; most paths end at a much
    shallower depth, where recall is higher. Nodes with up to ``small_node`` sets are not split. A chunk is limited
    to roughly ``chunk_sets`` sets and ``chunk_bytes`` of text, and a cell contains one or two chunks.
    """

    min_percent: int = 80
    recall: float = 0.999
    max_depth: int = 4
    small_node: int = 128
    chunk_sets: int = 1024
    chunk_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if not (50 <= self.min_percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 50 to 100 percent, and the recall between 0 and 1."
            )

    @property
    def tokens_per_step(self) -> int:
        """The largest token count for which a pair at the threshold is expected to share at least one child."""
        survives = (
            _BRANCHING_FACTOR * (self.min_percent / 100) ** n >= 1
            for n in range(1, _MAX_TOKENS_PER_STEP + 1)
        )
        return sum(survives)

    @property
    def trees(self) -> int:
        """The number of trees needed for ``recall``, from the extinction probability of a pair's branching process."""
        collision_prob = (self.min_percent / 100) ** self.tokens_per_step
        extinction_prob = 0.0
        for _ in range(self.max_depth):
            extinction_prob = (
                1 - collision_prob * (1 - extinction_prob)
            ) ** _BRANCHING_FACTOR
        return (
            ceil(log(1 - self.recall) / log(extinction_prob)) if extinction_prob else 1
        )


def build_initial_nodes(sets: DataFrame, config: ForestConfig) -> DataFrame:
    """Split ``sets(set_id, bytes, signature)`` at each root and keep the nodes with at least two sets.

    Returns ``node, set_id, bytes`` and ``pivot``, the smallest set id in the node.
    """
    roots = sets.withColumn(
        "node", F.explode(F.sequence(F.lit(1), F.lit(config.trees)))
    )
    members = roots.select(_explode_children(config), "set_id", "bytes")
    nodes = (
        members.groupBy("node")
        .agg(F.min("set_id").alias("pivot"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return materialize(_join_summary(members, nodes.drop("size"), "node"))


def build_pivot_cells(members: DataFrame, config: ForestConfig) -> DataFrame:
    """Group each set with its most frequent pivot in a linear first pass, returning ``(cell, set_id)``.

    This connects most of a near-duplicate cluster, so the trees need not compare it again in each node. Large
    pivot groups are split into random chunks, and each set is assigned to two of them to link the chunks.
    """
    min_collisions = max(config.trees * _BRANCHING_FACTOR // 5, 1)
    collision_counts = (
        members.repartition("set_id").groupBy("set_id", "bytes", "pivot").count()
    )
    assignments = (
        collision_counts.filter(F.col("count") >= min_collisions)
        .groupBy("set_id", "bytes", F.expr("set_id = pivot AS leads"))
        .agg(F.expr("max_by(pivot, struct(count, -pivot)) AS pivot"))
    )
    assignments = materialize(assignments)
    group_sizes = assignments.groupBy("pivot").agg(
        F.count("*").alias("size"), F.sum("bytes").alias("all_bytes")
    )
    num_chunks = _num_chunks(F.col("size"), F.col("all_bytes"), config)
    chunk_counts = group_sizes.filter("size > 1").select(
        "pivot", num_chunks.alias("chunks")
    )
    cells = (
        F.xxhash64("pivot", F.pmod(F.xxhash64("set_id", F.lit(seed)), "chunks"))
        for seed in range(2)
    )
    cell = F.explode(F.array_distinct(F.array(*cells))).alias("cell")
    return _join_summary(assignments, chunk_counts, "pivot").select(cell, "set_id")


def build_leaf_cells(
    members: DataFrame, signatures: DataFrame, config: ForestConfig
) -> DataFrame:
    """Traverse the trees from ``members(node, set_id, bytes, label)``, returning ``(cell, set_id, label, leaves)``.

    Sets with the same label are already connected. Any other pair that shares a leaf also shares a cell. Only
    those pairs should be linked, so that the connected components do not depend on how the leaves were pooled.
    """
    members = members.withColumn("parent_pairs", F.lit(float("inf")))
    leaves = []
    for depth in range(1, config.max_depth + 1):
        can_split = (F.col("size") > config.small_node) & (
            F.col("open_pairs") <= _DENSE_SHARE * F.col("parent_pairs")
        )
        node_stats = _summarize_unresolved_nodes(members).withColumns(
            {
                "goes_on": can_split & (depth < config.max_depth),
                "leaf": _leaf_pool_key(depth, config),
            }
        )
        nodes = Lookup(
            node_stats.drop("parent_pairs", "pivot", "content"),
            "node",
            going_on=F.count_if("goes_on"),
        )
        leaves.append(_join_unsalted(members, nodes).filter("NOT goes_on"))
        if not nodes.measured["going_on"]:
            break
        to_split = _join_summary(
            members, nodes.table.filter("goes_on").select("node", "open_pairs"), "node"
        )
        if depth == 1:
            signatures = materialize(
                Lookup(to_split.select("set_id"), "set_id").sift(signatures)
            )
        parents = to_split.join(signatures, "set_id")
        members = materialize(
            parents.select(
                _explode_children(config),
                "set_id",
                "bytes",
                "label",
                F.col("open_pairs").alias("parent_pairs"),
            )
        )
    return _build_chunk_pairs(_pool_leaves(union_all(*leaves), config), config)


def _join_summary(df: DataFrame, summary: DataFrame, join_key: str) -> DataFrame:
    """Materialize and join the summary. Spark cannot optimize a skewed join if one side ends in an aggregate."""
    return df.join(materialize(summary), join_key)


def _join_unsalted(df: DataFrame, summary: Lookup) -> DataFrame:
    """Join without salting. Both sides are materialized, so Spark handles skewed keys automatically."""
    return summary.join_to(df, "inner", spread_by=None)


def _explode_children(config: ForestConfig) -> Column:
    """Explode each set into one row per child ``node``. A node's id is the hash of its full path."""

    def build_token_expr(branch: int, index: int) -> str:
        position = f"pmod(hash(node, {branch}, {index}), {MINWISE_TOKENS})"
        return f"substring(signature, {position} * {TOKEN_BYTES} + 1, {TOKEN_BYTES})"

    children = (
        f"xxhash64(node, {branch}, {', '.join(build_token_expr(branch, i) for i in range(config.tokens_per_step))})"
        for branch in range(_BRANCHING_FACTOR)
    )
    return F.expr(f"explode(array({', '.join(children)}))").alias("node")


def _summarize_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Compute the sizes, ``main`` label, ``pivot`` and ``content`` hash of each node with more than one label.

    A node's ``pool`` is the label of its pivot.
    """
    label_stats = members.groupBy("node", "parent_pairs", "label").agg(
        F.expr("count(*) AS size"),
        F.expr("sum(bytes) AS bytes"),
        F.expr("min(set_id) AS pivot"),
        F.expr("bit_xor(xxhash64(set_id)) AS content"),
    )
    node_stats = label_stats.groupBy("node", "parent_pairs").agg(
        F.expr("sum(size) AS size"),
        F.expr("sum(bytes) AS all_bytes"),
        F.expr("(pow(sum(size), 2) - sum(pow(size, 2))) / 2 AS open_pairs"),
        F.expr("max(struct(size, bytes, label)) AS main"),
        F.expr("min_by(label, pivot) AS pool"),
        F.expr("min(pivot) AS pivot"),
        F.expr("bit_xor(content) AS content"),
    )
    return node_stats.filter("size > main.size")


def _leaf_pool_key(depth: int, config: ForestConfig) -> Column:
    """Return the key under which leaves share cells, to avoid comparing the same sets in every tree.

    Leaves with identical content share a key, as do small depth-1 leaves with the same pivot. A set belongs to two
    depth-1 nodes per tree, so their union is still bounded.
    """
    is_small = (F.col("size") <= config.small_node) & (
        F.col("all_bytes") <= config.chunk_bytes // config.trees
    )
    return F.when(is_small & (depth == 1), F.xxhash64("pivot")).otherwise(
        F.col("content")
    )


def _pool_leaves(leaves: DataFrame, config: ForestConfig) -> DataFrame:
    """Return one row per set and ``pool``, with the set's ``leaves`` and the pool's sizes and ``main`` label.

    Leaves with little overlap would need more cells if pooled, so each of them gets its own pool.
    """
    cells_per_set = "(other_chunks + main_chunks * (size - main.size) / size)"
    members = materialize(
        _with_chunk_counts(leaves, config)
        .groupBy("pool", "set_id", "label", "bytes")
        .agg(
            F.expr("collect_set(leaf) AS leaves"),
            F.expr(f"sum({cells_per_set} - 1) AS further_cells"),
        )
    )
    sizes = _compute_pool_sizes(
        members, rows_apart=F.size("leaves") + F.col("further_cells")
    )
    stats = _with_chunk_counts(sizes, config).withColumn(
        "is_sparse", F.expr(f"size * {cells_per_set} > rows_apart")
    )
    pools = Lookup(
        stats.drop("rows_apart", "other_chunks", "main_chunks"),
        "pool",
        sparse=F.count_if("is_sparse"),
    )
    pooled = _join_unsalted(members, pools)
    if not pools.measured["sparse"]:
        return pooled
    sparse = pooled.filter("is_sparse").select(members.columns)
    unpooled = sparse.withColumn("pool", F.explode("leaves")).withColumn(
        "leaves", F.array("pool")
    )
    return union_all(
        pooled.filter("NOT is_sparse"),
        _join_summary(unpooled, _compute_pool_sizes(unpooled), "pool"),
    )


def _compute_pool_sizes(members: DataFrame, **totals: Column) -> DataFrame:
    """Compute each pool's sizes and ``main`` label, and sum each expression in ``totals`` over its sets."""
    label_stats = members.groupBy("pool", "label").agg(
        F.expr("count(*) AS size"),
        F.expr("sum(bytes) AS bytes"),
        *(F.sum(value).alias(name) for name, value in totals.items()),
    )
    return label_stats.groupBy("pool").agg(
        F.expr("sum(size) AS size"),
        F.expr("sum(bytes) AS all_bytes"),
        F.expr("max(struct(size, bytes, label)) AS main"),
        *(F.sum(name).alias(name) for name in totals),
    )


def _build_chunk_pairs(pools: DataFrame, config: ForestConfig) -> DataFrame:
    """Split each pool into chunks and pair them, skipping pairs within the main label. A small pool is one cell."""
    flagged = _with_chunk_counts(pools, config).withColumn(
        "is_main", F.expr("main_chunks > 0 AND label = main.label")
    )
    chunk = "if(is_main, other_chunks + pmod(xxhash64(set_id), main_chunks), pmod(xxhash64(set_id), other_chunks))"
    partner = "explode(sequence(0, other_chunks + if(is_main, 0, main_chunks) - 1))"
    paired = flagged.selectExpr("*", f"{chunk} AS chunk", f"{partner} AS partner")
    # All sets in a cell are compared, so a chunk paired with another needs no self-pair.
    return (
        paired.filter("chunk <> partner OR main_chunks = 0")
        .withColumn(
            "cell",
            F.expr("xxhash64(pool, least(chunk, partner), greatest(chunk, partner))"),
        )
        .select("cell", "set_id", "label", "leaves")
    )


def _with_chunk_counts(groups: DataFrame, config: ForestConfig) -> DataFrame:
    """Add ``main_chunks`` and ``other_chunks``. The main label is chunked separately only in multi-chunk groups."""
    main = F.when(
        _num_chunks(F.col("size"), F.col("all_bytes"), config) > 1, F.col("main")
    )
    other_sizes = F.col("size") - F.zeroifnull(main["size"]), F.col(
        "all_bytes"
    ) - F.zeroifnull(main["bytes"])
    main_chunks = F.zeroifnull(_num_chunks(main["size"], main["bytes"], config))
    return groups.withColumns(
        {"other_chunks": _num_chunks(*other_sizes, config), "main_chunks": main_chunks}
    )


def _num_chunks(num_sets: Column, text_bytes: Column, config: ForestConfig) -> Column:
    return F.least(
        F.ceil(
            F.greatest(num_sets / config.chunk_sets, text_bytes / config.chunk_bytes)
        ),
        num_sets,
    )
