"""Convert reply trees into training conversations, using only built-in Spark functions.

Paths are found by pointer doubling: each self-join doubles the distance to a message's known ancestor, so a tree of
depth d takes log d joins. These joins carry only ids and sums. Texts are joined to the selected paths at the end.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.llm.chat_template import ChatTemplate
from quarterbook.llm.corpus import read_corpus_table
from quarterbook.session import materialize, materialize_observed


def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, or all paths if ``branches`` is None.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; other columns are ignored. Paths are ranked
    by mean score, then length, then lowest leaf id. Returns ``tree_id, branch_rank, leaf_id, score, n_turns,
    formatted`` and ``loss_spans``, the 0-based ``start`` and ``length`` in code points of each text that the model
    is trained on.

    Null roles and texts are treated as empty. Null scores are excluded from the mean, and unscored paths rank last.
    Null is a valid tree or message id. A message with a null or missing parent is a root. Messages in a parent cycle
    and their descendants are dropped. Duplicate ids resolve to the row that sorts first. Empty input gives empty
    output, and text length is limited only by Spark.
    """
    keyed = messages.select(
        _message_key("message_id").alias("message"),
        "parent_id",
        "score",
        "role",
        "text",
    )
    levels = _build_binary_lifting_tables(
        _deduplicate_messages(keyed, "parent_id", "score")
    )
    path_nodes = materialize(
        _expand_ancestor_paths(_select_best_leaves(levels, branches), levels[:-1])
    )
    contents = _deduplicate_messages(
        keyed, "parent_id", "score", "role", "text"
    ).select("message", "role", "text")
    return _format_paths(path_nodes.join(contents, "message"), template)


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert a flat log of ``conv_id, turn, role, text`` into trees where each row replies to the previous one.

    All rows are kept, including duplicates. Null turn numbers sort last; ties are broken by role, then the text's MD5.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), role, F.md5(text)
    )
    numbered = turns.select(
        "conv_id", F.row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered.selectExpr(
        "conv_id AS tree_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "double(NULL) AS score",
    )


def run_format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each logged conversation as one training text, with the assistant's text spans as its loss mask.

    Control strings inside turns are escaped, and ``ChatTemplate.read_turns`` recovers the original turns.
    """
    formatted = format_reply_trees(
        turns_to_reply_trees(read_corpus_table(spark, data_dir, "conversations"))
    )
    return formatted.selectExpr(
        "tree_id AS conv_id", "n_turns", "formatted", "loss_spans"
    )


def _message_key(message_id_col: str, tree_id_col: str = "tree_id") -> Column:
    """Build a null-safe join key: structs match even when their fields are null."""
    return F.struct(
        F.col(tree_id_col).alias("tree_id"), F.col(message_id_col).alias("id")
    )


def _deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    return (
        messages.groupBy("message")
        .agg(F.min(F.struct(*columns)).alias("row"))
        .select("message", "row.*")
    )


def _build_binary_lifting_tables(edges: DataFrame) -> list[DataFrame]:
    """Build a table per level k = 0, 1, ... with each ``message``, its 2**k-th ``ancestor`` and the path sums.

    The ancestor is null once a path has reached its root. In the last table, only paths that enter a cycle have one.
    """
    paths = edges.select(
        "message",
        F.when(
            F.col("parent_id").isNotNull(), _message_key("parent_id", "message.tree_id")
        ).alias("ancestor"),
        F.lit(1).cast("bigint").alias("n_turns"),
        F.col("score").isNotNull().cast("bigint").alias("n_scores"),
        F.zeroifnull(F.col("score").cast("double")).alias("score_sum"),
    )
    sum_cols = ("n_turns", "n_scores", "score_sum")
    levels, prev_unresolved = [], None
    while True:
        paths, metrics = materialize_observed(paths, open=F.count("ancestor"))
        levels.append(paths)
        # Each iteration resolves at least the shallowest acyclic path, so an unchanged count means only cycles remain.
        if metrics["open"] in (0, prev_unresolved):
            return levels
        prev_unresolved = metrics["open"]
        next_hops = paths.select(
            F.col("message").alias("ancestor"),
            F.struct("ancestor", *sum_cols).alias("onward"),
        )
        extended = (
            paths.filter("ancestor IS NOT NULL")
            .join(next_hops, "ancestor", "left")
            .selectExpr(
                "message",
                "onward.ancestor",
                *(f"{n} + zeroifnull(onward.{n}) AS {n}" for n in sum_cols),
            )
        )
        paths = paths.filter("ancestor IS NULL").unionByName(extended)


def _select_best_leaves(levels: list[DataFrame], branches: int | None) -> DataFrame:
    """Return the leaf ``message`` of each top-ranked ``branch``, with its 1-based ``position``."""
    parents = (
        levels[0]
        .selectExpr("ancestor AS message")
        .filter("message IS NOT NULL")
        .distinct()
    )
    leaves = levels[-1].filter("ancestor IS NULL").join(parents, "message", "left_anti")
    paths = leaves.selectExpr(
        "message",
        "message.tree_id",
        "message.id AS leaf_id",
        "try_divide(score_sum, n_scores) AS score",
        "n_turns",
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc_nulls_last("score"), F.desc("n_turns"), "leaf_id"
    )
    ranked = paths.withColumn("branch_rank", F.row_number().over(rank_window))
    # Spark also applies this limit before the shuffle, so no single task receives all the leaves of a huge tree.
    selected = (
        ranked if branches is None else ranked.filter(F.col("branch_rank") <= branches)
    )
    return selected.selectExpr(
        "struct(tree_id, branch_rank, leaf_id, score, n_turns) AS branch",
        "message",
        "n_turns AS position",
    )


def _expand_ancestor_paths(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand leaves into full paths, longest jumps first. Each level doubles the number of known messages."""
    for level, ancestors in reversed(list(enumerate(levels))):
        jumps = ancestors.filter("ancestor IS NOT NULL").select("message", "ancestor")
        stack_expr = f"stack(2, message, position, ancestor, position - {2**level}) AS (message, position)"
        nodes = (
            nodes.join(jumps, "message", "left")
            .selectExpr("branch", stack_expr)
            .filter("position >= 1")
        )
    return nodes


def _format_paths(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    escaped = turns.select(
        "branch", "position", "role", template.escape("text").alias("body")
    )
    blocks = escaped.select(
        "branch",
        "position",
        F.concat(template.heading("role"), "body", F.lit(template.turn_end)).alias(
            "block"
        ),
        F.when(F.col("role") == template.trained_role, F.length("body")).alias(
            "length"
        ),
    )
    block_end = F.sum(F.length("block")).over(
        Window.partitionBy("branch").orderBy("position")
    )
    with_offsets = blocks.withColumn(
        "start", (block_end - len(template.turn_end) - F.col("length")).cast("int")
    )
    conversations = with_offsets.groupBy("branch").agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(position, block))).block, '') AS formatted"
        ),
        F.expr(
            "sort_array(collect_list(struct(start, length)) FILTER (WHERE length IS NOT NULL)) AS loss_spans"
        ),
    )
    return conversations.select("branch.*", "formatted", "loss_spans")
