"""Near-duplicate document clustering by the Jaccard similarity of word shingles.

Identical shingle sets are deduplicated first, so exact duplicates add no comparisons. ``chosen_path`` generates
candidate pairs, each pair is verified on the full sets, and connected components are then computed with joins.
Each comparison pass shuffles only the texts that its cells need.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.chosen_path import (
    ForestConfig,
    build_initial_nodes,
    build_leaf_cells,
    build_pivot_cells,
)
from quarterbook.llm.corpus import (
    document_key,
    limit_arrow_batches,
    read_corpus_table,
    iter_utf8_texts,
)
from quarterbook.llm.shingles import shingle_set, sketch, find_component_links
from quarterbook.operators.graphs import connected_components
from quarterbook.operators.joins import Lookup
from quarterbook.session import materialize

_SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("fingerprint", pa.binary()),
        ("signature", pa.binary()),
    ]
)


def find_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = 5,
    forest: ForestConfig = ForestConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents linked, directly or transitively, by a similarity of at least ``forest.min_percent``.

    Returns each row's ``key, doc_id, n_shingles``, the lowest id in its cluster as ``component_id``, and a ``kept``
    flag marking the cluster's representative. Other columns are ignored, and empty input returns no rows.

    A text shorter than a shingle counts as one shingle, and texts are never truncated. A null text or one without
    words has no shingles and matches nothing. Null ids sort last, and ties on id are broken by a hash of the text.
    Rows with the same id and text are treated as one document and get the same result.
    """
    if words_per_shingle < 1:
        raise ValueError(f"A shingle needs at least one word, got {words_per_shingle}.")
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    sketches = materialize(_sketch_texts(texts, words_per_shingle))
    sets = materialize(_deduplicate_sets(sketches))
    clusters = _cluster_sets(sets, texts, words_per_shingle, forest)

    labelled = sets.select("set_id", "fingerprint", "key").join(
        clusters, "set_id", "left"
    )
    labelled = labelled.withColumn("label", F.coalesce("label", "set_id"))
    representatives = materialize(
        labelled.groupBy("label").agg(_min_document_key().alias("keeper"))
    )
    representative_by_fingerprint = labelled.join(representatives, "label").select(
        "fingerprint", "keeper"
    )
    with_words = sketches.join(representative_by_fingerprint, "fingerprint").select(
        "key", "n_shingles", "keeper"
    )
    without_words = sketches.filter("n_shingles = 0").selectExpr(
        "key", "n_shingles", "key AS keeper"
    )
    return with_words.unionByName(without_words).selectExpr(
        "key",
        "key.id AS doc_id",
        "n_shingles",
        "keeper.id AS component_id",
        "key = keeper AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = 5,
    forest: ForestConfig = ForestConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one full row per :func:`find_near_duplicates` cluster, even if its representative has duplicate rows."""
    representatives = find_near_duplicates(
        docs, words_per_shingle, forest, id_col, text_col
    ).filter("kept")
    rows = docs.select(
        document_key(id_col, text_col).alias("key"), F.struct("*").alias("row")
    )
    return _select_one_row_per_key(
        rows, Lookup(representatives.select("key"), "key")
    ).select("row.*")


def run_find_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    words_per_shingle: int = 2,
    min_percent: int = 80,
) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its lowest document id.

    By default, two documents are linked if their word bigrams have a Jaccard similarity of at least 80%.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    clusters = find_near_duplicates(docs, words_per_shingle, ForestConfig(min_percent))
    return clusters.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def _sketch_texts(texts: DataFrame, words_per_shingle: int) -> DataFrame:
    @F.arrow_udf("n_shingles BIGINT, fingerprint BINARY, signature BINARY")
    def sketch_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (
                sketch(shingle_set(text, words_per_shingle))
                for text in iter_utf8_texts(batch)
            ),
            _SKETCH_TYPE,
        )

    limit_arrow_batches(texts.sparkSession)
    sketches = texts.select(
        "key",
        F.octet_length("text").alias("bytes"),
        sketch_batch("text").alias("sketch"),
    )
    return sketches.select("key", "bytes", "sketch.*")


def _min_document_key() -> Column:
    return F.expr("min(struct(key.id IS NULL, key)).key")


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct shingle set with its lowest document ``key``. ``set_id`` is stable only once materialized."""
    sets = sketches.filter("n_shingles > 0").groupBy("fingerprint", "signature")
    distinct_sets = sets.agg(
        _min_document_key().alias("key"), F.max("bytes").alias("bytes")
    )
    return distinct_sets.withColumn("set_id", F.monotonically_increasing_id())


def _cluster_sets(
    sets: DataFrame, texts: DataFrame, words_per_shingle: int, forest: ForestConfig
) -> DataFrame:
    """Return the cluster ``label`` of each ``set_id`` that shares a node with another set."""
    members = build_initial_nodes(sets, forest)
    candidates = Lookup(
        sets.select("set_id", "key").join(members, "set_id", "left_semi"), "key"
    )
    candidate_texts = materialize(candidates.sift(texts))

    def merge_clusters(labelled: DataFrame, cells: DataFrame) -> DataFrame:
        cell_lookup = Lookup(
            cells.join(candidates.table, "set_id").drop("set_id"), "key"
        )
        edges = _verify_candidate_pairs(
            _with_texts(cell_lookup, candidate_texts),
            words_per_shingle,
            forest.min_percent,
        )
        merged = labelled.join(
            connected_components(edges).toDF("label", "merged"), "label", "left"
        )
        return materialize(
            merged.selectExpr("set_id", "coalesce(merged, label) AS label")
        )

    singletons = candidates.table.selectExpr("set_id", "set_id AS label")
    labelled = merge_clusters(
        singletons,
        build_pivot_cells(members, forest).withColumn("label", F.col("set_id")),
    )
    labelled_members = materialize(members.drop("pivot").join(labelled, "set_id"))
    return merge_clusters(
        labelled,
        build_leaf_cells(labelled_members, sets.select("set_id", "signature"), forest),
    )


def _with_texts(cells: Lookup, texts: DataFrame) -> DataFrame:
    """Replace each ``key`` in the cells with its text. The deduplication and the join share one shuffle."""
    return (
        cells.table.hint("merge")
        .join(_select_one_row_per_key(texts, cells), "key")
        .drop("key")
    )


def _select_one_row_per_key(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Return one row per ``key`` in ``lookup``. Most non-matching rows are filtered out before the shuffle."""
    keys = lookup.table.selectExpr("key AS wanted_key").hint("merge")
    matched = lookup.sift(df).join(keys, F.col("key") == F.col("wanted_key"))
    return (
        matched.drop("key")
        .dropDuplicates(["wanted_key"])
        .withColumnRenamed("wanted_key", "key")
    )


def _verify_candidate_pairs(
    cells: DataFrame, words_per_shingle: int, min_percent: int
) -> DataFrame:
    """Return spanning edges ``(a, b)`` between the labels of similar sets within each cell, or within its ``leaves``."""

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        sets = [
            shingle_set(text, words_per_shingle)
            for text in iter_utf8_texts(cell["text"])
        ]
        leaves = cell["leaves"].to_numpy() if "leaves" in cell.column_names else None
        return pa.table(
            list(
                find_component_links(
                    cell["label"].to_numpy(), sets, min_percent, leaves
                )
            ),
            ["a", "b"],
        )

    return cells.groupBy("cell").applyInArrow(find_cell_edges, "a BIGINT, b BIGINT")
