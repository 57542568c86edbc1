"""Test near-duplicate detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterbook.llm.chosen_path import ForestConfig, build_leaf_cells
from quarterbook.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    run_find_near_duplicates,
)
from quarterbook.llm.shingles import find_component_links
from quarterbook.plain_sql import plain_sql
from tests.llm import support
from tests.llm.support import (
    ascii_lower,
    assert_matches_sql,
    documents,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_sorted_rows


def make_shingles(text, width):
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_components(sets):
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if (
            labels[a] != labels[b]
            and sets[a]
            and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_corpus():
    """Generate exact duplicates, a large group of edited copies, a chain, a shared passage and threshold pairs."""
    rng = random.Random(0)
    base = generate_text(rng, 100).split()
    passage = generate_text(rng, 40)
    chain_words = [f"w{n}" for n in range(400)]

    def make_variant(n_edits):
        positions = rng.sample(range(len(base)), n_edits)
        return " ".join(
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(base)
        )

    texts = [make_variant(0).upper()] * 20 + [
        make_variant(rng.randint(1, 9)) for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{passage} {generate_text(rng, rng.randint(4, 40))}" for _ in range(120)]
    texts += [
        " ".join(f"p{pair}w{n}" for n in range(size))
        for pair in range(40)
        for size in (101, 81 - pair % 2)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "forest", [ForestConfig(), ForestConfig(small_node=3, chunk_sets=16)]
)
def test_components_match_brute_force(spark, large_scale, forest):
    texts = make_near_duplicate_corpus()
    sets = [make_shingles(text, 2) for text in texts]
    expected = [
        (n, len(sets[n]), label, n == label)
        for n, label in enumerate(reference_components(sets))
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicates(documents(spark, texts), 2, forest).drop("key")
        )
        == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 6), min_size=1), min_size=1, max_size=25))
def test_cell_links_each_set_to_min_id_in_component(sets):
    heads, tails = find_component_links(
        np.arange(len(sets)), [np.array(sorted(s), np.uint64) for s in sets], 80
    )
    assert list(zip(tails, heads)) == [
        (n, label) for n, label in enumerate(reference_components(sets)) if n != label
    ]


def test_splits_skewed_node_into_small_cells_and_skips_single_component_node(spark):
    label_expr = "if(id IN (1, 3), id, 0) AS label"
    members = spark.range(2000).selectExpr(
        "id AS set_id", "id % 2 AS node", "1 AS bytes", label_expr
    )
    assignments = build_leaf_cells(
        members, members, ForestConfig(max_depth=1, chunk_sets=50)
    )
    cells = [
        set(set_ids)
        for _, set_ids in assignments.groupBy("cell")
        .agg(F.collect_set("set_id"))
        .collect()
    ]
    assert all({1, 3} <= cell and len(cell) < 100 for cell in cells)
    assert sorted(n for cell in cells for n in cell - {1, 3}) == list(range(5, 2000, 2))


def plan_leaves(spark, nodes, forest):
    """Return the cell assignments and candidate pairs for nodes whose sets are not yet connected."""
    members = [(node, n, n, 1) for node, set_ids in enumerate(nodes) for n in set_ids]
    members = spark.createDataFrame(
        members, "node BIGINT, set_id BIGINT, label BIGINT, bytes INT"
    )
    rows = build_leaf_cells(members, members, forest).orderBy("set_id").collect()
    same_cell_pairs = ((a, b) for a, b in combinations(rows, 2) if a.cell == b.cell)
    return rows, {
        (a.set_id, b.set_id)
        for a, b in same_cell_pairs
        if set(a.leaves) & set(b.leaves)
    }


@pytest.mark.parametrize(("chunk_sets", "cells_per_set"), [(60, 1), (20, 3)])
def test_sets_in_overlapping_leaves_are_not_replicated_per_leaf(
    spark, large_scale, chunk_sets, cells_per_set
):
    rng = random.Random(0)
    nodes = [[0, *sorted(rng.sample(range(1, 60), 18))] for _ in range(22)]
    rows, pairs = plan_leaves(
        spark, nodes, ForestConfig(max_depth=1, small_node=3, chunk_sets=chunk_sets)
    )
    assert len(rows) <= 60 * cells_per_set
    assert pairs == {pair for set_ids in nodes for pair in combinations(set_ids, 2)}


def test_leaves_sharing_only_pivot_are_not_merged(spark):
    nodes = [[0, *range(start, start + 4)] for start in range(1, 200, 4)]
    rows, pairs = plan_leaves(
        spark, nodes, ForestConfig(max_depth=1, small_node=3, chunk_sets=20)
    )
    assert len(rows) == sum(map(len, nodes))
    assert pairs == {pair for set_ids in nodes for pair in combinations(set_ids, 2)}


def test_cell_links_only_sets_sharing_a_leaf():
    sets = [np.arange(5, dtype=np.uint64)] * 4
    leaves = [np.array(leaf_ids) for leaf_ids in ([7], [7, -8], [-8], [9])]
    heads, tails = find_component_links(np.arange(4), sets, 80, leaves)
    assert list(zip(tails, heads)) == [(1, 0), (2, 0)]


def test_links_near_duplicates_with_null_ids_shared_ids_and_duplicate_rows(
    spark, large_scale
):
    first, second, third = (
        " ".join(f"w{n}" for n in range(size)) for size in (50, 51, 52)
    )
    rows = [
        (None, first),
        (2, second),
        (2, second),
        (5, third),
        (5, "another text"),
        (6, None),
        (7, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    components = find_near_duplicates(docs, 2).select("doc_id", "component_id")
    assert_same_rows(
        components, [(None, 2), (2, 2), (2, 2), (5, 2), (5, 5), (6, 6), (7, 7)]
    )


def test_higher_recall_requires_more_trees():
    assert [
        (f.tokens_per_step, f.trees)
        for f in (ForestConfig(80, 0.9), ForestConfig(), ForestConfig(100))
    ] == [(3, 4), (3, 11), (8, 1)]
    with pytest.raises(ValueError):
        ForestConfig(recall=1)


def test_deduplicates_edge_cases_to_one_row_per_component(spark):
    docs = edge_case_documents(spark)
    components = find_near_duplicates(docs).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )
    duplicates = {(None, "one")}
    expected = [
        (
            doc_id,
            len(make_shingles(text, 5)),
            *((3, False) if (doc_id, text) in duplicates else (doc_id, True)),
        )
        for doc_id, text in docs.select("doc_id", "text").collect()
    ]
    assert_same_rows(components, expected)
    deduplicated = drop_near_duplicates(docs)
    assert_same_rows(
        deduplicated, [row for row in set(docs.collect()) if row[:2] not in duplicates]
    )
    support.assert_colliding_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        run_find_near_duplicates(spark, sample_dir),
        plain_sql("find_near_duplicates"),
        sample_dir,
    )
