"""Test source mixing: hand-computed targets, sampling error bounds and per-document inclusion probability."""

import random
from collections import Counter, defaultdict

import pytest

from quarterbook.llm.mixing import (
    cycling_weights,
    named_weights,
    plan_mix,
    run_mix_sources,
    apply_mix_plan,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_documents,
    uses_python_udf,
    split_words,
)
from tests.support.tables import assert_same_rows, read_rows, collect_sorted_rows


def make_sized_documents(sizes_by_source):
    sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        (doc_id, "w " * size, None, source)
        for doc_id, (source, size) in enumerate(sizes)
    ]


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = documents(
        spark, make_sized_documents({None: [100], "é": [880], "b": [10], "Z": [10]})
    )
    targets = plan_mix(docs, cycling_weights(5, 2, 1)).select("source", "target")
    # Z and b are capped immediately. The null source (weight 5) is capped only after their excess is redistributed.
    assert_same_rows(targets, [("Z", 30.0), ("b", 30.0), ("é", 640.0), (None, 300.0)])


def test_unweighted_sources_get_zero_target_even_when_others_are_capped(spark):
    plan = plan_mix(
        documents(spark, make_sized_documents({"a": [1, 1], "b": [98]})),
        named_weights({"a": 1}),
    )
    assert collect_sorted_rows(plan.select("source", "target", "copies")) == [
        ("a", 6, 3),
        ("a", 6, 3),
        ("b", 0, 0),
    ]


def test_deep_tree_error_is_within_half_a_document_regardless_of_partitioning(
    spark, large_scale, without_python
):
    rng = random.Random(1)
    counts = {"hot": 600, "b": 300, None: 200}
    docs = documents(
        spark,
        make_sized_documents(
            {
                source: rng.choices(range(1, 41), k=count)
                for source, count in counts.items()
            }
        ),
    )
    weights = named_weights({"hot": 1, "b": 2, None: 1.5})
    plan = plan_mix(docs, weights, fan_in=6)
    assert not uses_python_udf(plan)
    error_by_source = defaultdict(float)
    for row in plan.collect():
        assert abs(row.copies - row.target / row.source_size) < 1
        error_by_source[row.source] += row.size * (
            row.copies - row.target / row.source_size
        )
    assert len(error_by_source) == 3 and max(map(abs, error_by_source.values())) <= 20
    assert_same_rows(
        plan_mix(docs.repartition(5), weights, fan_in=6).drop("key"), plan.drop("key")
    )


def test_sampling_is_unbiased_by_length_and_independent_across_seeds(spark):
    docs = documents(spark, make_sized_documents({"a": [1, 30] * 2000}))
    samples = [
        plan_mix(docs, named_weights({"a": 1}), 0.3, seed=seed)
        .filter("copies = 1")
        .collect()
        for seed in (0, 1)
    ]
    assert Counter(row.size for row in samples[0]) == pytest.approx(
        {1: 600, 30: 600}, abs=70
    )
    overlap = {row.doc_id for row in samples[0]} & {row.doc_id for row in samples[1]}
    assert len(overlap) == pytest.approx(0.3 * 0.3 * 4000, abs=70)


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    docs = edge_case_documents(spark)
    mixed = apply_mix_plan(docs, plan_mix(docs, cycling_weights(1), share=2))
    assert_same_rows(
        mixed, [row for row in docs.collect() if split_words(row.text)] * 2
    )
    assert_colliding_columns_preserved(mixed)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    docs = documents(spark, texts)
    plan = plan_mix(docs, cycling_weights(5, 2, 1))
    assert collect_sorted_rows(plan.select("target", "copies")) == [(0, 0)] * len(texts)
    assert apply_mix_plan(docs, plan).isEmpty()


def test_sample_mix_matches_corpus_size(spark, sample_dir):
    docs = {doc["doc_id"]: doc for doc in read_rows(sample_dir, "documents")}
    rows_by_source = defaultdict(list)
    for row in run_mix_sources(spark, sample_dir).collect():
        assert (
            row.size == len(split_words(docs[row.doc_id]["text"]))
            and row.taken <= 3 * row.size
        )
        rows_by_source[docs.pop(row.doc_id)["source"]].append(row)
    assert not docs
    assert sum(
        rows[0].target - rows[0].source_size for rows in rows_by_source.values()
    ) == pytest.approx(0, abs=1e-6)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
