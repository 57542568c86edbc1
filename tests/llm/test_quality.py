"""Test text counts against a reference implementation, and learned rules against synthetic and held-out labels."""

import random
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quarterbook.llm import quality
from quarterbook.llm.corpus import read_corpus_table
from quarterbook.llm.decision_list import (
    Rule,
    Threshold,
    first_matching_rule,
    learn_rules,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.support.tables import assert_same_rows, read_rows, collect_sorted_rows, table

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def reference_counts(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated_positions = {
        i + j
        for i in range(len(words))
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_reference_for_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é", "#|", " ", " ", "\n", "\r", "\u00a0"]
    random_docs = documents(
        spark,
        ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)],
    )
    for docs in (
        random_docs,
        edge_case_documents(spark).withColumns(
            {"n_words": F.lit("x"), "KEPT": F.lit("x")}
        ),
    ):
        result = quality.apply_quality_rules(quality.with_text_counts(docs), [])
        expected = [(row.text, *reference_counts(row.text)) for row in docs.collect()]
        assert_same_rows(
            result.select("text", *quality.BASE_COUNTS, "base_failed"), expected
        )
        assert result.filter("kept = base_failed").isEmpty()
    assert_colliding_columns_preserved(result)


def test_recovers_ground_truth_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    examples, held_out = (
        pd.DataFrame(rng.random((6000, 4)), columns=list("abcd")) for _ in range(2)
    )

    def get_true_labels(df):
        return (df.a > 0.9) | ((df.b <= 0.3) & (df.c > 0.6))

    rules = learn_rules(examples, get_true_labels(examples) ^ (rng.random(6000) < 0.03))
    assert len(rules) <= 4
    assert (
        np.any([rule.holds(held_out) for rule in rules], axis=0)
        == get_true_labels(held_out)
    ).mean() > 0.985


def test_learns_no_rules_from_noise_constant_features_or_single_class():
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.random((3000, 3)), columns=list("abc"))
    noise = pd.Series(rng.random(3000) < 0.1)
    assert learn_rules(examples, noise) == []
    assert learn_rules(examples * 0, noise) == []
    assert (
        learn_rules(examples, noise | True)
        == learn_rules(examples, noise & False)
        == []
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        Rule((Threshold("x", True, 1.5), Threshold("x", False, 2))),
        Rule((Threshold("x", True, 0.5),)),
    ]
    matched = spark.range(4).select(
        "id", first_matching_rule(rules, {"x": F.col("id")})
    )
    assert collect_sorted_rows(matched) == [
        (0, None),
        (1, "x > 0.5"),
        (2, "x > 1.5 AND x <= 2"),
        (3, "x > 0.5"),
    ]


def test_training_ignores_null_duplicate_and_conflicting_labels(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 80) for _ in range(30)] + [
        generate_text(rng, 80).upper() for _ in range(10)
    ]
    counts_df = quality.with_text_counts(documents(spark, [*texts, (None, texts[0])]))
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(40)]
    invalid_labels = [
        (None, 0),
        (1, None),
        (2, 1),
        *((doc_id, 0) for doc_id in range(3, 12)),
    ]
    (rule,) = quality.learn_quality_rules(
        counts_df, table(spark, LABELS_SCHEMA, labels + invalid_labels)
    )
    assert str(rule) == "capital_share > 0.5"
    assert quality.learn_quality_rules(counts_df, table(spark, LABELS_SCHEMA, [])) == []


def test_empty_input_returns_no_rules_or_rows(spark):
    counts_df = quality.with_text_counts(documents(spark, []))
    rules = quality.learn_quality_rules(
        counts_df, table(spark, LABELS_SCHEMA, [(1, 0)])
    )
    assert rules == quality.apply_quality_rules(counts_df, rules).collect() == []


def test_learned_rules_generalize_to_held_out_labels(spark, sample_dir):
    counts_df = quality.with_text_counts(
        read_corpus_table(spark, sample_dir, "documents")
    )
    labels = read_corpus_table(spark, sample_dir, "labels")
    rules = quality.learn_quality_rules(counts_df, labels.filter("doc_id % 2 = 0"))
    held_out = quality.apply_quality_rules(counts_df, rules).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        held_out.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    )
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.15


def test_sample_counts_match_reference(spark, sample_dir):
    result = quality.run_judge_quality(spark, sample_dir)
    expected = [
        (doc["doc_id"], *reference_counts(doc["text"]))
        for doc in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(result.drop("kept", "rejected_by"), expected)
    assert result.filter("kept <> (NOT base_failed AND rejected_by IS NULL)").isEmpty()
