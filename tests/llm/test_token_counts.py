"""Test unigram token counts against exhaustive search and the Hugging Face unigram tokenizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers.models import Unigram

from quarterbook.llm import token_counts
from quarterbook.llm.corpus import resolve_tokenizer_path
from quarterbook.llm.token_counts import count_tokens
from quarterbook.llm.unigram_trie import UnigramTrie
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_documents,
)
from tests.support.plans import get_plan
from tests.support.tables import assert_same_rows, read_rows


@pytest.fixture(scope="module")
def model():
    return token_counts.load_unigram_model(
        resolve_tokenizer_path(token_counts.STANDARD_VOCABULARY)
    )


@pytest.fixture(scope="module")
def count_elsewhere(model):
    min_score = min(model.scores.values())
    fallback = [
        ("<unk>", min_score),
        *((f"<0x{value:02X}>", min_score) for value in range(256)),
    ]
    tokenizer = Unigram([*fallback, *model.scores.items()], 0, True)
    return lambda text: (
        len(tokenizer.tokenize(" " + text.replace("\u2581", " "))) if text else 0
    )


def segmentations(word, scores):
    """Yield (total score, negated token count) for every segmentation of the word."""
    if not word:
        yield 0, 0
        return
    prefixes = [
        (len(piece), score, 1)
        for piece, score in scores.items()
        if word.startswith(piece)
    ]
    for length, score, n_tokens in [
        *prefixes,
        (1, min(scores.values()) - 10, len(word[0].encode())),
    ]:
        yield from (
            (score + suffix_score, count - n_tokens)
            for suffix_score, count in segmentations(word[length:], scores)
        )


@settings(deadline=None, database=None)
@given(
    scores=st.dictionaries(
        st.text("abé", min_size=1, max_size=3), st.integers(-6, -1), min_size=1
    ),
    words=st.lists(st.text("abé", min_size=1, max_size=7), max_size=8),
)
def test_trie_finds_most_likely_segmentation_and_breaks_ties_by_fewest_tokens(
    scores, words
):
    trie = UnigramTrie(scores, True)
    expected = {word: -max(segmentations(word, scores))[1] for word in words}
    assert (
        trie.terminal_counts(words)
        == expected
        == {word: trie._count_alone(word) for word in words}
    )


def test_shared_prefix_is_scored_once(model):
    trie = UnigramTrie(*model)
    counts = trie.terminal_counts([" token", " tokens", " tokenize", " token", " tok"])
    assert trie.nodes_scored == len(" token") + len("s") + len("ize")
    assert set(counts) == {" token", " tokens", " tokenize", " tok"}


def test_unknown_character_is_one_token_without_byte_fallback():
    counts = [
        UnigramTrie({" a": -1}, fallback).terminal_counts([" a🙂"])[" a🙂"]
        for fallback in (True, False)
    ]
    assert counts == [5, 2]


def test_handles_edge_cases_and_empty_input(spark, model, count_elsewhere):
    docs = edge_case_documents(spark)
    counts_df = count_tokens(docs.withColumn("n_tokens", F.lit("x")), model)
    assert_same_rows(
        counts_df, [(*row, count_elsewhere(row.text)) for row in docs.collect()]
    )
    assert_colliding_columns_preserved(counts_df)
    assert count_tokens(documents(spark, []), model).collect() == []


def test_counts_sample_tokens_without_shuffle(spark, sample_dir, count_elsewhere):
    counts_df = token_counts.run_count_tokens(spark, sample_dir)
    expected = [
        (doc["doc_id"], count_elsewhere(doc["text"]))
        for doc in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(counts_df, expected)
    assert "Exchange" not in get_plan(counts_df)
