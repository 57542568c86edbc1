"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from quarterbook.llm.byte_bpe import STANDARD_RANKS, load_ranks
from quarterbook.llm.corpus import resolve_tokenizer_path
from quarterbook.session import materialize
from tests.llm.support import (
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
    write_documents,
)

SYLLABLES = {"en": "the ing er wh ou st ea sh", "fr": "le eau oi que è ier ou ré"}
FOOTER = "all rights reserved"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    langs = list(SYLLABLES) * 30
    clean = [
        (n, generate_text(rng, 200, SYLLABLES[lang]), lang, "ab"[n // 30])
        for n, lang in enumerate(langs)
    ]
    unlabelled = (60, generate_text(rng, 20_000, SYLLABLES["fr"]), None, None)
    duplicates = [
        clean[0],
        (None, *clean[1][1:]),
        (61, clean[2][1] + " the end", "en", "b"),
    ]
    with_footers = [
        (n, f"{text}\n{FOOTER}", lang, source)
        for n, text, lang, source in clean + duplicates
    ]
    rows = [
        *with_footers,
        unlabelled,
        (62, None, "en", "a"),
        (63, "", "en", "a"),
        (64, "1 2 3", "en", "a"),
    ]
    docs = with_colliding_columns(
        documents(spark, rows), "score", "lang_pred", "n_lines", "token_ids"
    )

    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("score <> 7 OR n_lines <> 7").isEmpty()
        )
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results[name] = docs.collect()

    assert Counter(row.doc_id for row in results["language_id"]) == Counter(
        row[0] for row in rows[:-3]
    )
    assert [row.lang for row in results["language_id"] if row.doc_id == 60] == ["fr"]
    assert len(results["line_dedup"]) == len(results["language_id"])
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text)
        for row in results["line_dedup"]
    )
    assert sorted(row[:2] for row in results["near_dedup"]) == [
        row[:2] for row in [*clean, unlabelled]
    ]

    word_counts = Counter()
    for row in results["mix_sources"]:
        word_counts[row.source] += len(split_words(row.text))
    # Of 32,000 words, source a is capped at three times its 6,000, and b gets two thirds of the rest.
    assert (word_counts["a"], word_counts["b"]) == (
        18_000,
        pytest.approx(14_000 * 2 / 3, abs=100),
    )

    token_by_id = {
        rank: token
        for token, rank in load_ranks(resolve_tokenizer_path(STANDARD_RANKS)).items()
    }
    decoded = [
        (row.doc_id, b"".join(map(token_by_id.get, row.token_ids)).decode())
        for row in results["byte_bpe"]
    ]
    assert sorted(decoded) == sorted(row[:2] for row in results["mix_sources"])
    assert all(
        row.round_trip_ok and row.n_tokens == len(row.token_ids)
        for row in results["byte_bpe"]
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, tmp_path):
    filtered = corpus_pipeline.keep_known_languages(
        spark, documents(spark, ["text", "42", None]), str(tmp_path)
    )
    assert [row.text for row in filtered.collect()] == ["text"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
