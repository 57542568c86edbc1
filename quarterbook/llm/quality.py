"""Filter documents by text statistics, using two fixed base rules and then a decision list learned from labels."""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_uppercase, digits, punctuation

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.corpus import (
    WHITE_SPACE,
    limit_arrow_batches,
    read_corpus_table,
    iter_utf8_texts,
    with_struct_fields,
)
from quarterbook.llm.decision_list import Rule, first_matching_rule, learn_rules
from quarterbook.session import materialize, materialize_observed

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_word_lines", "n_capitals", "n_digits", "n_punctuation")

# Features for the learned rules, as (numerator, denominator) count columns.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_word_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_word_lines"),
}

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = ascii_uppercase.encode()
_DIGITS = digits.encode()
_PUNCTUATION = punctuation.encode()
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARS = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))
_WINDOW_WORDS = 3


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``COUNTS`` columns for each full text, overwriting existing ones. All counts are 0 for a null text.

    ``word_chars`` counts code points in words and ``n_symbols`` the characters ``#*$%&|<>``. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by any trigram that
    occurs more than once.
    """

    @F.arrow_udf(", ".join(f"{name} BIGINT" for name in COUNTS))
    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_count_text, iter_utf8_texts(texts)),
            pa.struct([(name, pa.int64()) for name in COUNTS]),
        )

    limit_arrow_batches(docs.sparkSession)
    return with_struct_fields(docs, count_batch(text_col))


def learn_quality_rules(
    doc_stats: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> list[Rule]:
    """Learn rejection rules from the counts in ``doc_stats`` and from ``labels(doc_id, quality)``.

    Quality 0 marks a bad document. Rules are fitted on a hash-based sample of at most ``max_examples`` labelled
    documents that pass the base rules. Null ids, null labels and documents with conflicting labels are ignored, and
    rows are deduplicated. Returns no rules unless there are both good and bad examples.
    """
    label_ranges = labels.groupBy("doc_id").agg(
        F.min("quality").alias("worst"), F.max("quality").alias("best")
    )
    valid_labels = label_ranges.filter("worst = best").selectExpr(
        "doc_id", "worst = 0 AS is_bad"
    )
    labelled = (
        doc_stats.filter(~_fails_base_rules())
        .select("doc_id", *COUNTS)
        .join(valid_labels, "doc_id")
        .distinct()
    )
    labelled, metrics = materialize_observed(labelled, rows=F.count("*"))
    # Pre-filter to about 2 * max_examples rows in total. With only a limit, every task could send max_examples rows.
    row_hash = F.xxhash64("doc_id", *COUNTS)
    sample = (
        labelled.filter((row_hash / 2.0**64 + 0.5) * metrics["rows"] < 2 * max_examples)
        .orderBy(row_hash)
        .limit(max_examples)
    )
    examples = (
        sample.select(
            "is_bad", *(ratio.alias(name) for name, ratio in _ratios().items())
        )
        .toArrow()
        .to_pandas()
    )
    return learn_rules(examples[list(RATIOS)], examples["is_bad"])


def apply_quality_rules(doc_stats: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejected_by``, which describes the learned rule that rejected the document.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or if more than half
    of its words are in repeated trigrams. Exactly 50 words and exactly half both pass, and there is no maximum length.
    Rows are evaluated independently, so duplicates get identical results and empty input gives empty output.
    Existing columns with the output names are overwritten.
    """
    base_failed = _fails_base_rules()
    rejected_by = F.when(~base_failed, first_matching_rule(rules, _ratios()))
    return doc_stats.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & rejected_by.isNull(),
            "rejected_by": rejected_by,
        }
    )


def run_judge_quality(
    spark: SparkSession, data_dir: str, max_examples: int = 100_000
) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter for training.

    Rules are learned from the ``labels`` table; ``rejected_by`` describes the one that rejected the document.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    doc_stats = materialize(
        with_text_counts(docs.select("doc_id", "text")).drop("text")
    )
    classified = apply_quality_rules(
        doc_stats, learn_quality_rules(doc_stats, labels, max_examples)
    )
    return classified.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "rejected_by"
    )


def _fails_base_rules() -> Column:
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def _ratios() -> dict[str, Column]:
    return {
        name: F.col(numer) / F.greatest(denom, F.lit(1))
        for name, (numer, denom) in RATIOS.items()
    }


def _count_text(text: bytes) -> dict[str, int]:
    def count_occurrences(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text) - count_occurrences(_NOT_WORD_CHARS),
        "n_symbols": count_occurrences(_SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeat_words(words),
        "n_word_lines": len(lines),
        "n_capitals": count_occurrences(_CAPITALS),
        "n_digits": count_occurrences(_DIGITS),
        "n_punctuation": count_occurrences(_PUNCTUATION),
    }


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_WINDOW_WORDS))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return _WINDOW_WORDS + sum(
        min(_WINDOW_WORDS, start - prev_start) for prev_start, start in pairwise(starts)
    )
