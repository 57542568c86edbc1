"""Test line deduplication against hand-computed results and reference SQL."""

import random

from pyspark.sql import functions as F

from quarterbook.llm.line_dedup import drop_common_lines, run_drop_common_lines
from quarterbook.plain_sql import plain_sql
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    edge_case_documents,
    write_documents,
)
from tests.support.tables import assert_same_rows, collect_sorted_rows


def test_drops_all_occurrences_of_line_at_document_frequency_threshold(spark):
    texts = [
        "Menu\nÉcole\n\ntwice\nMENU",
        " menu\r\nécole\n\ntwice\ntwice",
        "\vmenU\nécole\n\n\u00a0menu",
        "menu",
    ]
    cleaned = drop_common_lines(documents(spark, texts), min_documents=3)
    assert collect_sorted_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped")
    ) == [
        (0, "École\n\ntwice", 5, 2),
        (1, "école\n\ntwice\ntwice", 5, 1),
        (2, "école\n\n\u00a0menu", 4, 1),
        (3, "", 1, 1),
    ]


def test_keeps_lines_shorter_than_min_length(spark):
    cleaned = drop_common_lines(
        documents(spark, ["}\n🙂🙂\nlong"] * 2), min_documents=2, min_length=3
    )
    assert collect_sorted_rows(cleaned.select("text")) == [("}\n🙂🙂",)] * 2


def test_document_frequency_counts_duplicates_once_and_includes_null_ids(spark):
    docs = edge_case_documents(spark).withColumn("n_lines", F.lit("x"))
    assert_same_rows(
        drop_common_lines(docs, 3).select("doc_id", "text"),
        docs.select("doc_id", "text"),
    )
    cleaned = drop_common_lines(docs, 2)
    assert collect_sorted_rows(
        cleaned.filter("n_dropped > 0").select("doc_id", "text")
    ) == [(3, ""), (3, ""), (None, "")]
    support.assert_colliding_columns_preserved(cleaned)


def test_handles_skewed_lines_and_long_document_without_broadcast(
    spark, large_scale, tmp_path
):
    rng = random.Random(0)
    lines = (
        ["hot"] * 50
        + [f"{pad}Line {number}" for number in range(60) for pad in ("", "\t")]
        + [""]
    )
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 8))) for _ in range(200)]
    data_dir = write_documents(
        tmp_path,
        [*texts, *EDGE_CASE_TEXTS, "hot\nown\n" * 3000, (None, "hot"), (0, texts[0])],
    )
    assert_matches_sql(
        run_drop_common_lines(spark, data_dir), plain_sql("drop_common_lines"), data_dir
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        run_drop_common_lines(spark, sample_dir),
        plain_sql("drop_common_lines"),
        sample_dir,
    )
