"""Replace PII and secrets with surrogates, using only built-in Spark functions.

Texts remain realistic for training: each person or number maps to the same surrogate across the corpus, and
distinct entities get distinct surrogates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.llm.corpus import (
    document_key,
    join_document_attributes,
    read_corpus_table,
    unique_column_name,
)
from quarterbook.llm.entities import find_mentions
from quarterbook.llm.surrogates import (
    assign_surrogates,
    canonical_value,
    match_mention_format,
)
from quarterbook.operators.joins import lookup_join
from quarterbook.session import materialize, materialize_observed

KEY_SETTING = "spark.quarterbook.pii.secret"

_SPANS_TYPE = "array<struct<kind: string, start: int, length: int>>"


def replace_personal_data(
    docs: DataFrame,
    key: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pseudonymize the names, addresses, numbers and secrets that the ``entities`` module detects in each full text.

    Returns each row with its updated text and an ``entities`` column holding the ``kind``, 0-based ``start`` and
    ``length`` of every surrogate, in code points. An existing column of that name is overwritten. Surrogates are
    deterministic for a given ``key`` and corpus. The default key is derived from the raw texts, so runs are
    reproducible but a guessed value cannot be verified without those texts.

    Texts without entities, including null and empty ones, are unchanged and have no spans. Duplicate rows are
    preserved and get identical results. Ids may be null or duplicated, and empty input gives empty output. On a
    surrogate collision, the entity that sorts first keeps it. Runtime is linear in text length.
    """
    row_key = document_key(id_col, text_col)
    detected = find_mentions(
        docs.select(row_key.alias("key"), F.col(text_col).alias("text"))
    ).distinct()
    mentions, corpus_digest = materialize_observed(
        detected.withColumn("value", canonical_value(F.col("kind"), F.col("mention"))),
        first_half=F.bit_xor(F.xxhash64("key", "position")),
        second_half=F.bit_xor(F.xxhash64("position", "key")),
    )
    entities = materialize(mentions.select("kind", "value").distinct())
    surrogates = assign_surrogates(
        entities, (key or str(sorted(corpus_digest.items()))).encode()
    )
    replacements = lookup_join(
        mentions, surrogates, ["kind", "value"], "inner", spread_by="key"
    )
    joined, edits_col = join_document_attributes(
        docs, row_key, _collect_edits(replacements)
    )

    raw_col = unique_column_name(joined, "_bytes")
    outputs = {
        text_col: F.when(F.isnull(edits_col), F.col(text_col)).otherwise(
            _apply_edits(F.col(raw_col), F.col(edits_col))
        ),
        "entities": F.coalesce(F.col(edits_col)["span"], F.array().cast(_SPANS_TYPE)),
    }
    return (
        joined.withColumn(raw_col, F.col(text_col).cast("binary"))
        .withColumns(outputs)
        .drop(raw_col, edits_col)
    )


def run_replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its PII replaced, along with the surrogate spans.

    The key is read from ``spark.quarterbook.pii.secret``, or derived from the corpus if that is unset.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    replaced = replace_personal_data(docs, spark.conf.get(KEY_SETTING, None))
    return replaced.selectExpr(
        "doc_id", "text", "bigint(size(entities)) AS n_entities", "entities"
    )


def _collect_edits(replacements: DataFrame) -> DataFrame:
    """Collect each text's edits in order: the byte range before a mention, its replacement and the output span."""
    formatted = replacements.withColumn(
        "new", match_mention_format(F.col("kind"), F.col("mention"), F.col("surrogate"))
    )
    running_window = Window.partitionBy("key").orderBy("position")
    with_offsets = formatted.withColumns(
        {
            "old_end": F.expr("sum(gap_bytes + octet_length(mention))")
            .over(running_window)
            .cast("int"),
            "new_end": F.expr("sum(gap_chars + length(new))")
            .over(running_window)
            .cast("int"),
        }
    )
    edit = F.expr("""struct(
        old_end, old_end - octet_length(mention) - gap_bytes AS gap_start, gap_bytes, new,
        struct(kind, new_end - length(new) AS start, length(new) AS length) AS span)""")
    return with_offsets.groupBy("key").agg(F.sort_array(F.collect_list(edit)))


def _apply_edits(text_bytes: Column, edits: Column) -> Column:
    """Apply edits by byte offset, since indexing by code point rescans the text from the start."""

    def render_edit(edit: Column) -> Column:
        return F.concat(
            F.substring(text_bytes, edit["gap_start"] + 1, edit["gap_bytes"]).cast(
                "string"
            ),
            edit["new"],
        )

    suffix = F.substr(text_bytes, F.element_at(edits, -1)["old_end"] + 1).cast("string")
    return F.concat(F.array_join(F.transform(edits, render_edit), ""), suffix)
