"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices.

Lines are counted by their 128-bit hashes. Only the positions to drop are joined back to the documents, so the text
is never shuffled line by line.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.corpus import (
    WHITE_SPACE,
    document_key,
    join_document_attributes,
    read_corpus_table,
    unique_column_name,
)
from quarterbook.operators.joins import lookup_join
from quarterbook.session import materialize


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop every line whose normalised form occurs in at least ``min_documents`` documents.

    Texts are split on line feeds. Lines are normalised by trimming whitespace and lowercasing ASCII letters; those
    then shorter than ``min_length`` code points are never dropped. Returns each row with its remaining lines, in
    order, as the text. Adds or replaces the columns ``n_lines`` (the original line count) and ``n_dropped``.

    A null or empty text counts as one empty line and is unchanged; a text with all lines dropped becomes empty. Rows
    with the same id and text count as one document and are all returned. Null ids are treated like any other id.
    Texts are never truncated, and empty input returns no rows.
    """
    key = document_key(id_col, text_col)
    lines = F.split(F.coalesce(text_col, F.lit("")), "\n")
    hashed = materialize(
        _hash_lines(docs.select(key.alias("key"), lines.alias("lines")), min_length)
    )
    doc_counts = hashed.groupBy("high", "low").agg(
        F.count_distinct("key").alias("documents")
    )
    common_hashes = doc_counts.filter(F.col("documents") >= min_documents).drop(
        "documents"
    )
    to_drop = lookup_join(
        hashed, common_hashes, ["high", "low"], "left_semi", spread_by="key"
    )
    joined, dropped_col = join_document_attributes(
        docs, key, to_drop.groupBy("key").agg(F.collect_set("position"))
    )

    lines_col = unique_column_name(joined, "_lines")
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get(lines_col, position)), "\n"
    )
    outputs = {
        text_col: F.when(
            F.isnull(dropped_col) | F.isnull(text_col), F.col(text_col)
        ).otherwise(cleaned_text),
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_dropped": F.zeroifnull(F.array_size(dropped_col)).cast("bigint"),
    }
    return (
        joined.withColumn(lines_col, lines)
        .withColumns(outputs)
        .drop(lines_col, dropped_col)
    )


def run_drop_common_lines(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and the SHA-256 of the remaining text.

    A line is boilerplate if it occurs in at least ``min_documents`` documents, ignoring ASCII case and surrounding
    whitespace.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs, min_documents).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``position`` and hash halves (``high``, ``low``) of each normalised line that meets ``min_length``."""
    lines = docs.select("key", F.posexplode("lines").alias("position", "line"))
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_length
    )
    # ``lower`` is much faster than ``translate``, but it would also lowercase non-ASCII letters.
    is_ascii = F.length("line") == F.octet_length("line")
    lowercased = F.when(is_ascii, F.lower("line")).otherwise(
        F.translate("line", ascii_uppercase, ascii_lowercase)
    )
    return stripped.withColumn("line", lowercased).selectExpr(
        "key", "position", "xxhash64(line) AS high", "xxhash64(1, line) AS low"
    )
