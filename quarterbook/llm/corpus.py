"""Corpus table definitions and shared helpers for document operators."""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.errors import MissingInputError
from quarterbook.operators.columns import require_columns
from quarterbook.session import materialize, get_size_setting_bytes
from quarterbook.sources import files
from quarterbook.sources.tables import table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

# Word delimiters: the same six whitespace characters used by ``bytes.split`` and ``bytes.strip``.
WHITE_SPACE = " \t\n\v\f\r"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and validate its required columns, keeping any extra columns."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise MissingInputError(
            f"The input table {name} is missing: there is no {path}."
        )
    return require_columns(
        spark.read.parquet(path), REQUIRED_COLUMNS[name], f"table {name}"
    )


def resolve_tokenizer_path(name: str, folder: str = "") -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+"))).cast(
        "bigint"
    )


def document_key(id_col: str, *content_cols: Column | str) -> Column:
    """Build a composite key from a document's ``id`` and a ``digest`` of its content.

    The key is never null, and it distinguishes different texts even if their ids are null or duplicated.
    """
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(*content_cols).alias("digest")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_attributes(
    docs: DataFrame, key: Column, attributes: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join a ``(key, attribute)`` table to the documents, returning the result and the attribute column name.

    Operators compute attributes on narrow rows, so the text is shuffled only once, in this join. The attributes
    grow with the corpus, so they are never broadcast. They are materialized first to avoid recomputing them if an
    executor is lost.
    """
    key_col = unique_column_name(docs, "_key")
    attr_col = unique_column_name(docs, "_fact")
    materialized = materialize(attributes.toDF(key_col, attr_col))
    return (
        docs.withColumn(key_col, key)
        .join(materialized.hint("merge"), key_col, how)
        .drop(key_col),
        attr_col,
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column of the same name."""
    temp_col = unique_column_name(docs, "_record")
    with_struct = docs.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at 2 MiB, since words take 20 times as much memory as Python objects.

    Spark reads the setting at execution time, so it must remain set. It does not affect results.
    """
    if get_size_setting_bytes(spark, _BATCH_BYTES_SETTING) > _BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over a batch of texts as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
