"""Pipeline that builds a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage consumes the full output of the previous stage. Results are materialized as Parquet, so losing an
executor recomputes at most part of one stage. This module belongs to the ``quarterbook.llm`` package.

All stages accept nulls in any column, process text of any length without truncation, and return no rows for empty
input. All but the last preserve the input columns, including extra columns of any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.byte_bpe import STANDARD_RANKS, decode, encode, load_ranks
from quarterbook.llm.corpus import read_corpus_table, resolve_tokenizer_path
from quarterbook.llm.language_id import (
    fit_language_model,
    has_letter,
    identify_languages,
)
from quarterbook.llm.line_dedup import drop_common_lines
from quarterbook.llm.mixing import (
    STANDARD_WEIGHT_CYCLE,
    cycling_weights,
    plan_mix,
    apply_mix_plan,
)
from quarterbook.llm.near_dedup import drop_near_duplicates
from quarterbook.session import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and fill in missing language labels.

    The model is trained on the documents' existing labels. If there are none, only the letter filter applies. Null
    and empty texts fail that filter, and duplicate rows are either all kept or all dropped.
    """
    model = fit_language_model(docs)
    if not model.families:
        return docs.filter(has_letter("text"))
    accepted = identify_languages(_pack_original_columns(docs), model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _restore_original_columns(accepted, lang="coalesce(row.lang, lang_pred)")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents. Duplicate rows count once; all rows are kept, even if empty."""
    return _restore_original_columns(
        drop_common_lines(_pack_original_columns(docs)),
        text="text",
        n_chars="bigint(length(text))",
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents connected by 80% five-word shingle overlap.

    Identical rows are deduplicated, null ids sort last, and texts with no words never match other documents.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights 5, 2, 1, 5, ...

    Upsampled copies keep their id. The null source sorts last, and documents with no words are dropped.
    """
    return apply_mix_plan(docs, plan_mix(docs, cycling_weights(*STANDARD_WEIGHT_CYCLE)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its token ids decode to the original text. Null is treated as empty."""
    ranks = load_ranks(resolve_tokenizer_path(STANDARD_RANKS))
    return decode(encode(docs, ranks), ranks).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS round_trip_ok",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_original_columns(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so that columns added by an operator cannot overwrite the originals."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _restore_original_columns(df: DataFrame, **overrides: str) -> DataFrame:
    """Unpack the original columns, replacing those named in ``overrides`` with the given SQL expressions."""
    names = df.schema["row"].dataType.names
    return df.select(
        *(
            (F.expr(overrides[n]) if n in overrides else F.col("row")[n]).alias(n)
            for n in names
        )
    )
