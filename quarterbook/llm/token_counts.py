"""Count tokens under a unigram tokenizer without shuffling or materializing token lists.

For each batch, a task inserts the distinct uncached pre-tokens into a trie and stores the token counts at their
terminal nodes in a bounded cache.
"""

import math
import re
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarterbook.llm.corpus import (
    limit_arrow_batches,
    read_corpus_table,
    resolve_tokenizer_path,
)
from quarterbook.llm.unigram_trie import UnigramTrie

STANDARD_VOCABULARY = "piece_bpe_32k.model"

# SentencePiece's space marker.
_SPACE_SIGN = "\u2581"
_PRE_TOKEN = re.compile(" +[^ ]*")
_COUNT_CACHE_SIZE = 500_000


class UnigramModel(NamedTuple):
    """The log probability of each piece. Spaces may appear only at the start of a piece.

    An out-of-vocabulary character counts as one token per UTF-8 byte with ``byte_fallback``, and as one without it.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True


def load_unigram_model(path: str) -> UnigramModel:
    """Load the pieces and scores of a SentencePiece model.

    BPE models store integer ranks instead of probabilities, so their probabilities are estimated with Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=path)
    special_checks = (
        processor.is_unknown,
        processor.is_control,
        processor.is_unused,
        processor.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = processor.get_score(ids)
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        harmonic_sum = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * harmonic_sum) for rank in ranks]
    pieces = (piece.replace(_SPACE_SIGN, " ") for piece in processor.id_to_piece(ids))
    return UnigramModel(
        dict(zip(pieces, scores)), any(map(processor.is_byte, range(len(processor))))
    )


def count_tokens(
    docs: DataFrame, model: UnigramModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the length of each full text's most likely segmentation. Ties go to the fewest tokens.

    Texts are not normalized. Null and empty texts have 0 tokens, and runtime is linear in word length. Rows are
    counted independently, so duplicates get identical results and empty input gives empty output. An existing
    ``n_tokens`` column is overwritten.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("bigint")
    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie, count_cache = UnigramTrie(*broadcast_model.value), {}
        for texts in batches:
            if len(count_cache) > _COUNT_CACHE_SIZE:
                count_cache.clear()
            split_texts = list(map(_pre_tokenize, texts.to_pylist()))
            count_cache |= trie.terminal_counts(
                list(set(chain.from_iterable(split_texts)).difference(count_cache))
            )
            yield pa.array(
                (
                    sum(map(count_cache.__getitem__, pre_tokens))
                    for pre_tokens in split_texts
                ),
                pa.int64(),
            )

    limit_arrow_batches(spark)
    return docs.withColumn("n_tokens", count_batches(text_col))


def run_count_tokens(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = STANDARD_VOCABULARY,
    tokenizer_dir: str = "",
) -> DataFrame:
    """Return the token count of every document under a unigram model.

    Pieces are loaded from the SentencePiece file ``vocabulary`` in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``).
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(
        docs, load_unigram_model(resolve_tokenizer_path(vocabulary, tokenizer_dir))
    ).drop("text")


def _pre_tokenize(text: str | None) -> list[str]:
    """Prepend a space, as SentencePiece does, and split the text before each run of spaces."""
    return _PRE_TOKEN.findall(" " + text.replace(_SPACE_SIGN, " ")) if text else []
