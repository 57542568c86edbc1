"""Encode and decode documents with a byte-level BPE vocabulary. Neither operation requires a shuffle."""

from base64 import b64decode
from collections.abc import Iterator, Mapping
from hashlib import sha256
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm.corpus import (
    limit_arrow_batches,
    read_corpus_table,
    resolve_tokenizer_path,
)
from quarterbook.llm.pair_merging import ID_TYPE, PairMerger, build_pair_table

STANDARD_RANKS = "byte_bpe_50k.tiktoken"
# The published pre-tokenization pattern for the standard ranks. Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE_CACHE_SIZE = 300_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file. Each line contains a base64-encoded token and its rank, which is also its id."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, replacing any existing column of that name.

    Each match of ``pattern`` is merged independently, with rank ties resolved leftmost first. Special token strings
    are treated as ordinary text. Null or empty text yields no ids, and texts and matches are never truncated.
    Rows are encoded independently, so duplicate rows get the same ids and empty input gives empty output.
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast((dict(ranks), build_pair_table(ranks)))

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_BatchEncoder(*vocabulary.value, pattern).encode, batches)

    limit_arrow_batches(spark)
    return docs.withColumn("token_ids", encode_batches(text_col))


def decode(
    encoded: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column, replacing any existing column of that name.

    The result is binary because a token sequence may end in the middle of a multi-byte character. It is null if
    the array is null or contains a null or out-of-vocabulary id.
    """
    spark = encoded.sparkSession
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    tokens = spark.sparkContext.broadcast(
        pa.array(map(id_to_token.get, range(unknown_id + 1)), pa.binary())
    )

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids, offsets = _flatten(id_lists, unknown_id)
        pieces = tokens.value.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
        )

    limit_arrow_batches(spark)
    return encoded.withColumn("decoded", decode_batch(ids_col))


def ids_sha256(token_ids: Column | str) -> Column:
    """Return the SHA-256 hex digest of the token ids, packed as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest_batch(id_lists: pa.Array) -> pa.Array:
        ids, offsets = _flatten(id_lists, -1)
        packed = ids.astype(ID_TYPE)
        return pa.array(
            (sha256(packed[start:end]).hexdigest() for start, end in pairwise(offsets)),
            pa.string(),
        )

    return digest_batch(token_ids)


def run_encode_documents(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = STANDARD_RANKS,
    tokenizer_dir: str = "",
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of its token ids and decoded bytes.

    Ranks are loaded from the ``vocabulary`` file in ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``.
    """
    ranks = load_ranks(resolve_tokenizer_path(vocabulary, tokenizer_dir))
    encoded = encode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), ranks
    )
    return decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


class _BatchEncoder:
    """Per-task encoder that keeps a bounded cache of encoded pieces across batches."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pairs: tuple[np.ndarray, np.ndarray],
        pattern: str,
    ):
        self._ranks = ranks
        self._merger = PairMerger(ranks, pairs)
        self._split = regex.compile(pattern).findall
        self._packed_ids: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        split_texts = [
            self._split(text or "", concurrent=False) for text in texts.to_pylist()
        ]
        self._learn(set(chain.from_iterable(split_texts)))
        packed = [
            b"".join(map(self._packed_ids.__getitem__, pieces))
            for pieces in split_texts
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // ID_TYPE.itemsize
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), ID_TYPE).astype(np.int32)
        )

    def _learn(self, pieces: set[str]) -> None:
        if len(self._packed_ids) > _PIECE_CACHE_SIZE:
            self._packed_ids.clear()
        uncached = {
            piece: piece.encode() for piece in pieces.difference(self._packed_ids)
        }
        # A piece in the vocabulary maps directly to its token, even if no sequence of merges produces it.
        merged = self._merger.merge(
            [raw for raw in uncached.values() if raw not in self._ranks]
        )
        for piece, raw in uncached.items():
            rank = self._ranks.get(raw)
            self._packed_ids[piece] = (
                merged[raw]
                if rank is None
                else rank.to_bytes(ID_TYPE.itemsize, "little")
            )


def _flatten(id_lists: pa.Array, null_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's token ids as a flat array, along with the list offsets."""
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return id_lists.flatten().fill_null(null_id).to_numpy(), np.concatenate(
        [[0], np.cumsum(lengths)]
    )
