"""Test byte-level BPE against a quadratic reference implementation and tiktoken, including round trips."""

import random
import struct
import sys
import unicodedata
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterbook.llm.byte_bpe import (
    SPLIT_PATTERN,
    STANDARD_RANKS,
    decode,
    encode,
    load_ranks,
    run_encode_documents,
)
from quarterbook.llm.corpus import resolve_tokenizer_path
from quarterbook.llm.pair_merging import ID_TYPE, PairMerger, build_pair_table
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_documents,
)
from tests.support.plans import get_plan_lines, get_plan
from tests.support.tables import assert_same_rows, read_rows, table

BYTE_RANKS = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(resolve_tokenizer_path(STANDARD_RANKS))


def tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_encodes_like_tiktoken(docs, ranks):
    reference_encode = tiktoken_encoder(ranks)
    result = decode(encode(docs, ranks), ranks)
    rows = result.collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            reference_encode(row.text or ""),
            (row.text or "").encode(),
        )
    return result


def reference_bpe_encode(piece, ranks):
    parts = [bytes([value]) for value in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, database=None)
@given(
    tokens=st.lists(
        st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True, max_size=20
    ),
    pieces=st.lists(st.text("ab", max_size=40).map(str.encode), unique=True),
)
def test_merges_leftmost_lowest_rank_pair_first(tokens, pieces):
    ranks = BYTE_RANKS | {token: 256 + i for i, token in enumerate(tokens)}
    merger = PairMerger(ranks, build_pair_table(ranks))
    batch_result = merger.merge(pieces * 20)
    for piece in pieces:
        assert merger.merge([piece]) == {piece: batch_result[piece]}
        assert np.frombuffer(
            batch_result[piece], ID_TYPE
        ).tolist() == reference_bpe_encode(piece, ranks)


def test_merges_very_long_piece(ranks):
    piece = b"a" * 100_001
    merged = PairMerger(ranks, build_pair_table(ranks)).merge([piece])[piece]
    assert np.frombuffer(merged, ID_TYPE).tolist() == [ranks[b"aaaa"]] * 25_000 + [
        ranks[b"a"]
    ]


def test_handles_edge_cases_and_empty_input(spark, ranks):
    docs = edge_case_documents(spark).withColumns(
        {"token_ids": F.lit("x"), "decoded": F.lit("x")}
    )
    assert_colliding_columns_preserved(assert_encodes_like_tiktoken(docs, ranks))
    assert_encodes_like_tiktoken(documents(spark, []), ranks)


def test_random_unicode_matches_tiktoken_with_multilingual_vocabulary(spark):
    rng = random.Random(0)
    assigned = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    fragments = [
        *rng.sample(assigned, 400),
        *assigned[:256],
        *filter(str.isspace, assigned),
        *[" "] * 99,
        "'s",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(300)]
    assert_encodes_like_tiktoken(
        documents(spark, texts),
        load_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")),
    )


def test_piece_in_vocabulary_is_encoded_without_merges(spark):
    assert encode(
        documents(spark, ["abc"]), BYTE_RANKS | {b"abc": 256}
    ).first().token_ids == [256]


def test_decodes_valid_ids_to_bytes_and_invalid_ids_to_null(spark):
    id_lists = [[104, 105], None, [], [195], [104, None], [256], [-1], [99_999]]
    decoded = decode(
        table(spark, "token_ids ARRAY<INT>", [(ids,) for ids in id_lists]), BYTE_RANKS
    )
    assert [row.decoded for row in decoded.collect()] == [
        b"hi",
        None,
        b"",
        b"\xc3",
        None,
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        encode(documents(spark, []), {b"a": 0})


def test_encodes_sample_once_without_shuffle(spark, sample_dir, ranks):
    reference_encode = tiktoken_encoder(ranks)
    digests = run_encode_documents(spark, sample_dir)

    def build_expected_row(doc):
        ids = reference_encode(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc["doc_id"],
            len(ids),
            sha256(packed).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )

    assert_same_rows(
        digests, list(map(build_expected_row, read_rows(sample_dir, "documents")))
    )
    assert "".join(get_plan_lines(digests, "Arguments")).count(
        "encode_batches"
    ) == 1 and "Exchange" not in get_plan(digests)
