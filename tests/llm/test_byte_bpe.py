"""Test byte-level BPE against tiktoken. Texts and small vocabularies are synthetic."""

import hashlib
import struct
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rosterflow.llm import byte_bpe, production, queries
from rosterflow.llm.corpus import get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_column_by_doc_id
from tests.support import assert_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text):
        ids = encoding.encode_ordinary(text or "")
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode


@cache
def public_vocabulary():
    ranks = byte_bpe.read_ranks(get_tokenizer_path(production.BYTE_RANKS_FILE))
    return ranks, byte_bpe.BacktrackingEncoder(ranks), build_reference_encoder(ranks)


@settings(database=None, deadline=None, max_examples=500, derandomize=True)
@given(
    st.lists(
        st.text() | st.text("   \t\n\r\x1c\x85\xa0\u2003\u3000'stl-=.0é語"), min_size=1
    )
)
def test_token_ids_match_tiktoken(texts):
    _, encoder, reference_encode = public_vocabulary()
    batch_encoded = encoder.encode_all(pa.array(texts)).to_pylist()
    assert (
        batch_encoded
        == list(map(encoder.encode, texts))
        == list(map(reference_encode, texts))
    )


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_matches_tiktoken_with_arbitrary_merge_order_and_unreachable_tokens(
    tokens, text
):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert byte_bpe.BacktrackingEncoder(ranks).encode(text) == build_reference_encoder(
        ranks
    )(text)


def test_edge_case_rows_round_trip(spark):
    ranks, _, reference_encode = public_vocabulary()
    encoded = byte_bpe.encode_texts(
        documents(spark, EDGE_CASE_ROWS), ranks, keep=["doc_id", "decoded"]
    )
    assert_rows(
        byte_bpe.decode_ids(encoded, ranks),
        [
            (doc_id, reference_encode(text), (text or "").encode())
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert byte_bpe.decode_ids(
        byte_bpe.encode_texts(documents(spark, []), BYTE_RANKS), BYTE_RANKS
    ).isEmpty()


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark):
    def decode(ids):
        return byte_bpe.decode_ids(
            spark.createDataFrame([(ids,)], "ids binary"), BYTE_RANKS
        ).collect()

    assert decode(None)[0].decoded == b""
    with pytest.raises(PythonException, match="do not belong"):
        decode(struct.pack("<I", 999))
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.BacktrackingEncoder({b"a": 0})


def test_query_matches_tiktoken_on_sample_data(spark, sample):
    expected = []
    for doc_id, text in read_column_by_doc_id(sample, "documents", "text").items():
        ids = public_vocabulary()[2](text)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids) // 4, *digests))
    assert_rows(queries.byte_bpe_round_trip(spark, sample), expected)


def test_code_points_split_like_tiktoken_next_to_letter_digit_and_contraction():
    # Each neighbour merges with any byte, so the token IDs reveal the pre-tokenization boundaries.
    merges = [prefix + byte for byte in BYTE_RANKS for prefix in (b"a", b"1")]
    merges += [byte + b"'" for byte in BYTE_RANKS]
    ranks = {
        token: rank for rank, token in enumerate(dict.fromkeys([*BYTE_RANKS, *merges]))
    }
    encoder = byte_bpe.BacktrackingEncoder(ranks)
    reference_encode = build_reference_encoder(ranks)
    # Only sample beyond the fourth plane: no Unicode version has letters, numbers or spaces there.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, 0x110000, 101),
    ]
    texts = (
        f"a{character}\n1{character}\n{character}'s"
        for character in map(chr, code_points)
    )
    assert [
        text for text in texts if encoder.encode(text) != reference_encode(text)
    ] == []
