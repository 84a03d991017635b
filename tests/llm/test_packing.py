"""Test that packing preserves all tokens, follows the sum-of-squares rule and limits padding."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterflow.llm import production, queries
from rosterflow.llm.corpus import get_tokenizer_path
from rosterflow.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_column_by_doc_id,
)
from tests.support import collect_sorted_rows


@cache
def tokenizer(name):
    loaded = Tokenizer.from_file(get_tokenizer_path(name))
    loaded.encode_special_tokens = True
    return loaded


def pack_token_ids(text, name=production.PACKING_TOKENIZER_FILE):
    token_ids = [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def get_sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting that its pieces are contiguous and fit the capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_best_level_minimizes_sum_of_squares():
    rng = random.Random(4)
    packer = SumOfSquaresPacker(20)
    for _ in range(400):
        length = rng.randint(1, 20)
        costs = {}
        for level in range(21 - length):
            if level == 0 or packer.levels[level]:
                counts = packer.levels.copy()
                counts[level] -= 1
                counts[level + length] += 1
                costs[level] = (counts[1:20] ** 2).sum()
        assert costs[packer.best_level(length)] == min(costs.values())
        list(packer.add(Piece(0, length, 0, bytes(4 * length))))


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 40)), st.booleans())
def test_each_token_is_packed_into_exactly_one_window(lengths, top_up):
    packer, windows = SumOfSquaresPacker(16), []
    for doc_id, length in enumerate(lengths):
        windows += packer.add(Piece(doc_id, length, 0, bytes(4 * length)))
    windows += packer.close(top_up)
    pieces = [piece for window in windows for piece in window]
    packed_positions = [
        (piece.doc_id, piece.start + n) for piece in pieces for n in range(piece.length)
    ]
    assert sorted(packed_positions) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    assert all(0 < sum(piece.length for piece in window) <= 16 for window in windows)
    if top_up:
        assert len(windows) == -(-sum(lengths) // 16)
    else:
        assert len(pieces) == sum(-(-length // 16) for length in lengths)


@pytest.mark.parametrize(
    "name", [production.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def test_packs_edge_case_rows_without_losing_tokens(spark, name):
    docs = documents(spark, EDGE_CASE_ROWS)
    pieces = pack_documents(
        docs, get_tokenizer_path(name), 1, 100, max_open_windows=3
    ).collect()
    get_sequence_lengths(pieces, 100)
    token_bytes = {
        doc_id: pack_token_ids(text, name) for doc_id, text in EDGE_CASE_ROWS
    }
    for piece in pieces:
        assert (
            piece.ids
            == token_bytes[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        )
        assert 4 * piece.doc_tokens == len(token_bytes[piece.doc_id])
    packed_positions = Counter(
        (row.doc_id, row.start + n) for row in pieces for n in range(row.length)
    )
    assert packed_positions == Counter(
        (doc, n) for doc, _ in EDGE_CASE_ROWS for n in range(len(token_bytes[doc]) // 4)
    )
    assert pack_documents(documents(spark, []), get_tokenizer_path(name), 1).isEmpty()


def test_long_stream_packs_efficiently_without_top_up(spark):
    docs = documents(
        spark, [(n, generate_text(n, n % 17)) for n in range(3000)], partitions=1
    )
    path = get_tokenizer_path(production.PACKING_TOKENIZER_FILE)
    pieces = pack_documents(docs, path, 1, 64, top_up=False).collect()
    lengths = get_sequence_lengths(pieces, 64)
    assert len(pieces) == 3000 and sum(lengths) >= 0.98 * 64 * len(lengths)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [(0, 1, 2, b"bbbbcccc"), (0, 0, 1, b"aaaa"), (1, 0, 2, b"ddddeeee")]
    pieces = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert collect_sorted_rows(assemble_sequences(pieces, capacity=4, pad_id=7)) == [
        (0, 3, 1, b"aaaabbbbcccc\7\0\0\0"),
        (1, 2, 0, b"ddddeeee"),
    ]


def test_packing_query_preserves_tokens_and_fills_sequences_on_sample(spark, sample):
    token_bytes = {
        doc_id: pack_token_ids(text)
        for doc_id, text in read_column_by_doc_id(sample, "documents", "text").items()
    }
    pieces = queries.packed_sequences(spark, sample).collect()
    byte_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert 4 * piece.start == byte_offsets[piece.doc_id]
        byte_offsets[piece.doc_id] += 4 * piece.length
        expected_bytes = token_bytes[piece.doc_id][
            4 * piece.start : byte_offsets[piece.doc_id]
        ]
        assert piece.ids_crc32 == zlib.crc32(expected_bytes)
    assert byte_offsets == {doc_id: len(data) for doc_id, data in token_bytes.items()}
    lengths = get_sequence_lengths(pieces, 2048)
    assert sum(lengths) >= 0.99 * 2048 * len(lengths)


@pytest.mark.parametrize(
    ("top_up", "size", "levels"), [(False, 8, [6, 7]), (True, 10, [4, 7])]
)
def test_closes_only_fullest_window_at_open_window_limit(top_up, size, levels):
    packer = SumOfSquaresPacker(10)
    for length in (7, 8, 6):
        assert not list(packer.add(Piece(length, length, 0, bytes(4 * length))))
    [window] = packer.close(top_up, leaving=2)
    assert sum(piece.length for piece in window) == size
    assert packer.levels.nonzero()[0].tolist() == levels
