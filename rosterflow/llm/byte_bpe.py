"""Linear-time byte-level BPE using longest-match search with backtracking.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible: running
BPE on just the pair's bytes reproduces the pair. Each text has only one such sequence, so the
encoder tries the longest token at each position and backtracks until all pairs are compatible.
Bytes are stored as Latin-1 characters because the Aho-Corasick automaton searches strings.
"""

import base64
import math
import struct
import unicodedata
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from rosterflow.llm.texts import (
    SLICE_BYTES,
    from_raw_bytes,
    map_texts,
    cache_per_worker,
    to_raw_bytes,
    slice_text_batches,
)

# Pre-tokenisation pattern of the public byte-level vocabularies. Merges never cross its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern targets Unicode 16.0, but Python 3.13 ships the 15.1 tables. These are the letters,
# followed by the numbers, added in 16.0.
_ADDED_IN_UNICODE_16 = regex.compile(
    r"[\u1C89\u1C8A\uA7CB-\uA7CD\uA7DA-\uA7DC\U000105C0-\U000105F3\U00010D4A-\U00010D65"
    r"\U00010D6F-\U00010D85\U00010EC2-\U00010EC4\U00011380-\U00011389\U0001138B\U0001138E"
    r"\U00011390-\U000113B5\U000113B7\U000113D1\U000113D3\U00011BC0-\U00011BE0"
    r"\U00013460-\U000143FA\U00016100-\U0001611D\U00016D40-\U00016D6C\U00018CFF"
    r"\U0001E5D0-\U0001E5ED\U0001E5F0"
    r"\U00010D40-\U00010D49\U000116D0-\U000116E3\U00011BF0-\U00011BF9\U00016130-\U00016139"
    r"\U00016D70-\U00016D79\U0001CCF0-\U0001CCF9\U0001E5F1-\U0001E5FA]"
)

# Lookup table: true for bytes that cannot start a UTF-8 whitespace character.
_STARTS_WORD = ~np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])

_CACHE_MAX_ENTRIES = 2**20
_CACHE_MAX_CHARACTERS = 2**24


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ids (also the merge ranks) from a file with a base64 token and an id per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _BoundedCache(dict):
    """A memoisation cache that is cleared when it reaches its entry or total key size limit."""

    def __init__(self, function: Callable) -> None:
        self._function, self._size = function, 0

    def __missing__(self, key: Hashable):
        if len(self) >= _CACHE_MAX_ENTRIES or self._size >= _CACHE_MAX_CHARACTERS:
            self.clear()
            self._size = 0
        self._size += len(key)
        result = self[key] = self._function(key)
        return result


def _substitute_new_character(character: str) -> str:
    """Replace a character newer than Unicode 16.0 so any `regex` version splits it as a symbol."""
    is_assigned = unicodedata.category(character) != "Cn" or _ADDED_IN_UNICODE_16.match(
        character
    )
    return character if is_assigned else "\N{REPLACEMENT CHARACTER}"


class BacktrackingEncoder:
    """Encodes texts as little-endian unsigned 32-bit token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = regex.compile(pattern)
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._pieces = _BoundedCache(self._encode_piece)
        self._compatible = _BoundedCache(self._stay_apart)
        self._shorter = _BoundedCache(self._longest_proper_prefix)
        self._stand_ins = _BoundedCache(_substitute_new_character)

    def encode(self, text: str) -> bytes:
        """Encode each match of the split pattern and concatenate the token ids."""
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts.

        `SPLIT_PATTERN` always starts a new match at the last space before a word. With that
        pattern, texts are split into chunks at those spaces and each unique chunk is encoded once.
        """
        if self._pattern.pattern != SPLIT_PATTERN:
            return pa.array(map(self.encode, texts.to_pylist()), pa.binary())
        offsets, data = to_raw_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        chunk_offsets = np.sort(
            np.append(offsets, spaces[_STARTS_WORD[data[spaces + 1]]]), kind="stable"
        )
        chunks = from_raw_bytes(chunk_offsets, data, pa.string()).dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(list(map(self.encode, unique_chunks)), pa.binary())
        id_offsets, ids = to_raw_bytes(encoded.take(chunks.indices))
        return from_raw_bytes(
            id_offsets[np.searchsorted(chunk_offsets, offsets)], ids, pa.binary()
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or text.isprintable():
            return self._pattern.findall(text)
        matches = self._pattern.finditer(
            "".join(map(self._stand_ins.__getitem__, text))
        )
        return [text[slice(*match.span())] for match in matches]

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        tokens = [data] if data in self._ranks else self._backtrack(data)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

    def _backtrack(self, data: str) -> list[str]:
        """Tokenise `data` by longest match, backtracking on incompatible pairs.

        Only one compatible sequence ends at any position, so no position is advanced to twice.
        """
        longest_match = [""] * (len(data) + 1)
        for end, (end_offset, token) in self._automaton.iter(data):
            longest_match[end - end_offset] = token
        compatible = self._compatible
        next_prefix = self._shorter
        size = len(data)
        tokens: list[str] = []
        position, token = 0, longest_match[0]
        while position < size:
            if not token:
                token = tokens.pop()
                position -= len(token)
                token = next_prefix[token]
            elif not tokens or compatible[tokens[-1], token]:
                tokens.append(token)
                position += len(token)
                token = longest_match[position]
            else:
                token = next_prefix[token]
        return tokens

    def _longest_proper_prefix(self, token: str) -> str:
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ranks), "")

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether merging the pair's bytes (lowest rank, then leftmost) reproduces it."""
        get_rank = self._ranks.get
        parts = list("".join(pair))
        merge_ranks = [
            get_rank(left + right, math.inf) for left, right in zip(parts, parts[1:])
        ]
        while merge_ranks and (min_rank := min(merge_ranks)) < math.inf:
            index = merge_ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del merge_ranks[index]
            if index:
                merge_ranks[index - 1] = get_rank(
                    parts[index - 1] + parts[index], math.inf
                )
            if index < len(merge_ranks):
                merge_ranks[index] = get_rank(parts[index] + parts[index + 1], math.inf)
        return tuple(parts) == pair


class Decoder:
    """Decodes token ids to bytes. Nulls decode to empty bytes; unknown ids raise `ValueError`."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """Decode each row of little-endian 32-bit token ids to bytes."""
        offsets, data = to_raw_bytes(ids.cast(pa.binary()).fill_null(b""))
        tokens = self._tokens.take(np.minimum(data.view("<u4"), len(self._tokens) - 1))
        if tokens.null_count or (offsets % 4).any():
            raise ValueError("The ids do not belong to this vocabulary")
        token_offsets, text = to_raw_bytes(tokens)
        return from_raw_bytes(token_offsets[offsets // 4], text, pa.binary())


def encode_texts(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Encode each text, returning the `keep` columns and `ids` as little-endian 32-bit integers.

    With `round_trip`, the ids are also decoded into a `decoded` column in the same pass.

    There are no special tokens. Null or empty texts produce no ids. Duplicate rows and null
    `doc_id` values are preserved, and empty input returns no rows. No shuffle is needed, and time
    and memory are linear in the text length.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(BacktrackingEncoder, ranks, pattern)
    )
    decoder = Decoder(ranks)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = get_encoder().encode_all(texts)
        return [ids, decoder.decode_all(ids)] if round_trip else [ids]

    schema = "ids binary, decoded binary" if round_trip else "ids binary"
    return map_texts(docs, encode, schema, keep, 2 * SLICE_BYTES)


def decode_ids(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, replacing any existing column of that name."""
    decoder = Decoder(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, column="ids"):
            yield batch.append_column("decoded", decoder.decode_all(batch["ids"]))

    df = encoded_df.drop("decoded")
    return df.mapInArrow(
        decode, StructType([*df.schema, StructField("decoded", BinaryType())])
    )
