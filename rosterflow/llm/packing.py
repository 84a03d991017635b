"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) is online: it
needs only the number of open context windows (bins) at each fill level. Each task therefore
tokenises and packs its own partition, with no shuffle.
"""

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, pairwise
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from rosterflow.llm.texts import (
    SLICE_BYTES,
    cache_per_worker,
    slice_text_batches,
    whole_text,
)
from rosterflow.llm.words import TokenizedTexts, find_distinct_word_indices

_ID_BYTES = 4
_MAX_CACHED_WORDS = 2**20
_ENCODE_BATCH_SIZE = 512
_MARKER = "^"

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "ids": pa.binary()}
)


class Piece(NamedTuple):
    """A slice of a document's token ids, stored as little-endian unsigned 32-bit integers."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> Self:
        """Return the slice `[start, stop)`, with token offsets relative to this piece."""
        ids = self.ids[start * _ID_BYTES : stop * _ID_BYTES]
        return type(self)(self.doc_id, self.doc_tokens, self.start + start, ids)


class SumOfSquaresPacker:
    """Online bin packer for one partition. `levels[h]` counts the open windows with `h` tokens."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.open_windows = capacity, 0
        self.levels = np.zeros(capacity + 1, np.int64)
        self._windows: defaultdict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding a piece minimises the sum of squared counts.

        Level 0 opens a new window. Empty and full windows are not counted. Ties go to the highest
        fill level.
        """
        source_counts = self.levels[: self.capacity - length + 1]
        target_counts = self.levels[length:]
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 2 * target_counts + 1
        source_delta[0] = target_delta[-1] = 0
        return (
            len(source_counts) - 1 - int((source_delta + target_delta)[::-1].argmin())
        )

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Add a document, splitting it only if it exceeds `capacity`, and yield filled windows."""
        for start in range(0, document.length, self.capacity):
            piece = document.part(start, start + self.capacity)
            level = self.best_level(piece.length)
            window = self._take(level) if level else []
            window.append(piece)
            if level + piece.length == self.capacity:
                yield window
            else:
                self._put(level + piece.length, window)

    def close(self, top_up: bool, leaving: int = 0) -> Iterator[list[Piece]]:
        """Close and yield the fullest windows until at most `leaving` remain open.

        With `top_up`, each is first filled with tokens from the last pieces of the emptiest ones.
        """
        while self.open_windows > leaving:
            max_level = int(np.flatnonzero(self.levels)[-1])
            window = self._take(max_level)
            free_slots = self.capacity - max_level
            while top_up and free_slots and self.open_windows:
                min_level = int(np.flatnonzero(self.levels)[0])
                *rest, piece = self._take(min_level)
                window.append(piece.part(0, free_slots))
                if piece.length > free_slots:
                    rest.append(piece.part(free_slots, piece.length))
                if rest:
                    self._put(min_level - window[-1].length, rest)
                free_slots -= window[-1].length
            yield window

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.open_windows -= 1
        return self._windows[level].pop()

    def _put(self, level: int, window: list[Piece]) -> None:
        self.levels[level] += 1
        self.open_windows += 1
        self._windows[level].append(window)


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's  one,\ttwo\n3 \v4\f(five)\r\nof the six. "
        full_text_ids = self._each([probe]).flatten()
        per_word_ids = self._each(probe.split()).flatten()
        self._drops_space = full_text_ids.equals(per_word_ids)
        self._words, self._ids = pa.array([], pa.string()), self._each([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and a flat array of token ids."""
        if not self._drops_space:
            id_lists = self._each(texts.to_pylist())
            return id_lists.offsets.to_numpy(), id_lists.flatten().to_numpy()
        words = TokenizedTexts.split(texts)
        cache_indices = find_distinct_word_indices(words.vocabulary, self._words)
        is_new = cache_indices == len(self._words)
        new_words = words.vocabulary.filter(is_new)
        cache_indices[is_new] += np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, *self._joined(new_words.to_pylist())])
        if len(ids) <= _MAX_CACHED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        id_lists = ids.take(cache_indices[words.codes])
        return id_lists.offsets.to_numpy()[words.offsets], id_lists.flatten().to_numpy()

    def _joined(self, words: list[str]) -> Iterator[pa.LargeListArray]:
        """Encode each batch of words as one delimited string, at half the cost of `_each`."""
        marker_ids = self._each([_MARKER]).flatten().to_pylist()
        for start in range(0, len(words), _ENCODE_BATCH_SIZE):
            batch = words[start : start + _ENCODE_BATCH_SIZE]
            ids = self._each([f" {_MARKER} ".join(batch)]).flatten().to_numpy()
            marker_positions = np.flatnonzero(np.isin(ids, marker_ids))
            if len(marker_ids) == 1 and len(marker_positions) == len(batch) - 1:
                offsets = np.r_[
                    0, np.append(marker_positions, len(ids)) - np.arange(len(batch))
                ]
                yield pa.LargeListArray.from_arrays(
                    offsets, np.delete(ids, marker_positions)
                )
            else:
                yield self._each(batch)

    def _each(self, texts: list[str]) -> pa.LargeListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = (
            texts[i : i + _ENCODE_BATCH_SIZE]
            for i in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        ids = (encoding.ids for batch in batches for encoding in encode(batch))
        return pa.array(ids, pa.large_list(pa.uint32()))


def _windows_to_record_batch(
    windows: list[list[Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window:
            doc_id, doc_tokens, start, ids = piece
            rows.append(
                (doc_id, start, piece.length, doc_tokens, sequence_id, offset, ids)
            )
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECES_SCHEMA)))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    top_up: bool = True,
    max_open_windows: int = 4096,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and pack into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, the piece's `start` and `length` within the document, the
    document's token count `doc_tokens`, the `sequence_id` and `offset` within that sequence, and
    the token `ids` as little-endian 32-bit integers.

    The fullest window is closed whenever more than `max_open_windows` are open, and the rest are
    flushed at the end of the partition. With `top_up`, all but the last window are filled before
    closing, at the cost of one split each. Without it, documents that fit a window are never split.

    A null or empty text encodes to just `end_id`, and special token strings are treated as plain
    text. Duplicate rows and rows with null ids are packed too. Empty input returns no rows. A long
    text is tokenised in full by one task and spans as many windows as needed.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(_CachingEncoder, tokenizer_json)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches, 2 * SLICE_BYTES)
        if (first := next(slices, None)) is None:
            return
        encoder = get_encoder()
        packer = SumOfSquaresPacker(capacity)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for batch in chain([first], slices):
            offsets, ids = encoder.encode(batch["text"].cast(pa.string()))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
            closed: list[list[Piece]] = []
            for doc_id, (start, stop) in zip(batch["doc_id"].to_pylist(), bounds):
                closed += packer.add(
                    Piece(doc_id, stop - start, 0, ids[start:stop].tobytes())
                )
                closed += packer.close(top_up, leaving=max_open_windows)
            yield _windows_to_record_batch(closed, sequence_ids)
        yield _windows_to_record_batch(list(packer.close(top_up)), sequence_ids)

    texts = docs.select(F.col("doc_id").cast("long"), whole_text())
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `length`, `padding` and `ids`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        capacity
    )
    pad_bytes = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "length",
        (padded_length - F.col("length")).alias("padding"),
        F.rpad("ids", (padded_length * _ID_BYTES).cast("int"), pad_bytes).alias("ids"),
    )
