"""Helpers for running vectorized code over a text column in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 * 2**20

T = TypeVar("T")


def whole_text(column: str = "text") -> Column:
    """Return the text with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with at most `slice_bytes` of text after the first row."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(ends // slice_bytes, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
    # An idle Python worker would otherwise hold its peak memory while the executor needs it.
    pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batches of texts, returning the `keep` columns plus those in `schema`.

    Null texts are passed as empty strings. A new column replaces a `keep` column of the same name.
    """
    result_schema = StructType.fromDDL(schema)
    keep_cols = [name for name in keep if name.lower() not in result_schema.names]
    arrow_types = to_arrow_schema(result_schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            results = func(batch["text"].cast(pa.string()))
            columns = [
                _to_arrow_array(*pair)
                for pair in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns[1:], *columns], [*keep_cols, *result_schema.names]
            )

    aliased_cols = (docs[name].alias(f"kept_{i}") for i, name in enumerate(keep_cols))
    output_schema = StructType([*docs.select(*keep_cols).schema, *result_schema])
    return docs.select(whole_text(), *aliased_cols).mapInArrow(
        map_batches, output_schema
    )


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls `factory` once per Python worker.

    A worker reuses its copy of a broadcast variable across tasks and drops it when the job ends.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def to_raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets of non-null strings and a zero-copy view of their bytes."""
    if not len(strings):
        return np.zeros(1, np.int32), np.zeros(0, np.uint8)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_raw_bytes(
    offsets: np.ndarray, data: np.ndarray | bytes, dtype: pa.DataType
) -> pa.Array:
    """Build a string or binary array from offsets and bytes. The inverse of `to_raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of `values` along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def group_records_by_text(
    text_indices: np.ndarray, count: int, **fields: Sequence
) -> pa.ListArray:
    """Group records into one list for each of `count` texts.

    `text_indices` maps each record to its text and must be sorted in ascending order.
    """
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = np.searchsorted(text_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, records)
