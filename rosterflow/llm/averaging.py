"""Distributed training by parameter averaging: each task trains a local copy of the weights on its
partition, and Spark averages the copies.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weights are averaged in segments of this size, so that no single task receives every full copy.
_SEGMENT_SIZE = 256

Trainer = Callable[[np.ndarray, Iterator[pa.RecordBatch]], int]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def descend(self, gradient: np.ndarray) -> None:
        """Apply one gradient descent step."""
        self._steps += 1
        # The epsilons stop moments with zero gradient from decaying into slow subnormal floats.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.01 * (gradient * gradient + 1e-20 - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


def train_and_average(
    df: DataFrame, weights: np.ndarray, train_fn: Trainer
) -> np.ndarray:
    """Train for one epoch on `df` and return the averaged weights, unchanged without examples.

    `train_fn` updates a task's local copy in place and returns the number of examples it processed,
    which weights that copy in the average. Tasks are stateless, so failed ones are safe to retry.
    """
    offsets = np.append(np.arange(0, len(weights), _SEGMENT_SIZE), len(weights)).astype(
        np.int32
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = weights.copy()
        if num_examples := train_fn(local_weights, batches):
            segments = pa.ListArray.from_arrays(offsets, local_weights)
            segment_ids = np.arange(len(segments))
            counts = np.full(len(segments), float(num_examples))
            yield pa.record_batch(
                {"segment": segment_ids, "share": counts, "values": segments}
            )

    weighted_mean = Summarizer.mean(array_to_vector(F.col("values")), F.col("share"))
    averaged = (
        df.mapInArrow(
            train_partition, "segment long, share double, values array<float>"
        )
        .groupBy("segment")
        .agg(vector_to_array(weighted_mean, "float32").alias("values"))
        .toArrow()
    )
    if not len(averaged):
        return weights
    return (
        averaged.sort_by("segment")["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .copy()
    )
