"""Logistic regression on hashed character n-grams of a URL's host and path.

Features and scores are native Spark SQL expressions, so no Python UDFs are needed.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.exact_copies import lower_ascii

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to any `/`, `?` or `#`."""
    return lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to any `?` or `#`.

    Both host and path are empty if the URL is null or lacks `://`.
    """
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class Ngrams:
    """A feature hasher configured by its n-gram `sizes` and number of hash `buckets`."""

    sizes: tuple[int, ...] = (3, 4, 5)
    buckets: int = 2**15

    def features(self, host: Column, path: Column) -> Column:
        """Return an array of `(bucket, value)` structs, with the intercept first in an extra bucket.

        Host and path are hashed and L2-normalized separately, so a long path cannot outweigh the
        host.
        """
        intercept = F.struct(
            F.lit(self.buckets).alias("bucket"), F.lit(1.0).alias("value")
        )
        parts = self._of_part("host", host), self._of_part("path", path)
        return F.concat(F.array(intercept), *parts)

    def _of_part(self, name: str, text: Column) -> Column:
        """Return the hashed n-gram features of one URL component.

        The text is padded with spaces and ASCII punctuation is replaced by spaces, so a word yields
        the same n-grams in any position.
        """

        def to_buckets(chars: Column) -> Column:
            def hash_ngrams(size: int) -> Column:
                def hash_ngram(_: Column, start: Column) -> Column:
                    hashed = F.hash(F.lit(name), F.slice(chars, start + 1, size))
                    return F.pmod(hashed, F.lit(self.buckets))

                num_ngrams = F.greatest(F.size(chars) - size + 1, F.lit(0))
                return F.transform(F.slice(chars, 1, num_ngrams), hash_ngram)

            return F.array_distinct(F.concat(*map(hash_ngrams, self.sizes)))

        def to_unit_vector(buckets: Column) -> Column:
            value = (1 / F.sqrt(F.size(buckets))).alias("value")
            return F.transform(
                buckets, lambda bucket: F.struct(bucket.alias("bucket"), value)
            )

        padded = F.regexp_replace(
            F.format_string(" %s ", lower_ascii(text)), r"\p{Punct}", " "
        )
        # Bind both arrays to lambda variables so they are built once per row, not once per n-gram.
        return F.transform(
            F.transform(F.array(F.split(padded, "")), to_buckets), to_unit_vector
        )[0]


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per `ngrams` bucket, plus the intercept."""

    ngrams: Ngrams
    weights: np.ndarray

    def score(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that the URL has label 1."""
        # Sending one string to the JVM is much faster than sending a literal for each weight.
        weights_csv = ",".join(map("{:.9g}".format, self.weights))
        weights = F.split(F.lit(weights_csv), ",").cast("array<double>")

        def accumulate(margin: Column, feature: Column) -> Column:
            return margin + F.get(weights, feature["bucket"]) * feature["value"]

        return 1 / (
            1
            + F.exp(
                -F.aggregate(self.ngrams.features(host, path), F.lit(0.0), accumulate)
            )
        )


def fit_url_model(
    labelled_df: DataFrame,
    ngrams: Ngrams = Ngrams(),
    penalty: float = 0.02,
    max_iter: int = 200,
    max_rows: int = 20_000,
) -> UrlModel:
    """Fit a model on a small DataFrame of `url` and `label`, where 1 means block and 0 allow.

    Features for at most `max_rows` URLs, sampled by hash, are collected to the driver. Log loss
    plus `penalty` times half the squared L2 norm of the weights is then minimized for up to
    `max_iter` iterations.

    Null URLs and other labels are ignored, and conflicting labels for a URL resolve to 1. With no
    training examples, every score is 0.5.
    """
    label = F.col("label").cast("int")
    url = F.col("url")
    examples = (
        labelled_df.filter(label.isin(0, 1) & url.isNotNull())
        .groupBy("url")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("url"), "url")
        .limit(max_rows)
        .select(
            "label",
            ngrams.features(extract_host(url), extract_path(url)).alias("features"),
        )
        .select("label", "features.bucket", "features.value")
        .collect()
    )
    labels = np.array([example.label for example in examples], float)
    rows = np.repeat(
        np.arange(len(examples)), np.array([len(e.bucket) for e in examples], int)
    )
    buckets = np.fromiter(
        chain.from_iterable(example.bucket for example in examples), int
    )
    values = np.fromiter(
        chain.from_iterable(example.value for example in examples), float
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = np.bincount(rows, weights[buckets] * values, len(labels))
        log_normalizers = np.logaddexp(0, margins)
        errors = np.exp(margins - log_normalizers) - labels
        loss = (
            log_normalizers.sum() - labels @ margins + penalty * weights @ weights / 2
        )
        return (
            loss,
            np.bincount(buckets, errors[rows] * values, len(weights))
            + penalty * weights,
        )

    return UrlModel(
        ngrams, minimise(loss_and_gradient, np.zeros(ngrams.buckets + 1), max_iter)
    )


def minimise(objective: Objective, x0: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimize a strictly convex objective with L-BFGS (Nocedal, 1980), halving rejected steps."""
    x, (loss, gradient) = x0, objective(x0)
    history, step_size = deque(maxlen=10), 1.0
    for _ in range(max_iter):
        if gradient @ gradient < 1e-10:
            break
        step = -step_size * _newton_direction(gradient, history)
        new_loss, new_gradient = objective(x + step)
        if new_loss < loss + 1e-4 * gradient @ step:
            history.append((step, new_gradient - gradient))
            x = x + step
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
        else:
            step_size /= 2
    return x


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
