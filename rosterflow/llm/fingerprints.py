"""One-permutation MinHash document fingerprints, using only built-in column functions.

Each shingle is hashed once. The hash's top bits select a bin, which keeps its minimum (Li, Owen
and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017), and only a few
low-order bits of each bin are stored (Li and König, 2010).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4
_HASHED_PROBES = 6


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _each(count: int, body: Callable[[Column], Column]) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: body(i))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


@dataclass(frozen=True)
class Fingerprinter:
    """Builds MinHash fingerprints of `bins * bits` bits from shingles of `shingle_words` words."""

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bins < 32
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 32, and bits one up to 16"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint as a hex string, after normalizing case and whitespace.

        Text shorter than a shingle, including null or empty text, is treated as a single shingle.
        """
        tokens = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""
        )
        sorted_hashes = F.sort_array(_let(tokens, self._shingle_hashes))
        return _let(
            _let(_let(sorted_hashes, self._bin_minima), self._densify), self._pack
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        The estimate is corrected for random bin collisions, which have probability `2 ** -bits`.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def unpack_word(packed: Column, word_index: Column) -> Column:
            hex_digits = F.substring(
                packed, word_index * _WORD_DIGITS + 1, _WORD_DIGITS
            )
            return F.conv(hex_digits, 16, 10).cast("long")

        def count_differing_bins(xor_word: Column) -> Column:
            folded = xor_word
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftright(xor_word, shift))
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        def compute_word_distances(pair: Column) -> Column:
            return _each(
                self._words,
                lambda i: _let(
                    unpack_word(pair[0], i).bitwiseXOR(unpack_word(pair[1], i)),
                    count_differing_bins,
                ),
            )

        expected_random_distance = self.bins * (1 - 2.0**-self.bits)
        estimate = (
            1
            - _array_sum(_let(F.array(left, right), compute_word_distances))
            / expected_random_distance
        )
        return _let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    @property
    def _words(self) -> int:
        return self.bins * self.bits // _WORD_BITS

    def _bin(self, hash_value: Column) -> Column:
        return F.shiftrightunsigned(hash_value, 65 - self.bins.bit_length()).cast("int")

    def _shingle_hashes(self, tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - self.shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(tokens, start, self.shingle_words))
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        """Return each bin's minimum hash by keeping its first entry in sorted order."""
        return F.filter(
            sorted_hashes,
            lambda value, i: (i == 0)
            | (self._bin(value) != self._bin(F.get(sorted_hashes, i - 1))),
        )

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        The sequence depends only on the bin index: a fixed number of hashed probes, followed by
        all bins in hash order to guarantee termination.
        """

        def to_sparse_array(min_by_bin: Column) -> Column:
            return _each(
                self.bins, lambda bin_index: F.try_element_at(min_by_bin, bin_index)
            )

        def fill_bin(sparse_bins: Column, bin_index: Column) -> Column:
            probes = (
                F.hash(bin_index, F.lit(attempt)) for attempt in range(_HASHED_PROBES)
            )
            probed_values = (
                F.get(sparse_bins, probe.bitwiseAND(self.bins - 1)) for probe in probes
            )
            fallbacks = F.transform(
                minima,
                lambda min_hash: F.struct(
                    F.xxhash64(bin_index, self._bin(min_hash)), min_hash.alias("least")
                ),
            )
            return F.coalesce(
                F.get(sparse_bins, bin_index),
                *probed_values,
                F.array_min(fallbacks)["least"]
            )

        min_by_bin = F.map_from_arrays(
            F.transform(minima, lambda min_hash: self._bin(min_hash)), minima
        )
        return _let(
            _let(min_by_bin, to_sparse_array),
            lambda sparse_bins: _each(
                self.bins, lambda bin_index: fill_bin(sparse_bins, bin_index)
            ),
        )

    def _pack(self, values: Column) -> Column:
        """Pack each bin's low-order bits into a hex string.

        Values are rehashed with their bin index so that densified copies collide independently.
        """
        bins_per_word = _WORD_BITS // self.bits
        base = 2**self.bits

        def pack_word(low_bits: Column, word_index: Column) -> Column:
            word_bins = F.slice(low_bits, word_index * bins_per_word + 1, bins_per_word)
            packed = F.aggregate(
                word_bins, F.lit(0).cast("long"), lambda acc, x: acc * base + x
            )
            return F.lpad(F.hex(packed), _WORD_DIGITS, "0")

        truncated_hashes = F.transform(
            values, lambda value, i: F.xxhash64(value, i).bitwiseAND(base - 1)
        )
        hex_words = _let(
            truncated_hashes,
            lambda low_bits: _each(self._words, lambda i: pack_word(low_bits, i)),
        )
        return F.lower(F.array_join(hex_words, ""))


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from `text` without a shuffle.

    Identical texts get identical fingerprints, and null text is treated as empty. No rows are
    dropped. Long texts are processed in full, at the cost of one sort of their shingle hashes.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(F.col("text")))
