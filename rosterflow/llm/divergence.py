"""Audit the divergence in term distributions between the sources of each language.

A term's weight in a source is its smoothed relative frequency among vocabulary terms, scaled to an
integer. Weights p and q contribute floor((p - q)^2 / (p + q)), and the sum over all terms is the
triangular discrimination. All arithmetic is exact, so results do not depend on partitioning.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm import vocabulary
from rosterflow.llm.texts import whole_text
from rosterflow.operators.joins import join_many_to_many, lookup_join
from rosterflow.session import short_lived_shuffles
from rosterflow.sources.scratch import materialize

_GROUP_KEY = ["lang", "source"]


@dataclass(frozen=True)
class TermWeighting:
    """Additively smoothed term weights. For V vocabulary terms with N total occurrences,
    weight = 1 + floor(scale * (count + smoothing) / (N + smoothing * V)).
    """

    scale: int = 10**9
    smoothing: int = 2

    def __post_init__(self) -> None:
        if not (0 < self.scale < 3 * 10**9 and self.smoothing > 0):
            raise ValueError(
                "Scale and smoothing must be positive, and the scale below 3 billion"
            )

    def mass(self, total_count: Column, vocab_size: Column) -> Column:
        """Return the weight denominator, or null if the vocabulary is empty."""
        return F.when(vocab_size > 0, total_count + self.smoothing * vocab_size)

    def weight(self, count: Column, mass: Column) -> Column:
        """Return the term weight, using a decimal to avoid 64-bit overflow on large corpora."""
        return (
            _integer_divide(
                (count + self.smoothing).cast("decimal(19,0)") * self.scale, mass
            )
            + 1
        )


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning and broadcast settings. These never affect the results.

    Attributes:
        shard_terms: Maximum number of terms per transducer.
        broadcast_bytes: Broadcast threshold for the total size of the transducers.
        tile_sources: Approximate number of sources on each side of a tile.
        tile_terms: Number of terms per tile.
    """

    shard_terms: int = vocabulary.SHARD_TERMS
    broadcast_bytes: int = vocabulary.BROADCAST_BYTES
    tile_sources: int = 64
    tile_terms: int = 4096


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top_k: int = 10,
    weighting: TermWeighting = TermWeighting(),
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Compare each `source` with the other sources in its `lang` and with the language overall.

    A language's vocabulary is the terms found in at least `min_documents` of its rows. Returns
    `lang`, `source`, `part`, `item`, `value` and a 1-based `rank` by descending value. `part` is:

    - `pair`: one row per other source, with the divergence summed over the vocabulary.
    - `term`: the `top_k` terms in the source that are most overrepresented versus its language.

    Ties are broken by the item's UTF-8 bytes. A null text, language or source is treated as an
    empty string. Sources with no terms are still compared, and all pairs have value 0 if the
    vocabulary is empty. Duplicate rows count as separate documents, and empty input returns no
    rows. Texts are scanned twice and never shuffled; cost is linear in text length.
    """
    texts = docs.select(*map(whole_text, [*_GROUP_KEY, "text"]))
    with short_lived_shuffles(docs.sparkSession):
        vocab = vocabulary.build_vocabulary(texts, min_documents, sizes.shard_terms)
        term_counts = materialize(
            vocabulary.count_vocabulary_terms(texts, vocab, sizes.broadcast_bytes),
            "counts",
        )
        group_stats = materialize(
            _compute_group_stats(texts, term_counts, vocab.shards, weighting), "groups"
        )
        term_weights = lookup_join(
            term_counts, group_stats, _GROUP_KEY, "inner", ["ordinal"]
        )
        term_weights = term_weights.withColumn(
            "weight", weighting.weight(F.col("count"), F.col("mass"))
        )
        top_terms = materialize(
            _select_top_terms(term_weights, term_counts, weighting, top_k), "typical"
        )
    term_lookup = vocab.terms.select("ordinal", F.col("term").alias("item"))
    parts = {
        "pair": _compute_pairwise_divergence(
            term_weights, group_stats, sizes
        ).withColumn("rank", _rank("item")),
        "term": lookup_join(top_terms, term_lookup, ["ordinal"], "inner"),
    }
    pairs, terms = (
        df.select(*_GROUP_KEY, F.lit(part).alias("part"), "item", "value", "rank")
        for part, df in parts.items()
    )
    return pairs.union(terms)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _divergence_term(p: Column, q: Column) -> Column:
    return _integer_divide((p - q) * (p - q), p + q)


def _rank(tiebreak_col: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), tiebreak_col)
    )


def _compute_group_stats(
    texts: DataFrame,
    term_counts: DataFrame,
    shards: DataFrame,
    weighting: TermWeighting,
) -> DataFrame:
    """Compute each group's `mass` and `unused`, the weight of a term with zero count.

    Also joins per-language `language_mass`, `first_ordinal`, and `terms` and `sources` counts.
    """
    padded_counts = texts.select(*_GROUP_KEY, F.lit(0).alias("count")).union(
        term_counts.drop("ordinal")
    )
    totals = materialize(
        padded_counts.groupBy(*_GROUP_KEY).agg(F.sum("count").alias("total")), "totals"
    )
    shard_ranges = shards.select("lang", "first_ordinal", "terms")
    language_stats = (
        totals.unionByName(shard_ranges, allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            F.count("source").alias("sources"),
            F.min("first_ordinal").alias("first_ordinal"),
            F.coalesce(F.sum("terms"), F.lit(0)).alias("terms"),
            weighting.mass(F.sum("total"), F.sum("terms")).alias("language_mass"),
        )
    )
    mass = weighting.mass(F.col("total"), F.col("terms"))
    derived_cols = {"mass": mass, "unused": weighting.weight(F.lit(0), mass)}
    return (
        lookup_join(totals, language_stats, ["lang"], "inner")
        .withColumns(derived_cols)
        .drop("total")
    )


def _select_top_terms(
    term_weights: DataFrame,
    term_counts: DataFrame,
    weighting: TermWeighting,
    top_k: int,
) -> DataFrame:
    """Select each group's most overrepresented terms. A map-side top-k avoids shuffle skew."""
    language_counts = term_counts.groupBy("ordinal").agg(
        F.sum("count").alias("overall")
    )
    source_weight = F.col("weight")
    language_weight = F.col("usual")
    return (
        lookup_join(term_weights, language_counts, ["ordinal"], "inner", ["source"])
        .withColumn("usual", weighting.weight(F.col("overall"), F.col("language_mass")))
        .filter(source_weight > language_weight)
        .select(
            *_GROUP_KEY,
            "ordinal",
            _divergence_term(source_weight, language_weight).alias("value")
        )
        .withColumn("rank", _rank("ordinal"))
        .filter(F.col("rank") <= top_k)
    )


def _compute_pairwise_divergence(
    term_weights: DataFrame, group_stats: DataFrame, sizes: PartitionConfig
) -> DataFrame:
    """Compute each pair's `value` as a zero-count baseline plus corrections for observed terms.

    Corrections are aggregated in source-by-term tiles, which avoids producing a row for every
    combination of source pair and term.
    """
    other_sources = group_stats.select(
        "lang", F.col("source").alias("item"), F.col("unused").alias("other")
    )
    baseline_value = F.col("terms") * _divergence_term(F.col("unused"), F.col("other"))
    baselines = (
        join_many_to_many(group_stats, other_sources, ["lang"])
        .filter(F.col("source") != F.col("item"))
        .select(
            *_GROUP_KEY, "item", F.coalesce(baseline_value, F.lit(0)).alias("value")
        )
    )
    num_bands = F.ceil(F.col("sources") / sizes.tile_sources)
    first_ordinal = F.col("first_ordinal")
    block_size = F.lit(sizes.tile_terms)
    observed_terms = term_weights.withColumn(
        "block", _integer_divide(F.col("ordinal") - first_ordinal, block_size)
    )
    # A placeholder term adds no correction, but includes a source in tiles where it has no terms.
    placeholders = (
        group_stats.filter(F.col("terms") > 0)
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.lit(0), _integer_divide(F.col("terms") - 1, block_size))
            ),
        )
        .withColumns({"ordinal": F.lit(-1), "weight": F.col("unused")})
    )
    tile_cols = {
        "low": F.least("band", "partner"),
        "high": F.greatest("band", "partner"),
    }
    corrections = (
        observed_terms.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("band", F.pmod(F.xxhash64("source"), num_bands))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_bands - 1)))
        .withColumns(tile_cols)
        .select(*_GROUP_KEY, *tile_cols, "block", "band", "ordinal", "weight", "unused")
        .groupBy("lang", *tile_cols, "block")
        .applyInArrow(
            _compute_tile_corrections,
            "lang string, source string, item string, value long",
        )
    )
    return (
        baselines.union(corrections)
        .groupBy(*_GROUP_KEY, "item")
        .agg(F.sum("value").alias("value"))
    )


def _compute_tile_corrections(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    """Compute corrections for the source pairs across two bands, or within a single band.

    Each source processes only its observed terms. Shared terms are counted once, by the source
    with the lower index.
    """
    lang, low_band, high_band, _ = key
    sources = tile["source"].combine_chunks().dictionary_encode()
    rows = sources.indices.to_numpy()
    num_sources = len(sources.dictionary)
    _, first_indices = np.unique(rows, return_index=True)
    terms, columns = np.unique(tile["ordinal"].to_numpy(), return_inverse=True)
    bands, unused_weights = (
        tile[name].to_numpy()[first_indices] for name in ("band", "unused")
    )
    weights = np.tile(unused_weights[:, None], len(terms))
    is_observed = np.zeros((num_sources, len(terms)), bool)
    weights[rows, columns], is_observed[rows, columns] = tile["weight"].to_numpy(), True

    def divergence_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    pair_mask = (
        ~np.eye(num_sources, dtype=bool)
        if low_band == high_band
        else bands[:, None] != bands
    )
    corrections = np.zeros((num_sources, num_sources), np.int64)
    for source in range(num_sources):
        other_sources = np.flatnonzero(pair_mask[source])
        source_terms = np.flatnonzero(is_observed[source])
        cells = np.ix_(other_sources, source_terms)
        deltas = divergence_term(weights[source, source_terms], weights[cells])
        deltas -= divergence_term(
            unused_weights[source], unused_weights[other_sources, None]
        )
        corrections[source, other_sources] = deltas.sum(
            1, where=~is_observed[cells] | (source < other_sources[:, None])
        )
    corrections = corrections + corrections.T
    left, right = np.nonzero(corrections)
    pair_cols = {
        "source": sources.dictionary.take(left),
        "item": sources.dictionary.take(right),
    }
    return pa.table(
        {
            "lang": pa.repeat(lang, len(left)),
            **pair_cols,
            "value": corrections[left, right],
        }
    )
