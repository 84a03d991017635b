"""A catalogue that standardizes job titles and categories, so variants do not count as job changes.

Different jobs can have similar spellings, so titles are never merged on similarity alone. Typos are
corrected per word, skipping short words and numbers, which distinguish grades and specialties. A
word must be far rarer than its correction, and both must appear in the same people's records.
Remaining titles are compared only within one person's history, where reverting indicates a typo.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.people import full_name
from rosterflow.functions.text import (
    first_matching_label,
    fold_name,
    normalize_whitespace,
)
from rosterflow.operators.edit_distance import edit_distance_join
from rosterflow.operators.joins import (
    repartition_by_key,
    join_many_to_many,
    lookup_join,
)
from rosterflow.sources.scratch import materialize

# Source staging column for each `kind` of catalogue entry.
CATALOGUE_SOURCE_COLUMNS = {"title": "posicion", "category": "estatus"}

# Spanish stop words and feminine suffixes, which the source data uses inconsistently.
_STOP_WORDS = ("DE", "DEL", "LA", "LAS", "LOS", "EL", "AL", "EN", "Y")
_FEMININE_SUFFIX_PATTERN = r" ?\(A\)|\(A\b|(?<=\p{L}R)A\)|/A\b"

# A trailing parenthetical that may just be a note: several words, or one lowercase word.
_TRAILING_NOTE_PATTERN = r"\s\((?:[^()]*\s[^()]*|\p{Ll}{4,})\)\s*$"

# Minimum word lengths for tolerating one typo and two typos.
_MIN_LENGTH_ONE_TYPO = 4
_MIN_LENGTH_TWO_TYPOS = 8

# A value that averages this many periods per person is stable rather than a transient typo.
_MIN_STABLE_PERIODS = 3

# A name with more titles than this in one month does not identify a single person.
_MAX_TITLES_PER_MONTH = 3

# Maximum Levenshtein distance for two typos, since a transposition counts as two edits.
_MAX_EDIT_DISTANCE = 4


def tokenize_title(text: Column) -> Column:
    """Tokenize a title, normalizing case, accents and punctuation. Abbreviations keep their `.`."""
    normalized = F.regexp_replace(fold_name(text), _FEMININE_SUFFIX_PATTERN, "")
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}{2,}\.|[\p{L}\p{N}+#]+"), 0)


def build_title_catalogue(staging: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Map each title or category `spelling` to its `standard` form and the `rule` that applied.

    - `respelled`: differs only in case, accents, punctuation, notes or stop words. A parenthetical
      is not treated as a note if it has capitals or persists for months, as a specialty does.
    - `mistyped`: a word is a typo of another that appears for the same people and is at least
      `min_ratio` times as frequent, or the whole title is within two typos of one they held before
      or after, in full or with a word abbreviated. A word they keep from then on is not a typo,
      unless it differs only by one extra or missing letter.
    - `abbreviated`: its abbreviations match exactly one title. If several match, it is `ambiguous`.
    - `blank`: has no words and no standard form.
    """
    person_usage = materialize(_aggregate_usage_by_person(staging), "holders")
    spellings = materialize(_aggregate_spellings(person_usage), "spellings")
    corrected = _with_corrected_words(spellings, person_usage, min_ratio)
    corrected = materialize(
        corrected.withColumn("text", _join_without_stop_words(F.col("mended"))),
        "mended",
    )
    corrected = lookup_join(
        corrected,
        _find_spacing_and_stop_word_typos(corrected, min_ratio),
        ["kind", "mended"],
    )
    corrected = materialize(
        corrected.withColumn("text", F.coalesce("meant", "text")), "mended"
    )

    is_mistyped = F.col("text") != _join_without_stop_words(F.col("words"))
    preferred_spelling = F.min_by(
        "bare", F.struct(is_mistyped, -F.col("use.rows"), "spelling")
    )
    phrases = (
        corrected.filter(F.col("text") != "")
        .groupBy("kind", "text")
        .agg(normalize_whitespace(preferred_spelling).alias("usual"), _total_usage())
    )
    phrases = materialize(phrases, "wordings")
    entries = phrases.drop("use").join(
        _expand_abbreviations(phrases, min_ratio), ["kind", "text"], "left"
    )
    rule = first_matching_label(
        [
            ("blank", F.col("usual").isNull()),
            ("ambiguous", F.col("ambiguous")),
            ("abbreviated", F.col("full.text") != F.replace("text", F.lit("."))),
            ("mistyped", is_mistyped & (F.col("spelling") != F.col("standard"))),
            ("respelled", F.col("spelling") != F.col("standard")),
        ],
        "standard",
    )
    draft = (
        lookup_join(corrected, materialize(entries, "entries"), ["kind", "text"])
        .withColumn("standard", F.coalesce("full.usual", "usual"))
        .select("kind", "spelling", "standard", rule.alias("rule"), "use")
    )
    draft = materialize(draft, "draft")
    return lookup_join(
        draft,
        _find_typos_from_history(draft, person_usage, min_ratio),
        ["kind", "standard"],
    ).select(
        "kind",
        "spelling",
        F.coalesce("meant", "standard").alias("standard"),
        F.when(F.col("meant").isNull(), F.col("rule"))
        .otherwise("mistyped")
        .alias("rule"),
        F.col("use.rows").alias("row_count"),
    )


def apply_catalogue(staging: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Standardize staging titles and categories. Values with no standard form are left unchanged.

    An ambiguous abbreviation is resolved if exactly one of the same person's other titles matches.
    """
    lines = staging.withColumn("name", full_name())
    for kind, column in CATALOGUE_SOURCE_COLUMNS.items():
        entries = catalogue.filter(F.col("kind") == kind).withColumnRenamed(
            "spelling", column
        )
        lines = lookup_join(lines, entries.select(column, "standard", "rule"), [column])
        lines = lines.withColumn(column, F.coalesce("standard", column))
        if not entries.filter(F.col("rule") == "ambiguous").isEmpty():
            lines = lookup_join(
                lines, _resolve_abbreviations_by_person(lines, column), ["name", column]
            )
            lines = lines.withColumn(column, F.coalesce("reading", column))
        lines = lines.drop("standard", "rule", "reading")
    return lines.select(*staging.columns)


def _join_without_stop_words(words: Column) -> Column:
    """Join the words with spaces, dropping stop words unless they come first or last."""

    def should_keep(word: Column, index: Column) -> Column:
        return ~word.isin(*_STOP_WORDS) | (index == 0) | (index == F.size(words) - 1)

    return F.array_join(F.filter(words, should_keep), " ")


def _aggregate_usage_by_person(staging: DataFrame) -> DataFrame:
    """Aggregate the `months` and usage counts (`use`) per spelling and person."""
    columns = [
        F.col(column).alias(kind) for kind, column in CATALOGUE_SOURCE_COLUMNS.items()
    ]
    months = F.collect_set("fecha")
    counts = (
        F.count("*").alias("rows"),
        F.lit(1).alias("people"),
        F.size(months).alias("periods"),
    )
    return (
        staging.select(full_name(), "fecha", *columns)
        .unpivot(["name", "fecha"], list(CATALOGUE_SOURCE_COLUMNS), "kind", "spelling")
        .dropna()
        .groupBy("kind", "spelling", "name")
        .agg(F.struct(*counts).alias("use"), months.alias("months"))
    )


def _aggregate_spellings(person_usage: DataFrame) -> DataFrame:
    """Return each spelling's text without notes (`bare`), `words` and usage counts (`use`)."""
    parenthetical = F.regexp_extract("spelling", _TRAILING_NOTE_PATTERN, 0)
    spellings = person_usage.groupBy("kind", "spelling").agg(_total_usage())
    spellings = materialize(
        spellings.withColumn("bracket", fold_name(parenthetical)), "spellings"
    )
    is_part_of_title = _is_stable(_total_usage(), periods=2) | F.bool_or(
        parenthetical.rlike(r"\p{Lu}")
    )
    parentheticals = spellings.groupBy("kind", "bracket").agg(
        is_part_of_title.alias("belongs")
    )
    without_note = F.regexp_replace("spelling", _TRAILING_NOTE_PATTERN, "")
    cleaned = F.when(F.col("belongs"), F.col("spelling")).otherwise(without_note)
    return lookup_join(
        spellings, materialize(parentheticals, "brackets"), ["kind", "bracket"]
    ).select(
        "kind",
        "spelling",
        "use",
        cleaned.alias("bare"),
        tokenize_title(cleaned).alias("words"),
    )


def _total_usage() -> Column:
    sums = (
        F.sum(f"use.{metric}").alias(metric) for metric in ("rows", "people", "periods")
    )
    return F.struct(*sums).alias("use")


def _is_stable(usage: Column, periods: int = _MIN_STABLE_PERIODS) -> Column:
    return usage["periods"] >= periods * usage["people"]


def _is_dominated_by(rare: Column, common: Column, min_ratio: int) -> Column:
    return common["rows"] >= rare["rows"] * F.when(
        _is_stable(rare), min_ratio**2
    ).otherwise(min_ratio)


def _typo_distance(observed: Column, candidate: Column) -> Column:
    """Return the edit distance, minus 1 for reordered letters. Null above `_MAX_EDIT_DISTANCE`."""
    distance = F.levenshtein(observed, candidate, _MAX_EDIT_DISTANCE)
    is_anagram = F.sort_array(F.split(observed, "")) == F.sort_array(
        F.split(candidate, "")
    )
    return F.when(
        distance >= 0, distance - (is_anagram & (observed != candidate)).cast("int")
    )


def _char_positions(text: Column) -> Column:
    return F.sequence(F.lit(1), F.length(text))


def _within_two_typos(observed: Column, candidate: Column) -> Column:
    """Check for at most two deletions, insertions, substitutions or adjacent transpositions."""

    def within_one_typo_after_swap(position: Column) -> Column:
        swapped = F.overlay(
            observed, F.reverse(F.substring(observed, position, 2)), position, 2
        )
        return _typo_distance(swapped, candidate) <= 1

    distance = _typo_distance(observed, candidate)
    return distance.isNotNull() & (
        (distance <= 2)
        | F.exists(_char_positions(observed), within_one_typo_after_swap)
    )


def _is_misspelling_of(observed: Column, title: Column) -> Column:
    """Check if `observed` is within two typos of `title`, in full or with one word abbreviated."""

    def matches_abbreviation_at(position: Column) -> Column:
        head = F.left(title, position)
        tail = F.substr(title, position + 1)
        abbreviated = F.concat(head, F.regexp_replace(tail, r"^\S+", "."))
        inside_word = head.rlike(r"\p{L}{3}$") & tail.rlike(r"^\p{L}")
        return inside_word & _within_two_typos(observed, abbreviated)

    matches_abbreviation = observed.contains(".") & F.exists(
        _char_positions(title), matches_abbreviation_at
    )
    return _within_two_typos(observed, title) | matches_abbreviation


def _with_corrected_words(
    spellings: DataFrame, person_usage: DataFrame, min_ratio: int
) -> DataFrame:
    """Add `mended`: the `words` array with each confirmed typo replaced by its correction."""
    words = spellings.select("*", F.posexplode_outer("words").alias("place", "text"))
    vocabulary = words.filter(F.col("text").rlike(r"^\p{L}+$")).groupBy("kind", "text")
    vocabulary = materialize(vocabulary.agg(_total_usage()), "vocabulary")
    vocabulary = vocabulary.filter(F.length("text") >= _MIN_LENGTH_ONE_TYPO)

    observed = F.col("left_text")
    candidate = F.col("right_text")
    pairs = edit_distance_join(vocabulary, vocabulary, 2, within=["kind"])
    for text_column, usage_column in (("left_text", "rare"), ("right_text", "common")):
        pairs = lookup_join(
            pairs,
            vocabulary.toDF("kind", text_column, usage_column),
            ["kind", text_column],
        )
    max_typos = F.when(F.length(candidate) >= _MIN_LENGTH_TWO_TYPOS, 2).otherwise(1)
    has_joined_stop_word = observed.contains(candidate) & F.replace(
        observed, candidate
    ).isin(*_STOP_WORDS)
    typos = pairs.filter(_is_dominated_by(F.col("rare"), F.col("common"), min_ratio))
    typos = materialize(
        typos.filter(
            (_typo_distance(observed, candidate) <= max_typos) | has_joined_stop_word
        ),
        "slips",
    )
    typos = materialize(
        _filter_confirmed_typos(typos, spellings, person_usage, min_ratio), "slips"
    )

    misspelled_words = typos.select("kind", observed.alias("right_text")).distinct()
    best_match = F.min_by(
        candidate,
        F.struct(_typo_distance(observed, candidate), -F.col("common.rows"), candidate),
    )
    corrections = (
        lookup_join(typos, misspelled_words, ["kind", "right_text"], "left_anti")
        .groupBy("kind", observed.alias("text"))
        .agg(best_match.alias("meant"))
    )
    indexed_word = F.struct("place", F.coalesce("meant", "text").alias("word"))
    return (
        lookup_join(words, materialize(corrections, "corrections"), ["kind", "text"])
        .groupBy(*spellings.columns)
        .agg(
            F.array_compact(F.sort_array(F.collect_list(indexed_word))["word"]).alias(
                "mended"
            )
        )
    )


def _filter_confirmed_typos(
    candidates: DataFrame, spellings: DataFrame, person_usage: DataFrame, min_ratio: int
) -> DataFrame:
    """Keep candidate typos where the same people also have the correction and mostly revert to it.

    A name that appears in only one month provides no evidence. A word found only under such names
    must be `min_ratio` squared times rarer than its correction.
    """
    pair_key = ["kind", "left_text", "right_text"]
    spans = (
        lookup_join(
            person_usage,
            spellings.select("kind", "spelling", "words"),
            ["kind", "spelling"],
        )
        .select("kind", "name", "months", F.explode("words").alias("word"))
        .groupBy("kind", "name", "word")
        .agg(F.min(F.array_min("months")), F.max(F.array_max("months")))
        .toDF("kind", "name", "word", "first", "last")
    )
    spans = materialize(spans, "spans")
    observed_spans = spans.withColumnRenamed("word", "left_text")
    correction_spans = spans.drop("first").toDF(
        "kind", "name", "right_text", "last_meant"
    )
    history_flags = spans.groupBy("kind", "name").agg(
        (F.min("first") < F.max("last")).alias("can_tell")
    )
    occurrences = materialize(
        lookup_join(observed_spans, candidates, ["kind", "left_text"], "inner"), "cases"
    )
    occurrences = lookup_join(occurrences, history_flags, ["kind", "name"])
    is_reverted = (F.col("last_meant") >= F.col("last")).eqNullSafe(True)
    is_single_indel = F.abs(F.length("left_text") - F.length("right_text")) == 1
    is_single_indel &= F.levenshtein("left_text", "right_text") == 1
    retained_count = F.count_if(
        ~is_reverted & ~is_single_indel & (F.col("first") < F.col("last"))
    )
    is_rare_one_off = ~F.col("can_tell") & (
        F.col("common.rows") >= min_ratio**2 * F.col("rare.rows")
    )
    is_plausible = (F.count("last_meant") > 0) | F.bool_and(is_rare_one_off)
    is_plausible &= (retained_count == 0) | (retained_count < F.count_if(is_reverted))
    by_pair = lookup_join(
        occurrences, correction_spans, ["kind", "name", "right_text"]
    ).groupBy(*pair_key)
    return candidates.join(
        by_pair.agg(is_plausible.alias("plausible")).filter("plausible"),
        pair_key,
        "semi",
    )


def _build_title_histories(draft: DataFrame, person_usage: DataFrame) -> DataFrame:
    """Build each name's `career`: its standard titles, with the `first` and `last` month of each.

    A month may include a second post or another person with the same name, but months with too many
    titles are dropped as uninformative. The number of months therefore bounds the array size, even
    for a placeholder name.
    """
    standards = draft.filter(F.col("rule") != "ambiguous").select(
        "kind", "spelling", "standard"
    )
    month_key = ["kind", "name", "month"]
    row_number = F.row_number().over(Window.partitionBy(*month_key).orderBy("standard"))

    def explode_and_cap_titles(df: DataFrame) -> DataFrame:
        return (
            df.select("kind", "name", "standard", F.explode("months").alias("month"))
            .distinct()
            .withColumn("number", row_number)
            .filter(F.col("number") <= _MAX_TITLES_PER_MONTH + 1)
        )

    def cap_titles(df: DataFrame) -> DataFrame:
        return (
            explode_and_cap_titles(df)
            .withColumn("months", F.array("month"))
            .select(*df.columns)
        )

    person_titles = lookup_join(
        person_usage, standards.dropna(), ["kind", "spelling"], "inner"
    )
    # Defer exploding the month arrays until each person's titles are in the same partition.
    return (
        explode_and_cap_titles(
            repartition_by_key(
                person_titles.select("kind", "standard", "months", "name"),
                "name",
                cap_titles,
            )
        )
        .groupBy(*month_key)
        .agg(F.collect_list("standard").alias("titles"))
        .filter(F.size("titles") <= _MAX_TITLES_PER_MONTH)
        .withColumn("title", F.explode("titles"))
        .groupBy("kind", "name", "title")
        .agg(F.min("month").alias("first"), F.max("month").alias("last"))
        .withColumn(
            "text", fold_name(F.regexp_replace("title", _TRAILING_NOTE_PATTERN, ""))
        )
        .groupBy("kind", "name")
        .agg(F.collect_list(F.struct("title", "text", "first", "last")).alias("career"))
    )


def _find_typos_from_history(
    draft: DataFrame, person_usage: DataFrame, min_ratio: int
) -> DataFrame:
    """Map a transient `standard` to a similar title (`meant`) that most of its holders also had.

    They must have held the other title both before and after. For a far rarer title held for a
    single month, after is enough, and so is before unless the suffix could be a new grade or
    specialty.
    """
    own, other = F.col("own"), F.col("other")
    held_before = other["first"] < own["first"]
    held_after = other["last"] > own["last"]
    same_suffix = own["text"].endswith(
        F.right(other["text"], F.lit(_MIN_LENGTH_ONE_TYPO))
    )
    is_ungraded = other["text"].rlike(rf"\p{{L}}{{{_MIN_LENGTH_ONE_TYPO}}}$")
    has_extra_words = own["text"].startswith(F.concat(other["text"], F.lit(" ")))
    same_grade = (
        (same_suffix | is_ungraded)
        & ~has_extra_words
        & ~own["title"].rlike(_TRAILING_NOTE_PATTERN)
    )
    is_one_off = (own["first"] == own["last"]) & (
        held_after | (held_before & same_grade)
    )
    pairs = (
        _build_title_histories(draft, person_usage)
        .withColumn("own", F.explode("career"))
        .withColumn("other", F.explode("career"))
        .filter((held_before & held_after) | is_one_off)
        .groupBy(
            "kind",
            own["title"].alias("standard"),
            other["title"].alias("meant"),
            "own.text",
        )
        .agg(
            F.count_if(held_before & held_after).alias("enclosed"),
            F.count_if(is_one_off).alias("fleeting"),
        )
        .withColumn("right_text", fold_name(F.col("meant")))
    )
    pairs = materialize(pairs, "witnessed")
    totals = materialize(
        draft.groupBy("kind", "standard").agg(_total_usage()), "standards"
    )
    for text_column, usage_column in (("standard", "rare"), ("meant", "common")):
        pairs = lookup_join(
            pairs, totals.toDF("kind", text_column, usage_column), ["kind", text_column]
        )
    rare, common = F.col("rare"), F.col("common")
    support_count = F.greatest(
        "enclosed", F.when(_is_dominated_by(rare, common, min_ratio), F.col("fleeting"))
    )
    is_transient = ~_is_stable(rare) & (rare["rows"] < common["rows"])
    candidates = materialize(
        pairs.filter(is_transient & (2 * support_count >= rare["people"])), "suspects"
    )
    typos = materialize(
        candidates.filter(_is_misspelling_of(F.col("text"), F.col("right_text"))),
        "slips",
    )
    misspelled_titles = typos.select(
        "kind", F.col("standard").alias("meant")
    ).distinct()
    by_title = lookup_join(
        typos, misspelled_titles, ["kind", "meant"], "left_anti"
    ).groupBy("kind", "standard")
    return materialize(
        by_title.agg(F.max(F.struct(common, "meant"))["meant"].alias("meant")), "slips"
    )


def _find_spacing_and_stop_word_typos(
    corrected: DataFrame, min_ratio: int
) -> DataFrame:
    """Find the correction (`meant`) for phrases that differ from a far more frequent title only in
    spacing or in one mistyped stop word.
    """
    phrases = corrected.groupBy("kind", "mended", "text").agg(_total_usage())
    words = F.col("mended")

    def mask_short_word(word: Column, index: Column) -> Column:
        masked = F.transform(
            words, lambda token, i: F.when(i == index, "*").otherwise(token)
        )
        is_maskable = (F.length(word) < _MIN_LENGTH_ONE_TYPO) & index.between(
            1, F.size(words) - 2
        )
        return F.when(
            is_maskable,
            F.struct(F.array_join(masked, " ").alias("frame"), word.alias("word")),
        )

    unspaced = F.struct(F.array_join(words, "").alias("frame"), F.lit("").alias("word"))
    blocking_keys = F.array_append(
        F.array_compact(F.transform(words, mask_short_word)), unspaced
    )
    keyed = phrases.select("*", F.inline(blocking_keys))
    canonical_phrases = (
        keyed.filter(F.col("word").isin("", *_STOP_WORDS))
        .groupBy("kind", "frame")
        .agg(F.max(F.struct("use", "text", "word")).alias("model"))
    )
    return (
        lookup_join(keyed, canonical_phrases, ["kind", "frame"], "inner")
        .filter(_is_dominated_by(F.col("use"), F.col("model.use"), min_ratio))
        .filter(_typo_distance(F.col("word"), F.col("model.word")) <= 1)
        .groupBy("kind", "mended")
        .agg(F.max("model")["text"].alias("meant"))
    )


def _abbreviation_blocking_key(phrase: Column) -> Column:
    """Return each word's first two letters, which an abbreviation shares with its expansions."""
    return F.regexp_replace(phrase, r"(\p{L}{2})[\p{L}.]+", "$1").alias("initials")


def _is_abbreviation_of(abbreviation: Column, expansion: Column) -> Column:
    def word_matches(word: Column, full_word: Column) -> Column:
        return (word == full_word) | (
            word.endswith(".") & full_word.startswith(F.replace(word, F.lit(".")))
        )

    return F.forall(
        F.zip_with(F.split(abbreviation, " "), F.split(expansion, " "), word_matches),
        lambda x: x,
    )


def _expand_abbreviations(phrases: DataFrame, min_ratio: int) -> DataFrame:
    """Map each abbreviated phrase to its `full` title, or flag it as `ambiguous`.

    Matches rare enough to count as typos of the most frequent one are ignored. A match that only
    lacks the dot takes priority, unless it is both transient and rarer than the abbreviated phrase,
    in which case the dot was omitted by mistake.
    """
    keyed = phrases.select("*", _abbreviation_blocking_key(F.col("text")))
    is_abbreviated = F.col("text").contains(".")
    full_titles = keyed.filter(~is_abbreviated).select(
        "kind", "initials", F.struct("use", "text", "usual").alias("full")
    )
    matches = join_many_to_many(
        keyed.filter(is_abbreviated), full_titles, ["kind", "initials"]
    )
    matches = materialize(
        matches.filter(_is_abbreviation_of(F.col("text"), F.col("full.text"))),
        "fitting",
    )
    has_spurious_dot = F.col("full.text") == F.replace("text", F.lit("."))
    has_spurious_dot &= (F.col("full.use.rows") >= F.col("use.rows")) | _is_stable(
        F.col("full.use")
    )
    best_match = F.max(F.struct(has_spurious_dot.alias("whole"), "full")).alias("best")
    is_competing_match = (F.col("full") != F.col("best.full")) & ~F.col("best.whole")
    is_competing_match &= ~_is_dominated_by(
        F.col("full.use"), F.col("best.full.use"), min_ratio
    )
    return (
        lookup_join(
            matches, matches.groupBy("kind", "text").agg(best_match), ["kind", "text"]
        )
        .groupBy("kind", "text")
        .agg(
            F.bool_or(is_competing_match).alias("ambiguous"),
            F.when(~F.bool_or(is_competing_match), F.max("best.full")).alias("full"),
        )
    )


def _resolve_abbreviations_by_person(lines: DataFrame, column: str) -> DataFrame:
    """Resolve ambiguous abbreviations to the person's only matching title (`reading`), if any."""
    is_ambiguous = F.col("rule") == "ambiguous"
    phrase = F.col("wording")
    person_titles = (
        lines.select("name", column, is_ambiguous.alias("ambiguous"))
        .distinct()
        .withColumn("words", tokenize_title(F.col(column)))
        .withColumn("wording", _join_without_stop_words(F.col("words")))
        .select("name", column, "ambiguous", phrase, _abbreviation_blocking_key(phrase))
    )
    person_titles = materialize(person_titles, "held")
    full_titles = person_titles.filter(~phrase.contains(".")).select(
        "name", "initials", column, "wording"
    )
    full_titles = full_titles.toDF("name", "initials", "reading", "full")
    expansions = (
        join_many_to_many(
            person_titles.filter("ambiguous"), full_titles, ["name", "initials"]
        )
        .filter(_is_abbreviation_of(phrase, F.col("full")))
        .groupBy("name", column)
        .agg(F.when(F.count("*") == 1, F.max("reading")).alias("reading"))
    )
    return materialize(expansions.dropna(), "readings")
