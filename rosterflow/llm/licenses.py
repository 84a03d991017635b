"""License detection by template matching.

Each template is compiled into a word-level finite automaton. A match requires the exact mandatory
wording, ignoring case, ASCII punctuation and line breaks. Quotation marks in a template also match
typographic quotes in the text.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.license_templates import FULL_TEXTS, LICENSE_KEYWORDS, NOTICES
from rosterflow.llm.texts import (
    from_raw_bytes,
    group_records_by_text,
    map_texts,
    cache_per_worker,
    to_raw_bytes,
)
from rosterflow.llm.words import TokenizedTexts, find_word_indices

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_MARKUP_PATTERN = re.compile(r"(\[\[|\]\]|<<\w+:\d+>>)")

# Matches a template word and any adjacent quotation marks.
_WORD_PATTERN = re.compile(r'("?)((?:[a-z0-9]|[^\x00-\x7F])+)("?)')

# Labels for wildcard and epsilon transitions. Neither can collide with a real word.
_ANY, _SKIP = "*", ""

# A match with this many mandatory words scores 0.5.
_EVEN_ODDS_WORDS = 4

_MATCHES_SCHEMA = (
    "array<struct<label string, first_word long, words long, mandatory_words long>>"
)


class Automaton:
    """A template compiled to an NFA. Arcs lead to higher-numbered states; the last one accepts."""

    def __init__(self, template: str) -> None:
        self.arcs: list[list[tuple[str, int]]] = []
        self.mandatory: list[str] = []
        self._required: list[set[str]] = []
        open_regions: list[tuple[int, bool]] = []
        has_preceding_word = False
        for part in _MARKUP_PATTERN.split(template):
            if part == "[[":
                open_regions.append((len(self.arcs), has_preceding_word))
                self._read(_SKIP)
            elif part == "]]":
                if not open_regions:
                    raise ValueError(
                        f"An optional region is never opened in {template!r}"
                    )
                state, has_preceding_word = open_regions.pop()
                self.arcs[state].append((_SKIP, len(self.arcs)))
            elif _MARKUP_PATTERN.fullmatch(part):
                if not has_preceding_word:
                    raise ValueError(
                        f"A replaceable region must follow a word in {template!r}"
                    )
                end_state = len(self.arcs) + int(part[:-2].partition(":")[2])
                while len(self.arcs) < end_state:
                    self._read(_ANY)
                    self.arcs[-1].append((_ANY, end_state))
            else:
                for open_quote, word, close_quote in _WORD_PATTERN.findall(
                    part.encode().lower().decode()
                ):
                    variants = {
                        word,
                        "“" * len(open_quote) + word + "”" * len(close_quote),
                    }
                    self._read(*variants)
                    has_preceding_word = True
                    if not open_regions:
                        self.mandatory.append(word)
                        self._required.append(variants)
        if open_regions or not self.mandatory:
            raise ValueError(f"An open region or no mandatory word in {template!r}")

    @property
    def wording(self) -> set[str]:
        """The set of literal words used as arc labels."""
        return {word for arcs in self.arcs for word, _ in arcs} - {_ANY, _SKIP}

    def search(
        self, words: TokenizedTexts, word_to_code: Mapping[str, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop positions of all matches not contained in another match.

        `word_to_code` maps each template word to its index in `words.vocabulary`. Partial matches
        across all texts advance together, state by state. Each is stored as a matrix column of
        (start position, current position, end of text).
        """
        pending_by_state = defaultdict(list)
        present_words = {
            word for word, code in word_to_code.items() if code < len(words.vocabulary)
        }
        if all(variants & present_words for variants in self._required):
            starts = np.flatnonzero(
                np.isin(words.codes, [word_to_code[w] for w in self._first_words(0)])
            )
            text_ends = words.offsets[words.owners_at(starts) + 1]
            pending_by_state[0].append(np.stack([starts, starts, text_ends]))
        for state, arcs in enumerate(self.arcs):
            if not (pending := pending_by_state.pop(state, None)):
                continue
            partial_matches = (
                pending[0]
                if len(pending) == 1
                else _deduplicate_partial_matches(np.hstack(pending))
            )
            for word, target in arcs:
                advanced = partial_matches
                if word != _SKIP:
                    advanced = advanced[:, advanced[1] < advanced[2]]
                    if word != _ANY:
                        advanced = advanced[
                            :, words.codes[advanced[1]] == word_to_code[word]
                        ]
                    advanced[1] += 1
                if advanced.size:
                    pending_by_state[target].append(advanced)
        accepted = np.hstack(
            [np.zeros((3, 0), np.int64), *pending_by_state[len(self.arcs)]]
        )
        starts, stops, _ = accepted[:, np.lexsort((-accepted[1], accepted[0]))]
        is_maximal = np.diff(np.maximum.accumulate(stops), prepend=0) > 0
        return starts[is_maximal], stops[is_maximal]

    def _read(self, *variants: str) -> None:
        self.arcs.append([(word, len(self.arcs) + 1) for word in variants])

    def _first_words(self, state: int) -> set[str]:
        frontier, words = {state}, set()
        while frontier:
            state = min(frontier)
            frontier.remove(state)
            frontier |= {target for word, target in self.arcs[state] if word == _SKIP}
            words |= {word for word, _ in self.arcs[state] if word != _SKIP}
        return words


def _deduplicate_partial_matches(partial_matches: np.ndarray) -> np.ndarray:
    return partial_matches[
        :,
        np.unique(partial_matches[0] << 32 | partial_matches[1], return_index=True)[1],
    ]


def _split(texts: pa.Array) -> TokenizedTexts:
    offsets, data = to_raw_bytes(texts)
    return TokenizedTexts.split(
        from_raw_bytes(
            offsets, data.tobytes().translate(_NORMALIZATION_TABLE), pa.string()
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_KEYWORDS + NOTICES + FULL_TEXTS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Match labelled templates against the full text of each document, without a shuffle.

    Returns each row's `keep` columns, `n_words`, `matches` ordered by zero-based `first_word`, and
    a `score` from 0 to 1 that increases with the largest mandatory word count of any match. Words
    are runs of ASCII letters, digits and non-ASCII characters.

    A null or empty text has no words, no matches and score 0. Duplicate rows and null ids are
    preserved, and empty input returns no rows. Cost is linear in text length, even for very long
    texts.
    """
    labels = pa.array([label for label, _ in templates], pa.string())

    def compile_templates() -> list[Automaton]:
        return [Automaton(template) for _, template in templates]

    automata = compile_templates()
    get_cached_automata = cache_per_worker(docs.sparkSession, compile_templates)
    mandatory_counts = np.array([len(automaton.mandatory) for automaton in automata])
    template_words = sorted(set().union(*(automaton.wording for automaton in automata)))

    def scan_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        words = _split(texts)
        word_to_code = dict(
            zip(
                template_words,
                find_word_indices(pa.array(template_words), words.vocabulary),
            )
        )
        matches = [
            automaton.search(words, word_to_code) for automaton in get_cached_automata()
        ]
        template_ids = np.repeat(
            np.arange(len(matches)), [len(starts) for starts, _ in matches]
        )
        spans = np.vstack([np.hstack(matches), template_ids])
        starts, stops, template_ids = spans[:, np.argsort(spans[0], kind="stable")]
        text_indices = words.owners_at(starts)
        return words.lengths, group_records_by_text(
            text_indices,
            len(texts),
            label=labels.take(template_ids),
            first_word=starts - words.offsets[text_indices],
            words=stops - starts,
            mandatory_words=mandatory_counts[template_ids],
        )

    max_mandatory_words = F.coalesce(F.array_max("matches.mandatory_words"), F.lit(0))
    scanned = map_texts(
        docs, scan_batch, f"n_words long, matches {_MATCHES_SCHEMA}", keep
    )
    return scanned.withColumn(
        "score", max_mandatory_words / (max_mandatory_words + _EVEN_ODDS_WORDS)
    )
