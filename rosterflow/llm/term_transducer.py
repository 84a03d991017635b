"""A minimal acyclic finite-state transducer (FST) that maps sorted terms to their ordinals.

It is built in one pass, following Daciuk, Mihov, Watson and Watson, "Incremental Construction of
Minimal Acyclic Finite-State Automata" (2000). Terms share both prefixes and suffixes. Each arc
outputs the number of terms it skips, so the outputs along a term's path sum to its ordinal in
byte order.
"""

import io
from collections.abc import Iterable
from functools import cached_property
from os.path import commonprefix
from typing import Self

import numpy as np

from rosterflow.llm.texts import lengths_to_offsets

UNKNOWN = -1


class TermTransducer:
    """An array-backed FST. Arcs point to lower-numbered states, and the start state is last.

    Attributes:
        final: Whether each state is accepting.
        degrees: The out-degree of each state. Arcs are sorted by source state, then by label.
        labels: The input byte of each arc.
        targets: The target state of each arc.
        outputs: For each arc, the number of terms from its source state that sort before it.
    """

    _TYPES = (np.bool_, np.uint16, np.uint8, np.int32, np.int32)

    def __init__(self, *arrays: Iterable[int]) -> None:
        self._arrays = [
            np.asarray(*pair) for pair in zip(arrays, self._TYPES, strict=True)
        ]
        self.final, self.degrees, self.labels, self.targets, self.outputs = self._arrays

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Self:
        """Build a transducer from non-empty terms in strictly ascending order."""
        final = []
        degrees = []
        labels = []
        targets = []
        outputs = []
        term_counts = []
        for is_final, *arcs in _build_minimal_states(terms):
            final.append(is_final)
            degrees.append(len(arcs))
            num_terms = int(is_final)
            for label, target in arcs:
                labels.append(label)
                targets.append(target)
                outputs.append(num_terms)
                num_terms += term_counts[target]
            term_counts.append(num_terms)
        return cls(final, degrees, labels, targets, outputs)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a transducer written by `to_bytes`."""
        return cls(*np.load(io.BytesIO(data)).values())

    def to_bytes(self) -> bytes:
        """Serialize the transducer using three bytes per state and nine per arc."""
        buffer = io.BytesIO()
        np.savez(buffer, *self._arrays)
        return buffer.getvalue()

    def ordinals(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the ordinal of each non-empty byte span, or `UNKNOWN` if it is not a term.

        The lookup is vectorized: all spans advance one byte per step until they end or no arc
        matches.
        """
        bitmaps, arc_offsets = self._arc_index
        result = np.full(len(starts), UNKNOWN)
        span_ids = np.arange(len(starts))
        positions = starts.astype(np.int64)
        states = np.full(len(starts), len(self.final) - 1)
        sums = np.zeros(len(starts), np.int32)
        while len(span_ids):
            labels = data[positions]
            blocks = 4 * states + (labels >> 6)
            rank_bits = bitmaps[blocks] << (63 - (labels & 63))
            active = np.flatnonzero(rank_bits >> 63)
            arcs = arc_offsets[blocks[active]] + np.bitwise_count(rank_bits[active]) - 1
            span_ids = span_ids[active]
            positions = positions[active] + 1
            states = self.targets[arcs]
            sums = sums[active] + self.outputs[arcs]
            at_end = positions == stops[span_ids]
            accepted = np.flatnonzero(at_end & self.final[states])
            result[span_ids[accepted]] = sums[accepted]
            active = np.flatnonzero(~at_end)
            span_ids = span_ids[active]
            positions = positions[active]
            states = states[active]
            sums = sums[active]
        return result

    @cached_property
    def _arc_index(self) -> tuple[np.ndarray, np.ndarray]:
        """The label bitmaps, as four 64-bit blocks per state, and the arc offset of each block."""
        blocks = 4 * np.repeat(np.arange(len(self.final)), self.degrees) + (
            self.labels >> 6
        )
        bitmaps = np.zeros(4 * len(self.final), np.uint64)
        np.bitwise_or.at(bitmaps, blocks, np.uint64(1) << (self.labels & 63))
        return bitmaps, lengths_to_offsets(np.bitwise_count(bitmaps)).astype(np.int32)


def _build_minimal_states(terms: Iterable[bytes]) -> list[tuple]:
    """Return the minimized states as `(is_final, *arcs)`, where each arc is `(label, target)`.

    Only the path of the previous term is mutable. States past its common prefix with the next term
    are frozen: each is replaced by an equivalent registered state if one exists.
    """
    registry: dict[tuple, int] = {}
    path, prev_term = [[False]], b""

    def freeze_suffix(depth: int) -> None:
        for label in reversed(prev_term[depth:]):
            state = registry.setdefault(tuple(path.pop()), len(registry))
            path[-1].append((label, state))

    for term in terms:
        if term <= prev_term:
            raise ValueError(
                f"The term {term!r} is empty or does not follow {prev_term!r}"
            )
        prefix_len = len(commonprefix([prev_term, term]))
        freeze_suffix(prefix_len)
        path += [[False] for _ in term[prefix_len:]]
        path[-1][0], prev_term = True, term
    freeze_suffix(0)
    return [*registry, tuple(path[0])]
