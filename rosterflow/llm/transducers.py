"""Weighted finite-state transducers. Weights multiply along a path; the maximum path is used."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple

State = Hashable


class Arc(NamedTuple):
    """A transition on an input symbol: the target state, the output symbol and a weight."""

    target: State
    output: str
    weight: float = 1.0


class Transducer(NamedTuple):
    """A weighted transducer with start state 0.

    `arcs[state][symbol]` lists the outgoing arcs. A final weight of 0 marks a non-accepting state.
    """

    alphabet: tuple[str, ...]
    arcs: list[dict[str, list[Arc]]]
    finals: list[float]

    def best_weight(self, symbols: Iterable[tuple[str, float]]) -> float:
        """Return the weight of the best accepting (Viterbi) path over `(symbol, weight)` pairs.

        A symbol's weight applies only on paths that rewrite it.
        """
        scores = {0: 1.0}
        for symbol, symbol_weight in symbols:
            next_scores: defaultdict[int, float] = defaultdict(float)
            for state, prev_score in scores.items():
                for target, output, weight in self.arcs[state][symbol]:
                    score = (
                        prev_score
                        * weight
                        * (1.0 if output == symbol else symbol_weight)
                    )
                    next_scores[target] = max(next_scores[target], score)
            scores = next_scores
        return max(
            (score * self.finals[state] for state, score in scores.items()), default=0.0
        )


def build(
    alphabet: tuple[str, ...],
    start: State,
    transition: Callable[[State, str], Iterable[Arc]],
    final_weight: Callable[[State], float] = lambda state: 1.0,
) -> Transducer:
    """Build a transducer by enumerating the states reachable from `start` via `transition`."""
    states = [start]
    state_ids = {start: 0}
    arc_table = []

    def encode_target(arc: Arc) -> Arc:
        if arc.target not in state_ids:
            state_ids[arc.target] = len(states)
            states.append(arc.target)
        return arc._replace(target=state_ids[arc.target])

    for state in states:
        arc_table.append(
            {
                symbol: list(map(encode_target, transition(state, symbol)))
                for symbol in alphabet
            }
        )
    return Transducer(alphabet, arc_table, [final_weight(state) for state in states])


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers so that the output of `first` is the input of `second`."""

    def transition(state: tuple[int, int], symbol: str) -> Iterable[Arc]:
        for arc1 in first.arcs[state[0]][symbol]:
            for arc2 in second.arcs[state[1]][arc1.output]:
                yield Arc(
                    (arc1.target, arc2.target), arc2.output, arc1.weight * arc2.weight
                )

    def final_weight(state: tuple[int, int]) -> float:
        return first.finals[state[0]] * second.finals[state[1]]

    return build(first.alphabet, (0, 0), transition, final_weight)
