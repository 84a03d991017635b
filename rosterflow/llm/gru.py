"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

The model predicts units (token ids below `classes * members`) in two stages: the class, then the
member within that class. Unit 0 marks the end of a sequence and resets the hidden state when read.
Sequences are processed in batches, with one array column per sequence.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

END_UNIT = 0

_UNITS_PER_WINDOW = 2**13


class NetworkShape(NamedTuple):
    """Dimensions of the embeddings, the hidden state and the two softmax layers."""

    embedding: int = 16
    hidden: int = 16
    classes: int = 32
    members: int = 32

    @property
    def units(self) -> int:
        """The vocabulary size."""
        return self.classes * self.members

    @property
    def layout(self) -> dict[str, tuple[int, ...]]:
        """Parameter names and shapes, in the order they are stored in the flat weight vector."""
        return {
            "embedding": (self.units, self.embedding),
            "input": (3 * self.hidden, self.embedding),
            "recurrent": (3 * self.hidden, self.hidden),
            "gate_bias": (3 * self.hidden, 1),
            "classes": (self.classes, self.hidden),
            "class_bias": (self.classes, 1),
            "members": (self.classes, self.members, self.hidden),
            "member_bias": (self.classes, self.members, 1),
        }

    def views(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return named parameter views into a flat weight or gradient vector."""
        ends = np.cumsum([np.prod(shape) for shape in self.layout.values()])
        parts = zip(self.layout.items(), np.split(weights, ends[:-1]))
        return {name: part.reshape(shape) for (name, shape), part in parts}


def initialize_weights(
    shape: NetworkShape, unit_counts: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return small random weights, with output biases set to match the unigram distribution."""
    num_params = sum(np.prod(dims) for dims in shape.layout.values())
    weights = np.random.default_rng(seed).normal(0, 0.1, num_params).astype(np.float32)
    params = shape.views(weights)
    counts = unit_counts.reshape(shape.classes, shape.members, 1)
    params["class_bias"][:], params["member_bias"][:] = np.log(counts.sum(1)), np.log(
        counts
    )
    # Spread the update gate biases over time scales from one word to a few dozen.
    params["gate_bias"][: shape.hidden, 0] = np.linspace(-1, 3, shape.hidden)
    return weights


class _ForwardCache(NamedTuple):
    """Per-step activations cached for the backward pass."""

    embedded: np.ndarray
    carried: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class _Prediction(NamedTuple):
    """Class and member softmax outputs, one column per target, sorted by class using `order`."""

    order: np.ndarray
    spans: list[tuple[int, slice]]
    hidden: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    right_class: tuple[np.ndarray, np.ndarray]
    right_member: tuple[np.ndarray, np.ndarray]


class GRUNetwork:
    """A GRU backed by views into a flat weight vector, so in-place updates take effect."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray) -> None:
        self.shape = shape
        self._weights = weights
        self._views = shape.views(weights)

    def blank_state(self, batch_size: int) -> np.ndarray:
        """Return the all-zero initial hidden state."""
        return np.zeros((self.shape.hidden, batch_size), self._weights.dtype)

    def log_likelihoods(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's natural log-likelihood. Every sequence must end with `END_UNIT`.

        Each sequence occupies one batch column, and its hidden state carries over between windows.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        totals = np.zeros(len(order))
        state = self.blank_state(len(order))
        window_start = 0
        while batch_size := np.count_nonzero(lengths > window_start):
            num_steps = min(
                max(_UNITS_PER_WINDOW // batch_size, 1), lengths[0] - window_start
            )
            time_steps = window_start + np.arange(num_steps)[:, None]
            valid_mask = time_steps < lengths[:batch_size]
            positions = np.where(valid_mask, starts[:batch_size] + time_steps, 0)
            cache = self._unroll(units[positions - 1], state[:, :batch_size])
            prediction = self._predict(cache.after, units[positions])
            log_probs = np.empty(positions.size)
            log_probs[prediction.order] = np.log(
                prediction.classes[prediction.right_class]
            )
            log_probs[prediction.order] += np.log(
                prediction.members[prediction.right_member]
            )
            totals[order[:batch_size]] += (
                log_probs.reshape(valid_mask.shape) * valid_mask
            ).sum(0)
            state = cache.after[-1]
            window_start = window_start + num_steps
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over a window, and the final hidden state.

        Backpropagation through time is truncated at the window's initial state.
        """
        gradient = np.zeros_like(self._weights)
        grads = self.shape.views(gradient)
        cache = self._unroll(inputs, state)
        d_hidden = self._output_errors(self._predict(cache.after, targets), grads)
        self._back_through_time(
            cache, inputs, d_hidden.reshape(*targets.shape, -1), grads
        )
        return gradient / targets.size, cache.after[-1]

    def _unroll(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        hidden_size = self.shape.hidden
        recurrent_weights = self._views["recurrent"]
        embedded = self._views["embedding"].take(inputs, axis=0)
        gates = self._views["input"] @ embedded.transpose(0, 2, 1)
        gates += self._views["gate_bias"]
        carry_masks = (inputs != END_UNIT).astype(gates.dtype)
        hidden_projs = np.empty_like(gates)
        prev_states, next_states = np.empty((2, len(inputs), *state.shape), gates.dtype)
        with np.errstate(over="ignore"):
            for mask, h_prev, h_proj, step_gates, h_next in zip(
                carry_masks, prev_states, hidden_projs, gates, next_states
            ):
                np.multiply(state, mask, out=h_prev)
                recurrent_weights.dot(h_prev, out=h_proj)
                update_reset, candidate = (
                    step_gates[: 2 * hidden_size],
                    step_gates[2 * hidden_size :],
                )
                np.reciprocal(
                    1 + np.exp(-update_reset - h_proj[: 2 * hidden_size]),
                    out=update_reset,
                )
                np.tanh(
                    candidate + update_reset[hidden_size:] * h_proj[2 * hidden_size :],
                    out=candidate,
                )
                state = np.add(
                    candidate,
                    update_reset[:hidden_size] * (h_prev - candidate),
                    out=h_next,
                )
        return _ForwardCache(
            embedded,
            carry_masks,
            prev_states,
            gates,
            hidden_projs[:, 2 * hidden_size :],
            next_states,
        )

    def _predict(self, states: np.ndarray, targets: np.ndarray) -> _Prediction:
        params = self._views
        flat_targets = targets.ravel()
        order = np.argsort(
            (flat_targets // self.shape.members).astype(np.uint16), kind="stable"
        )
        class_ids, member_ids = np.divmod(flat_targets[order], self.shape.members)
        bounds = pairwise(
            np.searchsorted(class_ids, np.arange(self.shape.classes + 1)).tolist()
        )
        spans = [
            (class_id, slice(*span))
            for class_id, span in enumerate(bounds)
            if span[0] < span[1]
        ]
        hidden = (
            states.transpose(0, 2, 1).reshape(len(flat_targets), -1).take(order, axis=0)
        )
        member_logits = np.empty((self.shape.members, len(flat_targets)), hidden.dtype)
        for class_id, span in spans:
            member_logits[:, span] = (
                params["members"][class_id] @ hidden[span].T
                + params["member_bias"][class_id]
            )
        class_logits = params["classes"] @ hidden.T + params["class_bias"]
        columns = np.arange(len(flat_targets))
        probs = _softmax(class_logits), _softmax(member_logits)
        return _Prediction(
            order, spans, hidden, *probs, (class_ids, columns), (member_ids, columns)
        )

    def _output_errors(
        self, prediction: _Prediction, grads: dict[str, np.ndarray]
    ) -> np.ndarray:
        """Write output layer gradients to `grads`; return each target's hidden state gradient."""
        prediction.classes[prediction.right_class] -= 1
        prediction.members[prediction.right_member] -= 1
        grads["classes"][:] = prediction.classes @ prediction.hidden
        grads["class_bias"][:, 0] = prediction.classes.sum(1)
        d_hidden_sorted = prediction.classes.T @ self._views["classes"]
        for class_id, span in prediction.spans:
            d_logits = prediction.members[:, span]
            grads["members"][class_id] = d_logits @ prediction.hidden[span]
            grads["member_bias"][class_id, :, 0] = d_logits.sum(1)
            d_hidden_sorted[span] += d_logits.T @ self._views["members"][class_id]
        d_hidden = np.empty_like(d_hidden_sorted)
        d_hidden[prediction.order] = d_hidden_sorted
        return d_hidden

    def _back_through_time(
        self,
        cache: _ForwardCache,
        inputs: np.ndarray,
        d_hidden: np.ndarray,
        grads: dict[str, np.ndarray],
    ) -> None:
        hidden_size = self.shape.hidden
        recurrent_weights_t = self._views["recurrent"].T
        d_gates, d_h_next = np.empty_like(cache.gates), 0
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, hidden_size, -1)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, hidden_size, -1)
            d_h = d_hidden[step].T + d_h_next
            h_prev = cache.before[step]
            d_candidate_out = d_h * (1 - update)
            d_candidate[:] = d_candidate_out * (1 - candidate * candidate)
            d_update[:] = d_candidate_out * update * (h_prev - candidate)
            d_candidate_proj = d_candidate * reset
            d_reset[:] = d_candidate_proj * cache.recalled[step] * (1 - reset)
            d_h_proj = np.concatenate([d_update, d_reset, d_candidate_proj])
            grads["recurrent"] += d_h_proj @ h_prev.T
            d_h_next = (d_h * update + recurrent_weights_t @ d_h_proj) * cache.carried[
                step
            ]
        grads["gate_bias"][:, 0] = d_gates.sum(0).sum(1)
        grads["input"][:] = (d_gates @ cache.embedded).sum(0)
        d_embedded = (self._views["input"].T @ d_gates).transpose(1, 0, 2)
        input_ids = inputs.ravel().astype(np.intp)
        for column, values in zip(grads["embedding"].T, d_embedded):
            column[:] = np.bincount(input_ids, values.ravel(), self.shape.units)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply a column-wise softmax in place, clipping logits so no probability underflows to 0."""
    logits -= logits.max(0)
    np.exp(np.maximum(logits, -60, out=logits), out=logits)
    logits *= 1 / logits.sum(0)
    return logits
