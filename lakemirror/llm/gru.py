"""A GRU language model with a class-factored softmax, implemented in NumPy.

A token's probability is P(class) * P(token | class), so a prediction costs about twice the square
root of the vocabulary size. Token 0 marks the end of a text. As an input, it starts the next text
and resets the hidden state.

Hidden states have shape (hidden, batch), which keeps each gate contiguous in memory.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from lakemirror.llm.arrays import sizes_to_bounds, item_row_indices, row_sums

END = 0

# Approximate number of tokens whose hidden states are held in memory during scoring.
_SCORING_TOKENS = 1 << 15
_BLOCK_ROWS, _BLOCK_WEIGHTS = 2048, 1 << 14
# Up to this logit, the sum of exponentials over a class does not overflow float32.
_MAX_SAFE_LOGIT = 70
_ONE, _TWO, _MINUS_TWO = (np.array(value, np.float32) for value in (1, 2, -2))

# _TINY keeps Adam's moments out of the subnormal range, where arithmetic is slow. _DAMPING (Adam's
# epsilon) gives tokens seen only once or twice smaller updates than frequent ones.
_TINY, _DAMPING = 1e-12, 0.3


@dataclass(frozen=True)
class Gru:
    """A GRU language model. Class ``c`` holds tokens ``class_bounds[c]:class_bounds[c + 1]``."""

    hidden: int
    class_bounds: np.ndarray
    weights: np.ndarray

    @classmethod
    def initial(
        cls, counts: np.ndarray, hidden: int, classes: int, seed: int = 0
    ) -> Gru:
        """Initialize a model to the unigram distribution of ``counts``, which must be positive."""
        # Balance classes by the sum of sqrt(count) so that frequent tokens are cheap to predict.
        sqrt_cumsum = np.append(0, np.sqrt(counts).cumsum())
        bounds = np.unique(
            np.searchsorted(sqrt_cumsum, np.linspace(0, sqrt_cumsum[-1], classes + 1))
        )
        shapes = _layer_shapes(len(counts), len(bounds) - 1, hidden).values()
        model = cls(hidden, bounds, np.zeros(sum(map(np.prod, shapes)), np.float32))
        layers = model.layers()
        rng = np.random.default_rng(seed)
        layers.embedding[:] = rng.normal(0, 0.3, layers.embedding.shape)
        for layer in (layers.feed[:, :-1], layers.recurrent):
            layer[:] = rng.normal(0, 0.5 / np.sqrt(hidden), layer.shape)
        layers.feed[:hidden, -1] = np.linspace(-1, 3, hidden)
        layers.token_output[:, -1] = np.log(counts)
        layers.class_output[:, -1] = np.log(row_sums(counts, bounds))
        return model

    @property
    def size(self) -> int:
        return int(self.class_bounds[-1])

    def layers(self, values: np.ndarray | None = None) -> SimpleNamespace:
        """Return named matrix views of the weights, or of ``values`` with the same layout."""
        values = self.weights if values is None else values
        shapes = _layer_shapes(self.size, len(self.class_bounds) - 1, self.hidden)
        parts = np.split(
            values, np.cumsum([rows * columns for rows, columns in shapes.values()])
        )
        matrices = map(np.reshape, parts, shapes.values())
        return SimpleNamespace(**dict(zip(shapes, matrices)))

    @np.errstate(over="ignore")
    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each text. Texts must end with ``END``.

        Texts are packed into one batch, longest first, and the state is carried through each text.
        """
        layers, lengths = self.layers(), np.diff(offsets)
        batch_indices = np.argsort(np.argsort(-lengths, kind="stable"))
        steps = np.arange(len(tokens)) - np.repeat(offsets[:-1], lengths)
        step_offsets = sizes_to_bounds(np.bincount(steps))
        packed_indices = step_offsets[steps] + np.repeat(batch_indices, lengths)
        inputs = np.empty_like(tokens)
        targets = np.empty_like(tokens)
        inputs[packed_indices], targets[packed_indices] = np.roll(tokens, 1), tokens

        log_probs = np.empty(len(tokens))
        embedding = _append_bias_column(layers.embedding)
        state = np.zeros((self.hidden, len(lengths)), embedding.dtype)
        splits = np.searchsorted(
            step_offsets, [*range(0, len(tokens), _SCORING_TOKENS), len(tokens)]
        )
        for first, last in pairwise(np.unique(splits)):
            window = slice(step_offsets[first], step_offsets[last])
            # Each row starts as a token's embedding and is overwritten with its hidden state.
            rows = embedding.take(inputs[window], axis=0)
            for start, end in pairwise(
                (step_offsets[first : last + 1] - window.start).tolist()
            ):
                prev_state = np.ascontiguousarray(state[:, : end - start])
                state = _gru_step(layers, rows[start:end], prev_state)[0]
                rows[start:end, :-1] = state.T
            log_probs[window] = self._predict(layers, rows, targets[window])[0]
        return row_sums(log_probs[packed_indices], offsets)

    @np.errstate(over="ignore")
    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and final hidden state for a (steps, batch) token window."""
        gradient = np.zeros_like(self.weights)
        layers = self.layers()
        grads = self.layers(gradient)
        hidden = self.hidden
        embedded = _append_bias_column(layers.embedding).take(inputs, axis=0)
        state_masks = (inputs != END).astype(gradient.dtype)
        cache, states = [], np.ones_like(embedded)
        for step, mask in enumerate(state_masks):
            prev_state = state * mask
            state, *activations = _gru_step(layers, embedded[step], prev_state)
            cache.append((prev_state, *activations))
            states[step, :, :-1] = state.T
        flat_states = states.reshape(inputs.size, -1)
        log_probs, d_states = self._predict(layers, flat_states, targets.ravel(), grads)

        d_states = d_states.reshape(states.shape)
        d_embedded = np.empty((hidden, *inputs.shape))
        d_state = np.zeros_like(state)
        d_preact = np.empty((3 * hidden, inputs.shape[1]), gradient.dtype)
        d_update, d_reset, d_candidate = np.split(d_preact, 3)
        for step in reversed(range(len(inputs))):
            prev_state, gates, gated_proj, candidate, gated_delta = cache[step]
            update, reset = gates[:hidden], gates[hidden:]
            d_state += d_states[step, :, :-1].T
            d_prev_state = d_state * update
            d_state -= d_prev_state
            np.multiply(d_state, gated_delta, out=d_update)
            np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
            d_hidden_proj = d_candidate * reset
            np.multiply(d_candidate - d_hidden_proj, gated_proj, out=d_reset)
            grads.feed += d_preact @ embedded[step]
            d_embedded[:, step] = layers.feed[:, :-1].T @ d_preact
            d_candidate[:] = d_hidden_proj
            grads.recurrent += d_preact @ prev_state.T
            d_state = (d_prev_state + layers.recurrent.T @ d_preact) * state_masks[step]
        d_embedding = [
            np.bincount(inputs.ravel(), unit.ravel(), self.size) for unit in d_embedded
        ]
        grads.embedding[:] = np.transpose(d_embedding)
        return -log_probs.sum(), gradient, state

    def trained(
        self,
        streams: Iterable[np.ndarray],
        rate: float,
        bptt_steps: int,
        max_batch_size: int = 512,
    ) -> tuple[Gru, int]:
        """Train for one epoch with Adam, returning the new model and the number of tokens seen.

        Each stream holds complete texts and is reshaped into a batch of sequences. Backpropagation
        through time is truncated to ``bptt_steps`` tokens, but the state carries across windows.
        """
        model = replace(self, weights=self.weights.copy())
        n_tokens = 0
        updates = 0
        exp_avg = np.zeros_like(self.weights)
        exp_avg_sq = np.zeros_like(self.weights)
        for tokens in streams:
            n_tokens += len(tokens)
            # Use a smaller batch for a short stream so that it still yields a few dozen updates.
            batch_size = int(
                np.clip(len(tokens) // (32 * bptt_steps), 1, max_batch_size)
            )
            shape = batch_size, -(-len(tokens) // batch_size)
            inputs = np.resize(np.roll(tokens, 1), shape).T
            targets = np.resize(tokens, shape).T
            state = np.zeros((self.hidden, batch_size), np.float32)
            for start in range(0, len(inputs), bptt_steps):
                window = (
                    inputs[start : start + bptt_steps].copy(),
                    targets[start : start + bptt_steps],
                )
                _, gradient, state = model.backpropagate(*window, state)
                updates += 1
                _adam_step(model.weights, gradient, exp_avg, exp_avg_sq, updates, rate)
        return model, n_tokens

    def _predict(
        self,
        layers: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log-probabilities and, with ``grads`` to fill, the states' gradient."""
        classes = item_row_indices(self.class_bounds).astype(np.uint16)[targets]
        order = np.argsort(classes, kind="stable")
        states = states.take(order, axis=0)
        targets = targets[order]
        classes = classes[order].astype(np.int64)
        joint_probs = np.ones(len(targets))
        d_states = grads and np.zeros_like(states)

        # Compute the class softmax in blocks of rows so that the logits stay in the CPU cache.
        blocks = (
            slice(start, start + _BLOCK_ROWS)
            for start in range(0, len(order), _BLOCK_ROWS)
        )
        softmax_ops = [
            ("class_output", slice(None), rows, classes[rows]) for rows in blocks
        ]
        token_offsets = self.class_bounds.tolist()
        row_offsets = np.searchsorted(classes, np.arange(len(token_offsets))).tolist()
        for (low, high), (start, end) in zip(
            pairwise(token_offsets), pairwise(row_offsets)
        ):
            if high - low > 1 and end > start:
                rows = slice(start, end)
                softmax_ops.append(
                    ("token_output", slice(low, high), rows, targets[rows] - low)
                )

        # States lie in [-1, 1], so the weights alone determine whether exp() can overflow.
        outputs = (layers.class_output, layers.token_output)
        ones = np.ones_like(layers.feed[0])
        may_overflow = (
            max((np.abs(matrix) @ ones).max() for matrix in outputs) > _MAX_SAFE_LOGIT
        )
        for layer, output_slice, rows, labels in softmax_ops:
            matrix = getattr(layers, layer)[output_slice]
            scores = matrix @ states[rows].T
            if may_overflow:
                scores = np.maximum(scores - scores.max(axis=0), -_MAX_SAFE_LOGIT)
            sum_exp = np.ones(len(scores), scores.dtype) @ np.exp(scores, out=scores)
            label_indices = labels * len(labels) + np.arange(len(labels))
            probs = scores.take(label_indices) / sum_exp
            joint_probs[rows] *= probs
            if grads:
                scores *= 1 / sum_exp
                scores.put(label_indices, probs - 1)
                getattr(grads, layer)[output_slice] += scores @ states[rows]
                d_states[rows] += scores.T @ matrix

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return np.log(joint_probs)[inverse_order], grads and d_states.take(
            inverse_order, axis=0
        )


def _layer_shapes(
    vocab_size: int, classes: int, hidden: int
) -> dict[str, tuple[int, int]]:
    """Return layer shapes in weight vector order. Any column beyond ``hidden`` is the bias."""
    return {
        "embedding": (vocab_size, hidden),
        "feed": (3 * hidden, hidden + 1),
        "recurrent": (3 * hidden, hidden),
        "class_output": (classes, hidden + 1),
        "token_output": (vocab_size, hidden + 1),
    }


def _append_bias_column(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors, np.ones(len(vectors), vectors.dtype)])


def _gru_step(layers: SimpleNamespace, inputs: np.ndarray, state: np.ndarray) -> tuple:
    """Run one GRU time step.

    Returns the next state and the activations for backpropagation: the update and reset gates, the
    reset-gated hidden projection, the candidate state, and ``update * (state - candidate)``.

    Sigmoid and tanh are both computed via ``exp``, which NumPy evaluates much faster. Overflow is
    harmless because it yields the correct limit.
    """
    hidden = len(state)
    input_proj = layers.feed @ inputs.T
    hidden_proj = layers.recurrent @ state
    gates = input_proj[:-hidden]
    candidate = input_proj[-hidden:]
    gated_proj = hidden_proj[-hidden:]
    gates += hidden_proj[:-hidden]
    np.exp(np.negative(gates, out=gates), out=gates)
    gates += _ONE
    np.divide(_ONE, gates, out=gates)
    gated_proj *= gates[hidden:]
    candidate += gated_proj
    candidate *= _MINUS_TWO
    np.exp(candidate, out=candidate)
    candidate += _ONE
    np.divide(_TWO, candidate, out=candidate)
    candidate -= _ONE
    gated_delta = state - candidate
    gated_delta *= gates[:hidden]
    return candidate + gated_delta, gates, gated_proj, candidate, gated_delta


def _adam_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    exp_avg: np.ndarray,
    exp_avg_sq: np.ndarray,
    updates: int,
    rate: float,
) -> None:
    """Update both moment estimates and the weights in place, in blocks that fit the CPU cache."""
    for start in range(0, len(weights), _BLOCK_WEIGHTS):
        block = slice(start, start + _BLOCK_WEIGHTS)
        grad = gradient[block] + _TINY
        exp_avg[block] += max(0.1, 1 / updates) * (grad - exp_avg[block])
        exp_avg_sq[block] += max(0.01, 1 / updates) * (grad * grad - exp_avg_sq[block])
        weights[block] -= (
            rate * exp_avg[block] / (np.sqrt(exp_avg_sq[block]) + _DAMPING)
        )
