"""A small bidirectional GRU (Cho et al., 2014) in numpy that labels every byte of a window.

The batch dimension is the last axis, and both directions are computed in the same operations.
Padding forces the update gate to 1, preserving the state, so labels don't depend on padding length.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

PADDING = 256

_EMBEDDING_DIM = 8
_ADAM_DECAYS = (0.9, 0.999)
_MAX_GRADIENT_NORM = 1.0


class ByteGru(NamedTuple):
    """GRU weights. Each direction's matrices stack the update, reset and candidate units by row."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    bias: np.ndarray
    to_classes: np.ndarray
    class_bias: np.ndarray

    @classmethod
    def random(
        cls, n_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialise random weights, with update gates biased to retain most of the state."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape)

        bias = np.zeros((2, 3 * hidden_size, 1))
        bias[:, :hidden_size] = 1
        weights = (
            rng.normal(size=(PADDING + 1, _EMBEDDING_DIM)),
            init_weights(2, 3 * hidden_size, _EMBEDDING_DIM),
            init_weights(2, 3 * hidden_size, hidden_size),
            bias,
            init_weights(n_classes, 2 * hidden_size),
            np.zeros((n_classes, 1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map bytes shaped (position, window) to probabilities shaped (position, class, window)."""
        return self._classify(
            _concat_directions(self._run(_stack_bidirectional(windows)))
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteGru"]:
        """Return the mean cross-entropy over non-padding bytes and its gradients, using BPTT."""
        byte_ids, tape = _stack_bidirectional(windows), []
        states = _concat_directions(self._run(byte_ids, tape))
        predicted = self._classify(states)
        one_hot = np.arange(len(self.class_bias))[:, None] == labels
        is_byte = (windows != PADDING)[:, None, :]
        loss_weights = (is_byte / is_byte.sum()).astype(predicted.dtype)
        loss = -float((loss_weights * one_hot * np.log(predicted + 1e-30)).sum())

        d_logits = loss_weights * (predicted - one_hot)
        d_forward, d_backward = np.split(self.to_classes.T @ d_logits, 2, axis=1)
        d_outputs = np.stack([d_forward, d_backward[::-1]], axis=1)
        grads = ByteGru(*map(np.zeros_like, self))
        grads.to_classes[:] = (d_logits @ states.mT).sum(axis=0)
        grads.class_bias[:, 0] = d_logits.sum(axis=(0, 2))

        d_state, d_inputs = 0, []
        for d_output, activations in zip(d_outputs[::-1], tape[::-1]):
            prev_state, update, reset, state_proj, candidate = activations
            d_state = d_state + d_output
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_state_proj = d_candidate * reset
            d_reset = d_state_proj * state_proj * (1 - reset)
            d_recurrent = np.concatenate([d_update, d_reset, d_state_proj], axis=1)
            d_inputs.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
            grads.from_state[:] += d_recurrent @ prev_state.mT
            d_state = d_state * update + self.from_state.mT @ d_recurrent

        d_inputs = np.array(d_inputs[::-1])
        grads.from_input[:] = (d_inputs @ self.embedding[byte_ids]).sum(axis=0)
        grads.bias[..., 0] = d_inputs.sum(axis=(0, 3))
        np.add.at(grads.embedding, byte_ids, d_inputs.mT @ self.from_input)
        return loss, grads

    def _run(self, byte_ids: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return states shaped (step, direction, unit, window), saving activations to ``tape``."""
        hidden_size = self.from_state.shape[-1]
        states = np.empty(
            (len(byte_ids), 2, hidden_size, byte_ids.shape[-1]), self.bias.dtype
        )
        prev_state = np.zeros_like(states[0])
        for step_ids, state in zip(byte_ids, states):
            inputs = self.from_input @ self.embedding.take(step_ids, axis=0).mT
            inputs += self.bias
            recurrent = self.from_state @ prev_state
            gates = inputs[:, :-hidden_size]
            candidate = inputs[:, -hidden_size:]
            gates += recurrent[:, :-hidden_size]
            _sigmoid_in_place(gates)
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            state_proj = recurrent[:, -hidden_size:]
            np.maximum(
                update, (step_ids == PADDING)[:, None].astype(update.dtype), out=update
            )
            candidate += reset * state_proj
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=state)
            state *= update
            state += candidate
            if tape is not None:
                tape.append((prev_state, update, reset, state_proj, candidate))
            prev_state = state
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        logits = self.to_classes @ states + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    model: ByteGru,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.03,
) -> ByteGru:
    """Train in place using Adam, with gradient clipping and a learning rate that decays to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    beta1, beta2 = _ADAM_DECAYS
    for step in range(1, steps + 1):
        _, grads = model.gradients(*next_batch())
        grad_norm = float(np.sqrt(sum((grad**2).sum() for grad in grads)))
        bias_correction = (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        step_size = (
            learning_rate * bias_correction * min(1, 2 * (steps + 1 - step) / steps)
        )
        for weights, grad, m, v in zip(model, grads, first_moments, second_moments):
            grad /= max(1, grad_norm / _MAX_GRADIENT_NORM)
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return model


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1]], axis=1).astype(np.intp, order="C")


def _concat_directions(states: np.ndarray) -> np.ndarray:
    """Concatenate the forward and backward hidden states at each position."""
    return np.concatenate([states[:, 0], states[::-1, 1]], axis=1)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
