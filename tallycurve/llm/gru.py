"""A bidirectional gated recurrent unit (GRU) network for per-byte classification.

Based on Cho et al. (2014), "Learning phrase representations using RNN encoder-decoder". Windows are
batched and both directions run together, so each time step is a few large array operations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Padding token around each text. Its weights are zero, so it leaves the initial state unchanged.
PAD = 256
_VOCAB_SIZE = PAD + 1


@dataclass(frozen=True)
class ByteGru:
    """GRU weights. Gates are ordered (reset, update, candidate); directions (forward, backward)."""

    inputs: np.ndarray  # shape: (gate, direction * token, unit)
    recurrent: np.ndarray  # shape: (gate, direction, unit, unit)
    output: np.ndarray  # shape: (direction, class, unit)

    @classmethod
    def initial(cls, units: int, num_classes: int, rng: np.random.Generator) -> ByteGru:
        """Initialise small random weights, biasing the update gates towards the previous state."""
        shapes = [
            (3, 2 * _VOCAB_SIZE, units),
            (3, 2, units, units),
            (2, num_classes, units),
        ]
        network = cls(
            *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )
        network.inputs[1] -= 1
        network.inputs[:, PAD::_VOCAB_SIZE] = 0
        return network

    def weights(self) -> tuple[np.ndarray, ...]:
        """Return the weight arrays, which training updates in place."""
        return self.inputs, self.recurrent, self.output

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map tokens shaped (position, window) to probabilities (position, class, window)."""
        seq_len, batch_size = windows.shape
        _, num_classes, units = self.output.shape
        logits = np.zeros((seq_len, num_classes, batch_size), self.output.dtype)
        state = np.zeros((2, batch_size, units), self.output.dtype)
        for position, input_ids in enumerate(_bidirectional_indices(windows)):
            state = self._step(input_ids, state)[0]
            forward, backward = self.output @ state.swapaxes(1, 2)
            logits[position] += forward
            logits[-1 - position] += backward
        return _softmax(logits)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, tuple[np.ndarray, ...]]:
        """Compute mean per-byte cross-entropy and its gradients by backpropagation through time."""
        input_ids, (_, num_classes, units) = (
            _bidirectional_indices(windows),
            self.output.shape,
        )
        states = np.zeros(
            (len(windows) + 1, 2, windows.shape[1], units), self.output.dtype
        )
        cache = []
        for t, step_ids in enumerate(input_ids):
            states[t + 1], *activations = self._step(step_ids, states[t])
            cache.append(activations)

        direction_logits = self.output @ states[1:].swapaxes(2, 3)
        grad_logits = _softmax(direction_logits[:, 0] + direction_logits[::-1, 1])
        valid_mask = windows != PAD
        one_hot = labels[:, None] == np.arange(num_classes)[:, None]
        loss = -np.log(grad_logits[one_hot & valid_mask[:, None]] + 1e-30).mean()
        grad_logits -= one_hot
        grad_logits *= (valid_mask / valid_mask.sum())[:, None]
        grad_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_output = grad_logits.swapaxes(2, 3) @ self.output

        grad_gates = np.empty((len(windows), 3, *states.shape[1:]), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[0])
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        for t in reversed(range(len(windows))):
            (reset, update, candidate), recurrent_term = cache[t]
            grad_state += grad_from_output[t]
            grad_candidate = grad_state * update
            step_grads = grad_gates[t]
            step_grads[2] = grad_candidate * (1 - candidate * candidate)
            step_grads[1] = 2 * grad_candidate * (1 - update) * (candidate - states[t])
            step_grads[0] = 2 * step_grads[2] * recurrent_term * (1 - reset)
            grad_state_proj = step_grads.copy()
            grad_state_proj[2] *= reset
            grad_recurrent += states[t].swapaxes(1, 2) @ grad_state_proj
            grad_state += (grad_state_proj @ recurrent_transposed).sum(
                axis=0
            ) - grad_candidate

        flat_indices = (input_ids[..., None] * units + np.arange(units)).ravel()
        sums = [
            np.bincount(flat_indices, grad_gates[:, g].ravel(), self.inputs[g].size)
            for g in range(3)
        ]
        grad_inputs = np.array(sums, states.dtype).reshape(self.inputs.shape)
        grad_inputs[:, PAD::_VOCAB_SIZE] = 0
        return float(loss), (
            grad_inputs,
            grad_recurrent,
            (grad_logits @ states[1:]).sum(axis=0),
        )

    def train(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        lr: float,
    ) -> None:
        """Run ``steps`` Adam updates with gradient clipping, decaying ``lr`` linearly to 0."""
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in self.weights()
        ]
        for step in range(1, steps + 1):
            _, grads = self.gradients(*next_batch())
            norm = max(1.0, sum(float((grad * grad).sum()) for grad in grads) ** 0.5)
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, grad, (exp_avg, exp_avg_sq) in zip(
                self.weights(), grads, moments
            ):
                exp_avg += 0.1 * (grad / norm - exp_avg)
                exp_avg_sq += 0.01 * ((grad / norm) ** 2 - exp_avg_sq)
                weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-7)

    def _step(self, input_ids: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the next hidden state, the gate activations and the candidate's recurrent term.

        The sigmoid gates are computed as (1 + tanh) / 2, which is faster and cannot overflow.
        """
        gates = self.inputs.take(input_ids, axis=1)
        state_proj = state @ self.recurrent
        sigmoid_gates, (reset, update, candidate), recurrent_term = (
            gates[:2],
            gates,
            state_proj[2],
        )
        sigmoid_gates += state_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        recurrent_term *= reset
        candidate += recurrent_term
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= update
        next_state += state
        return next_state, gates, recurrent_term


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, shaped (time, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1, dtype=np.intp)


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
