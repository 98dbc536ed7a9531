"""A NumPy implementation of a bidirectional gated recurrent unit (GRU) network that classifies every byte of a text.

Both directions are computed together, stacked along the first axis of the hidden state. The activation is softsign,
``x / (1 + |x|)``, which is much cheaper than ``tanh``. Token arrays have shape (position, text).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding token placed before and after a text. Its input weights stay zero, so it leaves the initial state unchanged.
PAD = 256
SYMBOLS = 257


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=scale)


def _bidirectional_indices(tokens: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights for each time step and direction."""
    return np.stack([tokens, tokens[::-1] + SYMBOLS], axis=1, dtype=np.intp)


class BidirectionalGRU(NamedTuple):
    """GRU weights. The first axis of ``inputs`` and ``recurrent`` is (update gate, reset gate, candidate state)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> BidirectionalGRU:
        """Initialize a network with small random weights and ``hidden_size`` units per direction."""
        inputs = rng.normal(0, 0.1, (3, 2 * SYMBOLS, hidden_size))
        inputs[:, PAD::SYMBOLS] = 0
        recurrent = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, outputs, np.zeros((num_labels, 1)))
            )
        )

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the probability of each label at each position, with shape (position, label, text)."""
        logits = np.empty(
            (len(tokens), *self.outputs.shape[:2], tokens.shape[1]), self.outputs.dtype
        )
        for step_logits, (state, *_) in zip(
            logits, self._steps(_bidirectional_indices(tokens))
        ):
            np.matmul(self.outputs, state.swapaxes(1, 2), out=step_logits)
        return self._read_out(logits)

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> BidirectionalGRU:
        """Backpropagate through time the mean cross-entropy loss of all positions against their text's label."""
        indices = _bidirectional_indices(tokens)
        states, gates, candidates, hidden_projs = map(
            np.array, zip(*self._steps(indices))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_logits = self._read_out(self.outputs @ states.swapaxes(2, 3))
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (tokens != PAD)[:, None] / np.count_nonzero(tokens != PAD)
        d_step_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states_direct = d_step_logits.swapaxes(2, 3) @ self.outputs

        # Local derivatives of the state with respect to the three pre-activations and to the recurrent term of each.
        update, reset = gates[:, 0], gates[:, 1]
        gate_derivs = 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
        dh_dcandidate = update * (1 - np.abs(candidates)) ** 2
        dh_dgates = (candidates - prev_states) * gate_derivs[
            :, 0
        ], dh_dcandidate * hidden_projs * gate_derivs[:, 1]
        dh_dinputs = np.stack([*dh_dgates, dh_dcandidate], axis=1)
        dh_drecurrent = np.stack([*dh_dgates, dh_dcandidate * reset], axis=1)

        d_states = np.empty_like(states)
        d_next = 0
        recurrent_t = self.recurrent.swapaxes(2, 3).copy()
        for step in reversed(range(len(indices))):
            d_states[step] = d_state = d_states_direct[step] + d_next
            d_next = d_state * (1 - update[step]) + (
                (d_state * dh_drecurrent[step]) @ recurrent_t
            ).sum(axis=0)

        d_inputs = np.zeros_like(self.inputs)
        d_preacts = d_states[:, None] * dh_dinputs
        for gate, unit in np.ndindex(3, states.shape[-1]):
            d_inputs[gate, :, unit] = np.bincount(
                indices.ravel(), d_preacts[:, gate, ..., unit].ravel(), 2 * SYMBOLS
            )
        d_inputs[:, PAD::SYMBOLS] = 0
        d_recurrent = (
            prev_states[:, None].swapaxes(3, 4) @ (d_states[:, None] * dh_drecurrent)
        ).sum(axis=0)
        return BidirectionalGRU(
            d_inputs,
            d_recurrent,
            (d_step_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's hidden state, both gates, candidate state and the candidate's recurrent projection."""
        state = np.zeros((*indices.shape[1:], self.inputs.shape[-1]), self.inputs.dtype)
        for step_indices in indices:
            preacts = self.inputs.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            preacts[:2] += hidden_proj[:2]
            gates = _softsign(preacts[:2])
            gates *= 0.5
            gates += 0.5
            preacts[2] += gates[1] * hidden_proj[2]
            candidate = _softsign(preacts[2])
            state = state + gates[0] * (candidate - state)
            yield state, gates, candidate, hidden_proj[2]

    def _read_out(self, logits: np.ndarray) -> np.ndarray:
        """Sum the forward and backward logits at each position, add the bias and apply softmax."""
        scores = logits[:, 0] + logits[::-1, 1]
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


def train(
    network: BidirectionalGRU,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train ``network`` in place, taking one Adam step per (tokens, labels) batch at the matching learning rate."""
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step, (batch, lr) in enumerate(zip(batches, learning_rates), start=1):
        for weights, gradient, (exp_avg, exp_avg_sq) in zip(
            network, network.gradients(*batch), moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            weights -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
            )
