"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window (Cho et al. 2014).

Gates and candidates use the softsign activation ``x / (1 + |x|)``, which numpy evaluates five times faster than ``tanh``.
Array axes are ordered (time, gate, direction, window, unit), omitting any that do not apply.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.common.adam import Adam

# Pads a window past the end of its text. Its embedding stays zero, so the backward state starts at the last real byte.
PADDING = 256
_VOCAB_SIZE = 257
_RESET, _UPDATE, _CANDIDATE = range(3)


class _Step(NamedTuple):
    recurrent: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class BiGru(NamedTuple):
    """Bidirectional GRU weights. ``inputs`` holds each token's embedding for each gate, including the gate bias."""

    inputs: np.ndarray
    recurrence: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "BiGru":
        """Return a network with randomly initialised weights."""
        inputs = rng.normal(0, 0.5, (3, 2, _VOCAB_SIZE, hidden_size))
        inputs[:, :, PADDING] = 0
        recurrence = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        readout = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrence, readout, np.zeros(num_classes))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for every byte of ``windows``, with shape (class, time, window)."""
        return self._read_out(self._unroll(_bidirectional_indices(windows)))

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "BiGru"]:
        """Compute the mean per-byte cross-entropy against the window labels and backpropagate it through time."""
        token_ids = _bidirectional_indices(windows)
        steps = list(self._unroll(token_ids))
        states = np.stack([step.state for step in steps], axis=1)
        probabilities = self._read_out(steps)
        loss_weights = (windows.T != PADDING).astype(states.dtype)
        loss_weights /= loss_weights.sum()
        one_hot = np.arange(len(self.bias))[:, None, None] == labels
        loss = -(
            np.log((probabilities * one_hot).sum(axis=0) + 1e-30) * loss_weights
        ).sum()

        d_logits = (probabilities - one_hot) * loss_weights
        d_outputs = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(self.bias), -1
        )
        d_readout = d_outputs @ states.reshape(2, -1, states.shape[-1])
        d_states = (d_outputs.swapaxes(1, 2) @ self.readout).reshape(states.shape)
        d_preacts = np.empty((3, len(steps), *steps[0].state.shape), states.dtype)
        d_recurrence = np.zeros_like(self.recurrence)
        d_state = np.zeros_like(steps[0].state)
        for t in reversed(range(len(steps))):
            recurrent, gates, candidate, state = steps[t]
            prev_state = steps[t - 1].state if t else np.zeros_like(state)
            d_state += d_states[:, t]
            d_preact = np.empty_like(recurrent)
            d_preact[_CANDIDATE] = (
                d_state * gates[_UPDATE] * np.square(1 - np.abs(candidate))
            )
            d_preact[_RESET] = d_preact[_CANDIDATE] * recurrent[_CANDIDATE]
            d_preact[_UPDATE] = d_state * (candidate - prev_state)
            d_preact[:_CANDIDATE] *= 2 * np.square(np.minimum(gates, 1 - gates))
            d_preacts[:, t] = d_preact
            d_preact[_CANDIDATE] *= gates[_RESET]
            d_recurrence += prev_state.swapaxes(1, 2) @ d_preact
            d_state = d_state * (1 - gates[_UPDATE]) + (
                d_preact @ self.recurrence.swapaxes(2, 3)
            ).sum(axis=0)

        hidden_size = self.inputs.shape[-1]
        flat_indices = (
            token_ids[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        d_inputs = np.stack(
            [
                np.bincount(flat_indices, d_gate.ravel(), 2 * _VOCAB_SIZE * hidden_size)
                for d_gate in d_preacts
            ]
        )
        d_inputs = d_inputs.reshape(self.inputs.shape)
        d_inputs[:, :, PADDING] = 0
        return float(loss), BiGru(
            d_inputs, d_recurrence, d_readout, d_logits.sum(axis=(1, 2))
        )

    def _unroll(self, token_ids: np.ndarray) -> Iterator[_Step]:
        embeddings = self.inputs.reshape(3, 2 * _VOCAB_SIZE, -1)
        state = np.zeros((*token_ids.shape[1:], embeddings.shape[-1]), embeddings.dtype)
        for step_tokens in token_ids:
            preacts = embeddings.take(step_tokens, axis=1)
            recurrent = state @ self.recurrence
            gates = preacts[:_CANDIDATE]
            candidate = preacts[_CANDIDATE]
            gates += recurrent[:_CANDIDATE]
            _activate_in_place(gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[_RESET] * recurrent[_CANDIDATE]
            _activate_in_place(candidate)
            state = state + gates[_UPDATE] * (candidate - state)
            yield _Step(recurrent, gates, candidate, state)

    def _read_out(self, steps: Iterable[_Step]) -> np.ndarray:
        # Project each hidden state while it is still in the CPU cache, so it does not need to be stored.
        forward, backward = np.stack(
            [self.readout @ step.state.swapaxes(1, 2) for step in steps], axis=2
        )
        logits = forward + backward[:, ::-1] + self.bias[:, None, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    hidden_size: int,
    steps: int,
    batch_size: int = 64,
) -> BiGru:
    """Train a network with Adam, sampling batches so that every class present in ``labels`` is equally likely."""
    rng = np.random.default_rng(0)
    network = BiGru.random(hidden_size, num_classes, rng)
    optimizer = Adam(network)
    sample_weights = 1 / np.bincount(labels)[labels]
    for step, batch in enumerate(
        rng.choice(
            len(labels), (steps, batch_size), p=sample_weights / sample_weights.sum()
        )
    ):
        _, gradients = network.loss_and_gradients(windows[batch], labels[batch])
        optimizer.descend(gradients, rate=0.08 * min(1, 2 * (1 - step / steps)))
    return network


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the embedding table indices for each time step and direction."""
    forward = windows.T.astype(np.intp)
    return np.ascontiguousarray(
        np.stack([forward, forward[::-1] + _VOCAB_SIZE], axis=1)
    )


def _activate_in_place(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale
