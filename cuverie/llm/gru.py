"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of full-length texts.

``windows`` is always a byte array with shape (positions, windows). Both directions are vectorised along a leading axis,
with the backward direction reading the reversed windows.

Processing a long text sequentially would be slow, so texts are concatenated and split into lanes that run in parallel.
Each lane is then rerun from the final state of the preceding lane, and stops early once its state matches the previous
run. Most lanes converge quickly, since the network forgets its initial state. A lane that does not converge triggers
another rerun of the next lane, until all lanes are consistent.

Gates and candidates use the softsign activation x / (1 + |x|) (Glorot and Bengio, 2010). It needs only basic
arithmetic, whereas tanh would dominate the runtime on CPUs for which numpy has no fast implementation.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_DIRECTIONS, _GATES, _SYMBOLS = 2, 3, 256
_TABLE_OFFSETS = _SYMBOLS * np.arange(_GATES * _DIRECTIONS).reshape(
    _GATES, _DIRECTIONS, 1
)

# Convergence is checked after each segment: a lane's state must match its previous run to within rounding error.
_LEG_BYTES, _ROUNDING = 64, 1e-6
_MAX_LANES = 640
_MAX_VOTES_PER_BATCH = 3 << 22


class _StepCache(NamedTuple):
    previous: np.ndarray
    reset: np.ndarray
    keep: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class BiGru(NamedTuple):
    """Byte embeddings and recurrent weights per gate and direction, plus an output layer over both hidden states."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "BiGru":
        def normal(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        inputs = normal(0.1, _GATES, _DIRECTIONS, _SYMBOLS, hidden_size)
        # Bias the update gate towards retaining the state, so that gradients propagate far back early in training.
        inputs[1] += 2
        recurrent = normal(0.1, _GATES, _DIRECTIONS, hidden_size, hidden_size)
        output = normal(0.3, _DIRECTIONS, num_classes, hidden_size)
        return cls(inputs, recurrent, output, normal(0, num_classes, 1))

    def probabilities(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (classes, bytes) probabilities in bounded-size chunks for the texts delimited by ``offsets``."""
        chunk_size = max(1, _MAX_VOTES_PER_BATCH // len(self.bias))
        state = self.blank_states(1)[:, 0]
        chunks = [
            (data[start : start + chunk_size], offsets - start)
            for start in range(0, len(data), chunk_size)
        ]
        # Precompute the backward direction's initial state for each chunk, since it depends on the later chunks.
        backward_states = [state[1]]
        for chunk in chunks[:0:-1]:
            backward_states.append(
                self._in_lanes(*chunk, np.stack([state[0], backward_states[-1]]))[1][1]
            )
        for chunk in chunks:
            probs, state = self._in_lanes(
                *chunk, np.stack([state[0], backward_states.pop()])
            )
            yield probs

    def blank_states(self, batch_size: int) -> np.ndarray:
        return np.zeros(
            (_DIRECTIONS, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )

    def gradients(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        carry: np.ndarray,
    ) -> "BiGru":
        """Backpropagate through time the cross-entropy against each window's label, weighted per position.

        ``carry`` supplies the initial hidden states and is overwritten with the final ones.
        """
        steps = self._steps(_stack_bidirectional(windows), carry)
        previous, reset, update, recurrent_term, candidate, states = map(
            np.stack, zip(*steps)
        )
        carry[:] = states[-1]
        partial_logits = self.output @ states.swapaxes(2, 3)
        d_logits = _softmax(partial_logits[:, 0] + partial_logits[::-1, 1] + self.bias)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits = _stack_bidirectional(d_logits * weights[:, None])
        d_output = d_logits.swapaxes(2, 3) @ self.output

        # Precompute the local derivatives of each gate's recurrent term; only the chain rule product needs the loop.
        d_candidate = (1 - update) * (1 - np.abs(candidate)) ** 2
        d_reset = d_candidate * recurrent_term * _gate_derivative(reset)
        d_update = (previous - candidate) * _gate_derivative(update)
        d_recurrent = np.stack([d_reset, d_update, d_candidate * reset], axis=1)
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        d_next = 0
        for position in reversed(range(len(windows))):
            d_state = d_next + d_output[position]
            d_recurrent[position] *= d_state
            d_candidate[position] *= d_state
            d_next = d_state * update[position] + (
                d_recurrent[position] @ recurrent_transposed
            ).sum(axis=0)

        d_inputs = np.concatenate([d_recurrent[:, :2], d_candidate[:, None]], axis=1)
        hidden_size = self.inputs.shape[-1]
        indices = (
            hidden_size * (_stack_bidirectional(windows)[:, None] + _TABLE_OFFSETS)
        )[..., None] + np.arange(hidden_size)
        return BiGru(
            np.bincount(indices.ravel(), d_inputs.ravel(), self.inputs.size).reshape(
                self.inputs.shape
            ),
            (previous[:, None].swapaxes(3, 4) @ d_recurrent).sum(axis=0),
            (d_logits @ states).sum(axis=0),
            d_logits[:, 0].sum(axis=(0, 2))[:, None],
        )

    def _in_lanes(
        self, data: np.ndarray, offsets: np.ndarray, initial_state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one chunk in parallel lanes, and return its probabilities and each direction's final state."""
        lane_length = _LEG_BYTES * math.ceil(
            max(len(data) / _MAX_LANES, math.sqrt(len(data))) / _LEG_BYTES
        )
        num_lanes = math.ceil(len(data) / lane_length)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets[(offsets >= 0) & (offsets <= len(data))]] = True

        def split_into_lanes(*directions: np.ndarray) -> np.ndarray:
            padded = np.pad(
                directions, [(0, 0), (0, num_lanes * lane_length - len(data))]
            )
            return (
                padded.reshape(_DIRECTIONS, num_lanes, lane_length)
                .transpose(2, 0, 1)
                .copy()
            )

        symbols = split_into_lanes(data, data[::-1])
        is_end = split_into_lanes(is_boundary[1:], is_boundary[-2::-1])
        runner = _InferenceRunner(self, num_lanes)
        partial_logits = np.empty(
            (*self.output.shape[:2], num_lanes, lane_length), self.output.dtype
        )
        # Each lane's most recent state at the start of every segment, followed by its final state.
        checkpoints = np.zeros(
            (lane_length // _LEG_BYTES + 1, *self.blank_states(num_lanes).shape),
            partial_logits.dtype,
        )
        last_segment, last_step = divmod((len(data) - 1) % lane_length, _LEG_BYTES)
        for iteration in range(num_lanes):
            active = np.arange(num_lanes)
            state = np.concatenate(
                [initial_state[:, None], checkpoints[-1, :, :-1]], axis=1
            )
            for segment, checkpoint in enumerate(checkpoints):
                if iteration:
                    unconverged = (
                        np.abs(state - checkpoint[:, active]).max(axis=(0, 2))
                        > _ROUNDING
                    )
                    active = active[unconverged]
                    state = state.compress(unconverged, axis=1)
                lane_index = active if len(active) < num_lanes else slice(None)
                checkpoint[:, lane_index], span = state, slice(
                    segment * _LEG_BYTES, (segment + 1) * _LEG_BYTES
                )
                if not len(active) or span.start == lane_length:
                    break
                partial_logits[:, :, lane_index, span], last_lane_states = (
                    runner.follow(
                        state, symbols[span, :, lane_index], is_end[span, :, lane_index]
                    )
                )
                if segment == last_segment and active[-1] == num_lanes - 1:
                    final_state = last_lane_states[last_step]
            if not len(active):
                break
        logits, backward_logits = partial_logits.reshape(*partial_logits.shape[:2], -1)[
            ..., : len(data)
        ]
        logits += backward_logits[:, ::-1]
        logits += self.bias
        return _softmax(logits), final_state

    def _steps(self, sequences: np.ndarray, state: np.ndarray) -> Iterator[_StepCache]:
        # A gate is (1 + softsign(x / 2)) / 2, matching the sigmoid's slope at 0. The x / 2 is folded into the weights.
        scales = np.array([0.5, 0.5, 1], self.inputs.dtype).reshape(_GATES, 1, 1, 1)
        table = (self.inputs * scales).reshape(-1, self.inputs.shape[-1])
        recurrent = self.recurrent * scales
        for symbols in sequences:
            gates = table.take(symbols + _TABLE_OFFSETS, axis=0)
            recurrent_terms = state @ recurrent
            previous = state
            reset_and_update, (reset, update, candidate) = gates[:2], gates
            reset_and_update += recurrent_terms[:2]
            _softsign_inplace(reset_and_update)
            reset_and_update += 1
            reset_and_update *= 0.5
            candidate += reset * recurrent_terms[2]
            _softsign_inplace(candidate)
            state = previous - candidate
            state *= update
            state += candidate
            yield _StepCache(
                previous, reset, update, recurrent_terms[2], candidate, state
            )


class _InferenceRunner:
    """Inference-only forward pass that stores no activations and reuses two buffers that stay in the CPU cache."""

    def __init__(self, network: BiGru, max_lanes: int):
        dtype = network.inputs.dtype
        hidden_size = network.inputs.shape[-1]
        # Gate values stay scaled by 2. Halving the candidate's recurrent weights compensates for the reset gate.
        self._table = (
            network.inputs * np.array([0.5, 0.5, 1], dtype).reshape(_GATES, 1, 1, 1)
        ).reshape(-1, hidden_size)
        self._recurrent = network.recurrent / 2
        self._output = network.output
        self._buffers = np.empty(
            (2, _GATES * _DIRECTIONS * max_lanes * hidden_size), dtype
        )

    def follow(
        self, state: np.ndarray, symbols: np.ndarray, is_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the lanes' ``state`` over ``symbols`` in place, resetting it to zero at the end of each text.

        Return the partial logits, shaped (directions, classes, lanes, steps), and the last lane's state after each step.
        """
        gates, recurrent_terms = (
            buffer[: _GATES * state.size].reshape(_GATES, *state.shape)
            for buffer in self._buffers
        )
        reset_and_update, (reset, update, candidate), gate_terms, candidate_term = (
            gates[:2],
            gates,
            recurrent_terms[:2],
            recurrent_terms[2],
        )
        partial_logits = np.empty(
            (len(symbols), *self._output.shape[:2], state.shape[1]), state.dtype
        )
        last_lane_states = np.empty((len(symbols), *state[:, -1].shape), state.dtype)
        has_end = is_end.any(axis=(1, 2))
        for step, step_symbols in enumerate(symbols):
            self._table.take(
                step_symbols + _TABLE_OFFSETS, axis=0, out=gates, mode="clip"
            )
            np.matmul(state, self._recurrent, out=recurrent_terms)
            reset_and_update += gate_terms
            _softsign_inplace(reset_and_update, gate_terms)
            reset_and_update += 1
            candidate_term *= reset
            candidate += candidate_term
            _softsign_inplace(candidate, candidate_term)
            state -= candidate
            state *= update
            state *= 0.5
            state += candidate
            np.matmul(self._output, state.swapaxes(1, 2), out=partial_logits[step])
            if has_end[step]:
                state[is_end[step]] = 0
            last_lane_states[step] = state[:, -1]
        return partial_logits.transpose(1, 2, 3, 0), last_lane_states


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax in place along the second-to-last axis."""
    logits -= logits.max(axis=-2, keepdims=True)
    odds = np.exp(logits, out=logits)
    return np.divide(odds, odds.sum(axis=-2, keepdims=True), out=odds)


def _softsign_inplace(values: np.ndarray, scratch: np.ndarray | None = None) -> None:
    """Apply softsign to ``values`` in place."""
    divisors = np.abs(values, out=scratch)
    divisors += 1
    values /= divisors


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    """Compute a gate's derivative with respect to its input, given its output."""
    return np.minimum(gate, 1 - gate) ** 2


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
