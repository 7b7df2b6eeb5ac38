"""A GRU language model with a class-factored softmax and truncated backpropagation through time (BPTT).

Documents are batched into parallel sequences, or *lanes*. Arrays have shape (step, unit, lane), so each time
step operates on contiguous rows. A lane's hidden state is reset whenever its input is the end token.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np

from tarmac.llm.kernels.arrays import lengths_to_bounds

END = 0

_MAX_LANES = 512
_MIN_UPDATES = 128
_SCORE_WINDOW_TOKENS = 8192

# Adam's usual decay rates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class NetworkShape(NamedTuple):
    """Network dimensions. ``class_bounds`` partitions the token ids into contiguous classes."""

    units: int
    class_bounds: tuple[int, ...]

    def tensors(self) -> dict[str, tuple[int, int]]:
        units = self.units
        n_classes = len(self.class_bounds) - 1
        vocab_size = self.class_bounds[-1]
        return {
            "embedding": (vocab_size, units),
            "from_input": (3 * units, units),
            "from_state": (3 * units, units),
            "gate_bias": (3 * units, 1),
            "to_class": (n_classes, units),
            "class_bias": (n_classes, 1),
            "to_token": (vocab_size, units),
            "token_bias": (vocab_size, 1),
        }


class Trace(NamedTuple):
    """Activations cached for the backward pass. ``gates`` stacks the update gate, reset gate and candidate state."""

    inputs: np.ndarray
    embedded: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class Network:
    """A GRU that exposes each ``NetworkShape`` tensor as an attribute. All are views of one flat ``weights`` array."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape, self.weights = shape, weights
        offset = 0
        for name, size in shape.tensors().items():
            setattr(
                self, name, weights[offset : offset + math.prod(size)].reshape(size)
            )
            offset += math.prod(size)
        self._class_of = np.repeat(
            np.arange(len(shape.class_bounds) - 1, dtype=np.uint16),
            np.diff(shape.class_bounds),
        )

    @classmethod
    def untrained(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int
    ) -> "Network":
        """Initialise a network that predicts the unigram distribution of ``frequencies``, regardless of context."""
        network = cls(
            shape, np.zeros(sum(map(math.prod, shape.tensors().values())), np.float32)
        )
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.5, network.embedding.shape)
        for matrix in (network.from_input, network.from_state):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(shape.units), matrix.shape)
        class_frequencies = np.add.reduceat(frequencies, shape.class_bounds[:-1])
        network.class_bias[:, 0] = np.log(class_frequencies / class_frequencies.sum())
        network.token_bias[:, 0] = np.log(
            frequencies / class_frequencies[network._class_of]
        )
        return network

    def forward(self, inputs: np.ndarray, state: np.ndarray) -> Trace:
        """Run the forward pass on a (step, lane) window, starting from ``state``. The final state is ``after[-1]``."""
        units = self.shape.units
        embedded = self.embedding.take(inputs, axis=0)
        gates = self.from_input @ embedded.transpose(0, 2, 1)
        gates += self.gate_bias
        state_mask = (inputs != END).astype(gates.dtype)
        prev_states, gated_recurrent, next_states = np.empty(
            (3, len(inputs), *state.shape), gates.dtype
        )
        for step, (sigmoid_gates, candidate) in enumerate(
            zip(gates[:, : 2 * units], gates[:, 2 * units :])
        ):
            state = np.multiply(state, state_mask[step], out=prev_states[step])
            recurrent = self.from_state @ state
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2 to avoid overflow.
            sigmoid_gates += recurrent[: 2 * units]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += np.multiply(
                sigmoid_gates[units:], recurrent[2 * units :], out=gated_recurrent[step]
            )
            np.tanh(candidate, out=candidate)
            state = np.subtract(state, candidate, out=next_states[step])
            state *= sigmoid_gates[:units]
            state += candidate
        return Trace(inputs, embedded, prev_states, gated_recurrent, gates, next_states)

    def log_likelihoods(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return ln P(class) + ln P(token | class) for each (step, lane) target, given the preceding hidden state.

        If ``gradient`` is given, write the gradients of the summed negative log-likelihood to its output
        layers, and also return the gradient with respect to ``states``.
        """
        classes = self._class_of[targets.ravel()]
        order = np.argsort(classes, kind="stable")
        classes = classes[order]
        tokens = targets.ravel()[order]
        rows = (
            states.transpose(0, 2, 1).reshape(-1, self.shape.units).take(order, axis=0)
        )

        param_grads = gradient and (gradient.to_class, gradient.class_bias)
        log_probs, row_grads = _softmax_layer(
            self.to_class, self.class_bias, rows, classes, param_grads
        )
        row_bounds = lengths_to_bounds(np.bincount(classes)).tolist()
        for (start, end), (id_start, id_end) in zip(
            *map(itertools.pairwise, (row_bounds, self.shape.class_bounds))
        ):
            if end > start and id_end - id_start > 1:
                row_slice = slice(start, end)
                vocab_slice = slice(id_start, id_end)
                param_grads = gradient and (
                    gradient.to_token[vocab_slice],
                    gradient.token_bias[vocab_slice],
                )
                layer = self.to_token[vocab_slice], self.token_bias[vocab_slice]
                token_log_probs, token_row_grads = _softmax_layer(
                    *layer, rows[row_slice], tokens[row_slice] - id_start, param_grads
                )
                log_probs[row_slice] += token_log_probs
                if gradient:
                    row_grads[row_slice] += token_row_grads

        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        inverse = inverse.reshape(targets.shape)
        return log_probs[inverse], gradient and np.ascontiguousarray(
            row_grads.take(inverse, axis=0).transpose(0, 2, 1)
        )

    def backward(self, trace: Trace, targets: np.ndarray, gradient: "Network") -> None:
        """Write the negative log-likelihood gradient to ``gradient``, truncating at the window's initial state."""
        units = self.shape.units
        gradient.weights[:] = 0
        _, state_grads = self.log_likelihoods(trace.after, targets, gradient)
        state_mask = (trace.inputs != END).astype(state_grads.dtype)
        embedded_grads = np.empty((units, *trace.inputs.shape), state_grads.dtype)
        gate_grads = np.empty_like(trace.gates[0])
        bias_grads = np.zeros_like(trace.gates[0])
        recurrent_grad = 0
        update_grad, reset_grad, candidate_grad = gate_grads.reshape(3, units, -1)
        for step in reversed(range(len(targets))):
            update, reset, candidate = trace.gates[step].reshape(3, units, -1)
            hidden_grad = state_grads[step] + recurrent_grad
            carry_grad = hidden_grad * update
            hidden_grad -= carry_grad
            np.multiply(hidden_grad, 1 - candidate * candidate, out=candidate_grad)
            np.multiply(hidden_grad, trace.after[step] - candidate, out=update_grad)
            np.multiply(
                candidate_grad * trace.recalled[step], 1 - reset, out=reset_grad
            )
            gate_grads[: 2 * units] *= 2
            bias_grads += gate_grads
            gradient.from_input += gate_grads @ trace.embedded[step]
            embedded_grads[:, step] = self.from_input.T @ gate_grads
            candidate_grad *= reset
            gradient.from_state += gate_grads @ trace.before[step].T
            recurrent_grad = (carry_grad + self.from_state.T @ gate_grads) * state_mask[
                step
            ]
        gradient.gate_bias[:, 0] = bias_grads.sum(axis=1)
        inputs = trace.inputs.ravel().astype(np.intp)
        for unit, unit_grads in enumerate(embedded_grads):
            gradient.embedding[:, unit] = np.bincount(
                inputs, unit_grads.ravel(), len(self.embedding)
            )


def _softmax_layer(
    weights: np.ndarray,
    bias: np.ndarray,
    rows: np.ndarray,
    targets: np.ndarray,
    param_grads: tuple | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    logits = weights @ rows.T
    logits += bias
    logits -= logits.max(axis=0)
    target_idx = targets.astype(np.intp) * len(rows) + np.arange(len(rows))
    log_probs = logits.take(target_idx)
    probs = np.exp(logits, out=logits)
    sum_exp = probs.sum(axis=0)
    log_probs -= np.log(sum_exp)
    if param_grads is None:
        return log_probs, None
    probs *= 1 / sum_exp
    probs.ravel()[target_idx] -= 1
    np.matmul(probs, rows, out=param_grads[0])
    np.matmul(probs, np.ones((len(rows), 1), probs.dtype), out=param_grads[1])
    return log_probs, probs.T @ weights


def train(
    network: Network, stream: np.ndarray, bptt_steps: int, learning_rate: float
) -> None:
    """Train the network in place with Adam for one epoch. Each document must finish with the end token.

    The stream is split into equal-length lanes, and the last lane is padded by wrapping around to the start.
    Hidden states carry over between BPTT windows, but gradients do not.
    """
    n_lanes = min(max(len(stream) // (bptt_steps * _MIN_UPDATES), 1), _MAX_LANES)
    shape = (n_lanes, math.ceil(len(stream) / n_lanes))
    inputs, targets = (
        np.ascontiguousarray(np.resize(tokens, shape).T)
        for tokens in (np.roll(stream, 1), stream)
    )
    gradient = Network(network.shape, np.zeros_like(network.weights))
    exp_avg, exp_avg_sq = np.zeros((2, len(network.weights)), network.weights.dtype)
    state = np.zeros((network.shape.units, n_lanes), network.weights.dtype)
    for step, offset in enumerate(range(0, len(inputs), bptt_steps), start=1):
        trace = network.forward(inputs[offset : offset + bptt_steps], state)
        state = trace.after[-1]
        network.backward(trace, targets[offset : offset + bptt_steps], gradient)
        # The epsilon terms keep the moving averages of unused weights from decaying into slow subnormal floats.
        exp_avg += (1 - _MEAN_DECAY) * (gradient.weights - exp_avg + 1e-20)
        exp_avg_sq += (1 - _SQUARE_DECAY) * (
            np.square(gradient.weights) - exp_avg_sq + 1e-4
        )
        step_size = (
            learning_rate * math.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        )
        network.weights -= (
            step_size * math.sqrt(n_lanes / _MAX_LANES) * exp_avg / np.sqrt(exp_avg_sq)
        )


def score(network: Network, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the natural log-likelihood of each document.

    Documents are batched longest first and dropped from the batch as they finish.
    """
    lengths = np.diff(bounds)
    prev_tokens = np.roll(tokens, 1)
    longest_first = np.argsort(-lengths, kind="stable")
    totals = np.zeros(len(lengths))
    for batch_start in range(0, len(lengths), _MAX_LANES):
        docs = longest_first[batch_start : batch_start + _MAX_LANES]
        offset = 0
        state = np.zeros((network.shape.units, len(docs)), network.weights.dtype)
        while len(docs := docs[lengths[docs] > offset]):
            steps = np.arange(
                offset,
                min(offset + _SCORE_WINDOW_TOKENS // len(docs), lengths[docs[0]]),
            )[:, None]
            positions = bounds[docs] + np.minimum(steps, lengths[docs] - 1)
            states = network.forward(
                prev_tokens[positions], state[:, : len(docs)]
            ).after
            log_probs, _ = network.log_likelihoods(states, tokens[positions])
            totals[docs] += (log_probs * (steps < lengths[docs])).sum(
                axis=0, dtype=np.float64
            )
            state, offset = states[-1], offset + len(steps)
    return totals
