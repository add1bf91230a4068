"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Inputs have shape (steps, windows), so each time step processes the whole batch. Weights are
indexed by direction, then by gate: update, reset and candidate.
"""

from typing import NamedTuple

import numpy as np

from snapledger.llm.training import Adam

# Pads a window past the end of its text.
PADDING_TOKEN = 256

# Large enough to saturate the update gate, so that padding leaves the hidden state unchanged.
_GATE_SATURATION = 30.0
_GRADIENT_CLIP = 1.0


class Network(NamedTuple):
    """GRU parameters: per-byte gate inputs, recurrent weights, and output weights and bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> "Network":
        inputs = rng.normal(0, 0.3, (2, 3, PADDING_TOKEN + 1, hidden_size))
        # Vary the update gate bias so that units start with different memory timescales.
        inputs[:, 0] += np.linspace(-0.5, 1.5, hidden_size)
        inputs[:, 0, PADDING_TOKEN] = _GATE_SATURATION
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / hidden_size**0.5, (2, num_labels, hidden_size))
        params = inputs, recurrent, outputs, np.zeros((num_labels, 1))
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(
        self, windows: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return (steps, labels, windows) probabilities. `tape` records activations for backprop."""
        num_steps, batch_size = windows.shape
        logits = np.tile(self.bias, (num_steps, 1, batch_size))
        for direction, step_order in enumerate(
            (range(num_steps), reversed(range(num_steps)))
        ):
            state = np.zeros((batch_size, self.recurrent.shape[-1]), self.bias.dtype)
            for step in step_order:
                gates = self.inputs[direction].take(windows[step], axis=1, mode="clip")
                state_proj = state @ self.recurrent[direction]
                # Use the identity sigmoid(2x) = (1 + tanh(x)) / 2.
                sigmoid_gates = gates[:2]
                sigmoid_gates += state_proj[:2]
                np.tanh(sigmoid_gates, out=sigmoid_gates)
                sigmoid_gates += 1
                sigmoid_gates *= 0.5
                update, reset, candidate = gates
                candidate += reset * state_proj[2]
                np.tanh(candidate, out=candidate)
                prev_state, state = state, state - candidate
                state *= update
                state += candidate
                logits[step] += self.outputs[direction] @ state.T
                if tape is not None:
                    tape.append(
                        (prev_state, update, reset, candidate, state_proj[2], state)
                    )
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        tape = []
        logit_grads = self.probabilities(windows, tape)
        logit_grads[:, labels, np.arange(len(labels))] -= 1
        valid_mask = windows != PADDING_TOKEN
        logit_grads *= valid_mask[:, None] / valid_mask.sum()
        grads = Network(*map(np.zeros_like, self))
        grads.bias[:, 0] = logit_grads.sum(axis=(0, 2))
        num_steps = len(windows)
        self._backward(0, windows, logit_grads, tape[:num_steps], grads)
        self._backward(1, windows[::-1], logit_grads[::-1], tape[num_steps:], grads)
        return grads

    def _backward(
        self, direction: int, windows, logit_grads, tape: list, grads: "Network"
    ) -> None:
        """Write one direction's gradients to `grads`. Steps must be in that direction's order."""
        prev_states, update, reset, candidate, state_proj, states = map(
            np.stack, zip(*tape)
        )
        hidden_size = states.shape[-1]
        # Derivatives of the new state with respect to each gate's input and recurrent terms.
        d_candidate = (1 - update) * (1 - candidate**2)
        d_update = 2 * (prev_states - candidate) * update * (1 - update)
        d_reset = 2 * d_candidate * state_proj * reset * (1 - reset)
        d_input = np.stack([d_update, d_reset, d_candidate])
        d_recurrent = np.stack([d_update, d_reset, d_candidate * reset])

        state_grads = logit_grads.transpose(0, 2, 1) @ self.outputs[direction]
        recurrent_transposed = np.ascontiguousarray(
            self.recurrent[direction].transpose(0, 2, 1)
        )
        for step in range(len(windows) - 1, 0, -1):
            grad_via_gates = (
                (d_recurrent[:, step] * state_grads[step]) @ recurrent_transposed
            ).sum(axis=0)
            state_grads[step - 1] += state_grads[step] * update[step] + grad_via_gates

        grads.outputs[direction] = (logit_grads @ states).sum(axis=0)
        proj_grads = (d_recurrent * state_grads).reshape(3, -1, hidden_size)
        grads.recurrent[direction] = prev_states.reshape(-1, hidden_size).T @ proj_grads
        flat_idx = (
            windows.astype(np.int64)[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        for gate, gate_grads in enumerate(d_input * state_grads):
            sums = np.bincount(
                flat_idx, gate_grads.ravel(), (PADDING_TOKEN + 1) * hidden_size
            )
            grads.inputs[direction, gate, :PADDING_TOKEN] = sums.reshape(
                -1, hidden_size
            )[:PADDING_TOKEN]


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    num_steps: int,
    batch_size: int,
    learning_rate: float,
    seed: int,
) -> Network:
    """Train a network to predict each window's label at every byte. Labels are zero-based."""
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    network = Network.untrained(hidden_size, len(label_counts), rng)
    optimizer = Adam(network)
    balanced_probs = 1 / (label_counts[labels] * len(label_counts))
    for step, batch_idx in enumerate(
        rng.choice(len(labels), (num_steps, batch_size), p=balanced_probs)
    ):
        gradients = network.gradients(
            windows.take(batch_idx, axis=1), labels[batch_idx]
        )
        grad_norm = (
            sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
        )
        clipped = [
            gradient / max(grad_norm / _GRADIENT_CLIP, 1) for gradient in gradients
        ]
        optimizer.step(clipped, learning_rate * min(1, 2 * (1 - step / num_steps)))
    return network
