"""A small NumPy GRU language model with a fixed vocabulary and a class-factored softmax.

A token's probability is the probability of its class times its probability within that class (Goodman,
"Classes for Fast Maximum Entropy Training", 2001), so 64 logits per step cover 1,024 tokens. Sequences
are processed in batches; arrays are laid out as (step, feature, batch).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.ragged import lengths_to_offsets

Weights = dict[str, np.ndarray]

CLASSES = 32
CLASS_SIZE = 32
SYMBOLS = CLASSES * CLASS_SIZE
# End-of-document token. As an input, it starts the next document and resets the hidden state.
END = 0

_SCORING_BATCH_SIZE = 256
_SCORING_WINDOW_TOKENS = 4096


def initial_weights(
    frequencies: np.ndarray, embedding_size: int, hidden_size: int, seed: int
) -> Weights:
    """Initialize weights that predict the unigram distribution given by ``frequencies``, regardless of context."""
    rng = np.random.default_rng(seed)
    unigram_probs = np.maximum(frequencies / frequencies.sum(), 1e-12).reshape(
        CLASSES, CLASS_SIZE, 1
    )
    weights = {
        "embeddings": rng.normal(0, 0.3, (SYMBOLS, embedding_size)),
        "input": rng.normal(0, embedding_size**-0.5, (3 * hidden_size, embedding_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.concatenate(
            [np.linspace(-1, 3, hidden_size), np.zeros(2 * hidden_size)]
        )[:, None],
        "classes": np.zeros((CLASSES, hidden_size)),
        "class_bias": np.log(unigram_probs.sum(axis=1)),
        "members": np.zeros((CLASSES, CLASS_SIZE, hidden_size)),
        "member_bias": np.log(unigram_probs / unigram_probs.sum(axis=1, keepdims=True)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass(frozen=True)
class _WindowActivations:
    """Forward-pass activations for one window, cached for backpropagation."""

    embedded: np.ndarray
    continuing: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    echoes: np.ndarray
    states: np.ndarray


def _forward_window(
    weights: Weights, inputs: np.ndarray, state: np.ndarray
) -> _WindowActivations:
    """Run the forward pass over ``inputs``. ``gates`` stacks the update gate, reset gate and candidate state."""
    hidden_size = len(state)
    embedded = weights["embeddings"].take(inputs, axis=0)
    gates = weights["input"] @ embedded.transpose(0, 2, 1)
    gates += weights["gate_bias"]
    state_mask = (inputs != END).astype(state.dtype)
    prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
    recurrent_projs = np.empty_like(gates)
    for step in range(len(inputs)):
        prev_state = np.multiply(state, state_mask[step], out=prev_states[step])
        recurrent_proj = np.matmul(
            weights["recurrent"], prev_state, out=recurrent_projs[step]
        )
        sigmoid_gates = gates[step, : 2 * hidden_size]
        candidate = gates[step, 2 * hidden_size :]
        # Compute the sigmoid via tanh to avoid overflow.
        sigmoid_gates += recurrent_proj[: 2 * hidden_size]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += sigmoid_gates[hidden_size:] * recurrent_proj[2 * hidden_size :]
        np.tanh(candidate, out=candidate)
        state = np.subtract(prev_state, candidate, out=states[step])
        state *= sigmoid_gates[:hidden_size]
        state += candidate
    return _WindowActivations(
        embedded,
        state_mask,
        prev_states,
        gates,
        recurrent_projs[:, 2 * hidden_size :],
        states,
    )


class _HierarchicalSoftmax:
    """Two-level softmax over one window's hidden states, with positions sorted by target class."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        self._weights = weights
        self._shape = targets.shape
        order = np.argsort(
            (targets.ravel() // CLASS_SIZE).astype(np.uint8), kind="stable"
        )
        self._columns = np.arange(len(order))
        self._unsort = np.empty_like(order)
        self._unsort[order] = self._columns
        self._chosen = np.divmod(targets.ravel()[order], CLASS_SIZE)
        self._hidden = (
            states.transpose(0, 2, 1).reshape(len(order), -1).take(order, axis=0)
        )
        bounds = lengths_to_offsets(
            np.bincount(self._chosen[0], minlength=CLASSES)
        ).tolist()
        self._spans = [slice(start, end) for start, end in zip(bounds, bounds[1:])]

        logits = np.empty((2, CLASSES, len(order)), states.dtype)
        np.add(
            weights["classes"] @ self._hidden.T, weights["class_bias"], out=logits[0]
        )
        for matrix, bias, span in zip(
            weights["members"], weights["member_bias"], self._spans
        ):
            np.add(matrix @ self._hidden[span].T, bias, out=logits[1, :, span])
        logits -= logits.max(axis=1, keepdims=True)
        self._picked = sum(
            level[target_idx, self._columns]
            for level, target_idx in zip(logits, self._chosen)
        )
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=1, keepdims=True)

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target."""
        return (self._picked - np.log(self._totals).sum(axis=(0, 1)))[
            self._unsort
        ].reshape(self._shape)

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the summed loss with respect to the output weights and hidden states."""
        d_logits = self._odds / self._totals
        for level, target_idx in zip(d_logits, self._chosen):
            level[target_idx, self._columns] -= 1
        d_class, d_member = d_logits
        d_hidden = d_class.T @ self._weights["classes"]
        for matrix, span in zip(self._weights["members"], self._spans):
            d_hidden[span] += d_member[:, span].T @ matrix
        grads = {
            "classes": d_class @ self._hidden,
            "class_bias": d_class.sum(axis=1, keepdims=True),
            "members": np.stack(
                [d_member[:, span] @ self._hidden[span] for span in self._spans]
            ),
            "member_bias": np.stack(
                [d_member[:, span].sum(axis=1, keepdims=True) for span in self._spans]
            ),
        }
        return grads, d_hidden.take(self._unsort, axis=0).reshape(
            *self._shape, -1
        ).transpose(0, 2, 1)


def window_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return one window's summed-loss gradients and final state, using truncated backpropagation through time."""
    hidden_size = len(state)
    activations = _forward_window(weights, inputs, state)
    grads, d_states = _HierarchicalSoftmax(
        weights, activations.states, targets
    ).gradients()
    d_gates, d_recurrent_projs = np.empty((2, *activations.gates.shape), state.dtype)
    d_state = np.zeros_like(state)
    for step in reversed(range(len(inputs))):
        d_state += d_states[step]
        update, reset, candidate = activations.gates[step].reshape(3, hidden_size, -1)
        d_update, d_reset, d_candidate_proj = d_recurrent_projs[step].reshape(
            3, hidden_size, -1
        )
        d_carry = d_state * update
        d_state -= d_carry
        d_candidate = np.multiply(
            d_state, 1 - candidate * candidate, out=d_gates[step, 2 * hidden_size :]
        )
        np.multiply(d_state, activations.states[step] - candidate, out=d_update)
        np.multiply(d_candidate, reset, out=d_candidate_proj)
        np.multiply(d_candidate_proj * activations.echoes[step], 1 - reset, out=d_reset)
        d_gates[step, : 2 * hidden_size] = d_recurrent_projs[step, : 2 * hidden_size]
        d_state = weights["recurrent"].T @ d_recurrent_projs[step]
        d_state += d_carry
        d_state *= activations.continuing[step]

    d_embedded = (weights["input"].T @ d_gates).transpose(1, 0, 2)
    tokens = inputs.ravel().astype(np.intp)
    grads["embeddings"] = np.column_stack(
        [np.bincount(tokens, row.ravel(), SYMBOLS) for row in d_embedded]
    )
    grads["input"] = (d_gates @ activations.embedded).sum(axis=0)
    grads["recurrent"] = (
        d_recurrent_projs @ activations.before.transpose(0, 2, 1)
    ).sum(axis=0)
    grads["gate_bias"] = d_gates.sum(axis=0).sum(axis=1, keepdims=True)
    return grads, activations.states[-1]


def stream_gradients(
    weights: Weights, tokens: np.ndarray, batch_size: int, window_steps: int
) -> Iterator[Weights]:
    """Split concatenated documents into ``batch_size`` sequences and yield the mean gradients of each window.

    The hidden state carries over between windows; the caller updates ``weights`` after each one.
    """
    num_steps = window_steps * -(-len(tokens) // (batch_size * window_steps))
    inputs, targets = (
        np.resize(seq, (batch_size, num_steps)).T.copy()
        for seq in (np.roll(tokens, 1), tokens)
    )
    state = _zero_state(weights, batch_size)
    for start in range(0, num_steps, window_steps):
        span = slice(start, start + window_steps)
        grads, state = window_gradients(weights, inputs[span], targets[span], state)
        yield {name: grad / (batch_size * window_steps) for name, grad in grads.items()}


def log_likelihoods(
    weights: Weights, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each document. Every document must end with ``END``.

    Documents are batched by length, and each keeps its batch position and hidden state until it ends.
    """
    lengths = np.diff(offsets)
    inputs = np.roll(tokens, 1)
    totals = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths, kind="stable")
    for start in range(0, len(lengths), _SCORING_BATCH_SIZE):
        active_docs = longest_first[start : start + _SCORING_BATCH_SIZE]
        state = _zero_state(weights, len(active_docs))
        next_step = 0
        while len(active_docs):
            steps = np.arange(
                next_step,
                min(
                    next_step + _SCORING_WINDOW_TOKENS // len(active_docs),
                    lengths[active_docs[0]],
                ),
            )[:, None]
            positions = offsets[active_docs] + np.minimum(
                steps, lengths[active_docs] - 1
            )
            states = _forward_window(weights, inputs[positions], state).states
            log_probs = _HierarchicalSoftmax(
                weights, states, tokens[positions]
            ).log_probabilities()
            totals[active_docs] += log_probs.sum(
                axis=0, where=steps < lengths[active_docs], dtype=np.float64
            )
            next_step += len(steps)
            active_docs = active_docs[lengths[active_docs] > next_step]
            state = states[-1, :, : len(active_docs)]
    return totals


def _zero_state(weights: Weights, batch_size: int) -> np.ndarray:
    return np.zeros(
        (weights["recurrent"].shape[1], batch_size), weights["recurrent"].dtype
    )
