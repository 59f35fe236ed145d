"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), in NumPy.

Tags follow the BIO scheme: 0 is outside any span, and kind ``k`` uses ``2k + 1`` for a span's first
character and ``2k + 2`` for the rest. The inputs are character classes, so the network learns
formats and cannot memorise PII. Arrays are time-major with the batch axis last, and the two
directions are stacked, so that each time step takes only a few vectorized operations.
"""

from __future__ import annotations

import string
from dataclasses import astuple, dataclass

import numpy as np

from fieldcheck.llm.pii.patterns import PII_KINDS

NUM_TAGS = 2 * len(PII_KINDS) + 1
HIDDEN_SIZE = 12
EMBEDDING_DIM = 7

# ASCII character classes. Class 0 is also padding; two more cover unlisted ASCII and non-ASCII.
_CHAR_CLASSES = (
    string.whitespace,
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    string.ascii_uppercase,
    *"@.+-_():/,",
    "[{<",
    "]}>",
)
_CHAR_CLASS_LOOKUP = np.array(
    [
        next(
            (idx for idx, chars in enumerate(_CHAR_CLASSES) if chr(code) in chars),
            len(_CHAR_CLASSES),
        )
        for code in range(128)
    ]
    + [len(_CHAR_CLASSES) + 1],
    np.uint8,
)
# Row slices for the input, forget and output gates and the candidate cell state.
_IN, _FORGET, _OUT, _NEW = (
    np.s_[:, n * HIDDEN_SIZE : (n + 1) * HIDDEN_SIZE] for n in range(4)
)
_SIGMOID_GATES = np.s_[:, : 3 * HIDDEN_SIZE]


def classify_chars(code_points: np.ndarray) -> np.ndarray:
    """Map code points to character classes. Leading UTF-8 bytes give the same result."""
    return _CHAR_CLASS_LOOKUP.take(code_points, mode="clip")


@dataclass(frozen=True)
class Network:
    """BiLSTM-CRF weights. ``gates`` and ``output`` have one matrix per direction."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def emissions(
        self,
        classes: np.ndarray,
        state: np.ndarray | None = None,
        tape: list | None = None,
    ) -> np.ndarray:
        """Compute emission scores of shape (time, tag, batch) from classes of shape (time, batch).

        ``state`` holds the initial hidden and cell states and is updated in place.
        ``tape`` records the per-step activations that ``gradients`` needs for backpropagation.
        """
        seq_len, batch_size = classes.shape
        hidden, cell = (
            np.zeros((2, 2, HIDDEN_SIZE, batch_size), self.gates.dtype)
            if state is None
            else state
        )
        inputs = np.ones(
            (2, HIDDEN_SIZE + EMBEDDING_DIM + 1, batch_size), self.gates.dtype
        )
        inputs[:, :HIDDEN_SIZE] = hidden
        embedded = self.embedding.take(classes, axis=1)
        scores = np.empty((seq_len, NUM_TAGS, batch_size), self.gates.dtype)
        scores[:] = self.bias
        for step in range(seq_len):
            inputs[0, HIDDEN_SIZE:-1], inputs[1, HIDDEN_SIZE:-1] = (
                embedded[:, step],
                embedded[:, ~step],
            )
            gates = self.gates @ inputs
            np.tanh(gates, out=gates)
            gates[_SIGMOID_GATES] += 1
            gates[_SIGMOID_GATES] *= 0.5
            snapshot = (inputs.copy(), cell.copy()) if tape is not None else ()
            cell *= gates[_FORGET]
            cell += gates[_IN] * gates[_NEW]
            cell_tanh = np.tanh(cell)
            np.multiply(gates[_OUT], cell_tanh, out=inputs[:, :HIDDEN_SIZE])
            forward, backward = self.output @ inputs[:, :HIDDEN_SIZE]
            scores[step] += forward
            scores[~step] += backward
            if tape is not None:
                tape.append((*snapshot, gates, cell_tanh))
        hidden[:] = inputs[:, :HIDDEN_SIZE]
        return scores

    def gradients(
        self, classes: np.ndarray, tags: np.ndarray, state: np.ndarray | None = None
    ) -> tuple[float, Network]:
        """Return the negative log-likelihood of the tag sequences and its gradients."""
        tape: list = []
        loss, d_scores, d_transitions = self._crf(
            self.emissions(classes, state, tape), tags
        )
        inputs, cells, gates, cell_tanh = map(np.stack, zip(*tape))
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden = self.output.mT @ d_outputs
        dh_dc = out_gate * (1 - cell_tanh**2)
        # Local gate derivatives; the loop multiplies each by its upstream gradient.
        d_gates = np.concatenate(
            [candidate, cells, cell_tanh, in_gate * (1 - candidate**2)], axis=2
        )
        d_gates[:, :, : 3 * HIDDEN_SIZE] *= (2 * gates * (1 - gates))[
            :, :, : 3 * HIDDEN_SIZE
        ]
        d_inputs = np.zeros((len(inputs) + 1, *inputs.shape[1:]), inputs.dtype)
        d_cell = np.zeros_like(cells[0])
        for step in reversed(range(len(inputs))):
            d_hidden_total = d_hidden[step] + d_inputs[step + 1, :, :HIDDEN_SIZE]
            d_cell += d_hidden_total * dh_dc[step]
            d_gates[step] *= np.concatenate(
                [d_cell, d_cell, d_hidden_total, d_cell], axis=1
            )
            np.matmul(self.gates.mT, d_gates[step], out=d_inputs[step])
            d_cell *= forget_gate[step]
        d_embedded = (
            d_inputs[:-1, 0, HIDDEN_SIZE:-1] + d_inputs[-2::-1, 1, HIDDEN_SIZE:-1]
        )
        one_hot = np.eye(self.embedding.shape[1], dtype=inputs.dtype)[classes]
        return loss, Network(
            embedding=(d_embedded @ one_hot).sum(axis=0),
            gates=(d_gates @ inputs.mT).sum(axis=0),
            output=(d_outputs @ (out_gate * cell_tanh).mT).sum(axis=0),
            bias=d_scores.sum(axis=(0, 2))[:, None],
            transitions=d_transitions,
        )

    def _crf(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the CRF loss and its score and transition gradients by scaled forward-backward."""
        scores = scores - scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores, dtype=np.float64)
        exp_transitions = np.exp(self.transitions, dtype=np.float64)
        alpha = exp_scores.copy()
        beta = np.ones_like(exp_scores)
        scales = np.empty_like(exp_scores[:, :1])
        for step in range(len(exp_scores)):
            if step:
                alpha[step] *= exp_transitions.T @ alpha[step - 1]
            scales[step] = alpha[step].sum(axis=0)
            alpha[step] /= scales[step]
        exp_scores /= scales
        for step in range(len(exp_scores) - 1, 0, -1):
            exp_scores[step] *= beta[step]
            np.matmul(exp_transitions, exp_scores[step], out=beta[step - 1])
        gold = (tags[:, None] == np.arange(NUM_TAGS)[:, None]).astype(np.float64)
        gold_transitions = (gold[:-1] @ gold[1:].mT).sum(axis=0)
        loss = (
            np.log(scales).sum()
            - (gold * scores).sum()
            - (gold_transitions * self.transitions).sum()
        )
        d_transitions = (
            exp_transitions * (alpha[:-1] @ exp_scores[1:].mT).sum(axis=0)
            - gold_transitions
        )
        d_scores = alpha * beta - gold
        return loss, d_scores.astype(scores.dtype), d_transitions.astype(scores.dtype)


def init_network(rng: np.random.Generator, dtype: type = np.float32) -> Network:
    """Initialize random weights, with a positive bias so the forget gates start mostly open."""
    gates = rng.normal(0, 0.2, (2, 4 * HIDDEN_SIZE, HIDDEN_SIZE + EMBEDDING_DIM + 1))
    gates[_FORGET][..., -1] = 0.7
    weights = (
        rng.normal(0, 1, (EMBEDDING_DIM, len(_CHAR_CLASSES) + 2)),
        gates,
        rng.normal(0, 0.3, (2, NUM_TAGS, HIDDEN_SIZE)),
        np.zeros((NUM_TAGS, 1)),
        np.zeros((NUM_TAGS, NUM_TAGS)),
    )
    return Network(*(array.astype(dtype) for array in weights))


def fit(
    classes: np.ndarray,
    tags: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 48,
    learning_rate: float = 0.03,
) -> Network:
    """Train with Adam on fixed-length passages of shape (passage, time).

    The LSTM state carries over from one batch to the next, so that the network generalizes to
    texts much longer than a passage.
    """
    rng = np.random.default_rng(seed)
    weights = astuple(init_network(rng))
    network = Network(*weights)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    state = np.zeros((2, 2, HIDDEN_SIZE, batch_size), np.float32)
    for step in range(1, steps + 1):
        indices = rng.integers(len(classes), size=batch_size)
        grads = astuple(
            network.gradients(classes[indices].T, tags[indices].T, state)[1]
        )
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        step_size = learning_rate * min(1, 2.5 * (1 - step / (steps + 1)))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            grad /= max(grad_norm, batch_size)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
