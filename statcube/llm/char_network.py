"""A character-level CNN that classifies a candidate string in its context.

Characters are embedded, then a shared filter bank is convolved over the left context, the candidate
and the right context. Each segment is max-pooled, and a hidden layer combines the pooled features.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from statcube.llm.learning import Weights, train_adamw, train_adamw_on_batches, sigmoid

BEFORE, VALUE, AFTER = 24, 48, 8

_KERNEL = 5
_EMBEDDING = 8
_FILTERS = 32
_HIDDEN = 32
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
)
_PADDING, _NOT_ASCII = 0, 128
_GAP_WIDTH = _KERNEL - 1
_INPUT_SLICES = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + VALUE + _GAP_WIDTH),
    slice(BEFORE + VALUE + _GAP_WIDTH, None),
)
_MAX_ROWS_PER_BATCH = 512
_TRAIN_BATCH_SIZE = 48

Example = tuple[str, str, str]


@dataclass(frozen=True)
class CharNetwork:
    """A character-level CNN binary classifier and its weights."""

    weights: Weights

    @classmethod
    def fit(
        cls, examples: Sequence[Example], labels: np.ndarray, steps: int
    ) -> "CharNetwork":
        """Train a new network on (before, candidate, after) examples with binary labels."""
        codes, example_ids = _encode_examples(examples)
        targets = labels[example_ids].astype(np.float32)
        network = cls(_init_weights())
        grad_fn = lambda rows: network.gradients(codes[rows], targets[rows])
        train_adamw(
            network.weights,
            grad_fn,
            len(codes),
            steps,
            batch_rows=_TRAIN_BATCH_SIZE,
            rate=5e-3,
        )
        return network

    def refined(
        self, examples: Sequence[Example], labels: np.ndarray, seed: int
    ) -> "CharNetwork":
        """Return a copy fine-tuned for one epoch on the shuffled examples."""
        codes, example_ids = _encode_examples(examples)
        targets = labels[example_ids].astype(np.float32)
        network = self.with_vector(self.vector())
        grad_fn = lambda rows: network.gradients(codes[rows], targets[rows])
        order = np.random.default_rng(seed).permutation(len(codes))
        batches = (
            order[start : start + _TRAIN_BATCH_SIZE]
            for start in range(0, len(order), _TRAIN_BATCH_SIZE)
        )
        train_adamw_on_batches(network.weights, grad_fn, batches, rate=1e-3)
        return network

    def vector(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_vector(self, vector: np.ndarray) -> "CharNetwork":
        """Return a network of the same shape with weights loaded from a flat :meth:`vector`."""
        end_offsets = np.cumsum([values.size for values in self.weights.values()])
        parts = zip(
            self.weights.items(), np.split(vector.astype(np.float32), end_offsets[:-1])
        )
        return CharNetwork(
            {name: part.reshape(values.shape) for (name, values), part in parts}
        )

    def logits(self, examples: Sequence[Example]) -> np.ndarray:
        """Return one logit per example, taking the maximum over the chunks of a long candidate."""
        codes, example_ids = _encode_examples(examples)
        max_logits = np.full(len(examples), -np.inf)
        for start in range(0, len(codes), _MAX_ROWS_PER_BATCH):
            rows = slice(start, start + _MAX_ROWS_PER_BATCH)
            np.maximum.at(max_logits, example_ids[rows], self._forward(codes[rows])[-1])
        return max_logits

    def gradients(self, codes: np.ndarray, targets: np.ndarray) -> Weights:
        """Compute the gradient of the mean log loss over a batch of encoded rows."""
        weights = self.weights
        windows, conv_out, pooled, hidden, logits = self._forward(codes)
        grad_logits = (sigmoid(logits) - targets) / len(targets)
        grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
        grad_pooled = grad_hidden @ weights["hidden"].T * (pooled > 0)
        grad_conv = np.zeros_like(conv_out)
        for segment, grad_segment in zip(
            _INPUT_SLICES, np.split(grad_pooled[:, None], len(_INPUT_SLICES), axis=2)
        ):
            max_indices = conv_out[:, segment].argmax(axis=1, keepdims=True)
            np.put_along_axis(grad_conv[:, segment], max_indices, grad_segment, axis=1)
        grad_conv = grad_conv.reshape(-1, _FILTERS)
        grad_windows = grad_conv @ weights["filters"].T
        grad_windows = grad_windows.reshape(len(codes), -1, _KERNEL, _EMBEDDING)
        grad_chars = np.zeros((*codes.shape, _EMBEDDING), grad_windows.dtype)
        for shift in range(_KERNEL):
            grad_chars[:, shift : shift + grad_windows.shape[1]] += grad_windows[
                :, :, shift
            ]
        grad_columns = grad_chars.reshape(-1, _EMBEDDING).T
        grad_embedding = [
            np.bincount(codes.ravel(), column, _NOT_ASCII + 1)
            for column in grad_columns
        ]
        return {
            "embedding": np.column_stack(grad_embedding),
            "filters": windows.T @ grad_conv,
            "filter_bias": grad_conv.sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        weights = self.weights
        embedded = weights["embedding"].take(codes, axis=0).reshape(len(codes), -1)
        windows = sliding_window_view(embedded, _KERNEL * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        windows = windows.reshape(-1, _KERNEL * _EMBEDDING)
        conv_out = windows @ weights["filters"] + weights["filter_bias"]
        conv_out = conv_out.reshape(len(codes), -1, _FILTERS)
        pooled = np.hstack(
            [conv_out[:, segment].max(axis=1, initial=0) for segment in _INPUT_SLICES]
        )
        hidden = np.maximum(0, pooled @ weights["hidden"] + weights["hidden_bias"])
        logits = hidden @ weights["output"] + weights["output_bias"]
        return windows, conv_out, pooled, hidden, logits


def _init_weights() -> Weights:
    """Initialize weights; similar embeddings within a character class help small samples generalize."""
    rng = np.random.default_rng(0)
    embedding = rng.normal(size=(_NOT_ASCII + 1, _EMBEDDING))
    for char_class in _CHAR_CLASSES:
        codes = list(char_class.encode())
        embedding[codes] = rng.normal(size=_EMBEDDING) + 0.2 * embedding[codes]
    embedding[_PADDING] = 0

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    weights = {
        "embedding": embedding,
        "filters": init_layer(_KERNEL * _EMBEDDING, _FILTERS),
        "filter_bias": np.zeros(_FILTERS),
        "hidden": init_layer(len(_INPUT_SLICES) * _FILTERS, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": init_layer(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _encode_examples(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of character codes per candidate chunk, and each row's example index."""
    pad = chr(_PADDING)
    rows, example_ids = [], []
    for example_id, (before, value, after) in enumerate(examples):
        before = before[-BEFORE:].rjust(BEFORE, pad)
        after = after[:AFTER].ljust(AFTER, pad)
        last_start = max(0, len(value) - VALUE)
        for start in (*range(0, last_start, VALUE), last_start):
            chunk = value[start : start + VALUE].ljust(VALUE, pad)
            rows.append((pad * _GAP_WIDTH).join([before, chunk, after]))
            example_ids.append(example_id)
    codes = np.minimum(
        np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32), _NOT_ASCII
    )
    width = BEFORE + VALUE + AFTER + 2 * _GAP_WIDTH
    return codes.astype(np.uint8).reshape(-1, width), np.array(example_ids, np.intp)
