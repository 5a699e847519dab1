"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

A word embedding concatenates several rows of one embedding table. All but the last row are selected by different
hashes of the word, so two words rarely collide on more than one. The last is selected by a hash of the word's
prefix, so it is shared with its inflections. The embeddings pass through convolutions of several widths, global
max pooling and a logistic output layer. A single passage can therefore determine the score of a text of any length.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.words import WHITE_SPACE, Texts, counts_to_offsets, concat_ranges

TABLE_BITS = 19
WORD_ROWS, ROW_SIZE = 3, 4
STEM_BYTES = 4
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# Punctuation and spaces of the Latin-1, General Punctuation and CJK blocks.
_UNICODE_SEPARATOR_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_VECTOR_SIZE = (WORD_ROWS + 1) * ROW_SIZE
_PADDING = max(FILTER_WIDTHS)
_CHUNK_SIZE = 4_096


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdamW. Training runs for ``epochs``, or longer to reach ``min_steps`` batches."""

    epochs: int = 4
    min_steps: int = 400
    batch_texts: int = 32
    learning_rate: float = 0.01
    weight_decay: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Words:
    """Embedding row indices for the words in a batch of texts. Each text is left-padded with the all-zero row 0."""

    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts, split on whitespace and punctuation, and hash each word to its embedding rows."""
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(texts, _UNICODE_SEPARATOR_PATTERN, " ")
        )
        words = Texts.of(normalized).words(_SEPARATORS)
        word_hashes = words.hashes()
        stem_hashes = replace(
            words, lengths=np.minimum(words.lengths, STEM_BYTES)
        ).hashes()
        row_hashes = [
            *(word_hashes >> (TABLE_BITS * i) for i in range(WORD_ROWS)),
            stem_hashes >> (64 - TABLE_BITS),
        ]
        counts = words.counts + _PADDING
        positions = concat_ranges(
            counts_to_offsets(counts)[:-1] + _PADDING, words.counts
        )
        rows = np.zeros((counts.sum(), len(row_hashes)), np.int32)
        for i, hashes in enumerate(row_hashes):
            rows[positions, i] = (hashes & ((1 << TABLE_BITS) - 1)) + 1
        return cls(rows, counts)

    @classmethod
    def joined(cls, batches: Sequence["Words"]) -> "Words":
        """Concatenate the batches in order."""
        return cls(
            np.concatenate([batch.rows for batch in batches]),
            np.concatenate([batch.counts for batch in batches]),
        )

    def starts(self) -> np.ndarray:
        """Return the start offset of each text."""
        return counts_to_offsets(self.counts)[:-1]

    def take(self, indices: np.ndarray) -> "Words":
        """Select the texts at the given indices."""
        return Words(
            self.rows[concat_ranges(self.starts()[indices], self.counts[indices])],
            self.counts[indices],
        )


@dataclass(frozen=True)
class TextCNN:
    """Model parameters: the embedding ``table``, a (width, filter, vector) array per width, and the output layer."""

    table: np.ndarray
    filters: Sequence[np.ndarray]
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """Return the probability of label 1 for each text, working in fixed-size chunks regardless of text length."""
        starts = words.starts()
        pooled = np.zeros((len(self.weights), len(starts)), self.table.dtype)
        for offset in range(0, len(words.rows), _CHUNK_SIZE):
            responses = self.responses(
                self.vectors(words.rows[offset : offset + _CHUNK_SIZE + _PADDING])
            )[:, :_CHUNK_SIZE]
            text_slice = slice(
                np.searchsorted(starts, offset, "right") - 1,
                np.searchsorted(starts, offset + _CHUNK_SIZE),
            )
            chunk_max = np.maximum.reduceat(
                responses, np.maximum(starts[text_slice] - offset, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], chunk_max)
        return self.probabilities(self.features(pooled))

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Look up the embedding at each position, right-padding so that the filters fit at the last positions."""
        return self.table.take(_pad_rows(rows).ravel(), axis=0).reshape(
            -1, _VECTOR_SIZE
        )

    def responses(self, embeddings: np.ndarray) -> np.ndarray:
        """Convolve the embeddings and return each filter's response at each position."""
        length = len(embeddings) - _PADDING
        responses = np.zeros(
            (len(self.filters), FILTERS_PER_WIDTH, length), embeddings.dtype
        )
        for response, kernel in zip(responses, self.filters, strict=True):
            for offset, weights in enumerate(kernel):
                response += weights @ embeddings[offset : offset + length].T
        return responses.reshape(-1, length)

    def features(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the bias and ReLU to the max-pooled responses, with one column per text."""
        return np.maximum(pooled + self.filter_bias[:, None], 0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Apply the logistic output layer to each column of features."""
        return 0.5 + 0.5 * np.tanh(
            ((self.weights[:, None] * features).sum(axis=0, dtype=float) + self.bias[0])
            / 2
        )

    def dense_parameters(self) -> list[np.ndarray]:
        """Return all parameters except the embedding table."""
        return [*self.filters, self.filter_bias, self.weights, self.bias]


def fit_network(
    words: Words, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> TextCNN:
    """Train a network on texts labelled 0 or 1. If either class is missing, it scores every text close to 0."""
    rng = np.random.default_rng(config.seed)
    network = _init_network(words, labels, rng)
    if len(set(labels.tolist())) < 2:
        return replace(network, weights=np.zeros_like(network.weights))
    dense_optimizers = [
        _AdamW(parameter, config) for parameter in network.dense_parameters()
    ]
    embedding_optimizer = _AdamW(network.table, config)
    n_batches = -(-len(labels) // config.batch_texts)
    epochs = max(config.epochs, -(-config.min_steps // n_batches))
    batches = (
        batch
        for _ in range(epochs)
        for batch in np.array_split(rng.permutation(len(labels)), n_batches)
    )
    for step, batch in enumerate(batches):
        dense_grads, rows, row_grads = compute_loss_gradients(
            network, words.take(batch), labels[batch]
        )
        lr_scale = 1 - step / (epochs * n_batches)
        for optimizer, grad in zip(dense_optimizers, dense_grads, strict=True):
            optimizer.update(slice(None), grad, lr_scale)
        embedding_optimizer.update(rows, row_grads, lr_scale)
    return network


def compute_loss_gradients(
    network: TextCNN, words: Words, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Backpropagate the mean cross-entropy and return (dense gradients, embedding row indices, row gradients).

    Only words in the windows selected by max pooling get a gradient, so this costs little more than scoring.
    """
    embeddings = network.vectors(words.rows)
    rows = _pad_rows(words.rows)
    responses = network.responses(embeddings)
    text_responses = np.split(responses, words.starts()[1:], axis=1)
    max_positions = (
        np.column_stack([response.argmax(axis=1) for response in text_responses])
        + words.starts()
    )
    features = network.features(np.take_along_axis(responses, max_positions, axis=1))
    logit_grads = (network.probabilities(features) - labels) / len(labels)
    pooled_grads = (features > 0) * np.outer(network.weights, logit_grads)

    filter_grads, active_rows, row_grads = [], [], []
    n_widths = len(network.filters)
    for kernel, starts, grads in zip(
        network.filters,
        np.split(max_positions, n_widths),
        np.split(pooled_grads, n_widths),
        strict=True,
    ):
        window_positions = starts + np.arange(len(kernel))[:, None, None]
        filter_grads.append(
            np.einsum("ft,sftv->sfv", grads, embeddings[window_positions])
        )
        active_rows.append(rows[window_positions].ravel())
        row_grads.append(np.einsum("ft,sfv->sftv", grads, kernel).reshape(-1, ROW_SIZE))
    unique_rows, inverse = np.unique(np.concatenate(active_rows), return_inverse=True)
    summed_grads = np.column_stack(
        [np.bincount(inverse, column) for column in np.concatenate(row_grads).T]
    )
    dense_grads = [
        *filter_grads,
        pooled_grads.sum(axis=1),
        features @ logit_grads,
        logit_grads.sum(keepdims=True),
    ]
    return dense_grads, unique_rows[unique_rows > 0], summed_grads[unique_rows > 0]


def _init_network(
    words: Words, labels: np.ndarray, rng: np.random.Generator
) -> TextCNN:
    """Initialize embeddings with how well each word alone predicts label 1, and filters to respond to that signal.

    With max pooling, a filter learns only from the position of its largest response. With random initialization
    that is rarely the relevant word of a long text, and the network would overfit by memorizing the texts instead.
    """
    doc_freqs = np.zeros((2, (1 << TABLE_BITS) + 1), np.float32)
    for label, rows in zip(
        labels, np.split(words.rows, words.starts()[1:]), strict=False
    ):
        doc_freqs[label, rows.ravel()] += 1
    table = np.zeros((doc_freqs.shape[1], ROW_SIZE), np.float32)
    # Discount each count by one: a word seen in only one text does not generalize to others.
    positive_rate = np.maximum(doc_freqs[1] - 1, 0) / (doc_freqs.sum(axis=0) + 3)
    table[1:, 0] = 3 * positive_rate[1:] ** 2

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    filters = [
        sample_normal(width, FILTERS_PER_WIDTH, _VECTOR_SIZE) for width in FILTER_WIDTHS
    ]
    for kernel in filters:
        kernel[:, :, ::ROW_SIZE] += 1 / (len(kernel) * (WORD_ROWS + 1))
    n_filters = len(filters) * FILTERS_PER_WIDTH
    return TextCNN(
        table,
        filters,
        np.zeros(n_filters, np.float32),
        np.abs(sample_normal(n_filters)),
        np.float32([-4]),
    )


def _pad_rows(rows: np.ndarray) -> np.ndarray:
    return np.pad(rows, ((0, _PADDING), (0, 0)))


class _AdamW:
    """Adam with decoupled weight decay for one parameter array, with support for sparse row updates."""

    def __init__(self, values: np.ndarray, config: TrainingConfig) -> None:
        self.values = values
        self.training = config
        self.steps = 0
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)

    def update(
        self, rows: np.ndarray | slice, grad: np.ndarray, lr_scale: float
    ) -> None:
        self.steps += 1
        self.mean[rows] = 0.9 * self.mean[rows] + 0.1 * grad
        self.square[rows] = 0.999 * self.square[rows] + 0.001 * grad**2
        denom = np.sqrt(self.square[rows] / (1 - 0.999**self.steps)) + 1e-4
        delta = (
            self.mean[rows] / (1 - 0.9**self.steps) / denom
            + self.training.weight_decay * self.values[rows]
        )
        self.values[rows] -= lr_scale * self.training.learning_rate * delta
