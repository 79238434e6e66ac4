"""A small convolutional text classifier in NumPy (based on Kim, EMNLP 2014).

Each word vector is the sum of two hashed embeddings, one for the word and one for its prefix, so the model
generalizes to unseen inflections. Convolutions of several widths are followed by global max pooling, so a single
insult carries the same weight in a long text as in a short one.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from epilake.llm.arrays import (
    get_buffer_and_offsets,
    lengths_to_offsets,
    iter_text_slices,
)
from epilake.llm.words import byte_membership_table, chain, find_words, hash_ranges

WORD_BYTES = byte_membership_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)
STEM_BYTES = 4
# Hashes that occur in at least this many training texts get an embedding. The rest share row 0, which stays zero.
MIN_DOCUMENT_FREQUENCY = 2
# Assumed probability that an informative word makes an otherwise negative text positive (label 1).
INFORMATIVE_RATE = 0.9
SKETCH_SIZE = 8
POSITIONS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class NetworkSettings:
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    epochs: int = 2
    least_steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 3.0
    word_dropout: float = 0.1
    seed: int = 0


class Batch(NamedTuple):
    """The two embedding indices for each position and the start offset of each text. Texts are padded on both sides."""

    rows: np.ndarray
    offsets: np.ndarray


@dataclass
class TextCnn:
    """Text CNN. `kernels[i]` has shape (width, filters, dimensions); `output` is one weight per filter, then a bias."""

    hashes: pd.Index
    embeddings: np.ndarray
    kernels: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each lowercased text."""
        scores = []
        for chunk in iter_text_slices(texts):
            hashes, word_counts = hash_words(chunk)
            scores.append(
                self.predict(self.peaks(self.batch(self.rows_of(hashes), word_counts)))[
                    1
                ]
            )
        return np.concatenate(scores)

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (self.hashes.get_indexer(hashes.ravel()) + 1)
            .astype(np.int32)
            .reshape(hashes.shape)
        )

    def batch(self, rows: np.ndarray, word_counts: np.ndarray) -> Batch:
        """Concatenate texts with enough zero padding that no filter window spans two texts."""
        padding = max(map(len, self.kernels))
        padded = np.zeros((2, rows.shape[1] + 2 * padding * len(word_counts)), np.int32)
        padded[
            :,
            np.arange(rows.shape[1])
            + padding * np.repeat(2 * np.arange(len(word_counts)) + 1, word_counts),
        ] = rows
        return Batch(padded, lengths_to_offsets(word_counts + 2 * padding))

    def embed(self, rows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(rows[0], axis=0) + self.embeddings.take(
            rows[1], axis=0
        )

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Return each filter's convolution output for the window starting at each position."""
        feature_maps = []
        for kernel in self.kernels:
            feature_map = kernel[0] @ vectors.T
            for shift in range(1, len(kernel)):
                feature_map[:, :-shift] += kernel[shift] @ vectors[shift:].T
            feature_maps.append(feature_map)
        return np.concatenate(feature_maps)

    def peaks(self, batch: Batch) -> np.ndarray:
        """Max-pool each filter's output over each text, processing positions in chunks to bound memory."""
        pooled = np.full(
            (len(batch.offsets) - 1, len(self.biases)), -np.inf, self.kernels[0].dtype
        )
        starts = batch.offsets[:-1]
        overlap = max(map(len, self.kernels))
        for start in range(0, batch.rows.shape[1], POSITIONS_PER_BATCH):
            end = start + POSITIONS_PER_BATCH
            feature_maps = self.responses(
                self.embed(batch.rows[:, start : end + overlap])
            )[:, :POSITIONS_PER_BATCH]
            text_slice = slice(
                starts.searchsorted(start, "right") - 1, starts.searchsorted(end)
            )
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(starts[text_slice] - start, 0), axis=1
            )
            pooled[text_slice] = np.maximum(pooled[text_slice], chunk_max.T)
        return pooled

    def predict(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU activations and predicted probabilities for the pooled features."""
        hidden = np.maximum(pooled + self.biases, 0)
        logits = (hidden * self.output[:-1]).sum(
            axis=1, dtype=np.float64
        ) + self.output[-1]
        return hidden, 0.5 + 0.5 * np.tanh(logits / 2)


def hash_words(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit word and stem hashes as a two-row array, and the word count of each text."""
    data, offsets = get_buffer_and_offsets(texts)
    starts, ends, word_offsets = find_words(WORD_BYTES.take(data), offsets)
    stems = ~hash_ranges(data, starts, np.minimum(ends, starts + STEM_BYTES))
    return np.stack(
        [hash_ranges(data, starts, ends), stems], dtype=np.uint32, casting="unsafe"
    ), np.diff(word_offsets)


def train_network(
    texts: pa.Array, labels: np.ndarray, settings: NetworkSettings
) -> TextCnn:
    """Train a network on mini-batches of lowercased texts, using SGD for the embeddings and Adam for the rest.

    With only one class present, the network always predicts that class. With no examples, it predicts 0.
    """
    rng = np.random.default_rng(settings.seed)
    examples, labels = _deduplicate_examples(texts, labels)
    network = _init_network(examples, labels, settings, rng)
    if len(set(labels)) < 2:
        network.output[:] = 0
        network.output[-1] = 10 if labels.any() else -10
        return network

    for index, hashes in enumerate(examples):
        examples[index] = network.rows_of(hashes)
    parameters = [*network.kernels, network.biases, network.output]
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    steps = max(
        settings.least_steps, settings.epochs * len(examples) // settings.batch_size
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=settings.batch_size)
        rows = np.concatenate([examples[index] for index in batch_indices], axis=1)
        rows *= rng.random(rows.shape, np.float32) >= settings.word_dropout
        batch = network.batch(
            rows, np.array([examples[index].shape[1] for index in batch_indices])
        )
        dense_gradients, embedding_rows, row_gradients = compute_gradients(
            network, batch, labels[batch_indices]
        )

        lr_decay = min(1, 2 * (1 - (step - 1) / steps))
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, dense_gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3
            parameter -= (
                lr_decay
                * settings.learning_rate
                * first_moment
                / (1 - 0.9**step)
                / scale
            )
        np.subtract.at(
            network.embeddings,
            embedding_rows,
            lr_decay * settings.embedding_rate * row_gradients,
        )
        network.embeddings[0] = 0
    return network


def compute_gradients(
    network: TextCnn, batch: Batch, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return mean log loss gradients for the kernels, biases and output, then embedding indices and their gradients."""
    vectors = network.embed(batch.rows)
    feature_maps = network.responses(vectors)
    text_ranges = zip(batch.offsets, batch.offsets[1:], strict=False)
    max_positions = np.array(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in text_ranges
        ]
    )
    hidden, probabilities = network.predict(
        feature_maps[np.arange(len(feature_maps)), max_positions]
    )

    logit_gradients = ((probabilities - labels) / len(labels)).astype(np.float32)
    pooled_gradients = logit_gradients[:, None] * network.output[:-1] * (hidden > 0)
    by_width = (
        np.split(values, len(network.kernels), axis=1)
        for values in (max_positions, pooled_gradients)
    )
    kernel_gradients, rows, row_gradients = [], [], []
    for kernel, positions, conv_gradients in zip(
        network.kernels, *by_width, strict=True
    ):
        windows = positions + np.arange(len(kernel))[:, None, None]
        kernel_gradients.append(
            np.einsum("tf,wtfd->wfd", conv_gradients, vectors[windows])
        )
        for embedding_rows in batch.rows:
            rows.append(embedding_rows[windows].ravel())
            row_gradients.append(
                np.einsum("tf,wfd->wtfd", conv_gradients, kernel).reshape(
                    -1, kernel.shape[2]
                )
            )
    dense_gradients = [
        *kernel_gradients,
        pooled_gradients.sum(axis=0),
        np.append(logit_gradients @ hidden, logit_gradients.sum()),
    ]
    return dense_gradients, np.concatenate(rows), np.concatenate(row_gradients)


def _deduplicate_examples(
    texts: pa.Array, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's word hashes and label, dropping near-duplicates of earlier texts with the same label.

    Without this, every rare word in a heavily duplicated toxic text would itself be learned as toxic.
    """
    hashed_chunks = (hash_words(chunk) for chunk in iter_text_slices(texts))
    hashed_texts = (
        text
        for hashes, counts in hashed_chunks
        for text in np.split(hashes, np.cumsum(counts), axis=1)[:-1]
    )
    examples = []
    example_labels = []
    seen_shingles = [set(), set()]
    for hashes, label in zip(hashed_texts, labels, strict=True):
        words = hashes[0].astype(np.uint64)
        sketch = set(
            np.sort(chain(chain(words[:-2], words[1:-1]), words[2:]))[
                :SKETCH_SIZE
            ].tolist()
        )
        if len(sketch & seen_shingles[label]) <= SKETCH_SIZE // 2:
            examples.append(hashes)
            example_labels.append(label)
        seen_shingles[label] |= sketch
    return examples, np.array(example_labels, np.int64)


def _init_network(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize a network, setting embedding dimension 0 to the tanh-scaled log odds that a hash is informative.

    Max pooling only propagates gradients to the argmax positions. With purely random initialization, those would
    rarely be the few informative words in a long text.
    """
    hashes, doc_freqs = _document_frequencies(examples)
    hashes = pd.Index(hashes[doc_freqs >= MIN_DOCUMENT_FREQUENCY])
    doc_freqs = doc_freqs[doc_freqs >= MIN_DOCUMENT_FREQUENCY]
    positive_hashes, positive_freqs = _document_frequencies(
        [examples[index] for index in np.flatnonzero(labels)]
    )
    positive_freqs = (
        pd.Series(positive_freqs, positive_hashes)
        .reindex(hashes, fill_value=0)
        .to_numpy()
    )
    prior = (labels.sum() + 1) / (len(labels) + 2)

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    embeddings = sample_normal(0.01, len(hashes) + 1, settings.dimensions)
    log_likelihood_ratio = positive_freqs * np.log1p(
        INFORMATIVE_RATE * (1 - prior) / prior
    ) + (doc_freqs - positive_freqs) * np.log1p(-INFORMATIVE_RATE)
    embeddings[1:, 0] = 1 + np.tanh((log_likelihood_ratio - np.log1p(len(hashes))) / 4)
    embeddings[0] = 0
    kernels = [
        sample_normal(0.1, width, settings.filters, settings.dimensions)
        for width in settings.widths
    ]
    for kernel in kernels:
        kernel[len(kernel) // 2, :, 0] += 0.5
    num_filters = settings.filters * len(kernels)
    return TextCnn(
        hashes,
        embeddings,
        kernels,
        np.zeros(num_filters, np.float32),
        np.zeros(num_filters + 1, np.float32),
    )


def _document_frequencies(
    examples: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and the number of texts containing each."""
    distinct_hashes = [
        np.empty(0, np.uint32),
        *(pd.unique(hashes.ravel()) for hashes in examples),
    ]
    return np.unique(np.concatenate(distinct_hashes), return_counts=True)
