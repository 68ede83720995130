"""A CNN text classifier in NumPy, based on Kim, "Convolutional neural networks for sentence classification".

A word's vector is the sum of the embeddings of its hash and its prefix hashes, so words with the same stem share
parameters. Filters of several widths are convolved over these vectors, max-pooled over each text, and passed to a
logistic output layer.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from phaselens.llm.arrays import mix64, sizes_to_offsets, lookup_sorted
from phaselens.llm.batches import values
from phaselens.llm.words import TokenizedTexts

_STEM_BYTES = (4, 5, 6, 7, 8)
_NO_STEM = np.uint64(0)
_WINDOWS_PER_BATCH = 1 << 13

# Noisy-OR initialization: the number of EM steps, the expected count (in texts) that is discounted as noise,
# and the leak probability, which accounts for positive texts that no word explains.
_START_STEPS, _DISCOUNT, _LEAK = 8, 0.5, 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters. Only the most frequent hashes get embeddings."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    dimensions: int = 8
    max_embeddings: int = 1 << 17
    steps: int = 400
    texts_per_step: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.02
    seed: int = 0


@dataclass
class TextCnn:
    """A binary CNN text classifier.

    Row `i` of `embeddings` corresponds to `hashes[i]`. The last row is zero and is used for out-of-vocabulary hashes.
    """

    hashes: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: TokenizedTexts, labels: np.ndarray, config: TrainingConfig
    ) -> Self:
        """Train by backpropagation. If the training set is empty, the model scores every text near zero."""
        rng = np.random.default_rng(config.seed)
        vocab_hashes = _hash_vocabulary(texts.vocabulary)
        hashes = _select_frequent_hashes(
            vocab_hashes,
            np.bincount(texts.codes, minlength=len(vocab_hashes)),
            config.max_embeddings,
        )
        model = cls._random(hashes, config, rng)
        if len(labels):
            embedding_ids = model._rows(vocab_hashes)
            model.embeddings[:, 0] = _fit_noisy_or(
                texts, embedding_ids, labels, len(model.embeddings)
            )
            model._train(texts, embedding_ids, labels, config, rng)
        return model

    def scores(self, texts: TokenizedTexts) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        vectors = self._vectors(self._rows(_hash_vocabulary(texts.vocabulary)))
        sequence, bounds = self._laid_out(texts, np.arange(len(texts.offsets) - 1))
        pooled = np.full((len(bounds) - 1, len(self.kernels)), -np.inf, np.float32)
        for start in range(0, bounds[-1], _WINDOWS_PER_BATCH):
            stop = min(start + _WINDOWS_PER_BATCH, bounds[-1])
            feature_maps = self._responses(
                vectors.take(sequence[start : stop + self._width - 1], axis=0)
            )
            text_slice = slice(
                np.searchsorted(bounds, start, side="right") - 1,
                np.searchsorted(bounds, stop),
            )
            batch_pooled = np.maximum.reduceat(
                feature_maps, np.maximum(bounds[text_slice] - start, 0), axis=1
            )
            pooled[text_slice] = np.maximum(pooled[text_slice], batch_pooled.T)
        return self._output(pooled)[1]

    @classmethod
    def _random(
        cls, hashes: np.ndarray, config: TrainingConfig, rng: np.random.Generator
    ) -> Self:
        """Initialize a random network whose first filter of each width passes embedding dimension 0 to the output."""
        widths = np.repeat(config.widths, config.filters_per_width)
        embeddings = rng.normal(0, 0.1, (len(hashes) + 1, config.dimensions))
        kernels = rng.normal(0, 0.3, (len(widths), widths.max(), config.dimensions))
        weights = rng.normal(0, 0.1, len(widths))
        embeddings[:, 0] = embeddings[-1] = kernels[
            np.arange(widths.max()) >= widths[:, None]
        ] = 0
        first_filters = slice(None, None, config.filters_per_width)
        kernels[first_filters] *= 0.1
        kernels[first_filters, 0, 0], weights[first_filters] = 2, 4 / len(config.widths)
        parameters = (
            embeddings,
            kernels,
            np.zeros(len(widths)),
            weights,
            np.array([-4.0]),
        )
        return cls(hashes, *(parameter.astype(np.float32) for parameter in parameters))

    def _train(
        self,
        texts: TokenizedTexts,
        embedding_ids: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        """Train the layers with RMSProp. Embeddings use plain SGD to avoid overfitting on rare words."""
        parameters = (self.kernels, self.kernel_biases, self.weights, self.bias)
        mean_squares = [np.zeros_like(parameter) for parameter in parameters]
        kernel_mask = self.kernels != 0
        for step in range(config.steps):
            text_indices = rng.integers(len(labels), size=config.texts_per_step)
            sequence, bounds = self._laid_out(texts, text_indices)
            vectors = self._vectors(embedding_ids[sequence])
            feature_maps = self._responses(vectors)
            max_indices = bounds[:-1, None] + [
                text_maps.argmax(axis=1)
                for text_maps in np.split(feature_maps, bounds[1:-1], axis=1)
            ]
            activations, scores = self._output(
                feature_maps[np.arange(len(feature_maps)), max_indices]
            )

            # Max pooling backpropagates the gradient only to each filter's argmax window.
            logit_gradient = (scores - labels[text_indices]) / len(text_indices)
            pooled_gradient = logit_gradient[:, None] * self.weights * (activations > 0)
            windows = max_indices[:, :, None] + np.arange(self._width)
            kernel_gradient = (
                np.einsum("tf,tfwd->fwd", pooled_gradient, vectors[windows])
                * kernel_mask
            )
            gradients = (
                kernel_gradient,
                pooled_gradient.sum(axis=0),
                logit_gradient @ activations,
                logit_gradient.sum(),
            )
            vector_gradient = pooled_gradient[:, :, None, None] * self.kernels

            lr_decay = 1 - step / config.steps
            embedding_update = (
                -lr_decay * config.embedding_rate * vector_gradient
            ).astype(np.float32)
            np.add.at(
                self.embeddings,
                embedding_ids[sequence[windows]],
                embedding_update[:, :, :, None],
            )
            self.embeddings[-1] = 0
            for parameter, gradient, mean_square in zip(
                parameters, gradients, mean_squares
            ):
                mean_square += (gradient**2 - mean_square) / min(step + 1, 100)
                parameter -= (
                    lr_decay
                    * config.learning_rate
                    * gradient
                    / (np.sqrt(mean_square) + 1e-4)
                )

    @property
    def _width(self) -> int:
        return self.kernels.shape[1]

    def _rows(self, vocab_hashes: np.ndarray) -> np.ndarray:
        """Look up the embedding ids of each vocabulary word, followed by those of the padding token."""
        return lookup_sorted(
            self.hashes,
            np.vstack([vocab_hashes, np.full(vocab_hashes.shape[1], _NO_STEM)]),
        )

    def _vectors(self, embedding_ids: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in embedding_ids.T)

    def _laid_out(
        self, texts: TokenizedTexts, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack texts into one sequence, padded so no window spans two, and return it with each text's window bounds."""
        starts = texts.offsets[text_indices]
        sizes = texts.offsets[text_indices + 1] - starts
        bounds = sizes_to_offsets(sizes + self._width)
        sequence = np.full(
            bounds[-1] + self._width - 1, len(texts.vocabulary), np.int32
        )
        for target, start, size in zip(bounds + self._width - 1, starts, sizes):
            sequence[target : target + size] = texts.codes[start : start + size]
        return sequence, bounds

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Convolve the filters over the word vectors, returning one feature map per filter."""
        n_windows = len(vectors) - self._width + 1
        windows = np.hstack(
            [vectors[shift : shift + n_windows] for shift in range(self._width)]
        )
        return self.kernels.reshape(len(self.kernels), -1) @ windows.T

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled + self.kernel_biases, 0).astype(np.float64)
        return activations, np.exp(
            -np.logaddexp(0, -(activations @ self.weights + self.bias))
        )


def _hash_vocabulary(vocabulary: pa.StringArray) -> np.ndarray:
    """Hash each word and its stems (fixed-length prefixes), using `_NO_STEM` where the word is too short."""
    words = values(vocabulary.cast(pa.binary()))
    prefixes = words.astype("S8").view("<u8")
    columns = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))]
    for size in _STEM_BYTES:
        stems = prefixes & np.uint64(256**size - 1)
        columns.append(np.where(stems >= 256 ** (size - 1), mix64(stems), _NO_STEM))
    return np.stack(columns, axis=1)


def _select_frequent_hashes(
    vocab_hashes: np.ndarray, word_counts: np.ndarray, max_hashes: int
) -> np.ndarray:
    """Return up to `max_hashes` of the most frequent hashes that occur more than once, in ascending hash order."""
    repeated = []
    for column in vocab_hashes.T:
        hashes, inverse = np.unique(column, return_inverse=True)
        counts = np.bincount(inverse, word_counts, len(hashes)) * (hashes != _NO_STEM)
        repeated.append((hashes[counts > 1], counts[counts > 1]))
    hashes, counts = map(np.concatenate, zip(*repeated))
    return np.sort(hashes[np.argsort(-counts, kind="stable")[:max_hashes]])


def _fit_noisy_or(
    texts: TokenizedTexts,
    embedding_ids: np.ndarray,
    labels: np.ndarray,
    n_embeddings: int,
) -> np.ndarray:
    """Fit a noisy-OR model by EM, returning the probability that each embedding alone makes a text positive.

    Used to initialize training, because max pooling gives no gradient to words outside an argmax window.
    """
    doc_freqs = np.zeros(n_embeddings)
    positive_pairs = [np.empty(0, np.int64)]
    for text_index, token_ids in enumerate(np.split(texts.codes, texts.offsets[1:-1])):
        present_ids = np.unique_counts(embedding_ids[token_ids]).values
        doc_freqs[present_ids] += 1
        if labels[text_index]:
            positive_pairs.append(text_index * n_embeddings + present_ids)
    text_indices, feature_ids = np.divmod(np.concatenate(positive_pairs), n_embeddings)

    feature_probs = np.append(np.full(n_embeddings - 1, 1.0), 0)
    positive_probs = np.ones(len(labels))
    for _ in range(_START_STEPS):
        expected_counts = np.bincount(
            feature_ids,
            feature_probs[feature_ids] / positive_probs[text_indices],
            n_embeddings,
        )
        feature_probs = np.maximum(expected_counts - _DISCOUNT, 0) / (doc_freqs + 1)
        positive_probs = 1 - (1 - _LEAK) * np.exp(
            np.bincount(
                text_indices, np.log1p(-feature_probs)[feature_ids], len(labels)
            )
        )
    return feature_probs
