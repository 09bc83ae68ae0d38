"""A small convolutional text classifier (Kim, EMNLP 2014) over hashed word embeddings, in NumPy.

A word embedding concatenates four rows of one embedding table: two indexed by hashes of the word, to tolerate a
collision in either, and two by hashes of its stem, so that inflected forms share weights. The embeddings feed
convolution filters of several widths, followed by k-max pooling and a logistic output layer. Keeping the top k
activations (Kalchbrenner et al., ACL 2014) distinguishes a single suspicious word from several.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ratehouse.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)
from ratehouse.llm.corpus import iter_slices

_ROWS_PER_WORD = 4
_STEM_BYTES = 6
_WORD_BATCH_SIZE = 1 << 13
# Activations within this tolerance are pooled as one, so a repeated word is not counted again.
_MAX_POOL_TOLERANCE = 1e-4
# Additive smoothing for the log-count ratios: this many pseudo-texts, split in the sample's class proportions.
_PRIOR_TEXTS = 10
_RATIO_SCALE = 0.5
# A word is informative for class 1 on its own if it is about seven times as frequent in that class.
_INFORMATIVE_RATIO = 2 * _RATIO_SCALE


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    table_bits: int = 20
    dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    peaks: int = 3
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    # Fraction of words dropped at each step, so that informative words are also learned outside their usual context.
    word_dropout: float = 0.1
    seed: int = 1


class TextCnn:
    """The network's weights and its forward and backward passes. Each text is scored independently."""

    def __init__(self, config: TrainingConfig, rng: np.random.Generator):
        self.table_bits = config.table_bits
        self.padding = max(max(config.widths) - 1, 1)
        self.table = 0.02 * rng.standard_normal(
            (1 << config.table_bits, config.dimensions), np.float32
        )
        # Row 0 is the padding embedding and stays zero.
        self.table[0] = 0
        tap_shape = (config.filters, _ROWS_PER_WORD * config.dimensions)
        self.banks = [
            0.1 * rng.standard_normal((width, *tap_shape), np.float32)
            for width in config.widths
        ]
        self.biases = np.full(
            (config.peaks, config.filters * len(config.widths)), 0.01, np.float32
        )
        self.weights = np.full_like(self.biases, 0.1 / config.peaks)
        self.intercept = np.zeros(1, np.float32)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text, without truncating it."""
        scores = [np.zeros(0)]
        for text_slice in iter_slices(texts):
            indices, offsets = self._pad(*self.table_rows(texts[text_slice]))
            pooled = np.full(
                (len(offsets) - 1, *self.biases.shape), -np.inf, np.float32
            )
            for start in range(0, offsets[-1], _WORD_BATCH_SIZE):
                end = min(start + _WORD_BATCH_SIZE, offsets[-1])
                activations = self._convolve(
                    self._vectors(indices[start : end + self.padding])
                )
                first_text = np.searchsorted(offsets, start, "right") - 1
                end_text = np.searchsorted(offsets, end)
                by_text = np.hsplit(
                    activations, offsets[first_text + 1 : end_text] - start
                )
                by_text[0] = np.hstack([pooled[first_text].T, by_text[0]])
                pooled[first_text:end_text] = [
                    self._pool(text_activations)[0] for text_activations in by_text
                ]
            scores.append(self._output(pooled)[1])
        return np.concatenate(scores)

    def table_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices of every word and the word count of each text."""
        words = TokenizedTexts.folded(texts)
        hashes = np.stack(
            [words.hashes(), mix64(words.beginnings(_STEM_BYTES))], axis=1
        )
        return (
            np.maximum(hashes.view(np.uint32) >> (32 - self.table_bits), 1),
            words.counts,
        )

    def dense_weights(self) -> list[np.ndarray]:
        """Return all weights except the embedding table."""
        return [*self.banks, self.biases, self.weights, self.intercept]

    def gradients(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        loo_correction: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate the mean log loss and return (`dense_weights` gradients, embedding indices, their gradients).

        Each text is given as its `table_rows`. The leave-one-out correction `loo_correction[label, row]` is
        subtracted from the first dimension of that embedding row.
        """
        indices, offsets = self._pad(
            np.concatenate(texts), np.array([len(text) for text in texts])
        )
        embeddings = self._vectors(indices)
        word_labels = np.repeat(labels, np.diff(offsets))[:, None]
        embeddings[: offsets[-1], :: self.table.shape[1]] -= loo_correction[
            word_labels, indices[: offsets[-1]]
        ]
        pooled, positions = map(
            np.array,
            zip(*map(self._pool, np.hsplit(self._convolve(embeddings), offsets[1:-1]))),
        )
        hidden, scores = self._output(pooled)
        d_logits = ((scores - labels) / len(labels)).astype(np.float32)
        d_pooled = d_logits[:, None, None] * self.weights * (hidden > 0)
        d_banks, table_indices, d_table = [], [], []
        by_bank = (
            np.hsplit(np.vstack(x), len(self.banks))
            for x in (positions + offsets[:-1, None, None], d_pooled)
        )
        for bank, peak_positions, d_peaks in zip(self.banks, *by_bank):
            windows = peak_positions + np.arange(len(bank))[:, None, None]
            d_banks.append(np.einsum("tf,wtfi->wfi", d_peaks, embeddings[windows]))
            table_indices.append(indices[windows].ravel())
            d_table.append(
                np.einsum("tf,wfi->wtfi", d_peaks, bank).reshape(
                    -1, self.table.shape[1]
                )
            )
        d_dense = [
            *d_banks,
            d_pooled.sum(axis=0),
            np.tensordot(d_logits, hidden, 1),
            d_logits.sum(keepdims=True),
        ]
        return d_dense, np.concatenate(table_indices), np.concatenate(d_table)

    def _pad(
        self, indices: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad every text so that no filter spans two texts and an empty text still has a window."""
        offsets = lengths_to_offsets(word_counts + self.padding)
        padded = np.zeros((offsets[-1] + self.padding, _ROWS_PER_WORD), indices.dtype)
        padded[concat_ranges(offsets[:-1] + self.padding, word_counts)] = indices
        return padded, offsets

    def _vectors(self, indices: np.ndarray) -> np.ndarray:
        return self.table.take(indices, axis=0).reshape(len(indices), -1)

    def _convolve(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the convolution activations, with one row per filter and one column per position."""
        size = len(embeddings) - self.padding
        return np.concatenate(
            [
                sum(
                    tap @ embeddings[shift : shift + size].T
                    for shift, tap in enumerate(bank)
                )
                for bank in self.banks
            ]
        )

    def _pool(
        self, activations: np.ndarray
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return each filter's top k activations for one text, and their positions. Modifies `activations` in place."""
        peaks = []
        positions = []
        filters = np.arange(len(activations))
        for _ in self.biases:
            if peaks:
                activations[activations >= peaks[-1][:, None] - _MAX_POOL_TOLERANCE] = (
                    -np.inf
                )
            positions.append(activations.argmax(axis=1))
            peaks.append(activations[filters, positions[-1]])
        return peaks, positions

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.biases, 0)
        logits = np.tensordot(hidden.astype(np.float64), self.weights) + self.intercept
        return hidden, 0.5 + 0.5 * np.tanh(logits / 2)


def train(
    texts: pa.Array,
    labels: np.ndarray,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train a network on texts labelled 0 or 1, where `prior` is the proportion of class 1 in the population.

    Batches are class-balanced, and the intercept is corrected for the prior afterwards. If either class has no
    examples, the network predicts the prior for every text.
    """
    rng = np.random.default_rng(config.seed)
    network = TextCnn(config, rng)
    classes = [np.flatnonzero(labels == label) for label in (0, 1)]
    if all(len(members) for members in classes):
        examples = []
        for text_slice in iter_slices(texts):
            indices, word_counts = network.table_rows(texts[text_slice])
            examples += np.split(indices, np.cumsum(word_counts)[:-1])
        loo_correction = _init_from_log_count_ratios(network, examples, labels)
        is_informative = network.table[:, 0] >= _INFORMATIVE_RATIO
        optimiser = _Adam(network.dense_weights())
        for step in range(config.steps):
            batch = np.concatenate(
                [rng.choice(members, config.batch_size // 2) for members in classes]
            )
            inputs = [
                _apply_word_dropout(
                    examples[i], is_informative, config.word_dropout, rng
                )
                for i in batch
            ]
            d_dense, indices, d_table = network.gradients(
                inputs, labels[batch], loo_correction
            )
            optimiser.step(
                d_dense, config.learning_rate * min(1, 2 - 2 * step / config.steps)
            )
            np.subtract.at(network.table, indices, config.embedding_rate * d_table)
            network.table[0] = 0
    else:
        network.weights[:] = 0
    network.intercept += np.log(prior / (1 - prior))
    return network


def _apply_word_dropout(
    indices: np.ndarray,
    is_informative: np.ndarray,
    rate: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Drop words with probability `rate`, unless no informative word would remain to explain the label."""
    retained = indices[rng.random(len(indices)) >= rate]
    return retained if is_informative[retained[:, 0]].any() else indices


def _init_from_log_count_ratios(
    network: TextCnn, examples: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Initialise the first embedding dimension with each row's log-count ratio (Wang and Manning, ACL 2012).

    Max pooling propagates gradients only to words that a filter already selects, so with random initialisation a rare
    informative word in a long text is never learned. Returns the leave-one-out correction by label: one text's
    contribution to the ratios of its own words. Training subtracts it to prevent target leakage.
    """
    counts = np.zeros((2, len(network.table)), np.float32)
    for indices, label in zip(examples, labels):
        counts[label, indices.ravel()] += 1
    smoothing = (_PRIOR_TEXTS * np.bincount(labels) / len(labels)).astype(np.float32)[
        :, None
    ]
    signs = np.array([[-_RATIO_SCALE], [_RATIO_SCALE]], np.float32)
    signed_log_counts = signs * np.log1p(counts / smoothing)
    network.table[:, 0] = signed_log_counts.sum(axis=0)
    for bank in network.banks:
        bank[0, :, :: network.table.shape[1]] += 0.2
    return signed_log_counts - signs * np.log1p(np.maximum(counts - 1, 0) / smoothing)


class _Adam:
    """The Adam optimiser (Kingma and Ba, ICLR 2015) with the default betas and epsilon."""

    def __init__(self, weights: list[np.ndarray]):
        self.state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self.steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        for (param, m, v), gradient in zip(self.state, gradients):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**self.steps)
                / (np.sqrt(v / (1 - 0.999**self.steps)) + 1e-8)
            )
