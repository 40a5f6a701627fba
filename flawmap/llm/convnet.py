"""A small convolutional text classifier in numpy (after Kim, "Convolutional Neural Networks for Sentence
Classification", 2014).

A word's embedding is the sum of the hashed embeddings of the word and of its byte prefixes (stems), so that inflected
forms share parameters. Filters of several widths are convolved over the text. K-max pooling keeps each filter's top
two activations, which distinguishes a one-off match from a repeated one, and feeds a logistic output layer.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flawmap.llm.ragged import from_binary, sizes_to_offsets, segment_ids, concat_ranges
from flawmap.llm.words import Words, hash_spans

_HASH_BITS = 23
_STEM_BYTES = (4, 5, 6)
_EMBEDDING_DIM = 8
_KERNEL_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 4
# All filters are stored at the maximum kernel width, with the unused trailing taps masked to zero.
_TAPS = np.arange(max(_KERNEL_WIDTHS))
_TAP_MASK = (
    _TAPS[:, None, None] < np.repeat(_KERNEL_WIDTHS, _FILTERS_PER_WIDTH)[:, None]
)
# Padding guarantees at least this many windows, even for an empty text.
_POOL_TOP_K = 2

_EPOCHS = 4
_MIN_TRAINING_STEPS = 200
_BATCH_SIZE = 32
_LEARNING_RATE = 0.1
_EMBEDDING_LEARNING_RATE = 0.02
# Fraction of words represented only by their stems during training, so the network cannot just memorise words.
_WORD_DROPOUT = 0.5
# Pseudo-count of negative texts used to smooth the initial cue scores.
_CUE_SMOOTHING = 3

_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its stems, and the word offsets of each text.

    A word is a lower-cased run of letters and digits. Stems longer than the word map to the padding bucket, 0.
    """
    text_bytes, text_offsets = from_binary(pc.utf8_lower(texts))
    words = Words.where(_IS_WORD_BYTE.take(text_bytes), text_bytes, text_offsets)
    buckets = np.zeros((1 + len(_STEM_BYTES), len(words.starts)), np.int32)
    buckets[0] = words.hashes >> 64 - _HASH_BITS
    for stem_buckets, stem_len in zip(buckets[1:], _STEM_BYTES):
        eligible = np.flatnonzero(words.ends - words.starts >= stem_len)
        stem_buckets[eligible] = (
            hash_spans(
                text_bytes, words.starts[eligible], words.starts[eligible] + stem_len
            )
            & (1 << _HASH_BITS) - 1
        )
    return buckets, words.offsets


@dataclass
class ConvNet:
    """A binary text classifier over hashed word embeddings.

    Only `buckets` that occur in multiple training texts have `embeddings`; all others map to the zero vector in row 0.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> "ConvNet":
        """Train on the output of `hash_words` and a 0/1 label per text, minimising log loss with Adagrad."""
        rng = np.random.default_rng(seed)
        vocab, cue_scores = _estimate_cue_scores(buckets, offsets, labels)
        embeddings = rng.normal(0, 0.01, (len(vocab), _EMBEDDING_DIM))
        embeddings[:, 0] = cue_scores
        embeddings[0] = 0
        filters = rng.normal(0, 0.1, (*_TAP_MASK.shape[:2], _EMBEDDING_DIM))
        filters[0, :, 0] += 1
        hidden_dim = filters.shape[1] * _POOL_TOP_K
        parameters = [
            embeddings,
            filters * _TAP_MASK,
            np.zeros(hidden_dim),
            np.full(hidden_dim, 6 / hidden_dim),
            np.array([-3.0]),
        ]
        model = cls(vocab, *(param.astype(np.float32) for param in parameters))

        accumulators = [np.full_like(param, 1e-3) for param in model._parameters()]
        steps_per_epoch = -(-len(labels) // _BATCH_SIZE)
        for _ in range(
            max(_EPOCHS, _MIN_TRAINING_STEPS // steps_per_epoch)
            if steps_per_epoch
            else 0
        ):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), steps_per_epoch
            ):
                word_counts = offsets[batch_indices + 1] - offsets[batch_indices]
                batch_buckets = buckets[
                    :, concat_ranges(offsets[batch_indices], word_counts)
                ]
                batch_buckets[0] *= rng.random(batch_buckets.shape[1]) >= _WORD_DROPOUT
                model._learn(
                    batch_buckets,
                    sizes_to_offsets(word_counts),
                    labels[batch_indices],
                    accumulators,
                )
        return cls(vocab, *model._parameters())

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        rows, offsets = self._rows(*hash_words(texts))
        return self._output(_k_max_pool(self._convolve(self._embed(rows)), offsets)[1])[
            1
        ]

    def gradients(
        self, buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the embedding rows that affect the mean log loss, and its gradients for those rows and the layers."""
        rows, offsets = self._rows(buckets, offsets)
        embedded = self._embed(rows)
        top_indices, pooled = _k_max_pool(self._convolve(embedded), offsets)
        hidden, probabilities = self._output(pooled)

        logit_grad = (probabilities - labels) / len(labels)
        hidden_grad = logit_grad[:, None] * self.output_weights * (hidden > 0)
        pooled_grad = hidden_grad.reshape(top_indices.shape)
        window_indices = top_indices[..., None] + _TAPS
        filter_grad = (
            np.einsum("npf,npftd->tfd", pooled_grad, embedded[window_indices])
            * _TAP_MASK
        )
        word_grad = np.einsum("npf,tfd->npftd", pooled_grad, self.filters)
        active_rows, inverse = np.unique(rows[:, window_indices], return_inverse=True)
        embedding_grad = np.zeros((len(active_rows), _EMBEDDING_DIM))
        np.add.at(
            embedding_grad, inverse.reshape(len(rows), *window_indices.shape), word_grad
        )
        embedding_grad[active_rows == 0] = 0
        return active_rows, [
            embedding_grad,
            filter_grad,
            hidden_grad.sum(axis=0),
            logit_grad @ hidden,
            logit_grad.sum(),
        ]

    def _parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_biases,
            self.output_weights,
            self.output_bias,
        ]

    def _learn(
        self,
        buckets: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        accumulators: list[np.ndarray],
    ) -> None:
        active_rows, gradients = self.gradients(buckets, offsets, labels)
        for param, accumulator, grad in zip(
            self._parameters(), accumulators, gradients
        ):
            index, lr = (
                (active_rows, _EMBEDDING_LEARNING_RATE)
                if param is self.embeddings
                else (..., _LEARNING_RATE)
            )
            accumulator[index] += grad**2
            param[index] -= lr * grad / np.sqrt(accumulator[index])

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        rows = np.zeros(1 << _HASH_BITS, np.int32)
        rows[self.buckets] = np.arange(len(self.buckets))
        return rows

    def _rows(
        self, buckets: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding row indices, padded so that no filter window spans two texts, and the new offsets."""
        word_counts = np.diff(offsets)
        padding = len(_TAPS) - 1
        padded_offsets = sizes_to_offsets(word_counts + padding)
        padded = np.zeros((len(buckets), padded_offsets[-1] + padding), np.int32)
        positions = concat_ranges(padded_offsets[:-1] + padding, word_counts)
        for padded_row, bucket_row in zip(padded, buckets):
            padded_row[positions] = self._row_of_bucket.take(bucket_row)
        return padded, padded_offsets

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        embedded = self.embeddings.take(rows[0], axis=0)
        for stem_rows in rows[1:]:
            embedded += self.embeddings.take(stem_rows, axis=0)
        return embedded

    def _convolve(self, embedded: np.ndarray) -> np.ndarray:
        """Return each filter's activation for the window starting at each word."""
        num_windows = len(embedded) - len(_TAPS) + 1
        activations = self.filters[0] @ embedded[:num_windows].T
        for tap in _TAPS[1:]:
            activations += self.filters[tap] @ embedded[tap : tap + num_windows].T
        return activations

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            pooled.reshape(len(pooled), -1) + self.filter_biases, 0
        ).astype(np.float64)
        return (
            hidden,
            (1 + np.tanh((hidden @ self.output_weights + self.output_bias) / 2)) / 2,
        )


def _k_max_pool(
    activations: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the top-k activations, shaped (text, k, filter). Mutates `activations`."""
    filter_indices = np.arange(len(activations))
    top_indices, top_values = [], []
    for _ in range(_POOL_TOP_K):
        local_argmax = np.array(
            [
                activations[:, start:end].argmax(axis=1)
                for start, end in pairwise(offsets)
            ]
        )
        top_indices.append(offsets[:-1, None] + local_argmax)
        top_values.append(activations[filter_indices, top_indices[-1]])
        activations[filter_indices, top_indices[-1]] = -np.inf
    return np.stack(top_indices, axis=1), np.stack(top_values, axis=1)


def _estimate_cue_scores(
    buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary (bucket 0 and the buckets in multiple texts) and an initial cue score for each bucket.

    A cue score estimates how strongly a bucket alone predicts a positive label. Max pooling propagates gradients to
    only a few words per text, so random initialisation rarely finds a rare cue in a long text. The scores come from a
    smoothed noisy-OR fit, in which a cue that accounts for many positive texts explains away co-occurring words.
    """
    buckets_per_text = [
        np.unique(buckets[:, start:end]) for start, end in pairwise(offsets)
    ]
    vocab, doc_freq = np.unique(
        np.concatenate([np.zeros(2, np.int32), *buckets_per_text]), return_counts=True
    )
    vocab = vocab[doc_freq > 1]
    doc_freq = doc_freq[doc_freq > 1]
    positives = [buckets_per_text[i] for i in np.flatnonzero(labels)]
    bucket_ids = np.concatenate([vocab[:0], *positives])
    text_ids = segment_ids(np.fromiter(map(len, positives), np.int64))
    in_vocab = np.isin(bucket_ids, vocab[1:])
    rows = np.searchsorted(vocab, bucket_ids[in_vocab])
    text_ids = text_ids[in_vocab]

    cue_probs = np.full(len(vocab), 1e-3)
    for _ in range(30):
        negative_probs = np.exp(
            np.bincount(text_ids, np.log1p(-cue_probs[rows]), len(positives))
        )
        cue_probs *= np.bincount(
            rows, 1 / (1.001 - negative_probs[text_ids]), len(vocab)
        ) / (doc_freq + _CUE_SMOOTHING)
    return vocab, np.sqrt(cue_probs)
