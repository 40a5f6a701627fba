"""Word and character trigram features for text quality, based on document frequencies in labelled texts.

An n-gram's *familiarity* is its log-scaled document frequency among good texts. Its *good rate* is the smoothed
fraction of texts containing it that are good. Both are looked up by hash in fixed-size tables.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawmap.llm.ragged import is_run_start, segment_ids, concat_ranges, totals
from flawmap.llm.tasks import ColumnBatch, map_slices, split_by_bytes
from flawmap.llm.words import Words, split_words

# Words hash to the lower half of the buckets and trigrams to the upper half. The last bucket means "no n-gram".
_NGRAM_HASH_BITS = 17
_NULL_BUCKET = 2 << _NGRAM_HASH_BITS
# Table entries are fixed-point fractions, so a text's sums do not depend on which batch it is in.
_FIXED_POINT_SCALE = 10_000
# Pseudo-count that smooths an n-gram's good rate towards the overall fraction of good texts.
_SMOOTHING = 3
_COUNT_BUFFER_BYTES = 32 << 20

# Byte ranges that `shift_letters` rotates within: lowercase, uppercase and UTF-8 continuation bytes.
_ALPHABETS = ((ord("a"), 26), (ord("A"), 26), (0x80, 64))


def _hash_ngrams(words: Words) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return the hash buckets, per-text offsets and per-text counts, first for words and then for byte trigrams."""
    padded = np.concatenate([words.content, np.zeros(4, np.uint8)])
    packed_trigrams = (
        np.ndarray(len(words.content), "<u4", padded, strides=(1,)) & 0xFFFFFF
    )
    trigram_buckets = (packed_trigrams * 0x9E3779B1 >> 32 - _NGRAM_HASH_BITS) + (
        1 << _NGRAM_HASH_BITS
    )
    sizes = np.diff(words.text_offsets)
    tail_sizes = np.minimum(sizes, 2)
    trigram_buckets[concat_ranges(words.text_offsets[1:] - tail_sizes, tail_sizes)] = (
        _NULL_BUCKET
    )
    word_buckets = (words.hashes >> 64 - _NGRAM_HASH_BITS).astype(np.uint32)
    return [
        (word_buckets, words.offsets, words.counts),
        (trigram_buckets, words.text_offsets, sizes - tail_sizes),
    ]


@dataclass(frozen=True)
class Vocabulary:
    """Familiarity and good rate per bucket, with separate tables for bad training, good training and unseen texts."""

    tables: np.ndarray

    @classmethod
    def count(cls, examples: DataFrame) -> "Vocabulary":
        """Count n-gram document frequencies in `text` for each `quality` label (0 or 1), on the executors."""

        def count_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            doc_freqs = np.zeros((2, _NULL_BUCKET + 1), np.int64)
            for chunk in split_by_bytes(batch):
                for buckets, offsets, _ in _hash_ngrams(split_words(chunk["text"])):
                    pairs = np.sort(segment_ids(np.diff(offsets)) << 32 | buckets)
                    pairs = pairs[is_run_start(pairs)]
                    np.add.at(
                        doc_freqs,
                        (chunk["quality"].to_numpy()[pairs >> 32], pairs & 0xFFFFFFFF),
                        1,
                    )
            doc_freqs[:, _NULL_BUCKET] = np.bincount(
                batch["quality"].to_numpy(), minlength=2
            )
            used_buckets = np.flatnonzero(doc_freqs.any(axis=0))
            yield {
                "bucket": used_buckets,
                "bad": doc_freqs[0, used_buckets],
                "good": doc_freqs[1, used_buckets],
            }

        partial_counts = map_slices(
            examples,
            count_batch,
            "bucket int, bad bigint, good bigint",
            _COUNT_BUFFER_BYTES,
        )
        total_counts = (
            partial_counts.groupBy("bucket").agg(F.sum("bad"), F.sum("good")).toArrow()
        )
        doc_freqs = np.zeros((2, _NULL_BUCKET + 1))
        doc_freqs[:, total_counts[0].to_numpy()] = (
            total_counts[1].to_numpy(),
            total_counts[2].to_numpy(),
        )
        num_bad, num_good = doc_freqs[:, _NULL_BUCKET] + 1

        def build_table(excluded_counts: tuple[int, int]) -> np.ndarray:
            bad, good = np.maximum(doc_freqs - np.c_[list(excluded_counts)], 0)
            good_rate = (good + _SMOOTHING * num_good / (num_good + num_bad)) / (
                good + bad + _SMOOTHING
            )
            return np.rint(
                _FIXED_POINT_SCALE
                * np.array([np.log1p(good) / np.log1p(num_good), good_rate])
            ).astype(np.int16)

        tables = np.array(
            [
                build_table(excluded_counts)
                for excluded_counts in ((1, 0), (0, 1), (0, 0))
            ]
        )
        tables[..., _NULL_BUCKET] = 0
        return cls(tables)

    def describe(self, words: Words, training_label: int | None = None) -> np.ndarray:
        """Return one feature row per text: the mean familiarity and good rate of its words, then of its trigrams.

        For texts that were counted in training, pass their `training_label` to get leave-one-out features that are
        comparable to those of unseen texts.
        """
        table = self.tables[-1 if training_label is None else training_label]
        means = [
            totals(values.take(buckets), offsets) / np.maximum(counts, 1)
            for buckets, offsets, counts in _hash_ngrams(words)
            for values in table
        ]
        return np.column_stack(means) / _FIXED_POINT_SCALE


def shift_letters(words: Words) -> Words:
    """Generate gibberish with the same word boundaries, using a Caesar shift derived from each text's length."""
    sizes = np.diff(words.text_offsets)
    content = words.content.copy()
    shifts = np.repeat(1 + sizes % 25, sizes).astype(np.uint8)
    for first_byte, alphabet_size in _ALPHABETS:
        in_alphabet = words.content - first_byte < alphabet_size
        content[in_alphabet] = (
            first_byte
            + (content[in_alphabet] - first_byte + shifts[in_alphabet]) % alphabet_size
        )
    return replace(words, content=content)


def mirror_words(words: Words) -> Words:
    """Generate gibberish with the same word boundaries and letters by reversing the bytes of each word."""
    sizes = words.ends - words.starts
    content = words.content.copy()
    positions = concat_ranges(words.starts, sizes)
    content[positions] = words.content[
        np.repeat(words.starts + words.ends - 1, sizes) - positions
    ]
    return replace(words, content=content)
