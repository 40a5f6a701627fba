"""Tokenisation of text batches into words and word shingles, represented as 64-bit hashes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from flawmap.llm.ragged import (
    from_binary,
    sizes_to_offsets,
    is_run_start,
    segment_ids,
    concat_ranges,
    splitmix64,
    totals,
)

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))

    def read_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )

    sizes = ends - starts
    hashes = splitmix64(
        read_chunks(starts, sizes) + sizes.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(sizes > 8)
    extra_reads = (sizes[long_spans] - 1) // 8
    chunk_offsets = 8 * concat_ranges(1, extra_reads)
    chunks = read_chunks(
        np.repeat(starts[long_spans], extra_reads) + chunk_offsets,
        np.repeat(sizes[long_spans], extra_reads) - chunk_offsets,
    )
    chunks = splitmix64(chunks ^ splitmix64(chunk_offsets.astype(np.uint64)))
    hashes[long_spans] = splitmix64(
        hashes[long_spans] + np.add.reduceat(chunks, sizes_to_offsets(extra_reads)[:-1])
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` consecutive words, indexed by the position of its first word."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, size):
        ngrams *= _GOLDEN_RATIO_64
        ngrams += hashes[shift : shift + count]
    return splitmix64(ngrams)


@dataclass(frozen=True)
class Words:
    """Words as byte spans of the texts' UTF-8 `content`. Text `n` has the words `offsets[n]` up to `offsets[n + 1]`."""

    content: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(
        cls, is_word_byte: np.ndarray, content: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        """Build words from the runs of bytes marked by `is_word_byte`. Words never cross a text boundary."""
        continues_word = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[
            text_offsets[(text_offsets > 0) & (text_offsets < len(content))] - 1
        ] = False
        is_start = is_word_byte.copy()
        is_end = is_word_byte.copy()
        is_start[1:] ^= continues_word
        is_end[:-1] ^= continues_word
        starts = np.flatnonzero(is_start)
        return cls(
            content,
            text_offsets,
            starts,
            np.flatnonzero(is_end) + 1,
            np.searchsorted(starts, text_offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_spans(self.content, self.starts, self.ends)


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Split texts on ASCII whitespace. `fold_case` lowercases ASCII letters only."""
    content, text_offsets = from_binary(texts)
    if fold_case:
        content = content + (content - ord("A") < 26) * np.uint8(32)
    return Words.where(
        (content != ord(" ")) & (content - ord("\t") > 4), content, text_offsets
    )


def shingle_lists(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's lowercased `size`-word shingles in order, and the per-text offsets.

    A text with fewer than `size` words yields one shingle, and a text without words yields none.
    """
    words = split_words(texts, fold_case=True)
    padded_offsets = sizes_to_offsets(words.counts + size - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    return hash_ngrams(padded, size)[
        concat_ranges(padded_offsets[:-1], counts)
    ], sizes_to_offsets(counts)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `shingle_lists`, but with each text's shingles sorted and deduplicated."""
    shingles, offsets = shingle_lists(texts, size)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = is_run_start(shingles, segment_ids(np.diff(offsets)))
    return shingles[is_first], sizes_to_offsets(totals(is_first, offsets))
