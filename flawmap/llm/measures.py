"""Counts that describe texts, for the rules of `flawmap.llm.rules`. Each takes a batch's words and gives one per text.

A word is a run between ASCII white space, and a line ends at a line feed. Both are compared verbatim, by 64-bit hashes.
"""

from collections.abc import Callable

import numpy as np

from flawmap.llm.ragged import segment_ids, splitmix64, totals
from flawmap.llm.words import Words, hash_ngrams, hash_spans

Measure = Callable[[Words], np.ndarray]

_SYMBOLS = b"#*$%&|<>"
_BULLETS = ("-", "*", "•", "‣", "▪")
_ELLIPSES = ("...", "…")


def n_words(words: Words) -> np.ndarray:
    """Count the words in each text."""
    return words.counts


def word_chars(words: Words) -> np.ndarray:
    """Count the Unicode code points inside words."""
    return totals(words.ends - words.starts, words.offsets) - _count_bytes(
        words, words.content & 0xC0 == 0x80
    )


def n_symbols(words: Words) -> np.ndarray:
    """Count the symbols typical of markup and tables."""
    return _count_bytes(
        words, np.logical_or.reduce([words.content == symbol for symbol in _SYMBOLS])
    )


def n_capitals(words: Words) -> np.ndarray:
    """Count the uppercase ASCII letters."""
    return _count_bytes(words, words.content - ord("A") < 26)


def n_letterless_words(words: Words) -> np.ndarray:
    """Count the words that contain only ASCII digits and punctuation."""
    is_letter = ((words.content | 32) - ord("a") < 26) | (words.content > 127)
    return totals(~np.logical_or.reduceat(is_letter, words.starts), words.offsets)


def n_lines(words: Words) -> np.ndarray:
    """Count the non-blank lines."""
    return _count_lines(words, _find_line_spans(words)[2])


def n_dup_lines(words: Words) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    starts, ends, first_words, _ = _find_line_spans(words)
    text_ids = np.searchsorted(words.offsets, first_words, "right")
    return _count_lines(
        words,
        first_words[
            _find_repeat_pairs(hash_spans(words.content, starts, ends), text_ids)[1]
        ],
    )


def n_bullet_lines(words: Words) -> np.ndarray:
    """Count the lines whose first word is a bullet."""
    first = _find_line_spans(words)[2]
    return _count_lines(
        words,
        first[
            _match_suffix_lengths(words, first, _BULLETS)
            == words.ends[first] - words.starts[first]
        ],
    )


def n_ellipsis_lines(words: Words) -> np.ndarray:
    """Count the lines that end with an ellipsis, which is typical of truncated previews."""
    last = _find_line_spans(words)[3]
    return _count_lines(words, last[_match_suffix_lengths(words, last, _ELLIPSES) > 0])


def n_repeat_words(words: Words) -> np.ndarray:
    """Count the words covered by trigrams that repeat within their text, including the first occurrence."""
    text_ids = segment_ids(words.counts)
    trigram_starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    repeated = trigram_starts[
        np.concatenate(
            _find_repeat_pairs(
                hash_ngrams(words.hashes, 3)[trigram_starts], text_ids[trigram_starts]
            )
        )
    ]
    covered = np.zeros(len(text_ids), bool)
    covered[repeated] = covered[repeated + 1] = covered[repeated + 2] = True
    return totals(covered, words.offsets)


def _count_bytes(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_offsets))


def _count_lines(words: Words, line_word_indices: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.sort(line_word_indices), words.offsets))


def _find_line_spans(words: Words) -> tuple[np.ndarray, ...]:
    """Return the start and end byte offsets and the first and last word indices of each non-blank line."""
    newlines = np.flatnonzero(words.content == ord("\n"))
    starts = np.sort(np.concatenate([words.text_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.text_offsets[1:], newlines]))
    word_start = np.searchsorted(words.starts, starts)
    word_end = np.searchsorted(words.starts, ends)
    return tuple(
        values[word_start < word_end]
        for values in (starts, ends, word_start, word_end - 1)
    )


def _match_suffix_lengths(
    words: Words, word_indices: np.ndarray, suffixes: tuple[str, ...]
) -> np.ndarray:
    """Return the byte length of the suffix that each selected word ends with, or 0 if none of `suffixes` matches."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    lengths = np.zeros(len(word_indices), np.int64)
    for suffix in map(str.encode, suffixes):
        tails = words.content.take(
            ends[:, None] + np.arange(-len(suffix), 0), mode="clip"
        )
        lengths[
            (tails == list(suffix)).all(axis=1) & (ends - starts >= len(suffix))
        ] = len(suffix)
    return lengths


def _find_repeat_pairs(
    hashes: np.ndarray, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs with the same hash and text. A value that occurs `n` times gives a chain of `n - 1` pairs."""
    keys = hashes ^ splitmix64(text.astype(np.uint64))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicates], order[duplicates + 1]
