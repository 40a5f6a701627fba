"""Batch tokenization using a broadcast `tokenizers` file, which only needs to exist on the driver."""

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flawmap.llm.ragged import from_binary, sizes_to_offsets, concat_ranges, to_binary
from flawmap.llm.words import hash_spans

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-worker cache of tokenizer output: 32 MiB of hash slots and up to 32 MiB of token ids.
_MEMO_SLOTS = 1 << 21
_MEMO_IDS = 1 << 23
# The tokenizer uses a few hundred bytes of working memory per token, so limit the number of pieces per call.
_PIECES_PER_CALL = 256

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer for use in Spark tasks. Its `version` combines the file name and a content hash."""

    version: str
    id_type: np.dtype
    _definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "SharedTokenizer":
        """Load and broadcast a tokenizer file. Defaults to the byte-level BPE in the `TOKENIZER_DIR` directory."""
        file = Path(
            path or Path(os.environ[TOKENIZER_FOLDER_VARIABLE], DEFAULT_TOKENIZER)
        )
        definition = file.read_text(encoding="utf-8")
        max_id = max(Tokenizer.from_str(definition).get_vocab().values())
        version = f"{file.stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        return cls(version, id_type, spark.sparkContext.broadcast(definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, without truncation or special tokens. Null texts have no ids."""
        return _create_encoder(self._definition.value, self.id_type).encode(texts)


class _Encoder:
    """An encoder that passes every text to the tokenizer, without caching."""

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        self.id_type = id_type
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        ids = [
            encode([text or ""], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
        return np.fromiter(chain.from_iterable(ids), self.id_type, offsets[-1]), offsets


class _CachingEncoder(_Encoder):
    """A caching encoder that gives identical ids several times faster, for byte-level BPE with word pre-tokenization.

    With these tokenizers, no token spans the position before a space or newline that is followed by a visible
    character, or the position after such a newline. Texts are split at those positions into pieces, mostly single
    words, and only pieces whose 64-bit hash is missing from a fixed-size cache are sent to the tokenizer.
    """

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        super().__init__(definition, id_type)
        vocabulary = self.tokenizer.get_vocab()
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = list(map(len, added_tokens.values()))
        self._visible = np.arange(256) > ord(" ")
        self._visible[
            [*_WIDE_SPACE_LEADS, *(token[0] for token in added_tokens.values())]
        ] = False
        # Each slot stores a piece's hash and the packed span of its ids: start in the high 32 bits, count in the low 32.
        self._slots = np.zeros((_MEMO_SLOTS, 2), np.int64)
        self._ids = np.zeros(_MEMO_IDS, id_type)
        self._used = 0

    @staticmethod
    def suits(config: dict) -> bool:
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        is_byte_bpe = (
            model.get("type") == "BPE"
            and sum(len(token) == 1 for token in model["vocab"]) == 256
        )
        has_dropout_or_affixes = any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        consumes_whitespace = any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", [])
        )
        rewrites_text = config.get("normalizer") or pre_tokenizer.get(
            "add_prefix_space"
        )
        return (
            splits_words
            and is_byte_bpe
            and not (has_dropout_or_affixes or consumes_whitespace or rewrites_text)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = from_binary(texts)
        self._make_room(len(content))
        piece_offsets, is_leading_space = self._cut(content, text_offsets)
        hashes = hash_spans(content, piece_offsets[:-1], piece_offsets[1:]).view(
            np.int64
        )
        cached_hashes, id_spans = self._slots.take(hashes & _MEMO_SLOTS - 1, axis=0).T

        misses = np.flatnonzero(cached_hashes != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        starts = piece_offsets[misses[first_idx]]
        ends = piece_offsets[misses[first_idx] + 1]
        new_id_spans = self._learn(
            content[concat_ranges(starts, ends - starts)],
            sizes_to_offsets(ends - starts),
            is_leading_space[starts],
        )
        self._slots[new_hashes & _MEMO_SLOTS - 1] = np.column_stack(
            [new_hashes, new_id_spans]
        )
        id_spans[misses] = new_id_spans[inverse]

        counts = id_spans & 0xFFFFFFFF
        return (
            self._ids.take(concat_ranges(id_spans >> 32, counts)),
            sizes_to_offsets(counts)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _make_room(self, count: int) -> None:
        """Clear the cache if `count` more ids would not fit."""
        if self._used + count > len(self._ids):
            self._slots.fill(0)
            self._ids, self._used = np.zeros(max(_MEMO_IDS, count), self.id_type), 0

    def _cut(
        self, content: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece offsets and a per-byte mask of the spaces that precede a word."""
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        separators = np.flatnonzero(
            ((content == ord(" ")) | (content == ord("\n"))) & ~is_boundary[1:]
        )
        separators = separators[self._visible.take(content.take(separators + 1))]
        is_space = content.take(separators) == ord(" ")
        is_boundary[separators] = is_boundary[separators[~is_space] + 1] = True
        is_leading_space = np.zeros(len(content), bool)
        is_leading_space[separators] = is_space
        return np.flatnonzero(is_boundary), is_leading_space

    def _learn(
        self, content: np.ndarray, offsets: np.ndarray, has_leading_space: np.ndarray
    ) -> np.ndarray:
        """Tokenize pieces, cache their ids and return the packed id spans.

        A piece that starts with a space before a word can safely be appended to any other piece in the same call.
        """
        starts_call = ~has_leading_space | (
            np.arange(len(has_leading_space)) % _PIECES_PER_CALL == 0
        )
        ids, _ = super().encode(
            to_binary(content, offsets[np.append(starts_call, True)]).view(
                pa.large_string()
            )
        )
        id_offsets = self._used + np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return id_offsets[:-1] << 32 | np.diff(id_offsets)


@lru_cache(maxsize=2)
def _create_encoder(definition: str, id_type: np.dtype) -> _Encoder:
    # Disable tokenizer threading by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (
        _CachingEncoder if _CachingEncoder.suits(json.loads(definition)) else _Encoder
    )(definition, id_type)
