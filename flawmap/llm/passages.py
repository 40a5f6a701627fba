"""Deduplicate repeated passages with a sparse suffix array.

A *window* is `min_words` consecutive words. Each window selects an *anchor* (its minimizer): the position whose word
n-gram, the *head*, has the smallest hash (Grabowski and Raniszewski, "Sampling the Suffix Array with
Minimizers", 2015). Identical windows select the same anchor, so only the suffixes at anchors, about one in thirteen,
need sorting. Comparing adjacent sorted suffixes shows how far a match on the head extends to the right, and a second
sort on the words before the anchor shows how far it extends to the left.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    pmod,
    struct,
    when,
    xxhash64,
)

from flawmap.distributed.broadcasts import eager_lookup_join
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import lookup_join, union_by_name
from flawmap.llm.documents import compress_texts, decompress
from flawmap.llm.ragged import (
    from_binary,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
    rows_to_binary,
    run_offsets,
    splitmix64,
    to_binary,
    totals,
)
from flawmap.llm.tasks import ColumnBatch, map_groups, map_slices
from flawmap.llm.words import Words, hash_ngrams, split_words

_DOCUMENT_KEY_COLUMNS = ["doc_id", "variant"]

_ANCHOR_SCHEMA = (
    "doc_id bigint, variant bigint, head array<bigint>, position array<int>"
)
_SUFFIX_SCHEMA = """head bigint, slice int, following binary, preceding binary, doc_id bigint, variant bigint,
    position int, least_left int, most_left int"""

# `repeated` and `later` are bitmasks: bit `n` flags the window that starts `n` words before the anchor at `position`.
_MATCH_SCHEMA = "doc_id bigint, variant bigint, position int, repeated bigint, later bigint, window bigint"
_MAX_CONTEXT_WORDS = 62

_CLEANED_SCHEMA = """doc_id bigint, n_words bigint, repeated_words bigint, removed_words bigint,
    removed_spans array<struct<start: bigint, end: bigint>>, text string"""

# Sentinel slice id for a head whose suffixes are all sorted together.
_UNSLICED = -1


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, slice_suffixes: int = 2048
) -> DataFrame:
    """Deduplicate passages of at least `min_words` words, keeping the first occurrence by `doc_id` and position.

    Words are split on ASCII whitespace and compared verbatim, by hash. Repeats within a single text also count.
    Returns one row per input row: `doc_id`; `n_words`; `repeated_words`, the words in any occurrence of a repeated
    passage; `removed_words`, the words in later occurrences; `removed_spans`, their half-open word ranges; and
    `text` with those spans removed. A head with more than `slice_suffixes` suffixes is sorted in slices of about that
    size and the matches are merged, so this limit does not affect the result.

    Null, empty and short texts are returned unchanged, as are rows with a null id; long texts are searched in full.
    Duplicate rows are treated as one document and get the same result. Different texts with the same id are separate
    documents, ordered by hash. Other columns are ignored, and empty input returns no rows.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    shape = _WindowShape(min_words, reach=min(min_words // 2, _MAX_CONTEXT_WORDS))
    texts = _with_variants(
        docs.selectExpr(
            "cast(doc_id AS bigint) AS doc_id", "cast(text AS string) AS text"
        )
    )
    texts_with_id = texts.where("doc_id IS NOT NULL")

    anchors = _find_shared_anchors(texts_with_id, shape, slice_suffixes)
    candidates = lookup_join(
        compress_texts(texts_with_id, _DOCUMENT_KEY_COLUMNS),
        anchors,
        _DOCUMENT_KEY_COLUMNS,
        "inner",
    )
    suffixes = map_slices(candidates, partial(_extract_suffixes, shape), _SUFFIX_SCHEMA)
    matches = materialize(
        map_groups(
            suffixes,
            ["head", "slice"],
            partial(_extend_matches, shape),
            _MATCH_SCHEMA,
            ["following"],
        )
    )
    marks = (
        union_by_name(
            matches.where("window IS NULL"),
            _merge_slices(matches.where("window IS NOT NULL")),
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(collect_list(struct("position", "repeated", "later")).alias("marks"))
    )
    marked = lookup_join(
        compress_texts(texts, _DOCUMENT_KEY_COLUMNS), marks, _DOCUMENT_KEY_COLUMNS
    )
    return map_slices(marked, partial(_remove_marked_passages, shape), _CLEANED_SCHEMA)


def _with_variants(texts: DataFrame) -> DataFrame:
    """Add `variant` to distinguish texts that share an id. It is 0 for unique ids, which compresses well."""
    duplicate_ids = texts.groupBy("doc_id").count().where("count > 1")
    variant = when(col("count").isNotNull(), xxhash64("text")).otherwise(0)
    return eager_lookup_join(texts, duplicate_ids, ["doc_id"]).select(
        "doc_id", variant.alias("variant"), "text"
    )


@dataclass(frozen=True)
class _WindowShape:
    """Window dimensions: `words` words in total, of which `reach` are context before or after the head."""

    words: int
    reach: int

    @property
    def head(self) -> int:
        return self.words - self.reach


@dataclass(frozen=True)
class _Anchors:
    """The anchors of a batch, identified by their batch-wide `word` index. Each was selected by the windows that start
    between `least_left` and `most_left` words before it."""

    word: np.ndarray
    text: np.ndarray
    head: np.ndarray
    least_left: np.ndarray
    most_left: np.ndarray


def _pick_anchors(words: Words, shape: _WindowShape) -> _Anchors:
    heads = hash_ngrams(words.hashes, shape.head)
    # Pack the position into the low bits so that the sliding minimum also gives the argmin, with the leftmost on ties.
    sliding_min = heads >> 32 << 32 | np.arange(len(heads), dtype=np.uint64)
    width = 1
    while width <= shape.reach:
        stride = min(width, shape.reach + 1 - width)
        sliding_min = np.minimum(sliding_min[:-stride], sliding_min[stride:])
        width += stride
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - shape.words + 1, 0)
    )
    minimizers = (sliding_min[window_starts] & 0xFFFFFFFF).astype(np.int64)
    runs = run_offsets(minimizers)
    word_index = minimizers[runs[:-1]]
    text_index = np.searchsorted(words.offsets, word_index, "right") - 1
    return _Anchors(
        word_index,
        text_index,
        heads[word_index].view(np.int64),
        word_index - window_starts[runs[1:] - 1],
        word_index - window_starts[runs[:-1]],
    )


def _find_shared_anchors(
    texts: DataFrame, shape: _WindowShape, slice_suffixes: int
) -> DataFrame:
    """Return, per document, the `anchors` whose head occurs more than once, each with its assigned sort slice."""

    def list_anchors(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        words = split_words(batch["text"])
        anchors = _pick_anchors(words, shape)
        offsets = pa.array(np.searchsorted(anchors.word, words.offsets), pa.int32())
        yield {name: batch[name] for name in _DOCUMENT_KEY_COLUMNS} | {
            "head": pa.ListArray.from_arrays(offsets, anchors.head),
            "position": pa.ListArray.from_arrays(
                offsets, anchors.word - words.offsets[anchors.text]
            ),
        }

    anchor_lists = materialize(map_slices(texts, list_anchors, _ANCHOR_SCHEMA))
    anchors = anchor_lists.select(
        *_DOCUMENT_KEY_COLUMNS, inline(arrays_zip("head", "position"))
    )
    shared_heads = anchors.groupBy("head").count().where("count > 1")
    num_slices = ceil(col("count") / slice_suffixes)
    slice_id = when(
        num_slices > 1, pmod(xxhash64(*_DOCUMENT_KEY_COLUMNS, "position"), num_slices)
    ).otherwise(_UNSLICED)
    return (
        lookup_join(anchors, shared_heads, ["head"], "inner")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(collect_set(struct("position", slice_id.alias("slice"))).alias("anchors"))
    )


def _extract_suffixes(
    shape: _WindowShape, batch: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Yield the suffix at each requested anchor, with the context words that its windows cover around the head."""
    words = split_words(decompress(batch["text"]))
    anchors = _pick_anchors(words, shape)
    requested = batch["anchors"].flatten()
    text_index = batch["anchors"].value_parent_indices().to_numpy()
    word_index = words.offsets[text_index] + requested.field("position").to_numpy()
    matched = np.flatnonzero(
        np.isin(word_index, anchors.word) & (word_index < words.offsets[text_index + 1])
    )
    anchor_index = np.searchsorted(anchors.word, word_index[matched])

    word_hashes = words.hashes.astype(np.uint32)
    steps = np.arange(shape.reach)
    head_start = anchors.word[anchor_index]
    min_left = anchors.least_left[anchor_index]
    max_left = anchors.most_left[anchor_index]
    following = word_hashes.take(
        head_start[:, None] + shape.head + steps, mode="clip"
    ) * (steps < shape.reach - min_left[:, None])
    preceding = word_hashes.take(head_start[:, None] - 1 - steps, mode="clip") * (
        steps < max_left[:, None]
    )
    yield {
        name: batch[name].take(text_index[matched]) for name in _DOCUMENT_KEY_COLUMNS
    } | {
        "head": anchors.head[anchor_index],
        "slice": requested.field("slice").take(matched),
        "following": rows_to_binary(following),
        "preceding": rows_to_binary(preceding),
        "position": requested.field("position").take(matched),
        "least_left": min_left,
        "most_left": max_left,
    }


def _common_prefix_lengths(context: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return each sorted row's longest common prefix (LCP) length with the previous row, or -1 at a group start."""
    lcp = np.logical_and.accumulate(context == np.roll(context, 1, axis=0), axis=1).sum(
        axis=1
    )
    return np.where(is_run_start(group_ids), -1, lcp)


def _extend_matches(
    shape: _WindowShape, batch: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Find duplicate windows among suffixes that Spark has sorted by head, slice and following words.

    Two windows that start `left` words before their anchors are equal if every adjacent pair between them shares
    `left` words when sorted by preceding words, and `shape.reach - left` words when sorted by following words.
    """
    head, slice_ids, min_left, max_left = (
        batch[name].to_numpy() for name in ("head", "slice", "least_left", "most_left")
    )
    locations = {
        name: batch[name].to_numpy() for name in (*_DOCUMENT_KEY_COLUMNS, "position")
    }

    def take_locations(rows: np.ndarray) -> dict[str, np.ndarray]:
        return {name: values[rows] for name, values in locations.items()}

    following, preceding = (
        from_binary(batch[name], np.uint32)[0].reshape(-1, shape.reach)
        for name in ("following", "preceding")
    )
    group_ids = np.cumsum(is_run_start(head, slice_ids))
    left_order = np.lexsort((preceding.view(f"S{4 * shape.reach}").ravel(), group_ids))
    left_rank = np.argsort(left_order)
    right_lcp = _common_prefix_lengths(following, group_ids)
    left_lcp = _common_prefix_lengths(preceding[left_order], group_ids[left_order])
    location_order = np.lexsort((group_ids, *reversed(locations.values())))
    location_order = location_order[
        is_run_start(
            *take_locations(location_order).values(), group_ids[location_order]
        )
    ]

    repeated, later = np.zeros((2, len(batch)), np.int64)
    for left in range(shape.reach + 1):
        window_rows = location_order[
            (min_left[location_order] <= left) & (left <= max_left[location_order])
        ]
        right_run = np.cumsum(right_lcp < shape.reach - left)[window_rows]
        left_run = np.cumsum(left_lcp < left)[left_rank[window_rows]]
        _, first_indices, counts = np.unique(
            right_run << 32 | left_run, return_index=True, return_counts=True
        )
        first_rows = window_rows[first_indices]
        later[np.delete(window_rows, first_indices)] |= 1 << left
        repeated[first_rows[counts > 1]] |= 1 << left

        unresolved = first_rows[slice_ids[first_rows] != _UNSLICED]
        context = np.hstack(
            [preceding[unresolved, :left], following[unresolved, : shape.reach - left]]
        )
        position_salts = splitmix64(
            np.arange(shape.reach, dtype=np.uint64) + (left + 1) * 64
        )
        yield take_locations(unresolved) | {
            "repeated": np.full(len(unresolved), 1 << left),
            "window": head[unresolved]
            ^ splitmix64(context + position_salts).sum(axis=1).view(np.int64),
        }
    repeated |= later
    has_match = repeated > 0
    yield take_locations(has_match) | {
        "repeated": repeated[has_match],
        "later": later[has_match],
    }


def _merge_slices(unresolved: DataFrame) -> DataFrame:
    """Find duplicates across slices by comparing each slice's first occurrence of every window."""
    location = struct(*_DOCUMENT_KEY_COLUMNS, "position")
    window_stats = unresolved.groupBy("window").agg(
        F.min(location).alias("first"), count("*").alias("slices")
    )
    later = when(location > col("first"), col("repeated")).otherwise(0)
    duplicates = lookup_join(
        unresolved, window_stats.where("slices > 1"), ["window"], "inner"
    )
    return duplicates.select(
        *_DOCUMENT_KEY_COLUMNS, "position", "repeated", later.alias("later")
    )


def _merge_marked_windows(
    words: Words, marks: pa.Array, mask_field: str, shape: _WindowShape
) -> tuple[np.ndarray, ...]:
    """Merge the windows flagged in `mask_field` into sorted word spans, and return their text index, start and end."""
    flat_marks = marks.flatten()
    text_index = marks.value_parent_indices().to_numpy()
    mark_index, left = np.nonzero(
        flat_marks.field(mask_field).to_numpy()[:, None] >> np.arange(shape.reach + 1)
        & 1
    )
    position = flat_marks.field("position").to_numpy()[mark_index] - left
    starts = np.sort(
        (words.offsets[text_index[mark_index]] + position)[
            position + shape.words <= words.counts[text_index[mark_index]]
        ]
    )
    text_index = np.searchsorted(words.offsets, starts, "right") - 1
    runs = run_offsets(text_index, np.cumsum(np.diff(starts, prepend=0) > shape.words))
    return text_index[runs[:-1]], starts[runs[:-1]], starts[runs[1:] - 1] + shape.words


def _remove_marked_passages(
    shape: _WindowShape, batch: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Remove the later occurrences of each repeated passage, along with their trailing whitespace."""
    words = split_words(decompress(batch["text"]))
    text_bounds = np.arange(len(batch) + 1)
    text_index, start, end = _merge_marked_windows(
        words, batch["marks"], "repeated", shape
    )
    repeated_words = totals(end - start, np.searchsorted(text_index, text_bounds))

    text_index, start, end = _merge_marked_windows(
        words, batch["marks"], "later", shape
    )
    span_offsets = np.searchsorted(text_index, text_bounds)
    spans = pa.StructArray.from_arrays(
        [start - words.offsets[text_index], end - words.offsets[text_index]],
        ["start", "end"],
    )
    byte_start = words.starts[start]
    byte_end = np.minimum(
        np.append(words.starts, len(words.content))[end],
        words.text_offsets[text_index + 1],
    )
    retained_bytes = np.concatenate(
        np.split(words.content, np.column_stack([byte_start, byte_end]).ravel())[::2]
    )
    cleaned = to_binary(
        retained_bytes,
        words.text_offsets - sizes_to_offsets(byte_end - byte_start)[span_offsets],
    )
    yield {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "repeated_words": repeated_words,
        "removed_words": totals(end - start, span_offsets),
        "removed_spans": pa.ListArray.from_arrays(
            pa.array(span_offsets, pa.int32()), spans
        ),
        "text": cleaned.take(
            pa.array(text_bounds[:-1], mask=np.asarray(batch["text"].is_null()))
        ),
    }
