"""Prefix filtering for Jaccard similarity joins: only documents that share a rare shingle become candidates.

Under a global shingle ordering, two sets with similarity `t` share one of the first `size - ceil(t * size) + 1`
shingles of each (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). When ordered by corpus
frequency, most prefixes contain only shingles unique to their document, and those documents need no comparison.

There is one posting per word, so postings are packed for the shuffle: one row per bucket and input chunk.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from flawmap.llm.documents import decompress
from flawmap.llm.ragged import (
    from_binary,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    to_binary,
)
from flawmap.llm.tasks import (
    ColumnBatch,
    split_by_keys,
    map_groups,
    map_slices,
    get_shuffle_partitions,
    split_by_bytes,
)
from flawmap.llm.words import shingle_sets

_CHUNK_BYTES = 4 << 20
_POSTINGS_PER_BUCKET = 1 << 20
# Buckets are hash-partitioned across tasks, which only balances the load when there are many buckets.
_MIN_BUCKETS = 128

# Shingles that reach these per-chunk and corpus counts are hot keys: their postings are spread over all buckets
# to avoid skew. The list of hot shingles is broadcast and takes 12 bytes per entry.
_CHUNK_HOT_THRESHOLD = 4
_CORPUS_HOT_THRESHOLD = 1024
_MAX_HOT_SHINGLES = 1 << 20

# Kinds of packed row: shingles to count, ranks of hot shingles, and shingle set sizes.
_PLAIN, _HOT, _SIZE = range(3)


def compute_shared_prefixes(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each `doc_id` with its shingle set `size` and `blocks`, its prefix shingles found in other documents.

    `blocks` is ordered rarest first, and `shared` counts all of the document's shingles that may occur elsewhere.
    Hashes use fewer bits here than in the pairwise comparison, which can only add candidates. IDs must be unique.
    """
    shingle_count, hot = _find_hot_shingles(texts, shingle_words)
    buckets = max(
        _MIN_BUCKETS,
        get_shuffle_partitions(texts),
        shingle_count // _POSTINGS_PER_BUCKET,
    )
    emit_postings = partial(
        _emit_postings,
        shingle_words,
        texts.sparkSession.sparkContext.broadcast(hot),
        buckets,
    )
    postings = map_slices(
        texts,
        emit_postings,
        "bucket int, kind int, doc_id binary, value binary",
        _CHUNK_BYTES,
    )
    shared_schema = "bucket int, doc_id binary, value binary, rarity binary"
    shared_postings = map_groups(
        postings, ["bucket"], partial(_count_postings, buckets), shared_schema, ["kind"]
    )
    prefix_schema = "doc_id bigint, size bigint, shared bigint, blocks array<bigint>"
    return map_groups(
        shared_postings,
        ["bucket"],
        partial(_extract_prefixes, threshold),
        prefix_schema,
    )


def _shingle_chunk(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingles of a chunk of possibly compressed texts, and each text's shingle set size."""
    sets = [
        shingle_sets(decompress(sub_batch["text"]), shingle_words)
        for sub_batch in split_by_bytes(batch)
    ]
    return np.concatenate([shingles for shingles, _ in sets]), np.concatenate(
        [np.diff(offsets) for _, offsets in sets]
    )


def _find_hot_shingles(
    texts: DataFrame, shingle_words: int
) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
    """Return the total posting count and the sorted hot shingles with their ranks (0 is the least frequent)."""

    def count_shingles(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        shingles = np.sort(_shingle_chunk(batch, shingle_words)[0])
        runs = run_offsets(shingles)
        is_frequent = np.diff(runs) >= _CHUNK_HOT_THRESHOLD
        yield {
            "holders": np.diff(runs)[is_frequent],
            "shingle": shingles[runs[:-1][is_frequent]].view(np.int64),
        }
        yield {"holders": [len(shingles)]}

    # The row with a null shingle holds the total posting count, so the limit never drops it.
    counts = (
        map_slices(
            texts.select("text"),
            count_shingles,
            "shingle bigint, holders bigint",
            _CHUNK_BYTES,
        )
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .where(col("holders") >= _CORPUS_HOT_THRESHOLD)
        .orderBy(desc("holders"), "shingle")
        .limit(_MAX_HOT_SHINGLES + 1)
        .toArrow()
    )
    shingles_by_rank = counts["shingle"].drop_null().to_numpy()[::-1].astype(np.uint64)
    ranks = np.argsort(shingles_by_rank).astype(np.uint32)
    return int(counts["holders"].to_numpy().max(initial=0)), (
        shingles_by_rank[ranks],
        ranks,
    )


def _bucket_for_hash(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))


def _bucket_for_doc(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return _bucket_for_hash(splitmix64(doc_ids.view(np.uint64)), buckets)


def _pack_by_bucket(
    bucket_ids: np.ndarray, **columns: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Group postings into one row per bucket, packing each column's values into a single binary value."""
    order = np.argsort(bucket_ids, kind="stable")
    runs = run_offsets(bucket_ids[order])
    packed = {name: to_binary(values[order], runs) for name, values in columns.items()}
    return {"bucket": bucket_ids[order[runs[:-1]]], **packed}


def _emit_postings(
    shingle_words: int, hot: Broadcast, buckets: int, batch: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Bucket shingles by their high bits. Hot shingles and set sizes need no counting and are bucketed by document."""
    shingles, sizes = _shingle_chunk(batch, shingle_words)
    doc_ids = batch["doc_id"].to_numpy()
    posting_doc_ids = np.repeat(doc_ids, sizes)
    hot_shingles, ranks = hot.value
    hot_idx = np.searchsorted(hot_shingles, shingles)
    is_hot = hot_idx < len(ranks)
    is_hot[is_hot] = hot_shingles[hot_idx[is_hot]] == shingles[is_hot]
    plain_shingles = shingles[~is_hot]
    for kind, bucket_ids, ids, values in (
        (
            _PLAIN,
            _bucket_for_hash(plain_shingles, buckets),
            posting_doc_ids[~is_hot],
            plain_shingles,
        ),
        (
            _HOT,
            _bucket_for_doc(posting_doc_ids[is_hot], buckets),
            posting_doc_ids[is_hot],
            ranks[hot_idx[is_hot]],
        ),
        (_SIZE, _bucket_for_doc(doc_ids, buckets), doc_ids, sizes),
    ):
        packed = _pack_by_bucket(bucket_ids, doc_id=ids, value=values.astype(np.uint32))
        yield {**packed, "kind": np.full(len(packed["bucket"]), kind)}


def _count_postings(buckets: int, batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    """Count shingles and re-bucket the shared ones by document, with a `rarity` sort key of kind, then frequency.

    From here on, a shingle is identified by its bucket and low bits. Hot shingles use a bucket number past the last.
    """
    for group in split_by_keys(batch, ["bucket", "kind"]):
        kind = group["kind"][0].as_py()
        doc_ids = from_binary(group["doc_id"], np.int64)[0]
        values = from_binary(group["value"], np.uint32)[0].astype(np.int64)
        if kind == _PLAIN:
            sorted_keys = np.sort(values << 31 | np.arange(len(values)))
            runs = run_offsets(sorted_keys >> 31)
            shared_runs = np.flatnonzero(np.diff(runs) > 1)
            doc_freq = np.diff(runs)[shared_runs]
            rarity = np.zeros(len(values), np.uint32)
            rarity[
                sorted_keys[concat_ranges(runs[shared_runs], doc_freq)] & 0x7FFFFFFF
            ] = np.repeat(doc_freq, doc_freq)
            indices = np.flatnonzero(rarity)
            doc_ids = doc_ids[indices]
            values = values[indices] | group["bucket"][0].as_py() << 32
            rarity = rarity[indices]
        else:
            rarity = np.full(len(values), kind << 30, np.uint32)
            if kind == _HOT:
                values |= buckets << 32
        yield _pack_by_bucket(
            _bucket_for_doc(doc_ids, buckets),
            doc_id=doc_ids,
            value=values,
            rarity=rarity,
        )


def _extract_prefixes(
    threshold: Fraction, batch: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Sort each document's shared shingles by rarity and keep those in its prefix. The set size entry sorts last."""
    for group in split_by_keys(batch, ["bucket"]):
        doc_ids, values = (
            from_binary(group[name], np.int64)[0] for name in ("doc_id", "value")
        )
        order = np.lexsort(
            (values, from_binary(group["rarity"], np.uint32)[0], doc_ids)
        )
        doc_ids, values = doc_ids[order], values[order]
        runs = run_offsets(doc_ids)
        sizes = values[runs[1:] - 1]
        shared_counts = np.diff(runs) - 1
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        block_counts = np.clip(shared_counts - min_overlap + 1, 0, shared_counts)
        blocks = pa.ListArray.from_arrays(
            sizes_to_offsets(block_counts),
            values[concat_ranges(runs[:-1], block_counts)],
        )
        yield {
            "doc_id": doc_ids[runs[:-1]],
            "size": sizes,
            "shared": shared_counts,
            "blocks": blocks,
        }
