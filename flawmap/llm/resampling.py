"""Importance resampling to select corpus documents that resemble a target dataset.

Corpus and target are each modelled as a bag of hashed word n-grams (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023). A bucket's *gain* is the log ratio of its target to its corpus probability, with
add-one smoothing. Gains are stored in a fixed-size array that each task indexes by bucket. Adding Gumbel noise to the
log weights and taking the top k gives a weighted sample without replacement (the Gumbel top-k trick).

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. A *feature* is a word
n-gram joined by single spaces, and its bucket is its CRC-32 modulo the number of buckets. Natural logarithms are
scaled by 1000 and rounded down to integers, so that sums and ties are exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    substring,
)

from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import union_by_name
from flawmap.distributed.scans import count_before, scan
from flawmap.llm.checksums import crc32_byte, crc32_spans
from flawmap.llm.ragged import from_binary, sizes_to_offsets, concat_ranges, totals
from flawmap.llm.selection import top_k_condition
from flawmap.llm.tasks import ColumnBatch, map_slices, split_by_bytes
from flawmap.llm.words import Words

_LOG_SCALE = 1000
# Each task pre-aggregates bucket counts over this many bytes of text before returning them to Spark.
_COUNT_BUFFER_BYTES = 64 << 20


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps n-grams of 1 to `max_words` words, including duplicates, into `buckets` buckets."""

    max_words: int = 2
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flat bucket IDs and per-text offsets for each n-gram length, shortest first."""
        content, text_offsets = from_binary(texts)
        content = content + (content - ord("A") < 26) * np.uint8(32)
        is_word_byte = (
            (content - ord("a") < 26) | (content - ord("0") < 10) | (content > 127)
        )
        words = Words.where(is_word_byte, content, text_offsets)
        checksums = np.zeros(len(words.starts), np.uint32)
        for shift in range(self.max_words):
            checksums = crc32_spans(
                content, words.starts[shift:], words.ends[shift:], checksums
            )
            counts = np.maximum(words.counts - shift, 0)
            yield checksums[
                concat_ranges(words.offsets[:-1], counts)
            ] % self.buckets, sizes_to_offsets(counts)
            checksums = crc32_byte(checksums[:-1], ord(" "))

    def count(self, texts: DataFrame) -> np.ndarray:
        """Count the features in each bucket across the `text` column, without truncating long texts."""

        def count_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            ngrams = (
                buckets
                for sub_batch in split_by_bytes(batch)
                for buckets, _ in self.of(sub_batch["text"])
            )
            counts = sum(
                np.bincount(buckets, minlength=self.buckets) for buckets in ngrams
            )
            yield {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}

        batch_counts = map_slices(
            texts.select("text"),
            count_batch,
            "bucket int, features bigint",
            _COUNT_BUFFER_BYTES,
        )
        bucket_totals = (
            batch_counts.groupBy("bucket")
            .agg(F.sum("features").alias("features"))
            .toArrow()
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[bucket_totals["bucket"].to_numpy()] = bucket_totals[
            "features"
        ].to_numpy()
        return counts


def compute_bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Compute each bucket's gain (scaled log probability ratio) from its corpus and target feature counts."""
    ratios = (
        (target + 1.0)
        * float(corpus.sum() + len(corpus))
        / ((corpus + 1.0) * float(target.sum() + len(target)))
    )
    return np.array(
        [math.floor(_LOG_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, hasher: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_features` and `weight` (mean feature gain, or 0 with no features)."""
    gains = compute_bucket_gains(hasher.count(docs), hasher.count(target))

    def compute_batch_weights(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        ngrams = list(hasher.of(batch["text"]))
        counts = [np.diff(offsets) for _, offsets in ngrams]
        weight = sum(
            totals(gains.take(buckets), offsets) for buckets, offsets in ngrams
        ) // np.maximum(sum(counts), 1)
        yield {
            "doc_id": batch["doc_id"],
            "n_words": counts[0],
            "n_features": sum(counts),
            "weight": weight,
        }

    schema = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    return map_slices(docs.select("doc_id", "text"), compute_batch_weights, schema)


def gumbel_noise(seed: int) -> Column:
    """Return deterministic Gumbel noise derived from the first 32 bits of the SHA-256 of the seed and `doc_id`."""
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_LOG_SCALE * log(-log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: Fraction | float,
    min_words: int = 0,
    seed: int = 0,
    hasher: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Sample a `fraction` (rounded down) of the documents with at least `min_words` words to resemble `target`.

    Returns every row's `doc_id`, `n_features`, `weight`, `score` (weight plus noise) and `rank`. Sampled rows are
    ranked from 1 by descending score; all others have a null rank. Texts are read twice and never shuffled.

    Null and empty texts have no features and weight 0, and long texts are not truncated. Ties go to the smaller ID.
    Rows with a null ID contribute to the corpus counts, but have a null score and are never sampled. Duplicate rows
    are counted separately and get consecutive ranks. Other columns are ignored. An empty target is treated as a
    uniform distribution, and an empty corpus returns no rows.
    """
    fraction = Fraction(fraction).limit_denominator(10**9)
    if not 0 <= fraction <= 1:
        raise ValueError("the share must lie between 0 and 1")
    ranking_columns = {
        "score": col("weight") + gumbel_noise(seed),
        "row": monotonically_increasing_id(),
    }
    scored = materialize(
        compute_importance_weights(docs, target, hasher).withColumns(ranking_columns)
    )
    is_eligible = (col("n_words") >= min_words) & isnotnull("score")
    total = scored.where(is_eligible).count()
    is_sampled = is_eligible & top_k_condition(
        scored.where(is_eligible),
        total,
        math.floor(fraction * total),
        ["doc_id", "row"],
    )

    sample = scored.where(is_sampled).withColumn("falling", -col("score"))
    ranked = scan(
        sample, [], ["falling", "doc_id", "row"], ahead=count_before()
    ).withColumn("rank", col("ahead") + 1)
    return union_by_name(ranked, scored.where(~is_sampled)).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
