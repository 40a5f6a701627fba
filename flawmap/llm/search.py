"""Exact top-k search by integer inner product, using score-at-a-time traversal of an impact-ordered index.

Every non-zero component of a vector is a posting. Its *impact* is its value rounded to three significant bits, and
postings with the same dimension and impact form a *segment* (Anh and Moffat, "Pruned Query Evaluation Using
Pre-Computed Impacts", 2006). A search accumulates segments in descending impact order. By the Cauchy-Schwarz
inequality, a vector's residual (unprocessed postings plus rounding error) can change its score by at most the residual
norm times the query norm. The search terminates early once this bound leaves only a few top-k candidates, which are
then rescored exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from flawmap.distributed.checkpoints import materialize
from flawmap.llm.ragged import segment_ids, concat_ranges, run_offsets
from flawmap.llm.tasks import (
    ColumnBatch,
    split_by_keys,
    map_groups,
    map_slices,
    get_shuffle_partitions,
)

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

_IMPACT_BITS = 3
# Number of queries batched into one pass over a shard's segments.
_QUERIES_PER_PASS = 256
# Skip the early-termination check while more than this fraction of a shard's squared norm is unread, as it would fail.
_UNREAD_SHARE = 0.05
# A query terminates once its candidate count is at most this multiple of k.
_RESCORED_PER_RESULT = 8
_PAIRS_PER_RESCORE = 1 << 14


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to `floor(scale * x)`. Return null if any component is null or not finite."""
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    return when(
        is_finite,
        transform(embedding, lambda value: floor(value.cast("double") * scale)),
    )


@dataclass(frozen=True)
class ImpactIndex:
    """An index over integer `(vec_id, vector)` rows, stored as `count` shards of bounded size, one shard per row.

    Rows with a null id, vector or component are dropped from both the index and the queries. Shorter vectors are
    zero-padded. Duplicate ids are resolved by keeping the smallest vector, and other columns are ignored. Scores that
    overflow 64 bits raise an error. Empty input produces an empty index that returns no results.
    """

    shards: DataFrame
    count: int

    @classmethod
    def build(cls, vectors: DataFrame, shard_vectors: int = 4096) -> "ImpactIndex":
        """Build the index. Vectors are hash-partitioned by id, so identical vectors are spread across all shards."""

        def build_shards(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            for group in split_by_keys(batch, ["part"]):
                shard = _Shard.of(
                    group["vec_id"].to_numpy(), _to_matrix(group["vector"])
                )
                yield {"shard": group["part"][:1]} | {
                    name: [values.ravel()] for name, values in vars(shard).items()
                }

        partitioned_df, num_shards = _partition_vectors(vectors, shard_vectors)
        schema = ", ".join(
            [
                "shard bigint",
                *(f"{field.name} array<bigint>" for field in fields(_Shard)),
            ]
        )
        return cls(
            materialize(
                map_groups(partitioned_df, ["part"], build_shards, schema, ["vec_id"])
            ),
            num_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        block_queries: int = 4096,
    ) -> DataFrame:
        """Return up to `k` top-scoring hits per query, as `query_id`, `rank` (1-based), `vec_id` and `score`.

        Ties are broken by the smaller id. Every query block is joined with every shard, without broadcasting.
        """
        if k < 1:
            raise ValueError("k must be positive")
        partitioned_df, num_blocks = _partition_vectors(queries, block_queries)
        query_list = collect_list(struct("vec_id", "vector")).alias("queries")
        blocks_df = partitioned_df.groupBy(col("part").alias("block")).agg(query_list)

        def replicate(df: DataFrame, index_col: str, num_copies: int) -> DataFrame:
            replicated_df = df.withColumn(
                index_col, explode(sequence(lit(0).cast("bigint"), lit(num_copies - 1)))
            )
            return replicated_df.repartition(
                min(get_shuffle_partitions(df), self.count * num_blocks),
                "shard",
                "block",
            )

        shards_df = replicate(self.shards, "block", num_blocks).hint("merge")
        joined_df = shards_df.join(
            replicate(blocks_df, "shard", self.count), ["shard", "block"]
        )
        hits_df = map_slices(
            joined_df, partial(_search_shards, k + skip_own_id), _HIT_SCHEMA
        )
        if skip_own_id:
            hits_df = hits_df.where("query_id != vec_id")
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )


def _partition_vectors(
    vectors: DataFrame, partition_size: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with their hash partition in `part`, and the number of partitions."""
    typed_df = vectors.selectExpr(
        "cast(vec_id AS bigint) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.where(
        "vec_id IS NOT NULL AND forall(vector, value -> value IS NOT NULL)"
    )
    deduped_df = materialize(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_partitions = 1 + deduped_df.count() // partition_size
    return (
        deduped_df.withColumn("part", pmod(xxhash64("vec_id"), lit(num_partitions))),
        num_partitions,
    )


def _to_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_shards(k: int, batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    for row in range(len(batch)):
        arrays = {
            field.name: batch[field.name][row].values.to_numpy()
            for field in fields(_Shard)
        }
        shard = _Shard(
            **arrays
            | {"vectors": arrays["vectors"].reshape(len(arrays["holders"]), -1)}
        )
        block = batch["queries"][row].values
        width = shard.vectors.shape[1]
        for start in range(0, len(block), _QUERIES_PER_PASS):
            queries = block[start : start + _QUERIES_PER_PASS]
            query_idx, vec_id, score = shard.best(
                _to_matrix(queries.field("vector"), width)[:, :width], k
            )
            yield {
                "query_id": queries.field("vec_id").take(query_idx),
                "vec_id": vec_id,
                "score": score,
            }


@dataclass(frozen=True)
class _Shard:
    """Distinct `vectors` and their postings, grouped into segments by descending impact.

    `ids` is grouped by vector, and `holders` gives the number of ids that share each vector.
    """

    ids: np.ndarray
    holders: np.ndarray
    vectors: np.ndarray
    postings: np.ndarray
    segment_offsets: np.ndarray
    segment_dimensions: np.ndarray
    segment_impacts: np.ndarray

    @classmethod
    def of(cls, sorted_ids: np.ndarray, matrix: np.ndarray) -> "_Shard":
        vectors, inverse, id_counts = np.unique(
            matrix, axis=0, return_inverse=True, return_counts=True
        )
        row, dimension = np.nonzero(vectors)
        mantissa, exponent = np.frexp(vectors[row, dimension].clip(-(1 << 62), 1 << 62))
        impact = np.ldexp(
            np.rint(mantissa * 2**_IMPACT_BITS), exponent - _IMPACT_BITS
        ).astype(np.int64)
        order = np.lexsort((impact, dimension, -np.abs(impact)))
        offsets = run_offsets(impact[order], dimension[order])
        first_postings = order[offsets[:-1]]
        ids = sorted_ids[np.argsort(inverse.ravel(), kind="stable")]
        return cls(
            ids,
            id_counts,
            vectors,
            row[order],
            offsets,
            dimension[first_postings],
            impact[first_postings],
        )

    def best(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top `k` hits per query as parallel arrays of query index, vector id and score."""
        if (
            np.linalg.norm(queries, axis=1).max()
            * np.linalg.norm(self.vectors, axis=1).max()
            >= 2.0**63
        ):
            raise OverflowError("an inner product might not fit 64 bits")
        query_idx, vector_idx = map(
            np.concatenate,
            zip(*self._possible_members(queries, min(k, len(self.vectors)))),
        )
        repeats = np.minimum(self.holders[vector_idx], k)
        vec_id = self.ids[
            concat_ranges((np.cumsum(self.holders) - self.holders)[vector_idx], repeats)
        ]
        query_idx, score = np.repeat(query_idx, repeats), np.repeat(
            self._score(queries, query_idx, vector_idx), repeats
        )
        order = np.lexsort((vec_id, -score, query_idx))
        order = order[concat_ranges(0, np.diff(run_offsets(query_idx[order]))) < k]
        return query_idx[order], vec_id[order], score[order]

    def _score(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(query_idx), np.int64)
        for start in range(0, len(query_idx), _PAIRS_PER_RESCORE):
            chunk = slice(start, start + _PAIRS_PER_RESCORE)
            scores[chunk] = np.einsum(
                "pd,pd->p", queries[query_idx[chunk]], self.vectors[vector_idx[chunk]]
            )
        return scores

    def _possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, vector) index pairs. All other pairs provably score below the query's k-th best."""
        query_norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
        active = np.arange(len(queries))
        weights = np.ascontiguousarray(queries.T / query_norms, np.float32)
        partial_scores = np.zeros((len(self.vectors), len(queries)), np.float32)
        residuals = self.vectors.astype(np.float64)
        vector_norms = np.linalg.norm(residuals, axis=1)
        rounding_error = (
            vector_norms * (residuals.shape[1] + 4) * np.finfo(np.float32).eps
        )

        # Check for early termination between tiers. Within a tier, the impact drops by less than a third.
        tier_offsets = run_offsets(np.floor(2 * np.log2(np.abs(self.segment_impacts))))
        for start, end in pairwise(tier_offsets):
            for segment in range(start, end):
                rows = self.postings[
                    self.segment_offsets[segment] : self.segment_offsets[segment + 1]
                ]
                dimension = self.segment_dimensions[segment]
                impact = float(self.segment_impacts[segment])
                partial_scores[rows] += impact * weights[dimension]
                residuals[rows, dimension] -= impact
            error_bound = np.linalg.norm(residuals, axis=1) + rounding_error
            is_last = end == tier_offsets[-1]
            if not is_last and error_bound @ error_bound > _UNREAD_SHARE * (
                vector_norms @ vector_norms
            ):
                continue

            top_k_idx = np.argpartition(partial_scores.T, -k, axis=1)[:, -k:]
            kth_score = (
                self._score(queries, np.repeat(active, k), top_k_idx.ravel())
                .reshape(-1, k)
                .min(axis=1)
            )
            is_candidate = partial_scores + error_bound.astype(np.float32)[:, None] >= (
                kth_score / query_norms[active]
            ).astype(np.float32)
            done = is_last | (is_candidate.sum(axis=0) <= _RESCORED_PER_RESULT * k)
            vector_idx, active_idx = np.nonzero(is_candidate & done)
            yield active[active_idx], vector_idx
            active = active[~done]
            weights = weights.compress(~done, axis=1)
            partial_scores = partial_scores.compress(~done, axis=1)
            if not len(active):
                return
        # Reached only if the shard has no postings, which means it holds just the zero vector.
        yield active, np.zeros_like(active)
