"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The components are computed by `flawmap.llm.subspaces`. Each matrix product it requests takes one pass over all vectors:
every task centres its rows `X` and computes `X.T @ (X @ Q)`, and Spark sums the partial results. Nothing larger than
the block `Q` (dimensions by block columns) is broadcast or collected. Because fitting takes dozens of passes, vectors
are read in the compact encoding of `flawmap.llm.vectors`. Deduplication also shuffles only the encoded vectors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.shipping import distribute_package
from flawmap.llm.ragged import from_binary, sizes_to_offsets, rows_to_binary
from flawmap.llm.subspaces import leading_eigenpairs
from flawmap.llm.tasks import ColumnBatch, split_by_keys, map_slices
from flawmap.llm.vectors import (
    Preprocessor,
    decode,
    encode,
    vector_lengths,
    to_valid_matrix,
)

# Elements per block of training vectors, sized to fit the CPU cache as doubles. Each task sums over many blocks.
_BLOCK_ELEMENTS = 1 << 16
_PASS_BYTES = 32 << 20
# Variances below this multiple of the solver's error bound are treated as zero.
_NOISE_MARGIN = 10


class _TrainingVectors:
    """Distinct valid vectors of the most common length, encoded in shared storage. One of them serves as `origin`."""

    def __init__(
        self, rows: DataFrame, vector_col: Column | str, prepare: Preprocessor | None
    ) -> None:
        schema = "dimensions int, encoding int, vectors binary"
        distinct = map_slices(
            rows.select(vector_col).toDF("vector"),
            partial(_encode_valid_vectors, prepare),
            schema,
        ).distinct()
        blocks = materialize(
            map_slices(
                distinct,
                _pack_blocks,
                f"{schema}, count bigint, least array<double>",
                _PASS_BYTES,
            )
        )
        by_length = blocks.groupBy("dimensions").agg(
            F.sum("count").alias("count"), F.min("least").alias("origin")
        )
        most_common = by_length.agg(
            F.max(struct("count", "dimensions", "origin"))
        ).first()[0]
        self.count, dimensions, origin = most_common or (0, 0, [])
        self.origin = np.array(origin, np.float64)
        self._blocks = blocks.where(col("dimensions") == dimensions).select(
            "encoding", "vectors"
        )

    def total(
        self,
        block_fn: Callable[[np.ndarray], np.ndarray],
        offset: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Return the flattened sum of `block_fn` over all blocks in one pass, first subtracting `origin` and `offset`."""
        origin = self.origin

        def decode_and_centre(block: pa.RecordBatch) -> np.ndarray:
            matrix = decode(block["vectors"], block["encoding"][0].as_py(), len(origin))
            matrix -= origin
            matrix -= offset
            return matrix

        def sum_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            values = sum(
                block_fn(decode_and_centre(batch[i : i + 1])) for i in range(len(batch))
            ).ravel()
            yield {"cell": np.arange(len(values)), "value": values}

        partial_sums = map_slices(
            self._blocks, sum_batch, "cell int, value double", _PASS_BYTES
        )
        return (
            partial_sums.groupBy("cell")
            .agg(F.sum("value").alias("sum"))
            .toArrow()
            .sort_by("cell")["sum"]
            .to_numpy()
        )


def _encode_valid_vectors(
    prepare: Preprocessor | None, batch: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    for dimensions in np.setdiff1d(vector_lengths(batch["vector"]), [0]):
        for encoding, encoded in encode(
            to_valid_matrix(batch["vector"], dimensions, prepare)[1]
        ):
            metadata = {"dimensions": dimensions, "encoding": encoding}
            yield {
                "vectors": encoded,
                **{
                    name: np.full(len(encoded), value)
                    for name, value in metadata.items()
                },
            }


def _pack_blocks(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    group_keys = ["dimensions", "encoding"]
    for group in split_by_keys(
        batch.sort_by([(name, "ascending") for name in group_keys]), group_keys
    ):
        dimensions, encoding = (group[name][0].as_py() for name in group_keys)
        block_rows = 1 + _BLOCK_ELEMENTS // dimensions
        for start in range(0, len(group), block_rows):
            block = group["vectors"][start : start + block_rows]
            matrix = decode(block, encoding, dimensions)
            yield {
                "dimensions": [dimensions],
                "encoding": [encoding],
                "vectors": rows_to_binary(from_binary(block)[0].reshape(1, -1)),
                "count": [len(block)],
                "least": [min(matrix[matrix[:, 0] == matrix[:, 0].min()].tolist())],
            }


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on `count` distinct vectors.

    The mean is `origin + sums / count`. It is stored in two parts so that a large common offset loses no precision
    and integer sums stay exact. The columns of `components` are unit eigenvectors of the covariance matrix, ordered by
    descending `variances` and signed so that their largest element is positive. `identity_error`, measured in a
    separate pass, is the maximum absolute difference between the whitened covariance and the identity matrix.
    """

    count: int
    origin: np.ndarray
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float
    prepare: Preprocessor | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        vector_col: Column | str = "embedding",
        components: int = 16,
        tolerance: float = 1e-13,
        prepare: Preprocessor | None = None,
    ) -> "Whitening":
        """Fit on an entire numeric array column, until residuals are below `tolerance` times the largest variance.

        `prepare` preprocesses vectors (quantising or normalising them), both here and in `transform`. It must map a
        matrix of doubles to one of the same shape, treating each row independently.

        Vectors are deduplicated so that copies cannot bias the components, and covariances are divided by the distinct
        count. Vectors that are null or empty, or have an element that is null, non-finite or above 1e60 in magnitude,
        are invalid and ignored. Only vectors of the most common length are used, with ties going to the longest.
        Zero-variance directions cannot be whitened and are dropped, so a single vector or empty input yields no
        components. Equal variances get an arbitrary orthonormal basis of their eigenspace. Other columns are ignored.
        """
        if components < 1:
            raise ValueError("whitening needs at least one component")
        vectors = _TrainingVectors(rows, vector_col, prepare)
        count = vectors.count
        dimensions = len(vectors.origin)
        if not count:
            return cls(
                0,
                vectors.origin,
                vectors.origin,
                np.zeros((0, 0)),
                np.zeros(0),
                0.0,
                0.0,
                prepare,
            )
        sums = vectors.total(lambda matrix: matrix.sum(axis=0))

        def compute_mean(block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
            return vectors.total(block_fn, sums / count) / count

        def multiply_covariance(block: np.ndarray) -> np.ndarray:
            return compute_mean(lambda centred: centred.T @ (centred @ block)).reshape(
                block.shape
            )

        eigenpairs = leading_eigenpairs(
            multiply_covariance, dimensions, components, tolerance
        )
        eigenpairs = eigenpairs[
            : np.count_nonzero(
                eigenpairs.values > _NOISE_MARGIN * tolerance * eigenpairs.values[0]
            )
        ]
        rank = len(eigenpairs.values)
        axes = eigenpairs.vectors * np.sign(
            eigenpairs.vectors[
                np.abs(eigenpairs.vectors).argmax(axis=0), np.arange(rank)
            ]
        )
        scaled_axes = axes / np.sqrt(eigenpairs.values)

        def compute_moments(centred: np.ndarray) -> np.ndarray:
            whitened = centred @ scaled_axes
            return np.concatenate(
                [
                    [np.square(centred).sum()],
                    whitened.sum(axis=0),
                    (whitened.T @ whitened).ravel(),
                ]
            )

        (trace,), means, second_moments = np.split(
            compute_mean(compute_moments), [1, 1 + rank]
        )
        error = np.abs(
            second_moments.reshape(rank, rank) - np.outer(means, means) - np.eye(rank)
        ).max(initial=0)
        return cls(
            count,
            vectors.origin,
            sums,
            axes,
            eigenpairs.values,
            float(trace),
            float(error),
            prepare,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def transform(
        self,
        rows: DataFrame,
        vector_col: str = "embedding",
        output_col: str = "whitened",
    ) -> DataFrame:
        """Add `output_col` with the whitened `vector_col`, without a shuffle.

        The result is null for vectors that are invalid or have a different length. Duplicate rows are kept.
        """
        offset = self.sums / max(self.count, 1)
        axes = self.components / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            is_valid, matrix = self._from_origin(vectors)
            list_offsets = (sizes_to_offsets(is_valid) * axes.shape[1]).astype(np.int32)
            return pa.ListArray.from_arrays(
                list_offsets,
                ((matrix - offset) @ axes).ravel(),
                mask=pa.array(~is_valid),
            )

        distribute_package(rows.sparkSession)
        # Mark the UDF nondeterministic so that a downstream filter on the result does not evaluate it a second time.
        return rows.withColumn(output_col, whiten.asNondeterministic()(vector_col))

    def with_deviation(
        self,
        rows: DataFrame,
        vector_col: str = "embedding",
        output_col: str = "deviation",
    ) -> DataFrame:
        """Add `output_col` with the exact squared distance of `vector_col` from the mean, times `count` squared.

        The result is null if the vector is invalid, the value overflows 64 bits, or the vectors are not integer-valued.
        """

        @arrow_udf("bigint")
        def deviation(vectors: pa.Array) -> pa.Array:
            is_valid, matrix = self._from_origin(vectors)
            with np.errstate(invalid="ignore"):
                deltas = matrix.astype(np.int64)
                sums = self.sums.astype(np.int64)
            # int64 overflows at 2^63. The float estimate rules out values near or above 2^64, and any remaining
            # overflow shows up as a negative result.
            exact = np.square(self.count * deltas - sums).sum(axis=1)
            in_range = (
                np.square(self.count * matrix - self.sums).sum(axis=1) < 1.5 * 2**63
            )
            result = np.full(len(vectors), -1)
            result[is_valid] = np.where(
                in_range & (deltas == matrix).all(axis=1) & (sums == self.sums).all(),
                exact,
                -1,
            )
            return pa.array(result, mask=result < 0)

        distribute_package(rows.sparkSession)
        return rows.withColumn(output_col, deviation.asNondeterministic()(vector_col))

    def _from_origin(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_valid, matrix = to_valid_matrix(vectors, len(self.origin), self.prepare)
        return is_valid, matrix - self.origin
