"""Conversion of Arrow list arrays to matrices, and a compact lossless binary encoding for vectors.

Each vector is stored in the narrowest supported dtype that represents it exactly. Integer dtypes store deltas from the
vector's first element, so a quantised vector takes one or two bytes per element regardless of its offset. The encoding
depends only on the vector, so equal vectors encode to identical bytes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from flawmap.llm.ragged import from_binary, to_binary

Preprocessor = Callable[[np.ndarray], np.ndarray]

_ELEMENT_DTYPES = tuple(map(np.dtype, ["i1", "<i2", "<f4", "<i4", "<f8"]))
# Larger values risk overflow in sums of squares.
_MAX_ABS_VALUE = 1e60


def vector_lengths(vectors: pa.Array) -> np.ndarray:
    """Return the length of each vector, or 0 for null."""
    return vectors.value_lengths().fill_null(0).to_numpy()


def to_valid_matrix(
    vectors: pa.Array, dimensions: int, preprocess: Preprocessor | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a float64 matrix of the valid vectors, with `preprocess` applied.

    A valid vector is non-empty, has length `dimensions`, and holds only numbers within `_MAX_ABS_VALUE` of zero, both
    before and after preprocessing.
    """
    is_valid = vector_lengths(vectors) == (dimensions or -1)
    elements = (
        vectors.filter(is_valid)
        .flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy(zero_copy_only=False)
    )

    def drop_invalid_rows(matrix: np.ndarray) -> np.ndarray:
        in_range = (np.abs(matrix) <= _MAX_ABS_VALUE).all(axis=1)
        is_valid[np.flatnonzero(is_valid)] = in_range
        return matrix[in_range]

    matrix = drop_invalid_rows(elements.reshape(np.count_nonzero(is_valid), dimensions))
    return is_valid, (
        drop_invalid_rows(np.asarray(preprocess(matrix), np.float64))
        if preprocess
        else matrix
    )


def encode(matrix: np.ndarray) -> Iterator[tuple[int, pa.Array]]:
    """Yield each encoding used, along with its rows as binary values. Negative zero is normalised to zero."""
    matrix = matrix + 0.0
    for encoding, element_dtype in enumerate(_ELEMENT_DTYPES):
        records = np.zeros(len(matrix), _record_dtype(encoding, matrix.shape[1]))
        if element_dtype.kind == "i":
            records["base"] = matrix[:, :1]
        with np.errstate(invalid="ignore", over="ignore"):
            records["entries"] = matrix - records["base"]
        is_lossless = (records["base"] + records["entries"] == matrix).all(axis=1)
        if is_lossless.any():
            yield encoding, to_binary(
                records[is_lossless], np.arange(np.count_nonzero(is_lossless) + 1)
            )
        matrix = matrix[~is_lossless]


def decode(values: pa.Array, encoding: int, dimensions: int) -> np.ndarray:
    """Decode binary values that share an encoding into a matrix. A value may hold several concatenated rows."""
    records = from_binary(values, _record_dtype(encoding, dimensions))[0]
    matrix = records["entries"].astype(np.float64)
    matrix += records["base"].copy()
    return matrix


def _record_dtype(encoding: int, dimensions: int) -> np.dtype:
    return np.dtype(
        [("base", "<f8", (1,)), ("entries", _ELEMENT_DTYPES[encoding], (dimensions,))]
    )
