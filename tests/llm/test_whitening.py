import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flawmap.llm.queries import whitened_embeddings
from flawmap.llm.subspaces import leading_eigenpairs
from flawmap.llm.vectors import decode, encode
from flawmap.llm.whitening import Whitening
from tests.support.results import dicts

SPECTRA = {
    "nearly flat": np.linspace(68, 58, 64),
    "flat below two outliers": np.r_[106, 104, np.linspace(68, 58, 62)],
    "flat below a giant": np.r_[1e9, np.linspace(2, 1, 199)],
    "power law": 1 / np.arange(1, 769),
    "steep": 0.3 ** np.arange(100),
    "a cluster wider than the block": np.r_[
        1 + 1e-5 * np.linspace(1, 0, 50), np.linspace(0.9, 0, 150)
    ],
    "all equal": np.ones(80),
    "rank five": np.r_[5, 4, 3, 3, 1, np.zeros(59)],
    "zero": np.zeros(40),
    "fewer dimensions than components": np.array([3.0, 2, 1]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_solver_converges_to_leading_eigenpairs(name):
    spectrum, block_widths = SPECTRA[name], []
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    )[0]
    matrix = rotation * spectrum @ rotation.T
    eigenpairs = leading_eigenpairs(
        lambda block: block_widths.append(block.shape[1]) or matrix @ block,
        len(matrix),
        16,
        1e-14,
    )
    assert eigenpairs.values == pytest.approx(
        spectrum[:16], rel=0, abs=1e-13 * spectrum[0]
    )
    assert (
        np.abs(
            matrix @ eigenpairs.vectors - eigenpairs.vectors * eigenpairs.values
        ).max()
        <= 2e-14 * spectrum[0]
    )
    assert np.allclose(
        eigenpairs.vectors.T @ eigenpairs.vectors,
        np.eye(len(eigenpairs.values)),
        rtol=0,
        atol=1e-14,
    )
    # Without the solver's spectral filter, a flat spectrum would need hundreds of matrix multiplications.
    assert "cluster" in name or len(block_widths) < 60 and max(block_widths) <= 32


def test_solver_raises_when_tolerance_is_not_met():
    rng = np.random.default_rng(0)
    with pytest.raises(ArithmeticError):
        leading_eigenpairs(
            lambda block: block + 1e-6 * rng.standard_normal(block.shape), 30, 2, 1e-14
        )


def assert_equals_dense_decomposition(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    rows = [
        row
        for row in rows
        if row["embedding"] and np.isfinite(np.array(row["embedding"], float)).all()
    ]
    quantized = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 1_000_000
    )
    distinct = np.unique(quantized, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov((n * distinct - sums).T / n, bias=True)
    )
    num_components = min(16, n - 1)
    explained = eigenvalues[::-1][:num_components] / eigenvalues.sum()
    projection = (eigenvectors / np.sqrt(np.abs(eigenvalues)))[:, ::-1][
        :, :num_components
    ]

    result = (
        whitened_embeddings(spark, data_dir)
        .toArrow()
        .sort_by([("vec_id", "ascending"), ("component", "ascending")])
    )
    actual = {
        name: result[name].to_numpy().reshape(len(rows), num_components)
        for name in result.column_names
    }
    order = np.argsort([row["vec_id"] for row in rows])
    scaled_centered = (n * quantized - sums)[order]
    assert actual["vec_id"][:, 0].tolist() == [rows[i]["vec_id"] for i in order]
    assert (actual["component"] == np.arange(1, num_components + 1)).all() and (
        actual["n"] == n
    ).all()
    assert (actual["deviation"].T == np.square(scaled_centered).sum(axis=1)).all()
    expected = scaled_centered / n @ projection
    assert (
        np.abs(
            actual["whitened"]
            - expected * np.sign((actual["whitened"] * expected).sum(axis=0))
        ).max()
        < 1e-10
    )
    assert (
        np.allclose(actual["explained"], explained, rtol=1e-12, atol=0)
        and actual["identity_error"].max() < 1e-12
    )


def test_query_matches_dense_decomposition(spark, sample_folder):
    assert_equals_dense_decomposition(spark, sample_folder)


def test_fit_deduplicates_skips_invalid_vectors_and_caps_components(
    strained_spark, tmp_path
):
    valid_vectors = np.random.default_rng(0).normal(0, 1, (7, 40)).tolist()
    invalid_vectors = [
        [value, *valid_vectors[0][1:]]
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    vectors = pa.array(
        [*valid_vectors, *valid_vectors[:1] * 50, *invalid_vectors, None, []],
        pa.list_(pa.float32()),
    )
    conflicting_columns = dict.fromkeys(
        ["steps", "whitened", "deviation", "vector", "n"], ["x"] * len(vectors)
    )
    table = pa.table(
        {"vec_id": range(len(vectors)), "embedding": vectors, **conflicting_columns}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_equals_dense_decomposition(strained_spark, tmp_path)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3, [[1e38, 0.0]]])
def test_fewer_than_two_distinct_vectors_return_no_components(spark, tmp_path, vectors):
    columns = pa.array(range(len(vectors)), pa.int64()), pa.array(
        vectors, pa.list_(pa.float32())
    )
    pq.write_table(
        pa.table(columns, ["vec_id", "embedding"]), tmp_path / "embeddings.parquet"
    )
    assert dicts(whitened_embeddings(spark, str(tmp_path))) == []


def test_transform_preserves_all_rows_and_handles_equal_variances(spark):
    corners = [[1e9 + a, b - 1e9] for a in (-0.5, 0.5) for b in (-0.5, 0.5)]
    df = spark.createDataFrame(
        [(None, vector) for vector in [*corners, [1.0], None]],
        "count int, embedding array<double>",
    )
    whitening = Whitening.fit(df)
    *whitened, wrong_dim_result, null_result = (
        row.whitened for row in whitening.transform(df).collect()
    )
    assert np.allclose(
        np.cov(np.transpose(whitened), bias=True), np.eye(2), rtol=0, atol=1e-14
    )
    assert (
        wrong_dim_result is null_result is None
        and whitening.explained == pytest.approx([0.5, 0.5])
    )


def make_mixed_width_vectors(rows_per_encoding, dimensions):
    """Return five groups of vectors whose encodings need 1, 2, 4, 4 and 8 bytes per element."""
    noise = np.random.default_rng(0).uniform(-1, 1, (5, rows_per_encoding, dimensions))
    quantized = [
        np.floor(scale * values) + offset
        for scale, values, offset in zip([60, 9000, 1e6], noise, [1e6, -1e6, 1e9])
    ]
    return np.vstack(
        [
            quantized[0],
            quantized[1],
            noise[3].astype(np.float32),
            quantized[2],
            noise[4],
        ]
    )


def test_encoding_round_trips_losslessly_with_narrowest_width():
    matrix = np.vstack(
        [make_mixed_width_vectors(3, 30), np.r_[1e60, -1e60, np.full(28, 5e-324)]]
    )
    encoded = dict(encode(matrix))
    assert [len(values[0].as_py()) for values in encoded.values()] == [
        8 + 30 * width for width in (1, 2, 4, 4, 8)
    ]
    assert np.array_equal(
        np.vstack(
            [decode(values, encoding, 30) for encoding, values in encoded.items()]
        ),
        matrix,
    )
    encoded_per_row = [
        value
        for row in matrix
        for _, values in encode(row[None])
        for value in values.to_pylist()
    ]
    assert encoded_per_row == [
        value for values in encoded.values() for value in values.to_pylist()
    ]


def test_fit_combines_all_encodings_and_treats_signed_zeros_as_equal(spark):
    distinct = np.vstack([make_mixed_width_vectors(8, 6), [0.0, 0.1, 0, 0, 0, 0]])
    vectors = [
        *distinct.tolist(),
        *distinct[::3].tolist(),
        [-0.0, 0.1, -0.0, 0.0, 0.0, 0.0],
    ]
    whitening = Whitening.fit(
        spark.createDataFrame(zip(vectors), "embedding array<double>"), components=1
    )
    assert whitening.count == len(distinct)
    assert whitening.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[-1:], rel=1e-12
    )


def test_preprocessing_runs_before_deduplication_and_in_transform(spark):
    def l2_normalize(matrix):
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return matrix / np.where(norms > 0, norms, np.nan)

    df = spark.createDataFrame(
        zip([[1, 0], [4, 0], [0, 2], [-3, 0], [0, 0]]), "embedding array<int>"
    )
    whitening = Whitening.fit(df, prepare=l2_normalize)
    unit_result, scaled_result, _, _, zero_result = (
        row.whitened for row in whitening.transform(df).collect()
    )
    assert (
        whitening.count == 3
        and unit_result == scaled_result
        and len(unit_result) == 2
        and zero_result is None
    )


def test_deviation_is_exact_within_int64_and_null_on_overflow(spark):
    zero_mean_model = Whitening(
        1, np.zeros(2), np.zeros(2), np.eye(2), np.ones(2), 2.0, 0.0
    )
    sqrt_int64_max = 3_037_000_499
    vectors = [
        [sqrt_int64_max, 76_996],
        [sqrt_int64_max, 76_997],
        [2**32, 1],
        [1e40, 0],
        [0.5, 0],
        [1],
        [3, 4],
    ]
    df = spark.createDataFrame(
        [([*map(float, vector)],) for vector in vectors], "embedding array<double>"
    )
    actual = [row.deviation for row in zero_mean_model.with_deviation(df).collect()]
    assert sqrt_int64_max**2 + 76_996**2 < 2**63 < sqrt_int64_max**2 + 76_997**2
    assert actual == [sqrt_int64_max**2 + 76_996**2, None, None, None, None, None, 25]
