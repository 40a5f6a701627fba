import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flawmap.llm.queries import nearest_vectors
from flawmap.llm.search import ImpactIndex, _Shard, quantize
from tests.support.results import assert_same_rows, dicts

SCHEMA = "vec_id bigint, vector array<bigint>, score string, shard string"


def vectors(spark, rows):
    return spark.createDataFrame(
        [(*row, "clash", "clash") for row in rows], SCHEMA
    ).coalesce(2)


def rank_by_dot_product(query, candidates):
    return sorted(
        (-sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in candidates
    )


@given(
    st.integers(0, 10**6),
    st.sampled_from([0, 1, 3, 200, 10**8]),
    st.integers(1, 90),
    st.integers(1, 6),
)
@settings(deadline=None)
def test_shard_returns_exact_top_k_at_any_magnitude(seed, max_abs, num_vectors, k):
    matrix, queries = np.split(
        np.random.default_rng(seed).integers(
            -max_abs, max_abs + 1, (num_vectors + 4, 5)
        ),
        [num_vectors],
    )
    actual = zip(*_Shard.of(np.arange(num_vectors), matrix).best(queries, k))
    expected = [
        (query_index, vec_id, -score)
        for query_index, query in enumerate(queries)
        for score, vec_id in rank_by_dot_product(query, enumerate(matrix))[:k]
    ]
    assert list(actual) == expected


def test_pruning_leaves_few_candidates_to_rescore():
    matrix = np.random.default_rng(0).normal(0, 32, (4000, 64)).astype(np.int64)
    candidates = _Shard.of(np.arange(4000), matrix)._possible_members(matrix[:50], 5)
    assert sum(len(query_indices) for query_indices, _ in candidates) <= 50 * 40


def test_matches_brute_force_across_shards_with_ties_and_edge_case_rows(strained_spark):
    valid_rows = list(
        enumerate(np.random.default_rng(1).integers(-40, 40, (150, 8)).tolist())
    )
    valid_rows += [(200 + n, valid_rows[0][1]) for n in range(60)] + [
        (300, [0] * 8),
        (305, []),
        (310, [9]),
        (-5, [7] * 11),
    ]
    df = vectors(
        strained_spark,
        [*valid_rows, valid_rows[5], (400, None), (405, [1, None]), (None, [99] * 8)],
    )
    result_df = ImpactIndex.build(df, shard_vectors=30).search(
        df.where("vec_id % 5 = 0"), k=5, block_queries=20
    )
    expected = [
        (query_id, rank, vec_id, -score)
        for query_id, query in valid_rows
        if query_id % 5 == 0
        for rank, (score, vec_id) in enumerate(
            rank_by_dot_product(
                query, (row for row in valid_rows if row[0] != query_id)
            )[:5],
            1,
        )
    ]
    assert_same_rows(dicts(result_df), expected)


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = vectors(spark, [(1, [1, 2]), (2, [-3, 1])])
    index = ImpactIndex.build(df)
    assert sorted(index.search(df, k=5).collect()) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    assert index.search(df, k=5, skip_own_id=False).count() == 4


def test_raises_when_scores_overflow_int64():
    with pytest.raises(OverflowError):
        _Shard.of(np.arange(1), np.array([[2**40]])).best(np.array([[2**40]]), 1)


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame(
        [(values,) for values in embeddings], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize("embedding")).collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        dicts(ImpactIndex.build(vectors(spark, [])).search(vectors(spark, []), k=5))
        == []
    )


def test_query_matches_brute_force(spark, sample_folder):
    rows = pq.read_table(f"{sample_folder}/embeddings.parquet").to_pylist()
    quantized = {
        row["vec_id"]: [int(256 * value // 1) for value in row["embedding"]]
        for row in rows
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 50 == 0):
        top_k = rank_by_dot_product(
            quantized[query_id],
            (candidate for candidate in quantized.items() if candidate[0] != query_id),
        )[:5]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    assert_same_rows(dicts(nearest_vectors(spark, sample_folder)), expected)
