import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flawmap.llm.queries import benchmark_like_sample
from flawmap.llm.resampling import HashedNgrams, resample
from flawmap.llm.selection import bracket_cutoff, top_k_condition
from tests.llm.corpora import (
    make_doc,
    make_documents_df,
    make_edge_case_rows,
    random_words,
)
from tests.support.results import assert_same_rows, dicts

FRAGMENTS = [*" \n\0/09:@AZ[`az{\x7f\x80É😀", "x" * 31, "word "]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


def reference_ngram_buckets(text, ngram_size):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    return [
        crc32(" ".join(words[i : i + ngram_size]).encode()) % 10_000
        for i in range(len(words) - ngram_size + 1)
    ]


def reference_sample(rows, targets, percent, min_words, seed):
    features = [
        reference_ngram_buckets(row["text"], 1)
        + reference_ngram_buckets(row["text"], 2)
        for row in rows
    ]
    corpus_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket
        for text in targets
        for ngram_size in (1, 2)
        for bucket in reference_ngram_buckets(text, ngram_size)
    )
    smoothed_totals = corpus_counts.total() + 10_000, target_counts.total() + 10_000
    log_ratios = {
        n: math.floor(
            1000
            * math.log(
                (target_counts[n] + 1)
                * smoothed_totals[0]
                / ((corpus_counts[n] + 1) * smoothed_totals[1])
            )
        )
        for n in corpus_counts
    }

    result, eligible = [], []
    for row, buckets in zip(rows, features):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        uniform = (
            int(sha256(f"{seed}:{row['doc_id']}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = (
            None
            if row["doc_id"] is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        result.append([row["doc_id"], len(buckets), weight, score, None])
        if score is not None and (len(buckets) + 1) // 2 >= min_words:
            eligible.append(result[-1])
    for rank, sampled_row in enumerate(
        sorted(eligible, key=lambda row: (-row[3], row[0]))[
            : percent * len(eligible) // 100
        ]
    ):
        sampled_row[4] = rank + 1
    return result


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_ngram_buckets_match_crc32_of_joined_words(texts):
    for ngram_size, (buckets, offsets) in enumerate(
        HashedNgrams(3).of(pa.array(["skipped", *texts], pa.string())[1:]), 1
    ):
        actual = [
            text_buckets.tolist() for text_buckets in np.split(buckets, offsets[1:-1])
        ]
        assert actual == [reference_ngram_buckets(text, ngram_size) for text in texts]


def test_query_matches_reference(spark, sample_folder):
    rows = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    targets = pq.read_table(f"{sample_folder}/benchmark.parquet")["text"].to_pylist()
    assert_same_rows(
        dicts(benchmark_like_sample(spark, sample_folder)),
        reference_sample(rows, targets, 25, 20, 7),
    )


@pytest.mark.parametrize(
    "percent, targets", [(50, [None, "w1 w2 one"]), (100, []), (0, ["one"])]
)
def test_matches_reference_with_edge_case_rows_and_duplicates_at_cutoff(
    strained_spark, percent, targets
):
    rows = (
        [make_doc(n, " ".join(random_words(n, n, vocabulary=9))) for n in range(30)]
        + [make_doc(77, "w1 w5")] * 60
        + make_edge_case_rows()
    )
    target_df = make_documents_df(
        strained_spark, [make_doc(None, text) for text in targets]
    )
    result_df = resample(
        make_documents_df(strained_spark, rows),
        target_df,
        percent / 100,
        min_words=1,
        seed=3,
    )
    assert_same_rows(dicts(result_df), reference_sample(rows, targets, percent, 1, 3))


def test_sample_is_biased_towards_target_distribution(spark):
    rows = [
        make_doc(
            n,
            " ".join("ab"[n % 2] + word for word in random_words(n, 80, vocabulary=40)),
        )
        for n in range(800)
    ]
    sampled_rows = (
        resample(
            make_documents_df(spark, rows[200:]),
            make_documents_df(spark, rows[:200:2]),
            0.2,
        )
        .where("rank IS NOT NULL")
        .collect()
    )
    assert (
        len(sampled_rows) == 120
        and sum(row.doc_id % 2 == 0 for row in sampled_rows) > 100
    )


def test_accurate_quantile_sketch_leaves_few_rows_to_sort(spark):
    bracket = bracket_cutoff(
        spark.range(100_000).selectExpr("hash(id) AS score"),
        100_000,
        25_000,
        1e-3,
        1e-3,
    )
    assert (
        bracket.above < 25_000 <= bracket.above + bracket.inside
        and bracket.inside < 1000
    )


@pytest.mark.parametrize("wanted", [1, 700, 1500, 2999])
def test_top_k_is_exact_with_inaccurate_sketch_and_breaks_ties_by_id(spark, wanted):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, hash(id)) AS score")
    top_k_df = df.where(
        top_k_condition(df, 3000, wanted, ["id"], sketch_error=0.2, margin=0.002)
    )
    assert sorted(top_k_df.collect()) == sorted(
        sorted(df.collect(), key=lambda row: (-row.score, row.id))[:wanted]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        dicts(
            resample(
                make_documents_df(spark, []),
                make_documents_df(spark, [make_doc(1, "a")]),
                0.5,
            )
        )
        == []
    )
