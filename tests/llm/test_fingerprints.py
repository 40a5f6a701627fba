from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from flawmap.llm.fingerprints import (
    MinHash,
    compute_fingerprints,
    estimate_jaccard,
    cluster_near_duplicates,
)
from flawmap.llm.neighbourhoods import Similarity
from flawmap.llm.ragged import splitmix64
from flawmap.llm.words import shingle_sets
from tests.llm.corpora import (
    find_connected_components,
    apply_random_edits,
    make_documents_df,
    make_near_duplicates,
    make_edge_case_rows,
    random_words,
    make_shingles,
    find_similar_pairs,
)
from tests.support.results import dicts


def test_fingerprints_match_iff_shingle_sets_match(spark):
    texts = {row["doc_id"]: row["text"] for row in make_edge_case_rows()}
    result = dicts(
        compute_fingerprints(make_documents_df(spark, make_edge_case_rows()))
    )
    pairs = {
        (frozenset(make_shingles(texts[row["doc_id"]], 5)), row["fingerprint"])
        for row in result
    }
    assert len(result) == len(make_edge_case_rows())
    assert (
        len(pairs)
        == len({shingles for shingles, _ in pairs})
        == len({signature for _, signature in pairs})
    )


def test_estimate_jaccard_approximates_exact_similarity(spark):
    words = random_words("base", 1000)
    rows = [
        (num_edits, " ".join(words), " ".join(apply_random_edits(words, num_edits, 0)))
        for num_edits in (0, 5, 20, 60, 150, 5000)
    ]
    pairs_df = spark.createDataFrame(rows, "doc_id int, one string, other string")
    fingerprints_df = compute_fingerprints(pairs_df, {"one": "a", "other": "b"})
    estimates = dict(
        fingerprints_df.select("doc_id", estimate_jaccard("a", "b")).collect()
    )
    assert estimates[0] == 1 and estimates[5000] == 0
    for num_edits, original_text, edited_text in rows:
        a = make_shingles(original_text, 5)
        b = make_shingles(edited_text, 5)
        assert estimates[num_edits] == pytest.approx(len(a & b) / len(a | b), abs=0.13)


def test_each_signature_slot_is_minimum_of_its_hash_function():
    texts = pa.array([" ".join(random_words(0, 30)), None, "two words"])
    minhash = MinHash(bands=3, band_slots=2)
    coefficients = (
        splitmix64(splitmix64(np.arange(1, 13, dtype=np.uint64))).reshape(6, 2).tolist()
    )
    shingles, offsets = shingle_sets(texts, 5)
    expected = [
        [
            min(
                ((a * (shingle >> 32) + b) % 2**64 >> 32 for shingle in doc_shingles),
                default=2**32 - 1,
            )
            for a, b in coefficients
        ]
        for doc_shingles in map(np.ndarray.tolist, np.split(shingles, offsets[1:-1]))
    ]
    assert minhash.sign(texts)[0].tolist() == expected


@pytest.mark.parametrize("tile_documents", [256, 6])
def test_clusters_match_reference_lsh_for_any_tile_size(spark, tile_documents):
    """With only two bands, LSH misses many similar pairs; handling an oversized bucket must not reintroduce them."""
    minhash = MinHash(Similarity(tile_documents=tile_documents), 2)
    canonical_ids = {}
    buckets = {}
    neighbourhoods = {}
    texts = {
        row["doc_id"]: row["text"]
        for row in make_near_duplicates()
        if row["doc_id"] is not None
    }
    duplicate_pairs = [
        (canonical_ids.setdefault(texts[doc_id], doc_id), doc_id)
        for doc_id in sorted(texts)
        if texts[doc_id]
    ]
    for text, doc_id in canonical_ids.items():
        for band in enumerate(
            map(bytes, minhash.sign(pa.array([text]))[0].reshape(2, -1))
        ):
            neighbourhoods.setdefault(buckets.setdefault(band, doc_id), {})[doc_id] = (
                make_shingles(text, 5)
            )
    similar_pairs = [
        pair
        for sets in neighbourhoods.values()
        for pair in find_similar_pairs(sets, Fraction(4, 5))
    ]
    result = cluster_near_duplicates(
        make_documents_df(spark, make_near_duplicates()), minhash
    )
    assert dict(
        result.select("doc_id", "class_id").collect()
    ) == find_connected_components(texts, duplicate_pairs + similar_pairs)


@pytest.mark.parametrize("tile_documents", [256, 6])
def test_clusters_have_no_false_positives_and_high_recall(
    strained_spark, tile_documents
):
    sets = {
        row["doc_id"]: make_shingles(row["text"], 5)
        for row in make_near_duplicates()
        if row["doc_id"] is not None
    }
    similar_pairs = find_similar_pairs(sets, Fraction(4, 5))
    exact_components = find_connected_components(sets, similar_pairs)
    minhash = MinHash(Similarity(tile_documents=tile_documents))
    result = cluster_near_duplicates(
        make_documents_df(strained_spark, make_near_duplicates()), minhash
    )
    clusters = {row["doc_id"]: row["class_id"] for row in dicts(result)}

    assert clusters.keys() == sets.keys()
    assert all(
        exact_components[doc_id] == exact_components[cluster_id]
        and cluster_id <= doc_id
        for doc_id, cluster_id in clusters.items()
    )
    assert all(
        clusters[a] == clusters[b]
        for (a, b), similarity in similar_pairs.items()
        if similarity >= 0.85
    )
    assert sum(clusters[a] == clusters[b] for a, b in similar_pairs) >= 0.98 * len(
        similar_pairs
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        dicts(compute_fingerprints(make_documents_df(spark, [])))
        == dicts(cluster_near_duplicates(make_documents_df(spark, [])))
        == []
    )
