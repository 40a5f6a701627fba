import math
import random
import string
from collections import defaultdict
from statistics import fmean

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, regexp_replace, translate

from flawmap.llm.documents import read_corpus_table
from flawmap.llm.quality import (
    add_site_posteriors,
    filter_by_quality,
    score_quality,
    compute_text_statistics,
    url_host,
    url_section,
)
from flawmap.llm.vocabulary import Vocabulary
from flawmap.llm.words import split_words
from tests.llm.corpora import (
    make_doc,
    make_documents_df,
    labels,
    make_edge_case_rows,
    random_words,
    words_of,
)
from tests.support.results import assert_same_rows, dicts


def score_ambiguous_documents(spark, site_specs):
    """Return the posterior score of one ambiguous document (evidence 0.5) per (host, path).

    `site_specs` maps each (host, path) to the number of other documents on it and their high-quality fraction.
    """
    rng, rows = random.Random(0), []
    for (host, path), (count, good_fraction) in site_specs.items():
        rows += [
            (host, path, 0.5),
            *(
                (host, path, 0.99 if rng.random() < good_fraction else 0.01)
                for _ in range(count)
            ),
        ]
    scored_df = add_site_posteriors(
        spark.createDataFrame(rows, "host string, path string, evidence double")
    )
    return {
        (row.host, row.path): row.score
        for row in scored_df.where("evidence = 0.5").collect()
    }


def test_classifies_held_out_documents_correctly(spark, large_folder):
    labels_df = read_corpus_table(spark, large_folder, "labels")
    scored_df = score_quality(
        read_corpus_table(spark, large_folder, "documents"),
        labels_df.where("doc_id % 3 != 0"),
    )
    predictions_df = scored_df.join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    ).selectExpr("quality", "cast(keep AS int) AS kept")
    keep_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_site_prior_shifts_ambiguous_scores_according_to_sample_size(spark):
    site_specs = {
        (f"host{n}", path): (40, (0.1, 0.9)[n % 2]) for n in range(10) for path in "ab"
    }
    site_specs |= {
        ("host0", "new"): (0, 0),
        ("sparse", "a"): (1, 0),
        ("unknown", "a"): (0, 0),
    }
    site_specs |= {("mixed", "blog"): (60, 0.95), ("mixed", "tags"): (60, 0.05)}
    scores = score_ambiguous_documents(spark, site_specs)
    assert (
        scores["host0", "a"]
        < scores["sparse", "a"]
        < scores["unknown", "a"]
        == 0.5
        < 0.75
        < scores["host1", "a"]
    )
    assert scores["host0", "new"] < 0.25
    assert scores["mixed", "tags"] < 0.25 and scores["mixed", "blog"] > 0.75


def test_site_prior_ignores_sampling_noise(spark):
    scores = score_ambiguous_documents(
        spark, {(f"host{n}", path): (10, 0.5) for n in range(150) for path in "ab"}
    )
    assert list(scores.values()) == pytest.approx([0.5] * 300, abs=0.06)


def test_scoring_and_filtering_agree_on_edge_case_rows(strained_spark):
    # The spam text is synthetic.
    rows = [
        make_doc(
            n,
            " ".join(random_words(n, 50)) if n % 2 else "BUY!!! " * (20 + n),
            f"site{n % 3}",
        )
        for n in range(60)
    ]
    docs_df = make_documents_df(strained_spark, rows + make_edge_case_rows())
    labels_df = labels(
        strained_spark,
        "quality",
        [*((n, n % 2) for n in range(40)), (1, 1), (41, None), (None, 0), (777, 1)],
    )
    scored_rows = dicts(score_quality(docs_df, labels_df))
    by_id = {row["doc_id"]: row for row in scored_rows}

    assert len(scored_rows) == docs_df.count() and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert [by_id[n]["keep"] for n in range(40, 60)] == [False, True] * 10 and by_id[
        None
    ]["keep"]
    assert all(
        by_id[row["doc_id"]]["score"] == 0
        for row in make_edge_case_rows()
        if not words_of(row["text"])
    )
    assert_same_rows(
        dicts(filter_by_quality(docs_df, labels_df)),
        [row for row in dicts(docs_df) if by_id[row["doc_id"]]["keep"]],
    )


def test_text_statistics_are_independent_of_batching():
    texts = ["a b a b", "a b", None, "a", "", "b a b"]
    unbatched_stats = [
        compute_text_statistics(split_words(pa.array([text], pa.string())))[0].tolist()
        for text in texts
    ]
    assert (
        compute_text_statistics(split_words(pa.array(texts))).tolist()
        == unbatched_stats
    )


def test_rejects_good_texts_after_letter_substitution_or_transposition(
    spark, large_folder
):
    docs_df, labels_df = (
        read_corpus_table(spark, large_folder, name) for name in ("documents", "labels")
    )
    letters = string.ascii_lowercase
    shuffled = "".join(random.Random(0).sample(string.ascii_lowercase, 26))
    good_df = docs_df.join(
        labels_df.where("doc_id % 3 = 0 AND quality = 1"), "doc_id", "left_semi"
    )
    # Deliberately corrupt the texts in two ways that the classifier does not see during training.
    substituted = translate(
        "text", letters + letters.upper(), shuffled + shuffled.upper()
    )
    transposed = regexp_replace("text", "([a-z])([a-z])", "$2$1")
    for variant_id, text in enumerate([col("text"), substituted, transposed], 1):
        docs_df = docs_df.union(
            good_df.withColumns({"doc_id": lit(-variant_id), "text": text})
        )
    predictions_df = score_quality(docs_df, labels_df.where("doc_id % 3 != 0")).where(
        "doc_id < 0"
    )
    keep_rates = dict(
        predictions_df.groupBy("doc_id").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[-1] > 0.99 and keep_rates[-2] < 0.02 and keep_rates[-3] < 0.05


def test_vocabulary_features_match_reference(spark):
    def ngrams(text):
        return [text.split(), [text[i : i + 3] for i in range(len(text) - 2)]]

    def reference_features(text, other_examples):
        for ngram_type, grams in enumerate(ngrams(text)):
            labels_per_gram = [
                [
                    quality
                    for other, quality in other_examples
                    if gram in ngrams(other)[ngram_type]
                ]
                for gram in grams
            ]
            yield fmean(
                [
                    math.log1p(sum(gram_labels)) / math.log1p(4)
                    for gram_labels in labels_per_gram
                ]
                or [0]
            )
            yield fmean(
                [
                    (sum(gram_labels) + 3 * 4 / 7) / (len(gram_labels) + 3)
                    for gram_labels in labels_per_gram
                ]
                or [0]
            )

    examples = [
        ("the cat the", 1),
        ("the dog", 1),
        ("a", 1),
        ("buy the cat", 0),
        ("", 0),
    ]
    vocabulary = Vocabulary.count(
        spark.createDataFrame(examples, "text string, quality int")
    )
    for text, training_label in [*examples, ("the new cat", None)]:
        other_examples = [example for example in examples if example[0] != text]
        features = vocabulary.describe(
            split_words(pa.array([text, "neighbour"])), training_label
        )[0]
        assert features == pytest.approx(
            list(reference_features(text, other_examples)), abs=1e-4
        )


def test_site_posteriors_match_empirical_bayes_reference_on_real_urls(
    spark, sample_folder
):
    def smoothed_mean(values, prior, weight):
        return (sum(values) + prior * weight) / (len(values) + weight)

    def estimate_prior_weight(groups, parent_mean):
        within = sum(
            (value - fmean(group)) ** 2 for group in groups.values() for value in group
        ) / (len(rows) - len(groups))
        between = sum(
            len(group) * (fmean(group) - parent_mean(key)) ** 2
            for key, group in groups.items()
        )
        variance = max((between - len(groups) * within) / len(rows), 1e-12)
        return min(max(global_mean * (1 - global_mean) / variance - 1, 1), 1e6)

    sites_df = read_corpus_table(spark, sample_folder, "pages").select(
        url_host("url"), url_section("url")
    )
    sites_df = sites_df.toDF("host", "path").dropna()
    rng = random.Random(0)
    evidence_by_host = defaultdict(list)
    evidence_by_path = defaultdict(list)
    rows = [
        (host, path, (random.Random(host).random() + rng.random()) / 2)
        for host, path in sites_df.collect()
    ]
    for host, path, evidence in rows:
        evidence_by_host[host].append(evidence)
        evidence_by_path[host, path].append(evidence)
    global_mean = fmean(row[2] for row in rows)
    host_weight = estimate_prior_weight(evidence_by_host, lambda _: global_mean)
    path_weight = estimate_prior_weight(
        evidence_by_path,
        lambda site: smoothed_mean(evidence_by_host[site[0]], global_mean, host_weight),
    )

    scored_rows = add_site_posteriors(
        spark.createDataFrame(rows, "host string, path string, evidence double")
    ).collect()
    for host, path, doc_evidence, _, score in scored_rows:
        host_prior = smoothed_mean(
            set(evidence_by_host[host]) - {doc_evidence}, global_mean, host_weight
        )
        prior = smoothed_mean(
            set(evidence_by_path[host, path]) - {doc_evidence}, host_prior, path_weight
        )
        odds = (
            doc_evidence
            / (1 - doc_evidence)
            * prior
            / (1 - prior)
            * (1 - global_mean)
            / global_mean
        )
        assert score == pytest.approx(odds / (1 + odds), abs=1e-8)
    assert len(evidence_by_host) > 20 and any(
        (row.evidence < 0.5) != (row.score < 0.5) for row in scored_rows
    )


def test_extracts_host_and_section_from_url(spark):
    urls_df = spark.createDataFrame(
        [
            ("https://WWW.A.example/blog/1?q=/x/",),
            ("http://b.example/top",),
            ("no url",),
        ],
        "url string",
    )
    expected = [("a.example", "blog"), ("b.example", ""), (None, None)]
    assert urls_df.select(url_host("url"), url_section("url")).collect() == expected


def test_empty_labels_keep_all_documents_and_empty_input_returns_no_rows(spark):
    empty_labels_df = labels(spark, "quality", [])
    assert [
        (row["score"], row["keep"])
        for row in dicts(
            score_quality(make_documents_df(spark, [make_doc(1, "a")]), empty_labels_df)
        )
    ] == [(0.5, True)]
    assert dicts(score_quality(make_documents_df(spark, []), empty_labels_df)) == []
