import random

import numpy as np
import pyarrow as pa
import pytest

from flawmap.llm.convnet import ConvNet, hash_words
from flawmap.llm.documents import read_corpus_table
from flawmap.llm.queries import document_toxicity
from flawmap.llm.toxicity import calibrate_thresholds, score_toxicity
from tests.llm.corpora import (
    make_doc,
    make_documents_df,
    labels,
    make_edge_case_rows,
    random_words,
)
from tests.support.results import assert_same_rows, dicts

# Made-up words used in place of real insults.
INSULTS = ["grobnik", "Fulzwit!", "snarglepuss"]


def make_text_with_phrase(seed, phrase, length=60):
    words = random_words(seed, length, vocabulary=300)
    words.insert(random.Random(seed).randrange(length), phrase)
    return " ".join(words)


def fit_model(texts, targets):
    return ConvNet.fit(*hash_words(pa.array(texts)), np.array(targets))


def test_gradients_match_finite_differences():
    texts = [
        make_text_with_phrase(n, INSULTS[0] * (n % 2), length=8) for n in range(6)
    ] * 2
    model = fit_model(texts, [0, 1] * 6)
    flipped_labels = np.array([1, 0] * 6)

    def loss():
        return -np.log(
            np.abs(1 - flipped_labels - model.predict(pa.array(texts)))
        ).mean()

    embedding_indices, gradients = model.gradients(
        *hash_words(pa.array(texts)), flipped_labels
    )
    for param, gradient in zip(model._parameters(), map(np.atleast_1d, gradients)):
        max_grad_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        param_index = (
            (embedding_indices[max_grad_index[0]], max_grad_index[1])
            if param is model.embeddings
            else max_grad_index
        )
        base_loss = loss()
        param[param_index] += 1e-3
        assert (loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[max_grad_index], rel=0.05, abs=2e-3
        )
        param[param_index] -= 1e-3


def test_scores_match_reference_forward_pass():
    model = fit_model(
        [make_text_with_phrase(n, INSULTS[0] * (n % 2), length=8) for n in range(40)],
        [0, 1] * 20,
    )
    embedding_by_bucket = dict(zip(model.buckets, model.embeddings))
    zeros = 0 * model.embeddings[0]

    def forward(text):
        buckets = hash_words(pa.array([text], pa.string()))[0].T
        word_vectors = [
            zeros,
            zeros,
            *(
                sum(embedding_by_bucket.get(bucket, zeros) for bucket in word_buckets)
                for word_buckets in buckets
            ),
            zeros,
            zeros,
        ]
        windows = [
            np.array(word_vectors[i : i + 3]) for i in range(len(word_vectors) - 2)
        ]
        pooled = [
            sorted((window * kernel).sum() for window in windows)[:-3:-1]
            for kernel in model.filters.swapaxes(0, 1)
        ]
        hidden = np.maximum(np.transpose(pooled).ravel() + model.filter_biases, 0)
        return 1 / (1 + np.exp(-(hidden @ model.output_weights + model.output_bias[0])))

    texts = [
        make_text_with_phrase(50, INSULTS[0]),
        None,
        INSULTS[0],
        "",
        make_text_with_phrase(51, ""),
    ]
    assert model.predict(pa.array(texts)) == pytest.approx(
        list(map(forward, texts)), abs=1e-5
    )


def test_learns_both_classes_when_toxic_texts_are_longer(spark):
    rows = [
        make_doc(
            n, make_text_with_phrase(n, INSULTS[0] * (n % 2), length=60 + 20 * (n % 2))
        )
        for n in range(600)
    ]
    rows.append(make_doc(601, make_text_with_phrase(0, INSULTS[0], length=9000)))
    labels_df = labels(
        spark, "toxic", [(row["doc_id"], row["doc_id"] % 2) for row in rows]
    )
    scored_rows = dicts(
        score_toxicity(
            make_documents_df(spark, rows), labels_df, max_example_bytes=100_000
        )
    )
    assert all((row["score"] >= 0.5) == row["doc_id"] % 2 for row in scored_rows)


def test_multi_word_filters_learn_word_order():
    texts = [
        make_text_with_phrase(
            n, ("away with you go", "go away with you")[n % 2], length=6
        )
        for n in range(3200)
    ]
    model = fit_model(texts[:3000], [0, 1] * 1500)
    assert (
        np.mean((model.predict(pa.array(texts[3000:])) >= 0.5) == [0, 1] * 100) > 0.95
    )


def test_classifies_held_out_documents_correctly(spark, large_folder):
    scored_df = document_toxicity(spark, large_folder).where("held_out")
    predictions_df = scored_df.join(
        read_corpus_table(spark, large_folder, "labels"), "doc_id"
    )
    flag_rates = dict(predictions_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.02


def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, sample_folder, tmp_path
):
    flipped_label_expr = (
        "if(crc32(cast(doc_id AS string)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    read_corpus_table(spark, sample_folder, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_corpus_table(spark, sample_folder, "documents").selectExpr(
        "doc_id", "text", "source AS lang"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(
            dicts(document_toxicity(spark, folder).select("doc_id", "score"))
            for folder in (sample_folder, tmp_path)
        )
    )


def test_calibrates_threshold_per_language(spark):
    rows = [
        ("shy", 0.31, 1),
        ("shy", 0.05, 0),
        ("loud", 0.95, 1),
        ("loud", 0.71, 0),
    ] * 20 + [("rare", 0.1, 1)]
    thresholds_df = calibrate_thresholds(
        spark.createDataFrame(rows, "language string, score double, toxic int")
    )
    assert dict(thresholds_df.collect()) == {"shy": 0.3, "loud": 0.72, "rare": 0.5}


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(strained_spark):
    rows = [
        make_doc(n, make_text_with_phrase(n, INSULTS[n % 3] * (n % 2)))
        for n in range(200)
    ]
    rows += [
        *make_edge_case_rows(),
        make_doc(500, " ".join([*random_words("long", 60_000), INSULTS[0]]), lang=None),
    ]
    labels_df = labels(
        strained_spark,
        "toxic",
        [*((n, n % 2) for n in range(160)), (1, 1), (161, None), (None, 1), (9000, 0)],
    )
    scored_rows = dicts(
        score_toxicity(make_documents_df(strained_spark, rows), labels_df)
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert {row["doc_id"] for row in scored_rows if row["flagged"]} == {
        *range(1, 200, 2),
        500,
    }


def test_empty_labels_flag_nothing_and_empty_input_returns_no_rows(spark):
    empty_labels_df = labels(spark, "toxic", [])
    assert [
        row["flagged"]
        for row in dicts(
            score_toxicity(
                make_documents_df(spark, [make_doc(1, "a")]), empty_labels_df
            )
        )
    ] == [False]
    assert dicts(score_toxicity(make_documents_df(spark, []), empty_labels_df)) == []
