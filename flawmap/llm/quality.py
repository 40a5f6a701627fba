"""Document quality scoring from text features and site-level priors.

A logistic classifier maps text statistics and n-gram features (`vocabulary`) to *evidence*, the probability that a
document is good without any site information. Each host's mean evidence is shrunk towards the corpus mean, and each
path's towards its host's, with shrinkage estimated from the between-group variance in this corpus (empirical Bayes).
A document's own evidence then updates the leave-one-out posterior of its path.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_parse_url,
    xxhash64,
)

from flawmap.distributed.broadcasts import broadcast_if_small, eager_lookup_join
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import lookup_join
from flawmap.llm.documents import ROW_KEY_TYPE, row_key, join_decisions
from flawmap.llm.ragged import (
    from_binary,
    is_run_start,
    segment_ids,
    rows_to_binary,
    totals,
)
from flawmap.llm.tasks import ColumnBatch, map_slices
from flawmap.llm.vocabulary import Vocabulary, mirror_words, shift_letters
from flawmap.llm.words import Words, hash_ngrams, split_words

# Byte classes to count. All remaining bytes fall into an extra class for symbols.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\v\f\r",
    b"\n",
    b".,",
)
_FEATURE_COUNT = len(_BYTE_CLASSES) + 11
# For each kind of gibberish, one in this many positive examples is also corrupted into a synthetic negative.
_GIBBERISH_ODDS = 8

# The classifier is piecewise linear in each standardised feature, with these knots.
_SPLINE_KNOTS = np.array([-2.0, -1.0, 0.0, 1.0, 2.0])
_NEWTON_STEPS = 25

# Evidence is clipped to [epsilon, 1 - epsilon]. Prior weights are pseudo-counts, measured in documents.
_PROBABILITY_EPSILON = 1e-4
_PRIOR_WEIGHT_RANGE = (1.0, 1e6)


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without `www.`, or null if the URL cannot be parsed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column | str) -> Column:
    """Return the first directory of a URL's path, or an empty string for top-level pages."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def compute_text_statistics(words: Words) -> np.ndarray:
    """Return one feature row per text: word count, word lengths, repetition ratios and byte class frequencies."""
    text_ids = segment_ids(words.counts)
    word_count = np.maximum(words.counts, 1)
    text_count = len(words.counts)

    def repeat_ratio(hashes: np.ndarray) -> np.ndarray:
        return totals(~is_run_start(hashes, text_ids), words.offsets) / word_count

    def sort_within_text(hashes: np.ndarray) -> np.ndarray:
        return np.sort(text_ids.astype(np.uint64) << 40 | hashes >> 24)

    # Pad each text with two zeros so that trigrams do not cross text boundaries.
    padded_idx = np.arange(len(text_ids)) + 2 * text_ids
    padded = np.zeros(len(text_ids) + 2 * text_count, np.uint64)
    padded[padded_idx] = words.hashes

    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    class_count = len(_BYTE_CLASSES) + 1
    byte_count = np.diff(words.text_offsets)
    bin_ids = np.repeat(
        np.arange(text_count) * class_count, byte_count
    ) + byte_to_class.take(words.content)
    class_histogram = np.bincount(bin_ids, minlength=text_count * class_count).reshape(
        -1, class_count
    )
    columns = [
        np.log1p(words.counts),
        np.log1p(totals(words.ends - words.starts, words.offsets) / word_count),
        totals(words.ends - words.starts <= 3, words.offsets) / word_count,
        repeat_ratio(words.hashes),
        repeat_ratio(sort_within_text(words.hashes)),
        repeat_ratio(sort_within_text(hash_ngrams(padded, 3)[padded_idx])),
        class_histogram / np.maximum(byte_count, 1)[:, None],
    ]
    return np.column_stack(columns)


def extract_text_features(
    words: Words, vocabulary: Vocabulary, counted_label: int | None = None
) -> np.ndarray:
    """Build the classifier's feature matrix by concatenating `compute_text_statistics` and `Vocabulary.describe`."""
    return np.hstack(
        [compute_text_statistics(words), vocabulary.describe(words, counted_label)]
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    """Ridge logistic regression on a piecewise linear expansion of the features from `extract_text_features`."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "QualityClassifier":
        """Fit the model with Newton's method. With no training examples, it predicts 0.5 for every text."""
        if not len(features):
            features = np.zeros((2, _FEATURE_COUNT))
            labels = np.array([0, 1])
        mean = features.mean(axis=0)
        std = features.std(axis=0) + 0.01
        design = _build_design_matrix(features, mean, std)
        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(design @ weights)
            hessian = (design.T * (probs * (1 - probs))) @ design + np.eye(len(weights))
            step = np.linalg.solve(hessian, design.T @ (labels - probs) - weights)
            weights += step / max(1, np.abs(step).max())
        return cls(mean, std, weights)

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability that each text is good."""
        probs = _sigmoid(
            _build_design_matrix(features, self.centre, self.spread) @ self.weights
        )
        return probs.clip(_PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)


def _build_design_matrix(
    features: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    standardised = (features - mean) / std
    hinge_terms = [
        np.maximum(np.copysign(1, knot) * (standardised - knot), 0)
        for knot in _SPLINE_KNOTS
    ]
    return np.column_stack([np.ones(len(standardised)), standardised, *hinge_terms])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "source",
    path: Column | str = "lang",
    min_score: float = 0.5,
    max_examples: int = 30_000,
) -> DataFrame:
    """Score each row, returning `doc_id`, `score`, `keep` (`score >= min_score`), `evidence` and `site_prior`.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). The classifier is trained on up to `max_examples`
    labelled documents, sampled by hash; site statistics use all documents, labelled or not. For crawled pages, pass
    `url_host` and `url_section`. Out-of-vocabulary words lower the score, so every language you want to keep needs
    positive examples.

    Null texts and texts without words score 0, have null evidence and are excluded from site statistics. Long texts
    are not truncated. A null host or path forms its own group, null IDs match no label, and null labels are ignored.
    With no labels, every text with words scores 0.5. Duplicate rows are counted separately and get the same score.
    Other columns are ignored, and empty input returns no rows.
    """
    scored = _score_rows(docs, labels, host, path, max_examples)
    keep = (col("score") >= min_score).alias("keep")
    return scored.select("row_key.doc_id", "score", keep, "evidence", "site_prior")


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "source",
    path: Column | str = "lang",
    min_score: float = 0.5,
    max_examples: int = 30_000,
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `keep`, preserving all columns."""
    scored = _score_rows(docs, labels, host, path, max_examples)
    rejected = materialize(scored.where(col("score") < min_score).select("row_key"))
    return join_decisions(
        docs, row_key(host, path, "text"), broadcast_if_small(rejected), "left_anti"
    ).select("doc.*")


def _score_rows(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    max_examples: int,
) -> DataFrame:
    examples = _sample_training_examples(docs, labels, max_examples)
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.count(examples))
    classifier = _fit_classifier(examples, vocabulary, max_examples)

    def predict_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        words = split_words(batch["text"])
        evidence = pa.array(
            classifier.evidence(extract_text_features(words, vocabulary.value)),
            mask=words.counts == 0,
        )
        yield {name: batch[name] for name in ("row_key", "host", "path")} | {
            "evidence": evidence
        }

    site_keys = [xxhash64(host).alias("host"), xxhash64(path).alias("path")]
    texts = docs.select(row_key(host, path, "text"), *site_keys, "text")
    schema = f"row_key {ROW_KEY_TYPE}, host bigint, path bigint, evidence double"
    return add_site_posteriors(materialize(map_slices(texts, predict_batch, schema)))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample `(draw, quality, text)` training rows by ID hash. Only the bounded set of sampled IDs is broadcast."""
    texts = docs.selectExpr("cast(doc_id AS bigint) AS doc_id", "text")
    id_hash = xxhash64("doc_id").alias("draw")
    typed_labels = labels.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "cast(quality AS int) AS quality"
    )
    valid_labels = lookup_join(
        typed_labels.where("quality IN (0, 1)"),
        texts.select("doc_id"),
        ["doc_id"],
        "left_semi",
    )
    sampled_labels = (
        valid_labels.distinct()
        .select("*", id_hash)
        .orderBy("draw", "quality")
        .limit(max_examples)
    )
    return materialize(
        texts.join(broadcast(materialize(sampled_labels)), "doc_id").drop("doc_id")
    )


def _fit_classifier(
    examples: DataFrame, vocabulary: Broadcast, max_examples: int
) -> QualityClassifier:
    """Fit on the examples plus corrupted copies of some positives, since labelled negatives are rarely gibberish."""

    def featurize_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        quality = batch["quality"].to_numpy()
        bucket = batch["draw"].to_numpy() % _GIBBERISH_ODDS
        subsets = [(quality == label, None, label) for label in (0, 1)]
        subsets += [
            ((quality == 1) & (bucket == i), fn, 1)
            for i, fn in enumerate([shift_letters, mirror_words])
        ]
        for mask, corrupt, original_label in subsets:
            words = split_words(batch["text"].filter(mask))
            features = extract_text_features(
                corrupt(words) if corrupt else words, vocabulary.value, original_label
            )
            yield {
                "draw": batch["draw"].filter(mask).filter(words.counts > 0),
                "quality": np.full(
                    np.count_nonzero(words.counts), 0 if corrupt else original_label
                ),
                "features": rows_to_binary(features[words.counts > 0]),
            }

    features_df = map_slices(
        examples, featurize_batch, "draw bigint, quality int, features binary"
    )
    # This limit can only be reached when IDs are duplicated.
    table = features_df.orderBy(*features_df.columns).limit(2 * max_examples).toArrow()
    features = from_binary(table["features"].combine_chunks(), np.float32)[0].reshape(
        -1, _FEATURE_COUNT
    )
    return QualityClassifier.fit(features, table["quality"].to_numpy())


def add_site_posteriors(predictions: DataFrame) -> DataFrame:
    """Add `site_prior` and `score` columns. The input needs non-null `host` and `path`; `evidence` may be null."""
    path_stats = materialize(
        predictions.dropna(subset="evidence")
        .groupBy("host", "path")
        .agg(
            F.count("*").alias("n"),
            F.sum("evidence").alias("sum"),
            F.sum(col("evidence") ** 2).alias("squares"),
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            *(F.sum(c).alias(c) for c in ("n", "sum", "squares"))
        )
    )
    global_mean = host_stats.agg(try_divide(F.sum("sum"), F.sum("n"))).first()[0] or 0.5
    host_weight = _estimate_prior_weight(host_stats, lit(global_mean), global_mean)
    host_totals = broadcast_if_small(
        host_stats.selectExpr("host", "n AS host_n", "sum AS host_sum")
    )
    path_stats = lookup_join(path_stats, host_totals, ["host"], "inner")

    def smoothed_mean(
        total: Column, count: Column, prior: Column, weight: float
    ) -> Column:
        return (total + prior * weight) / (count + weight)

    host_mean = smoothed_mean(
        col("host_sum"), col("host_n"), lit(global_mean), host_weight
    )
    path_weight = _estimate_prior_weight(path_stats, host_mean, global_mean)

    evidence = col("evidence")
    host_prior = smoothed_mean(
        col("host_sum") - evidence, col("host_n") - 1, lit(global_mean), host_weight
    )
    prior = col("site_prior")
    p_good = evidence * prior / global_mean
    p_bad = (1 - evidence) * (1 - prior) / (1 - global_mean)
    return (
        eager_lookup_join(predictions, path_stats, ["host", "path"])
        .withColumn(
            "site_prior",
            smoothed_mean(col("sum") - evidence, col("n") - 1, host_prior, path_weight),
        )
        .select(
            *predictions.columns,
            prior,
            coalesce(F.round(p_good / (p_good + p_bad), 9), lit(0.0)).alias("score"),
        )
    )


def _estimate_prior_weight(
    group_stats: DataFrame, parent_mean: Column, global_mean: float
) -> float:
    """Estimate the weight of a beta prior, as a pseudo-count of documents, by the method of moments.

    Group means vary around their parent means because of both real differences and sampling noise. Subtracting the
    noise, estimated from the within-group variance, leaves the variance of the prior.
    """
    mean = col("sum") / col("n")
    group_count, doc_count, ss_within, ss_between = group_stats.agg(
        F.count("*"),
        F.sum("n"),
        F.sum(col("squares") - col("sum") * mean),
        F.sum(col("n") * (mean - parent_mean) ** 2),
    ).first()
    if not group_count or doc_count == group_count:
        return max(_PRIOR_WEIGHT_RANGE)
    variance = (
        ss_between - group_count * ss_within / (doc_count - group_count)
    ) / doc_count
    return float(
        np.clip(
            global_mean * (1 - global_mean) / max(variance, 1e-12) - 1,
            *_PRIOR_WEIGHT_RANGE,
        )
    )
