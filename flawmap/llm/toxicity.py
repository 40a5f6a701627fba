"""Toxicity scoring with a convolutional classifier and per-language decision thresholds."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import lookup_join
from flawmap.llm.convnet import ConvNet, hash_words
from flawmap.llm.ragged import sizes_to_offsets
from flawmap.llm.tasks import ColumnBatch, map_slices, split_by_bytes

# Hold out one in N labelled documents from training, so there are always out-of-sample scores for calibration.
_TRAIN_TO_CALIBRATION_RATIO = 10
# Texts larger than 1/N of the training byte budget are sampled only after all smaller ones.
_LARGE_EXAMPLE_DIVISOR = 32
_THRESHOLD_STEPS = 50
# Cost, in errors, of moving a threshold from 0.5 to 0 or 1. This keeps it in place when there is little evidence.
_THRESHOLD_SHIFT_PENALTY = 6


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    max_example_bytes: int = 24 << 20,
) -> DataFrame:
    """Return `doc_id`, `lang`, a `score` from 0 to 1, the language's `threshold` and `flagged` for each row.

    `labels` has `doc_id` and `toxic` (1 or 0). The model is trained on a hash-based sample, limited per label to
    `max_examples` documents and half of `max_example_bytes`. Scores depend only on the text. Each language's
    threshold minimises errors on its held-out labelled documents, and defaults to 0.5 if there are none.

    Null and empty texts get the low score of a text with no signal, and long texts are not truncated. A null `lang` is
    treated as a separate language, a null id matches no label, and null labels are ignored. Without any labels,
    nothing is flagged. Duplicate rows are kept and get the same score. A document with conflicting labels counts as
    toxic. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "cast(lang AS string) AS lang", "text"
    )
    texts = texts.withColumn("text", make_valid_utf8("text"))
    doc_labels = labels.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "cast(toxic AS int) AS toxic"
    ).dropna()
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    examples = _sample_training_examples(
        texts, doc_labels, max_examples, max_example_bytes
    )
    model = docs.sparkSession.sparkContext.broadcast(_fit_classifier(examples))

    def score_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        yield {
            "doc_id": batch["doc_id"],
            "lang": batch["lang"],
            "score": model.value.predict(batch["text"]).round(5),
        }

    scored = materialize(
        map_slices(texts, score_batch, "doc_id bigint, lang string, score double")
    )
    scored = scored.withColumn("language", struct("lang"))
    holdout_labels = doc_labels.join(
        broadcast(examples.select("doc_id")), "doc_id", "left_anti"
    )
    thresholds = calibrate_thresholds(
        lookup_join(scored, holdout_labels, ["doc_id"], "inner")
    )
    threshold = coalesce("threshold", lit(0.5))
    return lookup_join(scored, thresholds, ["language"]).select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("flagged"),
    )


def calibrate_thresholds(labelled: DataFrame) -> DataFrame:
    """Return `(language, threshold)` from per-language histograms of rows with `language`, `score` and `toxic`."""
    score_bin = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    bin_counts = labelled.groupBy("language", score_bin, "toxic").count()
    histograms = bin_counts.groupBy("language").agg(
        collect_list(struct("step", "toxic", "count")).alias("bars")
    )

    def evaluate_cutoff(cutoff: Column) -> Column:
        misclassified = F.filter(
            "bars", lambda bucket: (bucket["step"] >= cutoff) != (bucket["toxic"] == 1)
        )
        errors = aggregate(
            misclassified, lit(0.0), lambda acc, bucket: acc + bucket["count"]
        )
        threshold = cutoff / _THRESHOLD_STEPS
        cost = errors + F.abs(2 * threshold - 1) * _THRESHOLD_SHIFT_PENALTY
        return struct(cost.alias("cost"), threshold.alias("threshold"))

    cutoffs = sequence(lit(1), lit(_THRESHOLD_STEPS - 1))
    return histograms.select(
        "language",
        array_min(transform(cutoffs, evaluate_cutoff))["threshold"].alias("threshold"),
    )


def _sample_training_examples(
    texts: DataFrame, doc_labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample `(doc_id, toxic, text)` for training. Only the bounded set of sampled ids is broadcast or fully sorted."""
    id_hash = xxhash64("doc_id")
    eligible = doc_labels.where(pmod(id_hash, lit(_TRAIN_TO_CALIBRATION_RATIO)) != 0)
    non_toxic, toxic = (
        eligible.where(col("toxic") == label).orderBy(id_hash).limit(max_examples)
        for label in (0, 1)
    )
    sampled = texts.join(broadcast(non_toxic.union(toxic)), "doc_id")
    sampled = materialize(
        sampled.groupBy("doc_id", "toxic").agg(
            F.min(coalesce("text", lit(""))).alias("text")
        )
    )
    sizes = sampled.select("doc_id", "toxic", octet_length("text").alias("bytes"))
    size_bucket = floor(col("bytes") * _LARGE_EXAMPLE_DIVISOR / max_bytes)
    label_window = Window.partitionBy("toxic").orderBy(size_bucket, id_hash, "doc_id")
    cumulative_sizes = sizes.select(
        "doc_id", F.sum("bytes").over(label_window).alias("so_far")
    )
    return sampled.join(
        broadcast(cumulative_sizes.where(col("so_far") <= max_bytes / 2)),
        "doc_id",
        "left_semi",
    )


def _fit_classifier(examples: DataFrame) -> ConvNet:
    table = examples.toArrow().sort_by("doc_id")
    hashed_chunks = [
        hash_words(chunk["text"])
        for batch in table.to_batches()
        for chunk in split_by_bytes(batch)
    ]
    hashed_chunks = hashed_chunks or [hash_words(pa.array([], pa.string()))]
    labels = table["toxic"].to_numpy()
    offsets = sizes_to_offsets(
        np.concatenate([np.diff(chunk_offsets) for _, chunk_offsets in hashed_chunks])
    )
    buckets = np.hstack([chunk_buckets for chunk_buckets, _ in hashed_chunks])
    del table, hashed_chunks
    return ConvNet.fit(buckets, offsets, labels)
