"""Shared helpers for document tables: reading, row keys, text compression and exact deduplication."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from flawmap.distributed.broadcasts import (
    broadcast_if_small,
    anti_join,
    eager_lookup_join,
    split_by_possible_match,
)
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import first_per_key, lookup_join
from flawmap.llm.tasks import ColumnBatch, map_slices

ROW_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read one of the corpus tables: `documents`, `labels`, `embeddings` or `benchmark`."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def row_key(*content_cols: Column | str) -> Column:
    """Build a non-null join key from `doc_id` and a hash of `content_cols`."""
    digest = xxhash64(*(xxhash64(column) for column in content_cols))
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), digest.alias("content")
    ).alias("row_key")


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Join `decisions` on `row_key`. Each document is nested in a `doc` struct to avoid column name collisions."""
    return lookup_join(
        docs.select(struct("*").alias("doc"), key), decisions, ["row_key"], how
    )


def compress(texts: pa.Array) -> list[bytes | None]:
    """Compress each text with zstd. Shuffles are a third smaller than with Spark's own compression alone."""
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        text and compressor.compress(text)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def decompress(compressed: pa.Array) -> pa.Array:
    """Decompress the output of `compress`. String arrays are returned unchanged."""
    if compressed.type in (pa.string(), pa.large_string()):
        return compressed
    decompressor = zstandard.ZstdDecompressor()
    texts = [text and decompressor.decompress(text) for text in compressed.to_pylist()]
    return pa.array(texts, pa.large_binary()).view(pa.large_string())


def compress_texts(texts: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Select the integer `keys` columns and compress `text` ahead of a shuffle."""

    def compress_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        yield {name: batch[name] for name in keys} | {"text": compress(batch["text"])}

    schema = ", ".join([*(f"{name} bigint" for name in keys), "text binary"])
    return map_slices(texts.select(*keys, "text"), compress_batch, schema)


def _decompress_texts(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    yield {"doc_id": batch["doc_id"], "text": decompress(batch["text"])}


@dataclass(frozen=True)
class DeduplicatedTexts:
    """The result of exact deduplication.

    `texts` holds every document's text by `doc_id`. `duplicates` maps each duplicate `doc_id` to its `original`, the
    smallest id with the same text, and `are_few` is true if it is small enough to broadcast. `repeated` holds the
    `digest` of the canonical text for each id that occurs in multiple rows, or is None if ids are unique.
    """

    texts: DataFrame
    duplicates: DataFrame
    are_few: bool
    repeated: DataFrame | None

    def of_originals(self, df: DataFrame) -> DataFrame:
        """Filter out duplicate documents. If that needs a shuffle, the result is materialized for reuse."""
        originals = lookup_join(
            df, self.duplicates.select("doc_id"), ["doc_id"], "left_anti"
        )
        return originals if self.are_few else materialize(originals)

    def original_texts(self) -> DataFrame:
        """Return `texts` without duplicates. If there are many, only possible matches are compressed and shuffled."""
        if self.are_few:
            return self.of_originals(self.texts)
        candidates, unmatched = split_by_possible_match(
            self.texts, self.duplicates.select("doc_id")
        )
        compressed_originals = self.of_originals(compress_texts(candidates))
        return unmatched.unionByName(
            map_slices(
                compressed_originals, _decompress_texts, "doc_id bigint, text string"
            )
        )

    def share(self, results: DataFrame) -> DataFrame:
        """Propagate each original's result row to its duplicates, adding an `original` column."""
        duplicate_results = lookup_join(
            results.withColumnRenamed("doc_id", "original"),
            self.duplicates,
            ["original"],
            "inner",
        )
        return results.withColumn("original", col("doc_id")).unionByName(
            duplicate_results
        )

    def drop(self, docs: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
        """Deduplicate `docs` by id and text, and drop the documents whose `doc_id` is in `ids_to_drop`.

        All columns are preserved. Non-canonical texts of a repeated id are kept, as are all rows with a null id.
        """
        rows = docs.select(
            struct("*").alias("doc"), col("doc_id").cast("bigint").alias("doc_id")
        )
        if self.repeated is not None:
            repeated_rows = lookup_join(
                rows, self.repeated, ["doc_id"], "inner"
            ).withColumn("own", _digest("doc.text"))
            distinct_rows = first_per_key(
                repeated_rows, ["doc_id", "own"], xxhash64(to_json("doc"))
            )
            resolved_rows = distinct_rows.selectExpr(
                "doc", "if(own = digest, doc_id, NULL) AS doc_id"
            )
            rows = lookup_join(
                rows, self.repeated, ["doc_id"], "left_anti"
            ).unionByName(resolved_rows)
        return anti_join(rows, materialize(ids_to_drop.select("doc_id"))).select(
            "doc.*"
        )


def _digest(text_col: str) -> Column:
    return unhex(sha2(coalesce(text_col, lit("")), 256))


def deduplicate_texts(docs: DataFrame) -> DeduplicatedTexts:
    """Group identical texts by SHA-256, so that later steps process each group of duplicates as one document.

    Rows with a null id are dropped, and null text is treated as empty. Rows with the same id are one document; if
    their texts differ, the one with the smallest digest is canonical.
    """
    texts = docs.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
    ).dropna()
    digest = _digest("text")
    digests = materialize(texts.select("doc_id", digest.alias("digest")))
    id_stats = digests.groupBy("doc_id").agg(
        F.min("digest").alias("digest"), count("*").alias("rows")
    )
    repeated = materialize(id_stats.where("rows > 1").drop("rows"))
    repeated_ids = None if repeated.isEmpty() else broadcast_if_small(repeated)
    if repeated_ids is not None:
        digests = lookup_join(digests, repeated_ids, ["doc_id"], "left_anti").union(
            repeated
        )
        canonical_texts = (
            lookup_join(texts, repeated_ids, ["doc_id"], "left_semi")
            .groupBy("doc_id")
            .agg(min_by("text", digest))
        )
        texts = lookup_join(texts, repeated_ids, ["doc_id"], "left_anti").union(
            materialize(canonical_texts)
        )

    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("holders")
    )
    group_members = eager_lookup_join(
        digests, digest_stats.where("holders > 1"), ["digest"], "inner"
    )
    duplicates = materialize(
        group_members.where("doc_id != original").select("doc_id", "original")
    )
    hinted_duplicates = broadcast_if_small(duplicates)
    return DeduplicatedTexts(
        texts, hinted_duplicates, hinted_duplicates is not duplicates, repeated_ids
    )
