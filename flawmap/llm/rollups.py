"""Token totals by source, language and tokenizer version, maintained incrementally from a change data feed.

Each *change* has `before` and `after` row images: structs with `source`, `lang` and `text`. `before` is null for
inserts, `after` is null for deletes, and updates have both. Each image becomes a signed delta, so the cost of a batch
is proportional to its changes and the corpus is never scanned.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, make_valid_utf8, struct

from flawmap.distributed.rows import union_by_name
from flawmap.filesystem import HadoopDirectory
from flawmap.llm.tasks import ColumnBatch, map_slices
from flawmap.llm.tokenizing import SharedTokenizer

_ROW_IMAGE_TYPE = "struct<source: string, lang: string, text: string>"
_SIGNS = {"before": -1, "after": 1}
_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_MEASURE_COLUMNS = ["documents", "bytes", "tokens"]
_TOTALS_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _GROUP_COLUMNS),
        *(f"{name} bigint" for name in _MEASURE_COLUMNS),
    ]
)


def row_image() -> Column:
    """Return the current document row as a struct for the `before` or `after` image of a change."""
    return struct("source", "lang", "text").cast(_ROW_IMAGE_TYPE)


def as_inserts(docs: DataFrame) -> DataFrame:
    """Convert each row of `docs` to an insert change record."""
    return docs.select(
        lit(None).cast(_ROW_IMAGE_TYPE).alias("before"), row_image().alias("after")
    )


def as_deletes(docs: DataFrame) -> DataFrame:
    """Convert each row of `docs` to a delete change record."""
    return docs.select(
        row_image().alias("before"), lit(None).cast(_ROW_IMAGE_TYPE).alias("after")
    )


def compute_count_deltas(changes: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Compute signed document, byte and token deltas for each row image. No-op updates are not tokenized."""

    def count_tokens(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        tokens = (
            np.diff(tokenizer.encode(batch["text"])[1]) * batch["documents"].to_numpy()
        )
        yield {
            name: batch[name] for name in ("source", "lang", "documents", "bytes")
        } | {"tokens": tokens}

    signed = [
        struct(lit(sign).alias("documents"), col(side).alias("image"))
        for side, sign in _SIGNS.items()
    ]
    images = (
        changes.where("NOT before <=> after")
        .select(inline(array(*signed)))
        .where("image IS NOT NULL")
        .selectExpr(
            "image.*",
            "documents",
            "documents * coalesce(octet_length(image.text), 0) AS bytes",
        )
        .withColumn("text", make_valid_utf8("text"))
    )
    deltas = map_slices(
        images,
        count_tokens,
        "source string, lang string, documents bigint, bytes bigint, tokens bigint",
    )
    return deltas.withColumn("tokenizer", lit(tokenizer.version))


class TokenRollup:
    """Running totals of `documents`, `bytes` and `tokens`. Requires atomic directory renames and a single writer.

    Null and empty texts count as documents with no tokens, and long texts are not truncated. A null source or language
    forms its own group. Duplicate rows are counted separately, and each needs its own delete. A group is dropped once
    all its documents are deleted. Other columns are ignored, and an empty batch commits the totals unchanged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = HadoopDirectory(spark, path)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(map(int, self._folder.names("batches")))

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return the totals as of the given batch, or the latest batch by default."""
        batch_ids = self.batches()[-1:] if batch_id is None else [batch_id]
        return self._folder.read_parquet(
            [f"batches/{bid}" for bid in batch_ids], _TOTALS_SCHEMA
        )

    def commit(
        self, batch_id: int, changes: DataFrame, *tokenizers: SharedTokenizer
    ) -> bool:
        """Atomically apply a batch for each tokenizer. If it is already committed, do nothing and return False.

        Batch IDs must increase, as they do in `foreachBatch`. A single rename publishes the new totals together with
        the batch ID, so failed or replayed batches are never double-counted. To backfill a new tokenizer version,
        commit the corpus as inserts for that version only.
        """
        committed = self.batches()
        if batch_id in committed:
            return False
        if committed and batch_id < committed[-1]:
            raise ValueError(
                f"batch {batch_id} is older than the committed batch {committed[-1]}"
            )
        combined = union_by_name(
            self.totals(),
            *(compute_count_deltas(changes, tokenizer) for tokenizer in tokenizers),
        )
        totals = combined.groupBy(*_GROUP_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
        )
        staging_dir = f"drafts/{uuid.uuid4().hex}"
        totals.where(
            " OR ".join(f"{name} != 0" for name in _MEASURE_COLUMNS)
        ).write.parquet(self._folder.path(staging_dir))
        self._folder.make("batches")
        self._folder.publish(staging_dir, f"batches/{batch_id}")
        return True
