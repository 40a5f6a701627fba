"""MinHash fingerprints and near-duplicate detection with locality-sensitive hashing (LSH).

A fingerprint holds the minimum hash of a text's shingles under each of several universal hash functions. Two
fingerprints match in a slot with a probability equal to the Jaccard similarity of their texts (Broder, "On the
Resemblance and Containment of Documents", 1997). Shingles are defined as in `flawmap.llm.jaccard`.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    count,
    explode,
    length,
    lit,
    sequence,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from flawmap.distributed.broadcasts import broadcast_if_small, eager_lookup_join
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import lookup_join
from flawmap.functions.arrays import bind_once
from flawmap.llm.documents import deduplicate_texts
from flawmap.llm.jaccard import label_components, build_prefix_neighbourhoods
from flawmap.llm.neighbourhoods import (
    Neighbourhoods,
    Similarity,
    aggregate_memberships,
    select_member_texts,
    tile_count,
)
from flawmap.llm.ragged import sizes_to_offsets, rows_to_binary, splitmix64
from flawmap.llm.tasks import ColumnBatch, map_slices
from flawmap.llm.words import shingle_sets

_SLOT_DTYPE = np.dtype(">u4")
# Shuffling and reading one member's text costs about as much as this many signature comparisons.
_SIGNATURES_PER_TEXT = 8192


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with `bands * band_slots` slots. Texts that match in all slots of any band are candidate pairs.

    The defaults give 98.5% recall for pairs with a similarity of 0.8, and 99.9% at 0.85.
    """

    similarity: Similarity = Similarity()
    bands: int = 18
    band_slots: int = 7
    seed: int = 0

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's signature and shingle set size. An empty set has the maximum value in every slot.

        The hash functions are `(a * x + b) >> 32` on 32-bit keys, which are strongly universal (Dietzfelbinger, 1996).
        """
        num_slots = self.bands * self.band_slots
        coefficients = splitmix64(
            splitmix64(np.arange(1, 2 * num_slots + 1, dtype=np.uint64)) + self.seed
        ).reshape(num_slots, 2)
        shingles, offsets = shingle_sets(texts, self.similarity.shingle_words)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        keys = shingles >> 32
        hashes = np.empty_like(shingles)
        min_hashes = np.empty((num_slots, len(starts)), np.uint64)
        for slot, (multiplier, increment) in zip(min_hashes, coefficients):
            np.multiply(keys, multiplier, out=hashes)
            hashes += increment
            np.minimum.reduceat(hashes, starts, out=slot)
        signatures = np.full(
            (len(sizes), num_slots), np.iinfo(_SLOT_DTYPE).max, _SLOT_DTYPE
        )
        signatures[sizes > 0] = min_hashes.T >> 32
        return signatures, sizes

    def hash_bands(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature. Slots are salted with their index, so bands never share hash inputs."""
        salted = signatures | np.arange(signatures.shape[1], dtype=np.uint64) << 32
        return (
            splitmix64(salted)
            .reshape(-1, self.bands, self.band_slots)
            .sum(axis=2)
            .view(np.int64)
        )


def compute_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    keep_cols: Sequence[str] = ("doc_id",),
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return `keep_cols` and a binary `fingerprint` of the full `text` for every row, without a shuffle.

    Pass `columns` to map other text columns to their output column names instead. Identical texts have identical
    fingerprints, as do all texts without words, including null. Null ids and duplicate rows pass through unchanged,
    other columns are ignored, and empty input returns no rows.
    """
    columns = dict(columns or {"text": "fingerprint"})

    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        texts = (
            pa.concat_arrays([batch[name] for name in columns])
            .fill_null("")
            .dictionary_encode()
        )
        signatures = minhash.sign(texts.dictionary)[0][texts.indices.to_numpy()]
        fingerprint_cols = zip(
            columns.values(), map(rows_to_binary, np.split(signatures, len(columns)))
        )
        yield {name: batch[name] for name in keep_cols} | dict(fingerprint_cols)

    fields = [f"`{name}` {dtype}" for name, dtype in docs.select(*keep_cols).dtypes]
    fields += [f"`{name}` binary" for name in columns.values()]
    return map_slices(
        docs.select(*dict.fromkeys([*keep_cols, *columns])),
        fingerprint_batch,
        ", ".join(fields),
    )


def estimate_jaccard(a: Column | str, b: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching slots in two fingerprints."""

    def split_slots(signature: Column) -> Column:
        starts = sequence(lit(1), length(signature), lit(_SLOT_DTYPE.itemsize))
        return transform(
            starts, lambda start: substring(signature, start, _SLOT_DTYPE.itemsize)
        )

    matches = zip_with(
        bind_once(a, split_slots), bind_once(b, split_slots), lambda x, y: x == y
    )
    return array_size(array_remove(matches, False)) * _SLOT_DTYPE.itemsize / length(a)


def cluster_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `class_id`, the smallest id in its near-duplicate cluster.

    Documents are bucketed by LSH band, and all buckets with the same smallest id form one neighbourhood. Two members
    are linked if their exact Jaccard similarity meets the threshold. Every such link is found regardless of
    neighbourhood size, so the clusters do not depend on how the work is partitioned.

    Texts without words form singleton clusters, and long texts are not truncated. Rows with a null id are dropped,
    duplicate rows count as one document, other columns are ignored, and empty input returns no rows.
    """

    def compute_band_hashes(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        signatures, sizes = minhash.sign(batch["text"])
        hashes = minhash.hash_bands(signatures[sizes > 0]).ravel()
        bands = pa.ListArray.from_arrays(
            sizes_to_offsets((sizes > 0) * minhash.bands), hashes
        )
        yield {"doc_id": batch["doc_id"], "size": sizes, "bands": bands}

    deduped = deduplicate_texts(docs)
    doc_bands = materialize(
        map_slices(
            deduped.texts,
            compute_band_hashes,
            "doc_id bigint, size bigint, bands array<bigint>",
        )
    )
    original_bands = deduped.of_originals(doc_bands)
    postings = original_bands.select("doc_id", "size", explode("bands").alias("band"))
    buckets = postings.groupBy("band").agg(
        F.min("doc_id").alias("leader"), count("*").alias("holders")
    )
    members = aggregate_memberships(
        eager_lookup_join(
            postings, buckets.where("holders > 1").drop("holders"), ["band"], "inner"
        )
    )

    texts = select_member_texts(deduped.texts, members)
    neighbourhoods = Neighbourhoods(
        _split_large_neighbourhoods(members, texts, minhash.similarity),
        texts,
        minhash.similarity,
    )
    clusters = label_components(
        deduped,
        original_bands.select("doc_id", "size"),
        neighbourhoods.spanning_links(),
    )
    return clusters.withColumnRenamed("component_id", "class_id")


def _split_large_neighbourhoods(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Split large neighbourhoods by their members' rarest shingles where that lowers the estimated cost.

    Such skew can come from a common passage. Similar members always share at least one partition and no outside
    documents are added, so the set of links is unchanged.
    """
    cost = (count("*") * (1 + count("*") / _SIGNATURES_PER_TEXT)).alias("work")
    oversized = materialize(
        members.groupBy("leader")
        .agg(tile_count(similarity).alias("tiles"), cost)
        .where("tiles > 1")
    )
    if oversized.isEmpty():
        return members
    oversized_members = materialize(
        lookup_join(
            members, broadcast_if_small(oversized), ["leader"], "left_semi"
        ).select("doc_id", "leader")
    )
    member_texts = lookup_join(
        texts,
        broadcast_if_small(oversized_members.select("doc_id")),
        ["doc_id"],
        "left_semi",
    )
    partitions = build_prefix_neighbourhoods(member_texts, similarity)[
        1
    ].withColumnRenamed("leader", "part")
    split_members = materialize(
        lookup_join(partitions, oversized_members, ["doc_id"], "inner")
    )

    negated_costs = (
        split_members.groupBy("leader", "part").agg(cost).selectExpr("leader", "-work")
    )
    savings = (
        oversized.select("leader", "work")
        .union(negated_costs)
        .groupBy("leader")
        .agg(F.sum("work").alias("saved"))
    )
    leaders_to_split = broadcast_if_small(
        materialize(savings.where("saved > 0").select("leader"))
    )
    rekeyed = lookup_join(
        split_members, leaders_to_split, ["leader"], "left_semi"
    ).withColumn("leader", xxhash64("leader", "part"))
    return lookup_join(members, leaders_to_split, ["leader"], "left_anti").unionByName(
        rekeyed.drop("part")
    )
