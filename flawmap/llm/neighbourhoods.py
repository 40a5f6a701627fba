"""Exact Jaccard comparison within candidate groups of any size.

A *neighbourhood* is a group of potentially similar documents, keyed by `leader`. One that exceeds the per-task
limits is split into *tiles*. A *cell* compares the texts within one tile or between two tiles, using
`signature_trees`. For pairs of tiles, `forests` first selects the candidate documents without reading their texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from flawmap.distributed.broadcasts import (
    broadcast_if_small,
    eager_lookup_join,
    split_by_possible_match,
)
from flawmap.distributed.checkpoints import materialize, materialize_and_count
from flawmap.distributed.graphs import find_component_roots
from flawmap.distributed.rows import lookup_join
from flawmap.llm import forests
from flawmap.llm.documents import compress_texts, decompress
from flawmap.llm.forests import LEFT, RIGHT
from flawmap.llm.signature_trees import (
    Components,
    build_tree,
    make_leaves,
    find_similar_leaves,
)
from flawmap.llm.tasks import ColumnBatch, split_by_keys, map_groups, split_by_bytes
from flawmap.llm.words import shingle_sets

_CELL_COLUMNS = ["leader", "left_tile", "right_tile"]
_LINK_COLUMNS = ["a", "b", "jaccard"]
_COMPARISON_SCHEMA = f"a bigint, b bigint, jaccard double, leader bigint, doc_id bigint, size bigint, {forests.SIGNATURE_SCHEMA}"

# One in this many documents is replicated to a second tile, which connects the tiles of a near-duplicate group.
_VISITOR_ODDS = 16


@dataclass(frozen=True)
class Similarity:
    """Settings for the similarity join.

    Two texts are linked if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`.
    `tile_documents` is the approximate maximum number of documents per tile and does not affect the result.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    tile_documents: int = 256

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(1_000_000)
        )
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.tile_documents < 2
        ):
            raise ValueError(f"no join can use {self}")


def tile_count(similarity: Similarity) -> Column:
    """Build an aggregate expression for the number of tiles a group needs, given each document's shingle set `size`."""
    return ceil(
        greatest(
            count("*") / similarity.tile_documents,
            F.sum("size") / forests.TILE_SHINGLES,
        )
    )


def aggregate_memberships(postings: DataFrame) -> DataFrame:
    """Aggregate postings into `(leader, doc_id, size, reasons)`, where `reasons` is the member's posting count."""
    return materialize(
        postings.groupBy("leader", "doc_id", "size").agg(count("*").alias("reasons"))
    )


def select_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the compressed, materialized `(doc_id, text)` rows of the documents in `members`.

    If there are too many ids to broadcast, texts are prefiltered to possible matches and compressed before the shuffle.
    """
    ids = materialize(members.select("doc_id").distinct())
    if (broadcast_ids := broadcast_if_small(ids)) is not ids:
        return materialize(
            compress_texts(lookup_join(texts, broadcast_ids, ["doc_id"], "left_semi"))
        )
    return materialize(
        lookup_join(
            compress_texts(split_by_possible_match(texts, ids)[0]),
            ids,
            ["doc_id"],
            "left_semi",
        )
    )


class Neighbourhoods:
    """Compares the `members` from `aggregate_memberships`, using the `texts` from `select_member_texts`.

    The member with the most postings (`reasons`) is the *hub* of its neighbourhood.
    """

    def __init__(
        self, members: DataFrame, texts: DataFrame, similarity: Similarity
    ) -> None:
        self._similarity, self._texts = similarity, texts
        group_stats = members.groupBy("leader").agg(
            tile_count(similarity).alias("tiles"),
            forests.bitmap_word_count().alias("words"),
            max_by("doc_id", struct("reasons", "doc_id")).alias("hub"),
            count("*").alias("members"),
        )
        self._members = eager_lookup_join(
            members,
            group_stats.where("members > 1").drop("members"),
            ["leader"],
            "inner",
        )

    def all_links(self) -> DataFrame:
        """Return every link `a < b` within a neighbourhood, with its `jaccard` similarity.

        The number of links is quadratic in the size of a near-duplicate group.
        """
        links, signatures = self._compare_random_tiles(spanning=False)
        singletons = signatures.withColumns(
            {"component": col("doc_id"), "is_largest": lit(False)}
        )
        return links.union(
            self._compare_across_tiles(singletons, spanning=False)
        ).distinct()

    def spanning_links(self) -> DataFrame:
        """Return pairs `(a, b)` that form the same connected components as `all_links`.

        Each tile is first compared with itself and the hub. This resolves single-tile neighbourhoods and connects
        most of a large near-duplicate group, even if the duplicates are similar only to the original. The remaining
        neighbourhoods are then searched across tiles, only for links between different components.
        """
        links, signatures = self._compare_random_tiles(spanning=True)
        if signatures.isEmpty():
            return links.select("a", "b")

        components = find_component_roots(links.select("a", "b")).toDF(
            "doc_id", "component"
        )
        labelled = lookup_join(signatures, broadcast_if_small(components), ["doc_id"])
        labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
        largest = F.max(struct("count", "component"))["component"].alias("largest")
        component_stats = (
            labelled.groupBy("leader", "component")
            .count()
            .groupBy("leader")
            .agg(largest, count("*").alias("n"))
        )
        unresolved, unresolved_count = materialize_and_count(
            component_stats.where("n > 1").drop("n")
        )
        if not unresolved_count:
            return components.toDF("a", "b")
        unresolved_members = lookup_join(
            labelled, broadcast_if_small(unresolved), ["leader"], "inner"
        )
        cross_tile_links = self._compare_across_tiles(
            unresolved_members.withColumn("is_largest", expr("component = largest")),
            True,
        )
        return components.union(cross_tile_links.select("a", "b")).toDF("a", "b")

    def _compare_random_tiles(self, spanning: bool) -> tuple[DataFrame, DataFrame]:
        """Return the links within hash-partitioned tiles, and the member signatures of multi-tile neighbourhoods."""
        primary_tile = _assign_tile(col("tiles"))
        all_tiles = expr("sequence(0L, tiles - 1)")
        replica_tile = when(
            _assign_tile(lit(_VISITOR_ODDS), salt=1) == 0,
            _assign_tile(col("tiles"), salt=2),
        )
        member_tiles = array_distinct(array_compact(array(primary_tile, replica_tile)))
        assigned_tiles = when(col("doc_id") == col("hub"), all_tiles).otherwise(
            member_tiles
        )
        cells = self._members.withColumn(
            "left_tile", explode(assigned_tiles)
        ).withColumns(
            {
                "right_tile": col("left_tile"),
                "side": lit(LEFT | RIGHT),
                "component": col("doc_id"),
            }
        )
        needs_signature = (col("tiles") > 1) & (col("left_tile") == primary_tile)
        results = materialize(
            self._compare(
                cells.withColumn("words", when(needs_signature, col("words"))), spanning
            )
        )
        return results.where("a IS NOT NULL").select(*_LINK_COLUMNS), results.where(
            "a IS NULL"
        ).drop(*_LINK_COLUMNS)

    def _compare_across_tiles(self, signatures: DataFrame, spanning: bool) -> DataFrame:
        cells = forests.find_candidate_cells(
            signatures, self._similarity.threshold, self._similarity.tile_documents
        )
        return self._compare(
            cells.withColumn("words", lit(None).cast("bigint")), spanning
        ).select(*_LINK_COLUMNS)

    def _compare(self, cells: DataFrame, spanning: bool) -> DataFrame:
        """Join `cells` to their texts and compare the documents in each cell.

        Returns the links, plus a signature of `words` bitmap words for each row where `words` is not null.
        """
        assignments = cells.select(
            *_CELL_COLUMNS, "side", "doc_id", "component", "words"
        )
        cell_texts = eager_lookup_join(self._texts, assignments, ["doc_id"], "inner")
        compare_batch = partial(_compare_cells, self._similarity, spanning)
        return map_groups(
            cell_texts,
            _CELL_COLUMNS,
            compare_batch,
            _COMPARISON_SCHEMA,
            ["doc_id", "side"],
        )


def _assign_tile(num_tiles: Column, salt: int = 0) -> Column:
    return pmod(xxhash64("leader", "doc_id", lit(salt)), num_tiles)


def _iter_shingle_sets(
    batch: pa.RecordBatch, shingle_words: int
) -> Iterator[np.ndarray]:
    for chunk in split_by_bytes(batch):
        shingles, offsets = shingle_sets(decompress(chunk["text"]), shingle_words)
        yield from np.split(shingles, offsets[1:-1])


def _compare_cells(
    similarity: Similarity, spanning: bool, batch: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    shingle_iter = _iter_shingle_sets(batch, similarity.shingle_words)
    links = []
    for cell in split_by_keys(batch, _CELL_COLUMNS):
        cell_shingles = [next(shingle_iter) for _ in range(len(cell))]
        ids, first_rows, doc_indices = np.unique(
            cell["doc_id"].to_numpy(), return_index=True, return_inverse=True
        )
        sides = cell["side"].to_numpy()
        left_indices, right_indices = (
            doc_indices[sides & LEFT > 0],
            doc_indices[sides & RIGHT > 0],
        )
        leaves = make_leaves([cell_shingles[row] for row in first_rows])
        left_tree = build_tree([leaves[index] for index in left_indices])
        right_tree = (
            left_tree
            if np.array_equal(left_indices, right_indices)
            else build_tree([leaves[index] for index in right_indices])
        )
        components = (
            Components(cell["component"].to_numpy()[first_rows].tolist())
            if spanning
            else None
        )
        similar_pairs = find_similar_leaves(
            left_tree, right_tree, similarity.threshold, components
        )
        links += [
            (ids[min(a, b)], ids[max(a, b)], jaccard) for a, b, jaccard in similar_pairs
        ]

        if len(bitmap_words := cell["words"].drop_null()):
            signatures = forests.compute_signatures(
                decompress(cell["text"]),
                similarity.shingle_words,
                bitmap_words[0].as_py(),
            )
            signatures |= {
                "leader": cell["leader"],
                "doc_id": cell["doc_id"],
                "size": pa.array(map(len, cell_shingles)),
            }
            yield {
                name: column.filter(cell["words"].is_valid())
                for name, column in signatures.items()
            }
    if links:
        yield dict(zip(_LINK_COLUMNS, map(np.array, zip(*links))))
