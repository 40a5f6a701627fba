"""Distributed signature trees that prune neighbourhoods too large for one task before any text is shuffled.

A document's *signature* is a bitmap sized at a few bits per shingle, in which each shingle sets the bit it hashes to.
A bit set in only one of two documents implies a shingle they do not share, so signatures give an upper bound on
overlap and cause no false negatives. Signatures are sorted by content and packed into tiles, the leaves of one tree
per neighbourhood. Each node stores the OR and AND of its descendants' bitmaps and the range of their set sizes. Node
pairs are expanded level by level using joins, and pruned when their overlap bound is too low. Signatures are then
compared within the remaining tile pairs, and only documents that pass this filter go on to exact verification.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
)

from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import lookup_join
from flawmap.distributed.scans import scan, sum_before
from flawmap.llm.ragged import (
    from_binary,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    rows_to_binary,
    to_binary,
    totals,
)
from flawmap.llm.tasks import ColumnBatch, split_by_keys, map_groups
from flawmap.llm.words import shingle_lists

LEFT, RIGHT = 1, 2
TILE_SHINGLES = 1 << 19
SIGNATURE_SCHEMA = "bitmap binary, common binary, rare bigint, outline binary"

# Children per node. A single task compares the tiles under one parent node with those under another.
_FAN_OUT = 32
_BITS_PER_SHINGLE = 6
_MAX_BITMAP_WORDS = 1024
# A shingle is common if it occurs at least once per this many documents in a neighbourhood.
_COMMON_ODDS = 16
# Number of common shingles in a document's sort key. The order affects only pruning, never the results.
_OUTLINE_SHINGLES = 256

_MEMBER = ["doc_id", "size", "component"]
_SUMMARY = """node bigint, smallest bigint, largest bigint, first_component bigint, last_component bigint,
    most_rare bigint, fewest_bits bigint, any_has array<bigint>, all_have array<bigint>"""
_DOUBTFUL = "leader bigint, left_tile bigint, right_tile bigint, side int, doc_id bigint, component bigint"


def bitmap_word_count() -> Column:
    """Return an aggregate expression for a neighbourhood's bitmap width in 64-bit words, based on its mean `size`."""
    return least(ceil(avg("size") * _BITS_PER_SHINGLE / 64), lit(_MAX_BITMAP_WORDS))


def compute_signatures(
    texts: pa.Array, shingle_words: int, bitmap_words: int
) -> dict[str, pa.Array]:
    """Compute signatures for a random subset of a neighbourhood, using the subset to estimate shingle frequencies.

    Rare shingles would saturate every OR, so nodes combine the bitmaps of the `common` shingles and track only a count
    of the `rare` ones. The `outline` is a sort key of common shingles in text order, which orders pages from the same
    template by the values of its variable fields.
    """
    shingles, offsets = shingle_lists(texts, shingle_words)
    text_ids = segment_ids(np.diff(offsets))
    bit_indices = shingles % np.uint64(64 * bitmap_words)
    _, token_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_common = frequencies[token_ids] >= max(2, len(texts) / _COMMON_ODDS)
    common_counts = totals(is_common, offsets)
    outline_sizes = np.minimum(common_counts, _OUTLINE_SHINGLES)
    outline = shingles[is_common][
        concat_ranges(sizes_to_offsets(common_counts)[:-1], outline_sizes)
    ].astype(np.uint8)

    def build_bitmaps(selection: np.ndarray | slice) -> pa.Array:
        bits = np.zeros((len(texts), 64 * bitmap_words), bool)
        bits[text_ids[selection], bit_indices[selection]] = True
        return rows_to_binary(np.packbits(bits, axis=1))

    return {
        "bitmap": build_bitmaps(slice(None)),
        "common": build_bitmaps(is_common),
        "rare": pa.array(np.diff(offsets) - common_counts),
        "outline": to_binary(outline, sizes_to_offsets(outline_sizes)),
    }


def find_candidate_cells(
    signatures: DataFrame, threshold: Fraction, tile_documents: int
) -> DataFrame:
    """For each tile pair, return the documents on each `side` that may link to another `component` on the other side.

    Besides the signature columns, `signatures` must have `leader`, `doc_id`, `size`, `component` and `is_largest`,
    which flags the largest component in the neighbourhood.
    """
    tiles = materialize(pack_tiles(signatures, tile_documents))
    cell_keys = ["leader", "left_parent", "right_parent"]
    endpoints = find_candidate_tile_pairs(tiles, threshold).selectExpr(
        "leader",
        f"left DIV {_FAN_OUT} AS left_parent",
        f"right DIV {_FAN_OUT} AS right_parent",
        "stack(2, left, right, right, NULL) AS (node, partner)",
    )
    adjacency = endpoints.groupBy(*cell_keys, "node").agg(
        collect_list("partner").alias("partners")
    )
    cell_tiles = lookup_join(
        adjacency,
        tiles.select("leader", "node", "members", "bitmaps"),
        ["leader", "node"],
        "inner",
    )
    return map_groups(
        cell_tiles, cell_keys, partial(_compare_tiles, threshold), _DOUBTFUL
    )


def pack_tiles(signatures: DataFrame, tile_documents: int) -> DataFrame:
    """Build the leaf tiles: one row per `leader` and `node`, with packed `members`, `bitmaps` and summary columns."""
    weight = greatest("size", lit(TILE_SHINGLES // tile_documents))
    bucketed = signatures.withColumn("size_class", floor(2 * log2("size")))
    with_offsets = scan(
        bucketed,
        ["leader"],
        ["is_largest", "size_class", "outline", "doc_id"],
        load=sum_before(weight),
    )
    tiled = with_offsets.withColumn("node", expr(f"load DIV {TILE_SHINGLES}")).drop(
        "outline"
    )
    return map_groups(
        tiled,
        ["leader", "node"],
        _pack_tile_batch,
        f"leader bigint, members binary, bitmaps binary, {_SUMMARY}",
    )


def find_candidate_tile_pairs(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(leader, left, right)` for the tile pairs that a dual-tree traversal cannot prune."""
    nodes = tiles.drop("members", "bitmaps")
    levels = []
    max_node_id = tiles.agg(F.max("node")).first()[0]
    while not levels or (max_node_id or 0) >= _FAN_OUT ** len(levels):
        levels.append(materialize(_build_parent_nodes(nodes)))
        nodes = levels[-1].drop("children")

    pairs = nodes.selectExpr("leader", "node AS left", "node AS right")
    for level in reversed(levels):
        for side in ("left", "right"):
            children = level.selectExpr(
                "leader", f"node AS {side}", f"children AS {side}_children"
            )
            pairs = lookup_join(pairs, children, ["leader", side], "inner")
        child_pairs = pairs.withColumn("a", explode("left_children")).withColumn(
            "b", explode("right_children")
        )
        candidates = child_pairs.where("a.node <= b.node").where(_may_link(threshold))
        pairs = candidates.selectExpr("leader", "a.node AS left", "b.node AS right")
    return pairs


def _pack_tile_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    for tile in split_by_keys(batch, ["leader", "node"]):
        members = np.column_stack([tile[name].to_numpy() for name in _MEMBER])
        bitmaps, common_bitmaps = (
            from_binary(tile[name], np.uint64)[0].reshape(len(tile), -1)
            for name in ("bitmap", "common")
        )
        _, sizes, components = members.T
        row = {
            "members": members.tobytes(),
            "bitmaps": bitmaps.tobytes(),
            "smallest": sizes.min(),
            "largest": sizes.max(),
            "first_component": components.min(),
            "last_component": components.max(),
            "most_rare": tile["rare"].to_numpy().max(),
            "fewest_bits": np.bitwise_count(common_bitmaps)
            .sum(axis=1, dtype=np.int64)
            .min(),
            "any_has": np.bitwise_or.reduce(common_bitmaps).view(np.int64),
            "all_have": np.bitwise_and.reduce(bitmaps).view(np.int64),
        }
        yield {name: tile[name][:1] for name in ("leader", "node")} | {
            name: [value] for name, value in row.items()
        }


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    min_aggs = [
        F.min(name).alias(name)
        for name in ("smallest", "first_component", "fewest_bits")
    ]
    max_aggs = [
        F.max(name).alias(name) for name in ("largest", "last_component", "most_rare")
    ]
    bitmap_exprs = [
        f"aggregate(children.{name}, children[0].{name}, (x, y) -> zip_with(x, y, (p, q) -> p {operator} q)) AS {name}"
        for name, operator in (("any_has", "|"), ("all_have", "&"))
    ]
    by_parent = nodes.groupBy("leader", expr(f"node DIV {_FAN_OUT}").alias("parent"))
    parents = by_parent.agg(
        collect_list(struct(*nodes.columns)).alias("children"), *min_aggs, *max_aggs
    )
    return parents.withColumnRenamed("parent", "node").selectExpr("*", *bitmap_exprs)


def _may_link(threshold: Fraction) -> Column:
    """Return whether nodes `a` and `b` may contain a pair that meets `threshold` and is not yet connected."""

    def popcount_sql(bitmap: str, other: str, operator: str) -> str:
        return f"aggregate(zip_with({bitmap}, {other}, (p, q) -> bit_count(p {operator} q)), 0, (x, y) -> x + y)"

    def max_overlap_sql(node: str, other: str) -> str:
        min_exclusive_bits = f"{node}.fewest_bits - {popcount_sql(f'{node}.any_has', f'{other}.any_has', '&')}"
        min_missing_bits = f"greatest({min_exclusive_bits}, {popcount_sql(f'{node}.all_have', f'{other}.any_has', '& ~')})"
        return f"{node}.largest - greatest(0, {min_missing_bits} - {other}.most_rare)"

    max_overlap = f"least({max_overlap_sql('a', 'b')}, {max_overlap_sql('b', 'a')})"
    min_size_sum = "(a.smallest + b.smallest)"
    spans_components = "least(a.first_component, b.first_component) < greatest(a.last_component, b.last_component)"
    numerator, denominator = threshold.as_integer_ratio()
    return expr(
        f"{spans_components} AND {max_overlap} * {numerator + denominator} >= {min_size_sum} * {numerator}"
    )


class _Tile:
    """An unpacked tile. `words` has one row per bitmap word, and `hidden` counts shingles lost to hash collisions."""

    def __init__(self, row: dict) -> None:
        self.doc_id, self.size, self.component = (
            np.frombuffer(row["members"], np.int64).reshape(-1, len(_MEMBER)).T
        )
        self.words = (
            np.frombuffer(row["bitmaps"], np.uint64)
            .reshape(len(self.size), -1)
            .T.copy()
        )
        self.hidden = self.size - np.bitwise_count(self.words).sum(
            axis=0, dtype=np.int64
        )
        self.partners = row["partners"]

    def may_link(self, other: "_Tile", threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of candidate pairs, with this tile's members as rows and `other`'s as columns."""
        max_overlap = np.minimum.outer(self.hidden, other.hidden).astype(np.uint32)
        for self_words, other_words in zip(self.words, other.words):
            max_overlap += np.bitwise_count(self_words[:, None] & other_words)
        numerator, denominator = threshold.as_integer_ratio()
        meets_threshold = (
            max_overlap * np.int64(numerator + denominator)
            >= np.add.outer(self.size, other.size) * numerator
        )
        return meets_threshold & (self.component[:, None] != other.component)


def _compare_tiles(threshold: Fraction, batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    for cell in split_by_keys(batch, ["leader", "left_parent", "right_parent"]):
        tiles = {row["node"]: _Tile(row) for row in cell.to_pylist()}
        for left, right in (
            (node, partner) for node, tile in tiles.items() for partner in tile.partners
        ):
            is_candidate = tiles[left].may_link(tiles[right], threshold)
            for side, node, mask in (
                (LEFT, left, is_candidate.any(axis=1)),
                (RIGHT, right, is_candidate.any(axis=0)),
            ):
                keys = {
                    "leader": cell["leader"][0].as_py(),
                    "left_tile": left,
                    "right_tile": right,
                    "side": side,
                }
                candidates = {
                    "doc_id": tiles[node].doc_id[mask],
                    "component": tiles[node].component[mask],
                }
                yield candidates | {
                    name: np.full(mask.sum(), value) for name, value in keys.items()
                }
