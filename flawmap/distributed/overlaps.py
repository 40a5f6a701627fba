"""Set overlap and similarity joins that avoid enumerating every pair of sets with a common element.

Both public functions take distinct `(owner, element)` string rows, where `owner` is the id of a set with `element`.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import lookup_join
from flawmap.distributed.scans import count_before, scan

# Target rows per tile (salt bucket) of a join key. An element in more prefixes than this is considered frequent.
_TILE_ROWS = 128
# A set with more elements than this in the frequent part of its prefix would generate too many element pairs.
_MAX_PAIRED_ELEMENTS = 64
_BITMAP_WORDS = 2


def _with_set_size_and_frequency(members: DataFrame) -> DataFrame:
    """Add `set_size` (number of elements per owner) and `popularity` (number of owners per element)."""
    members = materialize(members.toDF("owner", "element"))
    sizes_df = members.groupBy("owner").agg(count("*").alias("set_size"))
    frequencies_df = members.groupBy("element").agg(count("*").alias("popularity"))
    return lookup_join(
        lookup_join(members, sizes_df, ["owner"]), frequencies_df, ["element"]
    )


def link_by_two_shared_elements(members: DataFrame) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as linking all owners that share two elements.

    Two owners and two shared elements form a 4-cycle in the bipartite membership graph. Each cycle is found
    from its highest-degree node, as two paths to the opposite node (Chiba and Nishizeki, "Arboricity and
    Subgraph Listing Algorithms", 1985). A path never visits a node of higher degree than its start, so a very
    large set or very frequent element is not expanded into pairs. Owners that share the same two elements are
    linked to the smallest such owner rather than pairwise.
    """
    owner_node = struct(
        col("set_size").alias("degree"),
        lit(True).alias("owns"),
        col("owner").alias("id"),
    )
    element_node = struct(
        col("popularity").alias("degree"),
        lit(False).alias("owns"),
        col("element").alias("id"),
    )
    edges_df = materialize(
        _with_set_size_and_frequency(members)
        .where("set_size > 1 AND popularity > 1")
        .select(owner_node, element_node)
    )
    edges_df = edges_df.toDF("middle", "end")
    symmetric_edges_df = edges_df.union(edges_df.select("end", "middle"))
    first_hops_df = symmetric_edges_df.where("middle < end").withColumnRenamed(
        "end", "start"
    )
    paths_df = materialize(
        lookup_join(first_hops_df, symmetric_edges_df, ["middle"], "inner")
        .where("end < start")
        .selectExpr(
            "start.owns", "start.id AS start", "middle.id AS middle", "end.id AS end"
        )
    )

    endpoint_columns = ["owns", "start", "end"]
    cycles_df = paths_df.groupBy(*endpoint_columns).agg(
        count("*").alias("ways"), F.min("middle").alias("smallest")
    )
    cycles_df = cycles_df.where("ways > 1")
    element_pair_links_df = lookup_join(
        paths_df.where("NOT owns"), cycles_df, endpoint_columns, "inner"
    ).select("middle", "smallest")
    return (
        cycles_df.where("owns")
        .select("start", "end")
        .union(element_pair_links_df)
        .toDF("a", "b")
    )


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return owner pairs `a < b` with a Jaccard `similarity` of at least `threshold`, and their `shared_count`.

    Identical sets are deduplicated before the search. Uses prefix filtering: with elements ordered by ascending
    frequency, two similar sets must share a prefix element (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008). Sets are joined on prefix elements, or on element pairs where the first is frequent.
    There are no false negatives, and each candidate's overlap is verified exactly.
    """
    members = materialize(members.toDF("owner", "element"))
    digest = struct(
        count("*").alias("set_size"),
        *(bit_xor(xxhash64("element", lit(seed))) for seed in range(2)),
    )
    digests_df = materialize(
        members.groupBy("owner")
        .agg(digest.alias("digest"))
        .where(col("digest.set_size") >= min_size)
    )
    representatives_df = materialize(
        digests_df.groupBy("digest").agg(
            F.min("owner").alias("first"), count("*").alias("twins")
        )
    )
    deduplicated_df = lookup_join(
        members,
        representatives_df.select(col("first").alias("owner")),
        ["owner"],
        "left_semi",
    )

    self_pairs_df = representatives_df.where("twins > 1").selectExpr(
        "first AS a", "first AS b", "digest.set_size", "1D"
    )
    representative_pairs_df = _find_similar_distinct_sets(
        deduplicated_df, threshold
    ).union(self_pairs_df)
    owner_mapping_df = lookup_join(digests_df, representatives_df, ["digest"], "inner")
    left_df = lookup_join(
        representative_pairs_df,
        owner_mapping_df.selectExpr("first AS a", "owner AS one"),
        ["a"],
        "inner",
    )
    pairs_df = _tiled_join(
        left_df, owner_mapping_df.selectExpr("first AS b", "owner AS other"), "b", "one"
    )
    return pairs_df.where("a != b OR one < other").selectExpr(
        "least(one, other) AS a",
        "greatest(one, other) AS b",
        "shared_count",
        "similarity",
    )


def _tiled_join(
    left_df: DataFrame, right_df: DataFrame, key: str, salt_column: str
) -> DataFrame:
    """Run a salted inner join for keys that may have many rows on both sides.

    Adaptive query execution splits partitions by input size, which does not reflect many-to-many output size. Each
    key's left rows are therefore hashed into tiles by `salt_column`, and its right rows are replicated to every tile.
    """
    left_df = materialize(left_df)
    tile_counts_df = left_df.groupBy(key).agg(
        ceil(count("*") / _TILE_ROWS).alias("tiles")
    )
    salted_df = lookup_join(left_df, tile_counts_df, [key], "inner").withColumn(
        "tile", pmod(xxhash64(salt_column), "tiles")
    )
    replicated_df = lookup_join(right_df, tile_counts_df, [key], "inner").withColumn(
        "tile", expr("explode(sequence(0L, tiles - 1))")
    )
    return salted_df.drop("tiles").join(replicated_df.drop("tiles"), [key, "tile"])


def _generate_join_keys(
    shared: DataFrame, prefixes_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each `owner`'s join keys, with an upper bound on `overlap` and a `probes` flag per `key`.

    Similar sets always share a key that at least one of them probes. If two sets must share two elements, the second
    is at most one position past the prefix. A frequent element is therefore probed only in pairs with each later
    element; it is probed alone only by sets that are too small or too large for pairing.
    """
    frequent_flags_df = prefixes_df.groupBy("element").agg(
        (count("*") > _TILE_ROWS).alias("popular")
    )
    single_keys_df = lookup_join(
        prefixes_df, frequent_flags_df, ["element"], "inner"
    ).withColumn("key", xxhash64("element"))
    pairable_df = single_keys_df.where(
        col("popular") & ~_meets_ratio(lit(1), threshold, col("set_size"))
    )
    remaining_prefix_length = F.max("left") - ceil(
        F.max("set_size") * threshold.numerator / threshold.denominator
    )
    paired_flags_df = pairable_df.groupBy("owner").agg(
        (remaining_prefix_length < _MAX_PAIRED_ELEMENTS).alias("paired")
    )
    single_keys_df = materialize(
        lookup_join(single_keys_df, paired_flags_df, ["owner"]).withColumn(
            "probes", expr("NOT (popular AND paired <=> true)")
        )
    )

    extended_prefixes_df = shared.where(
        _meets_ratio(col("left") + 1, threshold, col("set_size"))
    )
    second_elements_df = extended_prefixes_df.selectExpr(
        "owner", "element AS second", "left + 1 AS overlap"
    )
    element_pairs_df = lookup_join(
        single_keys_df.where("NOT probes"), second_elements_df, ["owner"], "inner"
    ).where("overlap <= left")
    return single_keys_df.selectExpr("owner", "key", "left AS overlap", "probes").union(
        element_pairs_df.selectExpr("owner", "xxhash64(key, second)", "overlap", "true")
    )


def _build_bitmaps(shared: DataFrame) -> DataFrame:
    """Return each `member` with a hashed `bitmap` of its shared elements and their `count`. Bits may collide."""
    bit_index = pmod(xxhash64("element"), lit(64 * _BITMAP_WORDS)).cast("int")
    word_aggs = [
        expr(f"bit_or(if(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0))")
        for word in range(_BITMAP_WORDS)
    ]
    grouped = shared.withColumn("bit", bit_index).groupBy(
        "owner", struct("set_size", "owner").alias("member")
    )
    return grouped.agg(array(*word_aggs).alias("bitmap"), count("*").alias("count"))


def _find_similar_distinct_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    ranked_df = scan(
        _with_set_size_and_frequency(members),
        ["owner"],
        ["popularity", "element"],
        rarer=count_before(),
    )
    shared = materialize(
        ranked_df.where("popularity > 1").withColumn("left", expr("set_size - rarer"))
    )
    prefixes_df = shared.where(_meets_ratio(col("left"), threshold, col("set_size")))
    min_sizes_df = prefixes_df.groupBy("element").agg(
        F.min("set_size").alias("smallest")
    )
    # Positional filter: the overlap of two sets is limited to their rarest shared element and the elements after it.
    can_meet_threshold = _meets_ratio(
        col("left"), threshold / (1 + threshold), col("set_size") + col("smallest")
    )
    prefixes_df = materialize(
        lookup_join(prefixes_df, min_sizes_df, ["element"], "inner").where(
            can_meet_threshold
        )
    )
    keys_df = lookup_join(
        _generate_join_keys(shared, prefixes_df, threshold),
        _build_bitmaps(shared),
        ["owner"],
        "inner",
    )
    keys_df = materialize(
        keys_df.select(
            "key", struct("member", "overlap", "probes", "bitmap", "count").alias("one")
        )
    )

    def meets_threshold(overlap: Column) -> Column:
        return _meets_ratio(
            overlap, threshold, col("small.set_size") + col("large.set_size") - overlap
        )

    def overlap_upper_bound(side: str, other_side: str) -> Column:
        missing_bits_sql = " + ".join(
            f"bit_count({side}.bitmap[{n}] & ~{other_side}.bitmap[{n}])"
            for n in range(_BITMAP_WORDS)
        )
        return expr(f"least({side}.overlap, {side}.count - ({missing_bits_sql}))")

    candidates_df = (
        _tiled_join(
            keys_df.where("one.probes"),
            keys_df.withColumnRenamed("one", "other"),
            "key",
            "one.member",
        )
        .where("one.member.owner < other.member.owner OR NOT other.probes")
        .selectExpr(
            "*",
            "least(one.member, other.member) AS small",
            "greatest(one.member, other.member) AS large",
        )
        .where(
            meets_threshold(
                least(
                    overlap_upper_bound("one", "other"),
                    overlap_upper_bound("other", "one"),
                )
            )
        )
        .select("small", "large")
        .distinct()
    )
    memberships_df = shared.select("owner", "element")
    small_set_elements_df = lookup_join(
        candidates_df.withColumn("owner", col("small.owner")),
        memberships_df,
        ["owner"],
        "inner",
    )
    intersection_df = lookup_join(
        small_set_elements_df.withColumn("owner", col("large.owner")),
        memberships_df,
        ["owner", "element"],
        "left_semi",
    )
    return (
        intersection_df.groupBy("small", "large")
        .agg(count("*").alias("shared_count"))
        .where(meets_threshold(col("shared_count")))
        .selectExpr(
            "small.owner AS a",
            "large.owner AS b",
            "shared_count",
            "shared_count / (small.set_size + large.set_size - shared_count) AS similarity",
        )
    )


def _meets_ratio(part: Column, ratio: Fraction, total: Column) -> Column:
    """Evaluate `part >= ratio * total` in integer arithmetic, so that pairs exactly at the threshold are kept."""
    return part * ratio.denominator >= total * ratio.numerator
