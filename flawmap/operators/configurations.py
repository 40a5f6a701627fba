"""Evaluating full CVE configurations, including AND, child nodes and negation, against repositories.

Every node has one *match list*: list 0 belongs to the top-level node, and list n to its nth child. The set of
repositories that satisfy a condition is encoded as a bitmask (see `exposure`), so AND, OR and NOT are bitwise
operations that evaluate many repositories at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    col,
    concat,
    count,
    expr,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from flawmap.columns import PRODUCT_COLUMNS
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.intervals import into_blocks
from flawmap.distributed.rows import with_columns_evaluated_once
from flawmap.functions import cpe
from flawmap.functions.arrays import length, empty_if_null
from flawmap.functions.matches import parse_match, range_columns
from flawmap.operators.exposure import (
    assign_repo_bits,
    find_affected_repos,
    build_repo_masks,
)
from flawmap.operators.ranges import with_span

_MATCH_LIST_KEY = ["cve_id", "node_pos", "list_pos"]


def evaluate_configurations(
    configurations: DataFrame, packages: DataFrame
) -> DataFrame:
    """For each CVE, count the repositories that satisfy at least one of its top-level `nodes`.

    `missed_count` is how many of those would be missed by checking only the matches directly in top-level OR nodes.
    """
    match_lists = materialize(_explode_match_lists(configurations))
    repo_bits = assign_repo_bits(packages)
    list_masks = materialize(
        _compute_list_masks(match_lists, build_repo_masks(packages, repo_bits))
    )

    # Evaluate each node tree only for the bitmask words in which one of its matches is satisfied, but at least once.
    matched_words = list_masks.select("cve_id", "word").distinct()
    lists_by_word = (
        match_lists.drop("list")
        .join(matched_words, "cve_id", "left")
        .join(list_masks, [*_MATCH_LIST_KEY, "word"], "left")
    )
    word_masks = (
        _compute_node_masks(lists_by_word.repartition("cve_id"))
        .groupBy("cve_id", "word")
        .agg(
            expr("bit_or(holds) AS exposed"),
            expr("bit_or(holds) & ~bit_or(revealed) AS missed"),
        )
    )
    mask_summaries = word_masks.groupBy("cve_id").agg(
        _summarise_mask("exposed"), _summarise_mask("missed")
    )
    total_repo_count = repo_bits.agg(count("*")).scalar()

    def count_repos(summary: Column) -> Column:
        return when(
            summary["by_default"], total_repo_count - summary["exceptions"]
        ).otherwise(summary["exceptions"])

    return mask_summaries.select(
        "cve_id",
        count_repos(col("exposed")).alias("repo_count"),
        count_repos(col("missed")).alias("missed_count"),
    )


def _explode_match_lists(configurations: DataFrame) -> DataFrame:
    """Return one row per match list, with the operator and negation flags of its node and its top-level node.

    A CVE without nodes gets one empty node, which always evaluates to false.
    """
    nodes = configurations.select(
        "cve_id", posexplode_outer("nodes").alias("node_pos", "top")
    )
    top_node = struct("top.node_operator", "top.negate", "top.cpe_match")
    node_and_children = posexplode(
        concat(array(top_node), empty_if_null("top.children"))
    ).alias("list_pos", "own")
    return nodes.select(
        "cve_id", "node_pos", "top.node_operator", "top.negate", node_and_children
    ).select(
        *_MATCH_LIST_KEY,
        expr("node_operator <=> 'AND' AS top_is_and"),
        expr("node_operator <=> 'OR' AS top_is_or"),
        expr("negate <=> true AS top_negated"),
        expr("own.node_operator <=> 'AND' AS is_and"),
        expr("own.negate <=> true AS negated"),
        length("own.cpe_match").alias("list_size"),
        col("own.cpe_match").alias("list"),
    )


def _compute_list_masks(match_lists: DataFrame, release_masks: DataFrame) -> DataFrame:
    """Aggregate the repository masks of the matches per match list and bitmask word.

    `holding` counts the matches satisfied by any repository in the word. `some` and `every` are the bitwise OR and
    AND of their masks.
    """
    match = col("match")
    raw_matches = match_lists.select(
        *_MATCH_LIST_KEY, posexplode("list").alias("match_pos", "raw")
    )
    valid_matches = with_columns_evaluated_once(
        raw_matches, match=parse_match(col("raw"))
    ).where(cpe.is_well_formed(match["fields"]))
    ranges = valid_matches.select(
        *_MATCH_LIST_KEY,
        "match_pos",
        *cpe.select_fields(match["fields"], PRODUCT_COLUMNS),
        *range_columns(match),
    )
    spans = with_span(ranges).select(
        *PRODUCT_COLUMNS, "opens", "closes", *_MATCH_LIST_KEY, "match_pos"
    )
    return (
        find_affected_repos(*into_blocks(release_masks, spans, PRODUCT_COLUMNS))
        .groupBy(*_MATCH_LIST_KEY, "word", "match_pos")
        .agg(bit_or("mask").alias("mask"))
        .groupBy(*_MATCH_LIST_KEY, "word")
        .agg(
            count("*").alias("holding"),
            bit_or("mask").alias("some"),
            bit_and("mask").alias("every"),
        )
    )


def _compute_node_masks(lists_by_word: DataFrame) -> DataFrame:
    """Compute two repository masks per top-level node and bitmask word.

    `holds` marks the repositories that satisfy the node, and `revealed` those found by its direct OR matches alone.
    """
    list_mask_sql = "coalesce(CASE WHEN NOT is_and THEN some WHEN holding = list_size THEN every END, 0)"
    operand_sql = "CASE WHEN list_pos > 0 THEN if(negated, ~of_list, of_list) WHEN list_size > 0 THEN of_list END"
    return (
        lists_by_word.withColumn("of_list", expr(list_mask_sql))
        .withColumn("operand", expr(operand_sql))
        .groupBy("cve_id", "word", "node_pos", "top_is_and", "top_negated")
        .agg(
            expr(
                "coalesce(if(top_is_and, bit_and(operand), bit_or(operand)), 0) AS combined"
            ),
            expr("bit_or(if(top_is_or AND list_pos = 0, of_list, 0)) AS revealed"),
        )
        .selectExpr(
            "cve_id",
            "word",
            "if(top_negated, ~combined, combined) AS holds",
            "revealed",
        )
    )


def _summarise_mask(column_name: str) -> Column:
    """Aggregate a mask column into its default value and the number of repositories that differ from it.

    The default is the sign bit, which holds the result for a repository without packages. Repositories in words
    that were not evaluated all have that default.
    """
    mask = col(column_name)
    non_default_count = bit_count(when(mask < 0, bitwise_not(mask)).otherwise(mask))
    return struct(
        bool_or(mask < 0).alias("by_default"),
        F.sum(non_default_count).alias("exceptions"),
    ).alias(column_name)
