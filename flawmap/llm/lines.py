"""Removing boilerplate: the lines that many different sites have in common. Only built-in functions are used.

A line ends at a line feed, and is compared by a 64-bit hash without the ASCII white space around it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import lookup_join
from flawmap.functions.arrays import bind_once, length
from flawmap.llm.documents import row_key, join_decisions

_WHITESPACE_CHARS = " \t\v\f\r"
# An estimate decides by itself only if it is this many standard errors away from the threshold.
_SKETCH_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    sketch_bits: int = 10,
    spare_mirrors: bool = False,
) -> DataFrame:
    """All rows and columns of `docs`, with the lines that occur on `min_sites` or more sites cut out of `text`.

    Every occurrence goes, and a line that one site repeats, however often, stays. So do blank lines. Sites are
    counted by HyperLogLog sketches of `2 ** sketch_bits` registers, and exactly where the estimate is close.

    An article that is mirrored on that many sites has no other lines. With `spare_mirrors`, a text that would be left
    without a word stays whole instead, so that removing duplicates afterwards can keep one copy.

    Null text stays null, a text of nothing but boilerplate becomes empty, and long texts are read whole. Null is
    one site, and a null id is an id like any. Repeated rows are all returned. Other columns pass through, and an
    empty table gives no rows.
    """
    stripped = _strip_boilerplate_lines(docs, min_sites, site, sketch_bits)
    if spare_mirrors:
        stripped = stripped.withColumn(
            "text", expr(r"if(text RLIKE r'\S', text, doc.text)")
        )
    return stripped.select(
        col("doc").withField("text", col("text")).alias("doc")
    ).select("doc.*")


def boilerplate_report(
    docs: DataFrame, min_sites: int = 10, site: str = "source", sketch_bits: int = 10
) -> DataFrame:
    """What `remove_boilerplate` does to each row: `doc_id`, `n_lines`, `removed_lines` and the remaining `text`."""
    return _strip_boilerplate_lines(
        docs.select("doc_id", site, "text"), min_sites, site, sketch_bits
    ).select(
        "doc.doc_id",
        length(split("doc.text", "\n")).cast("bigint").alias("n_lines"),
        length("removed").cast("bigint").alias("removed_lines"),
        "text",
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """The `line` values that occur with `min_sites` or more distinct values of `site`.

    Sketches merge inside each task before the shuffle, so a line on every page costs one small row per task. Only
    lines near the threshold have their sites listed, and those have few.
    """
    margin = 1 + min_sites * _SKETCH_MARGIN_STD_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    spread = materialize(
        lines.groupBy("line")
        .agg(estimate.alias("sites"))
        .where(col("sites") >= min_sites - margin)
    )
    is_certain = col("sites") > min_sites + margin
    doubtful = lookup_join(lines, spread.where(~is_certain), ["line"], "left_semi")
    confirmed = (
        doubtful.groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .where(col("sites") >= min_sites)
    )
    return spread.where(is_certain).union(confirmed).select("line")


def _strip_boilerplate_lines(
    docs: DataFrame, min_sites: int, site: str, sketch_bits: int
) -> DataFrame:
    """Each `doc` with the numbers of its `removed` lines and its new `text`. Texts are shuffled once, whole."""
    key = row_key("text")
    each_line = posexplode(split("text", "\n")).alias("number", "line")
    lines = materialize(
        docs.select(key, xxhash64(site).alias("site"), "text")
        .select("row_key", "site", each_line)
        .withColumn("line", btrim("line", lit(_WHITESPACE_CHARS)))
        .where("line != ''")
        .withColumn("line", xxhash64("line"))
    )
    boilerplate = lookup_join(
        lines,
        find_boilerplate_lines(lines, min_sites, sketch_bits),
        ["line"],
        "left_semi",
    )
    removed = boilerplate.groupBy("row_key").agg(collect_set("number").alias("removed"))

    def without_removed(all_lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(all_lines) - 1), "removed")
        return array_join(transform(kept, lambda number: all_lines[number]), "\n")

    cleaned = when(
        col("removed").isNotNull(), bind_once(split("doc.text", "\n"), without_removed)
    )
    return join_decisions(docs, key, removed, "left").withColumn(
        "text", coalesce(cleaned, "doc.text")
    )
