"""Mixing sources to target weights by repeating and leaving out whole documents. Only built-in functions are used.

A source's target gives all its documents the same fractional number of copies. Pivotal rounding (Deville and
Tillé, "Unequal Probability Sampling Without Replacement Through a Splitting Method", 1998) makes these whole: two
documents pass words between them, at random and without bias, until one is settled, and the other meets the next.
The words of a source are preserved at every step. Small groups are rounded side by side, and the one document that
each leaves open moves up a reduction tree.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from flawmap.distributed.broadcasts import eager_lookup_join
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import (
    with_columns_evaluated_once,
    lookup_join,
    union_by_name,
)
from flawmap.distributed.scans import count_before, scan, sum_before
from flawmap.llm.documents import row_key, join_decisions

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SOURCE_COLUMNS = ["source", "source_size", "target", "whole"]


def weights_by_name(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """A weight for `plan_mix`: that of the source's name, or `others`."""
    named = create_map(
        *map(
            lit,
            chain.from_iterable(
                (name, float(value)) for name, value in weights.items()
            ),
        )
    )
    return coalesce(
        named.cast("map<string, double>")[col("source")], lit(float(others))
    )


def round_robin_weights(cycle: Sequence[float]) -> Column:
    """A weight for `plan_mix`: the sources, by code point with null last, take the values of `cycle` over and over."""
    return lit([float(value) for value in cycle])[col("source_rank") % len(cycle)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Per row: `doc_id`, `size` in words, `source_size`, the source's `target`, words `taken`, `source` and `copies`.

    The sources share `scale` times all words by `weight`, an expression over `source`, `source_rank` and
    `source_size`. No target exceeds `max_copies` times its source, and the excess is shared among the others. A
    source's taken words miss its target by half a document at most: every document is rounded without bias, but for
    the last one open, which goes to the nearer side. The result depends on `seed`, not on the partitioning.

    Null and empty texts have size 0 and no copies; long ones are counted whole. Null is a source and an id like any.
    Repeated rows each count and are rounded together, like one document of their joint size. Other columns are ignored,
    and an empty table gives no rows.
    """
    sized = materialize(_compute_document_sizes(docs))
    units = _round_copy_counts(sized, weight, scale, max_copies, seed, fan_in)
    each_row = eager_lookup_join(sized.select("row_key"), units, ["row_key"])
    taken = "copies * size AS taken"
    return each_row.selectExpr(
        "row_key.doc_id", "size", "source_size", "target", taken, "source", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """The mix itself: each row of `docs`, with all its columns, as many times as `plan_mix` says."""
    chosen = _round_copy_counts(
        _compute_document_sizes(docs), weight, scale, max_copies, seed, fan_in
    ).where("copies > 0")
    decided = join_decisions(
        docs, row_key("source", "text"), chosen.select("row_key", "copies"), "inner"
    )
    return decided.select("doc", explode(sequence(lit(1), "copies"))).select("doc.*")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Each row's `row_key`, its `size`, and a `source_key` that is never null and sorts the null source last."""
    source_key = struct(col("source").isNull().alias("is_null"), "source")
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("bigint")
    return docs.select(
        row_key("source", "text"), source_key.alias("source_key"), size.alias("size")
    )


def _with_targets(
    sources: DataFrame, weight: Column, scale: float, max_copies: int
) -> DataFrame:
    """Add each source's `target`, the lesser of its cap and its weight times a level common to all.

    Sources reach their caps in the order of cap per weight. Capping those before any one of them, and sharing the
    rest by weight, underestimates the level unless they are the right ones, so the level is the largest such estimate.
    """
    ranked = scan(sources, [], ["source_key"], source_rank=count_before())
    usable_weight = greatest(weight.cast("double"), lit(0.0))
    weighed = materialize(
        ranked.withColumns(
            {"weight": usable_weight, "cap": col("source_size") * max_copies}
        )
    )
    all_words, all_weight = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    filling = weighed.where("weight > 0").withColumn(
        "full_at", col("cap") / col("weight")
    )
    filling = scan(
        filling,
        [],
        ["full_at", "source_rank"],
        capped=sum_before("cap"),
        spent=sum_before("weight"),
    )
    estimate = try_divide(
        scale * (all_words or 0) - col("capped"), (all_weight or 0) - col("spent")
    )
    level = filling.agg(F.max(estimate)).first()[0] or 0.0
    return weighed.withColumn(
        "target", F.least(col("cap").cast("double"), col("weight") * level)
    )


def _round_copy_counts(
    sized: DataFrame,
    weight: Column,
    scale: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """The `copies` of each distinct row."""
    if scale < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("a mix needs scale >= 0, max_copies >= 1 and fan_in >= 2")
    units = materialize(
        sized.groupBy("row_key", "source_key", "size").agg(count("*").alias("rows"))
    )
    sources = units.groupBy("source_key").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        ceil(count("*") / fan_in).alias("leaves"),
    )
    sources = _with_targets(
        sources.withColumn("source", col("source_key.source")),
        weight,
        scale,
        max_copies,
    )

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    words = col("size") * col("rows")
    draw = xxhash64(lit(seed), "row_key")
    fields = [
        draw.alias("draw"),
        "row_key",
        "size",
        words.alias("words"),
        (rate % 1 * words).alias("mass"),
    ]
    still_open = lookup_join(units, sources, ["source_key"], "inner").select(
        *_SOURCE_COLUMNS[:-1],
        floor(rate).alias("whole"),
        pmod(draw, "leaves").alias("node"),
        struct(*fields).alias("unit"),
    )

    settled = []
    nodes = sources.agg(F.max("leaves")).first()[0] or 1
    while nodes:
        decided, still_open = _round_tree_level(still_open, len(settled), fan_in)
        settled.append(decided)
        nodes = 0 if nodes == 1 else -(-nodes // fan_in)
    settled.append(
        still_open.select(
            *_SOURCE_COLUMNS,
            "unit",
            (col("unit.mass") * 2 > col("unit.words")).alias("up"),
        )
    )
    copies = when(
        col("unit.size") > 0, col("whole") + col("up").cast("bigint")
    ).otherwise(0)
    return union_by_name(*settled).select(
        *_SOURCE_COLUMNS, "unit.row_key", "unit.size", copies.alias("copies")
    )


def _round_tree_level(
    still_open: DataFrame, height: int, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """One level of the tree: the units that it rounds `up` or down, and the one that each node hands to its parent.

    A unit's `mass` is the part of its `words` that it is expected to add.
    """

    def pivot(state: Column, newcomer: Column) -> Column:
        holder = state["open"]
        mass = holder["mass"] + newcomer["mass"]
        most = F.least(holder["words"], mass)
        least = mass - F.least(newcomer["words"], mass)
        coin = pmod(xxhash64(newcomer["draw"], lit(height)), lit(1 << 40)) / (1 << 40)

        def pour(into: Column, out_of: Column) -> Column:
            is_full = mass >= into["words"]
            overflow = out_of.withField("mass", mass - into["words"])
            rest = when(is_full, overflow).otherwise(into.withField("mass", mass))
            raised = when(
                is_full, array_append(state["raised"], into["seat"])
            ).otherwise(state["raised"])
            return struct(rest.alias("open"), raised.alias("raised"))

        holder_gains = coin * (most - least) < holder["mass"] - least
        return when(holder_gains, pour(holder, newcomer)).otherwise(
            pour(newcomer, holder)
        )

    def seated(unit: Column, seat: Column) -> Column:
        return struct(
            seat.alias("seat"),
            *(unit[name].alias(name) for name in ("draw", "words", "mass")),
        )

    players = transform("units", seated)
    opening = struct(
        players[0].alias("open"), array().cast("array<int>").alias("raised")
    )
    outcome = aggregate(F.slice(players, 2, F.size("units")), opening, pivot)
    nodes = still_open.groupBy(*_SOURCE_COLUMNS, "node").agg(
        sort_array(collect_list("unit")).alias("units")
    )
    nodes = materialize(with_columns_evaluated_once(nodes, outcome=outcome))

    each_unit = nodes.select(
        *_SOURCE_COLUMNS, "outcome", posexplode("units").alias("seat", "unit")
    )
    up = array_contains("outcome.raised", col("seat"))
    residual = col("units")[col("outcome.open.seat")].withField(
        "mass", col("outcome.open.mass")
    )
    return (
        each_unit.where("seat != outcome.open.seat").select(
            *_SOURCE_COLUMNS, "unit", up.alias("up")
        ),
        nodes.select(
            *_SOURCE_COLUMNS,
            floor(col("node") / fan_in).alias("node"),
            residual.alias("unit"),
        ),
    )
