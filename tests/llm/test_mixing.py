from collections import Counter, defaultdict
from dataclasses import dataclass
from fractions import Fraction
from statistics import mean

import pytest
from pyspark.sql.functions import array, lit, spark_partition_id, sqrt, xxhash64

from flawmap.llm.documents import row_key
from flawmap.llm.mixing import (
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from flawmap.llm.queries import source_mix
from tests.llm.corpora import make_doc, make_documents_df, make_edge_case_rows, words_of
from tests.support.results import assert_same_rows, dicts


def assert_near_redistributed_targets(plan):
    """Assert that each source's sampled word count is close to its target.

    Sources get round-robin weights of 5, 2, 1 and share a budget of 1.5x the total word count. Each is capped
    at 2x its own size, with the excess redistributed to the others.
    """
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        words_per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        if not (
            over_cap := {
                source
                for source in sizes.keys() - capped
                if words_per_weight * weights[source] > 2 * sizes[source]
            }
        ):
            break
        capped |= over_cap

    for source, rows in rows_by_source.items():
        target = min(2 * sizes[source], words_per_weight * weights[source])
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
            for row in rows
        )
        id_counts = Counter(row["doc_id"] for row in rows)
        max_unit_size = max(row["size"] * id_counts[row["doc_id"]] for row in rows)
        assert sum(row["taken"] for row in rows) == pytest.approx(
            target, abs=max_unit_size / 2 + 1e-6
        )


def test_edge_case_rows_meet_targets_with_deep_tree_for_any_partitioning(
    spark, strained_spark
):
    sources = ["hot", "hot", "Zed", "é", "", None, "😀", "\uffff"]
    rows = [
        make_doc(n, "word " * (1 + n * n % 900), sources[n % 8]) for n in range(320)
    ]
    rows += [*make_edge_case_rows(), make_doc(5000, "", "wordless")]
    plan = dicts(
        plan_mix(
            make_documents_df(strained_spark, rows),
            round_robin_weights([5, 2, 1]),
            1.5,
            fan_in=4,
        )
    )
    assert_same_rows(
        [(row["doc_id"], row["size"]) for row in plan],
        [(row["doc_id"], len(words_of(row["text"]))) for row in rows],
    )
    assert_near_redistributed_targets(plan)

    docs_df = make_documents_df(spark, rows[::-1], partitions=7)
    copies = {row["doc_id"]: row["copies"] for row in plan}
    mixed_df = mix_sources(docs_df, round_robin_weights([5, 2, 1]), 1.5, fan_in=4)
    assert_same_rows(
        dicts(mixed_df),
        [row for row in dicts(docs_df) for _ in range(copies[row["doc_id"]])],
    )


@dataclass
class SamplingUnit:
    """A document in the reference pivotal sampler.

    `mass` is how many of its `words` it is expected to contribute. `coins` holds one random value per tree level.
    """

    doc_id: int
    draw: int
    coins: list[int]
    words: int
    mass: Fraction


def pivotal_step(current, incoming, level):
    """Transfer the maximum mass between two units in a random, unbiased direction and return the undecided unit."""
    gain = min(current.words - current.mass, incoming.mass)
    loss = min(incoming.words - incoming.mass, current.mass)
    current_gains = (
        Fraction(incoming.coins[level] % 2**40, 2**40) * (gain + loss) < loss
    )
    recipient, donor, transferred = (
        (current, incoming, gain) if current_gains else (incoming, current, loss)
    )
    recipient.mass += transferred
    donor.mass -= transferred
    return donor if recipient.mass == recipient.words else recipient


def round_by_pivotal_sampling(units, fan_in):
    """Round each unit's mass to zero or its full word count, using sequential pivotal steps and exact fractions."""
    num_leaves = -(-len(units) // fan_in)
    assignments = [(unit.draw % num_leaves, unit) for unit in units]
    level = 0
    while len(assignments) > 1:
        undecided = {}
        for node, unit in sorted(
            assignments, key=lambda assignment: assignment[1].draw
        ):
            undecided[node] = (
                pivotal_step(undecided[node], unit, level)
                if node in undecided
                else unit
            )
        assignments = [(node // fan_in, unit) for node, unit in undecided.items()]
        level = level + 1
    last_unit = assignments[0][1]
    last_unit.mass = last_unit.words if 2 * last_unit.mass > last_unit.words else 0


def test_copy_counts_match_sequential_pivotal_sampling_with_same_random_draws(spark):
    rows = [
        make_doc(n, "word " * (1 + n * n % 97), "large" if n % 3 else "small")
        for n in range(150)
    ]
    docs_df = make_documents_df(spark, rows)
    weights = {"large": 1, "small": 1}
    draw = xxhash64(lit(0), row_key("source", "text"))
    draw_rows = docs_df.select(
        "doc_id", draw, array(*(xxhash64(draw, lit(level)) for level in range(4)))
    ).collect()
    sizes = [len(words_of(row["text"])) for row in rows]
    expected = {}
    for source in weights:
        source_draws = [
            draw_row
            for draw_row in draw_rows
            if rows[draw_row.doc_id]["source"] == source
        ]
        base_copies, remainder = divmod(
            Fraction(
                sum(sizes), 2 * sum(sizes[draw_row.doc_id] for draw_row in source_draws)
            ),
            1,
        )
        units = [
            SamplingUnit(
                *draw_row, sizes[draw_row.doc_id], remainder * sizes[draw_row.doc_id]
            )
            for draw_row in source_draws
        ]
        round_by_pivotal_sampling(units, fan_in=4)
        expected |= {
            unit.doc_id: base_copies + Fraction(unit.mass, unit.words) for unit in units
        }

    plan_df = plan_mix(docs_df, weights_by_name(weights), fan_in=4)
    assert dict(plan_df.select("doc_id", "copies").collect()) == expected and set(
        expected.values()
    ) == {0, 1, 2}


def test_sampling_probability_is_independent_of_document_length(spark):
    rows = [make_doc(n, "word " * (1, 4, 30)[n % 3]) for n in range(6000)] + [
        make_doc(-1, "left out", "unnamed")
    ]
    plan = dicts(
        plan_mix(
            make_documents_df(spark, rows), weights_by_name({"site": 1}), scale=0.3
        )
    )
    for size in (1, 4, 30):
        assert mean(
            row["copies"] for row in plan if row["size"] == size
        ) == pytest.approx(0.3, abs=0.035)
    assert [
        (row["target"], row["copies"]) for row in plan if row["source"] == "unnamed"
    ] == [(0, 0)]


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs_df = spark.range(9000, numPartitions=4).selectExpr(
        "if(id % 30 = 0, id, NULL) AS doc_id",
        "if(id % 30 = 0, 'two words', NULL) AS text",
        "'site' AS source",
    )
    null_id_df = (
        plan_mix(docs_df, lit(1))
        .where("doc_id IS NULL")
        .select(spark_partition_id().alias("task"))
    )
    partition_counts = Counter(row["task"] for row in dicts(null_id_df))
    assert partition_counts.total() == 8700 and max(partition_counts.values()) < 8700


def test_source_mix_query_meets_targets(spark, large_folder):
    assert_near_redistributed_targets(dicts(source_mix(spark, large_folder)))


def test_empty_input_returns_no_rows(spark):
    assert dicts(plan_mix(make_documents_df(spark, []), sqrt("source_size"))) == []
