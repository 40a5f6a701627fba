"""Check that larger training and prediction inputs increase task count rather than task size. All rows are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import broadcast

from flawmap.distributed.rows import TASK_ROWS_SETTING
from flawmap.models.voting import learn_rules, predict_by_vote
from flawmap.queries.estimates import summary_range_extraction
from flawmap.session import derive_session
from tests.support.archives import write_archive
from tests.support.groupings import rows_per_task, rows_sent_per_task
from tests.support.records import make_fetch, item, match, name
from tests.support.results import bag


@pytest.fixture
def examples(spark):
    """Return training examples, each with 20 features (`cues`) shared by all rows and one specific to its product."""
    return (
        derive_session(spark, {TASK_ROWS_SETTING: "1000"})
        .range(0, 2000, 1, 2)
        .selectExpr(
            "id",
            "array_append(CAST(sequence(1, 20) AS array<string>), concat('p', id DIV 4)) AS cues",
            "array(named_struct('cpe_vendor', 'acme', 'cpe_product', concat('p', id DIV 4))) AS products",
        )
    )


def test_feature_counting_has_bounded_task_size(examples):
    with rows_per_task("cue", "product") as task_sizes:
        assert learn_rules(examples).count() == 520
    assert sum(task_sizes) == 42_000 and max(task_sizes) < 2000


def test_vote_aggregation_has_bounded_task_size(examples):
    with rows_per_task("id", "product") as task_sizes:
        predictions = predict_by_vote(learn_rules(examples), examples, "id").select(
            "id", "cpe_product"
        )
    assert sum(task_sizes) == 42_000 and max(task_sizes) < 2000
    assert bag(predictions) == Counter((n, f"p{n // 4}") for n in range(2000))


@pytest.mark.parametrize("copies", [False, True])
def test_feature_product_pairing_has_bounded_task_size(examples, copies):
    if copies:
        examples = examples.select("id").crossJoin(
            broadcast(examples.where("id = 0").drop("id"))
        )
    with rows_sent_per_task() as task_sizes:
        assert learn_rules(examples).count() == (21 if copies else 520)
    assert sum(task_sizes) >= 42_000 and max(task_sizes) < 2000


def test_vote_generation_has_bounded_task_size(examples):
    rules = broadcast(learn_rules(examples))
    with rows_sent_per_task() as task_sizes:
        predictions = predict_by_vote(rules, examples, "id").select("id", "cpe_product")
    assert sum(task_sizes) >= 42_000 and max(task_sizes) < 2000
    assert bag(predictions) == Counter((n, f"p{n // 4}") for n in range(2000))


def test_summary_range_extraction_trains_product_model_with_bounded_task_size(
    spark, tmp_path
):
    def make_item_with_summary(cve_id, product, **columns):
        summary = f"The upload form of {product} before 2.1 lets a remote visitor read private records."
        return item(cve_id, 1, match(name(product)), summary=summary, **columns)

    analysed = [make_item_with_summary(f"A{n}", f"p{n // 4}") for n in range(1000)]
    pending = [make_item_with_summary(f"P{n}", f"p{n}", nodes=[]) for n in range(5)]
    items = [
        {"item_id": n, **make_fetch(1), **row}
        for n, row in enumerate(analysed + pending)
    ]
    session = derive_session(spark, {TASK_ROWS_SETTING: "1000"})
    with rows_per_task("cue", "product") as task_sizes:
        ranges = summary_range_extraction(
            session, write_archive(tmp_path, cve_items=items)
        )
    assert sum(task_sizes) > 25_000 and max(task_sizes) < 2000
    actual = bag(ranges.select("cve_id", "cpe_product", "end_version"))
    assert actual == Counter((f"P{n}", f"p{n}", "2.1") for n in range(5))
