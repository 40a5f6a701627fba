"""Validate sketch estimates against exact results and model predictions against held-out labels."""

import math
from collections import Counter

import pytest

from flawmap.queries.catalog import with_definitions
from tests.support.results import run_sql

ALL_ARCHIVES = ["sample", "large", "odd", "empty"]

DESCRIBED_CVES_SQL = """
    SELECT cve_id, severity, published >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS held_out,
        list_transform(entries, lambda e: [e.cpe_vendor, e.cpe_product]) AS products
    FROM copies
    WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY last_modified DESC, arrival) = 1 AND summary IS NOT NULL
"""


@pytest.fixture
def truth(archives, archive):
    return lambda sql: run_sql(archives[archive], with_definitions(sql))


def index_by(rows, *key_cols):
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@pytest.mark.parametrize("query", ["approx_vendor_cve_counts"])
@pytest.mark.parametrize("archive", ALL_ARCHIVES)
def test_vendor_cve_estimates_are_within_tolerance(answer, truth, query, archive):
    exact = truth("""
        SELECT entry.cpe_vendor, coalesce(month, 'all') AS fetch_month, count(DISTINCT cve_id) AS cves
        FROM (SELECT cve_id, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m') AS month, unnest(entries) AS entry
              FROM copies WHERE item_id IS NOT NULL)
        GROUP BY entry.cpe_vendor, ROLLUP (month)""")
    exact = index_by(exact, "cpe_vendor", "fetch_month")
    estimates = index_by(answer(query, archive), "cpe_vendor", "fetch_month")
    assert estimates.keys() == exact.keys()
    for group, row in exact.items():
        assert estimates[group]["cve_estimate"] == pytest.approx(row["cves"], rel=0.03)


@pytest.mark.parametrize("query", ["approx_delivery_lag_quantiles"])
@pytest.mark.parametrize("archive", ALL_ARCHIVES)
def test_lag_quantiles_are_within_rank_error_bound(answer, truth, query, archive):
    exact = truth("""
        SELECT url, list_sort(list(floor((epoch_us(fetched_at) - epoch_us(last_modified)) / 1e6)::BIGINT)) AS lags
        FROM accepted WHERE unpacked GROUP BY url""")
    estimates = index_by(answer(query, archive), "url")
    assert estimates.keys() == index_by(exact, "url").keys()
    for feed in exact:
        lags, row = feed["lags"], estimates[feed["url"]]
        assert (row["revision_count"], row["max_s"]) == (len(lags), lags[-1])
        for column, quantile in (("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99)):
            ranks = [
                rank for rank, lag in enumerate(lags, start=1) if lag == row[column]
            ]
            assert (
                min(abs(rank - quantile * len(lags)) for rank in ranks)
                <= 0.01 * len(lags) + 1
            )


@pytest.mark.parametrize("query", ["approx_hot_products"])
@pytest.mark.parametrize("archive", ALL_ARCHIVES)
def test_hot_products_include_all_heavy_hitters_and_exclude_rare_products(
    answer, truth, query, archive
):
    matches = truth(
        "SELECT entry.cpe_vendor, entry.cpe_product FROM usable_matches WHERE item_id IS NOT NULL"
    )
    counts = Counter(tuple(row.values()) for row in matches)
    reported = index_by(answer(query, archive), "cpe_vendor", "cpe_product")
    assert {
        product for product, count in counts.items() if count >= 0.005 * len(matches)
    } <= reported.keys()
    for product, row in reported.items():
        assert counts[product] >= 0.0025 * len(matches)
        assert abs(row["match_estimate"] - counts[product]) <= 0.0025 * len(matches)


def assert_suggestions(suggestions, examples, key_col, product_cols, min_accuracy):
    """Assert one row per held-out example, no products unseen in training, and sufficient accuracy on seen ones."""
    train_products = {
        tuple(product)
        for example in examples
        if not example["held_out"]
        for product in example["products"]
    }
    held_out = {
        example[key_col]: set(map(tuple, example["products"]))
        for example in examples
        if example["held_out"]
    }
    suggested = {
        key: tuple(row[name] for name in product_cols)
        for key, row in index_by(suggestions, key_col).items()
    }
    assert suggested.keys() == held_out.keys()
    assert set(suggested.values()) <= train_products | {(None, None)}
    assert all(0 <= row["confidence"] <= 1 for row in suggestions)
    is_correct = [
        suggested[key] in products
        for key, products in held_out.items()
        if products & train_products
    ]
    print(f"{sum(is_correct)} of {len(is_correct)} right")
    assert sum(is_correct) >= min_accuracy * len(is_correct)


@pytest.mark.parametrize("query", ["cve_product_suggestion"])
@pytest.mark.parametrize(
    "archive, least_accuracy",
    [("sample", 0.75), ("large", 0.75), ("odd", 0), ("empty", 0)],
)
def test_cve_product_suggestions_meet_min_accuracy(
    answer, truth, query, archive, least_accuracy
):
    product_cols = ["cpe_vendor", "cpe_product"]
    assert_suggestions(
        answer(query, archive),
        truth(DESCRIBED_CVES_SQL),
        "cve_id",
        product_cols,
        least_accuracy,
    )


@pytest.mark.parametrize("query", ["package_cpe_linker"])
@pytest.mark.parametrize(
    "archive, least_accuracy",
    [("sample", 0.85), ("large", 0.85), ("odd", 0), ("empty", 0)],
)
def test_package_product_suggestions_meet_min_accuracy(
    answer, truth, query, archive, least_accuracy
):
    packages = truth("""
        SELECT package_id, listed_at >= TIMESTAMPTZ '2025-01-15 00:00:00+00' AS held_out,
            if(cpe_vendor IS NULL OR cpe_product IS NULL, [], [[cpe_vendor, cpe_product]]) AS products
        FROM packages""")
    product_cols = ["suggested_vendor", "suggested_product"]
    assert_suggestions(
        answer(query, archive), packages, "package_id", product_cols, least_accuracy
    )


@pytest.mark.parametrize("query", ["cve_severity_model"])
@pytest.mark.parametrize(
    "archive, least_gain",
    [("sample", 0.05), ("large", 0.12), ("odd", -1), ("empty", -1)],
)
def test_severity_model_beats_majority_class_baseline(
    answer, truth, query, archive, least_gain
):
    cves = truth(DESCRIBED_CVES_SQL)
    train_label_counts = Counter(
        cve["severity"] for cve in cves if cve["severity"] and not cve["held_out"]
    )
    predictions = index_by(answer(query, archive), "cve_id")
    assert predictions.keys() == {cve["cve_id"] for cve in cves if cve["held_out"]}
    assert all(
        row["predicted_severity"] in train_label_counts and 0 <= row["confidence"] <= 1
        for row in predictions.values()
    )
    labeled_cves = [cve for cve in cves if cve["severity"] and cve["held_out"]]
    model_correct = sum(
        predictions[cve["cve_id"]]["predicted_severity"] == cve["severity"]
        for cve in labeled_cves
    )
    baseline_correct = sum(
        train_label_counts.most_common(1)[0][0] == cve["severity"]
        for cve in labeled_cves
    )
    print(
        f"{model_correct} of {len(labeled_cves)} right, against {baseline_correct} by guessing"
    )
    assert model_correct - baseline_correct >= least_gain * len(labeled_cves)


@pytest.mark.parametrize("query", ["cve_revision_forecast"])
@pytest.mark.parametrize(
    "archive, least_auc", [("sample", 0.65), ("large", 0.7), ("odd", 0), ("empty", 0)]
)
def test_revision_forecast_meets_min_auc(answer, truth, query, archive, least_auc):
    cves = truth("""
        SELECT cve_id, cve_id IN (
            SELECT cve_id FROM accepted WHERE unpacked AND fetched_at >= TIMESTAMPTZ '2024-12-27 00:00:00+00'
        ) AS revised
        FROM stored_cves""")
    scores = {
        cve_id: row["revision_chance"]
        for cve_id, row in index_by(answer(query, archive), "cve_id").items()
    }
    assert scores.keys() == index_by(cves, "cve_id").keys()
    assert all(0 <= score <= 1 for score in scores.values())
    positives, negatives = (
        Counter(scores[cve["cve_id"]] for cve in cves if cve["revised"] == label)
        for label in (1, 0)
    )
    u_statistic, negatives_below = 0, 0
    for score in sorted(positives | negatives):
        u_statistic += positives[score] * (negatives_below + negatives[score] / 2)
        negatives_below += negatives[score]
    print(
        f"area under the curve {u_statistic / (positives.total() * negatives.total() or math.nan):.3f}"
    )
    assert u_statistic >= least_auc * positives.total() * negatives.total()
