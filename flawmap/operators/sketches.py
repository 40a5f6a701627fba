"""Approximate statistics over the full delivery history, using fixed-size sketches that merge across tasks."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    to_json,
    xxhash64,
)

from flawmap.columns import PRODUCT_COLUMNS
from flawmap.functions.times import seconds_between, utc_month
from flawmap.operators.items import usable_products, filter_valid_items

# 2^14 registers give a standard error of about 0.8%; small groups are counted almost exactly.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# The frequency error is at most about 3.5 / _TRACKED_PRODUCTS of the total row count.
_TRACKED_PRODUCTS = 10_000

_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def estimate_vendor_cves(matches: DataFrame) -> DataFrame:
    """Estimate the distinct CVE count of usable matches per vendor and delivery month, plus an `all` months rollup."""
    vendor_cves = matches.select(
        "cpe_vendor",
        explode(array(utc_month("fetched_at"), lit("all"))).alias("fetch_month"),
        xxhash64("cve_id").alias("cve"),
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("cve", _DISTINCT_SKETCH_BITS))
    return vendor_cves.groupBy("cpe_vendor", "fetch_month").agg(
        estimate.alias("cve_estimate")
    )


def estimate_delivery_lag_quantiles(accepted: DataFrame) -> DataFrame:
    """Estimate per-feed quantiles of the lag, in whole seconds, from an accepted revision's modification to download."""
    lag = floor(seconds_between("last_modified", "fetched_at"))
    lag_stats = accepted.groupBy("url").agg(
        count("*").alias("revision_count"),
        F.max(lag).alias("max_s"),
        percentile_approx(lag, list(_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = {
        name: col("quantiles")[index] for index, name in enumerate(_QUANTILES)
    }
    return lag_stats.withColumns(quantile_columns).drop("quantiles")


def find_frequent_products(items: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every product that accounts for at least `min_share` of the usable matches of valid items.

    Products slightly below the threshold may also be included. Items are deduplicated before their matches are
    exploded, so the matches feed directly into the sketch.
    """
    cutoff = 0.75 * min_share
    item_products = (
        filter_valid_items(items)
        .select("item_id", usable_products().alias("products"))
        .where("size(products) > 0")
    )
    occurrences = (
        item_products.distinct()
        .select(inline("products"))
        .select(to_json(array(*PRODUCT_COLUMNS)).alias("product"))
    )
    sketch = occurrences.agg(
        count("*").alias("total"),
        expr(
            f"approx_top_k(product, {math.ceil(2 / cutoff)}, {_TRACKED_PRODUCTS}) AS top"
        ),
    )
    product_parts = from_json("item", "array<string>")
    frequent = sketch.select("total", inline("top")).where(
        col("count") >= cutoff * col("total")
    )
    return frequent.select(product_parts[0], product_parts[1], "count").toDF(
        *PRODUCT_COLUMNS, "match_estimate"
    )
