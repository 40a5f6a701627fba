"""A weighted-voting classifier over any number of products, implemented with aggregations and joins.

Each example has an array of string features, `cues`. Training produces one rule per feature: the product it
co-occurs with most often, and how far the rule's precision exceeds that product's base rate. To predict, the rules
for an example's features vote. The model has one row per feature, so joining on a common feature never fans out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import lookup_join, spread
from flawmap.functions.arrays import length

# Predictions below this confidence threshold get a null product.
MIN_CONFIDENCE = 0.02

# Minimum rule strength as a fraction of the base rate, so uninformative features slightly favour common products.
_PRIOR_WEIGHT = 0.1

# Votes are scaled to integers so that their sum does not depend on row order.
_VOTE_SCALE = 10**9


def _hash_features() -> Column:
    return array_distinct(
        transform(array_compact("cues"), lambda feature: xxhash64(feature))
    )


def learn_rules(examples: DataFrame) -> DataFrame:
    """Learn `(cue, product, strength)` rules from examples with `cues` and `products`, an array of distinct structs."""
    examples = materialize(
        examples.select(
            monotonically_increasing_id().alias("id"),
            _hash_features().alias("cues"),
            "products",
        )
    )
    example_count, pair_count = examples.agg(
        count("*"), F.sum(length("cues").cast("bigint") * length("products"))
    ).first()
    exploded_products = posexplode("products").alias("place", "product")
    product_counts = examples.select(exploded_products).groupBy("product").count()
    base_rates = product_counts.select(
        "product", (col("count") / example_count).alias("base_rate")
    )

    labelled = spread(examples, pair_count or 0, ["id"]).select(
        "cues", exploded_products
    )
    pairs = labelled.select(explode("cues").alias("cue"), "product", "place")
    grouped_pairs = spread(pairs, pair_count or 0, ["cue", "product"]).groupBy(
        "cue", "product"
    )
    # `seen` counts only an example's first product, so that each example is counted once per feature.
    cooccurrences = grouped_pairs.agg(
        count("*").alias("hits"), expr("count_if(place = 0) AS seen")
    )
    top_products = cooccurrences.groupBy("cue").agg(
        F.max(struct("hits", "product")).alias("best"), F.sum("seen").alias("seen")
    )
    rules = lookup_join(
        top_products.select("cue", "seen", "best.*"), base_rates, ["product"]
    )
    precision = col("hits") / (col("seen") + 1)
    base_rate = col("base_rate")
    strength = greatest(
        try_divide(precision - base_rate, 1 - base_rate), _PRIOR_WEIGHT * base_rate
    )
    return rules.select("cue", "product", strength.alias("strength"))


def predict_by_vote(
    rules: DataFrame, examples: DataFrame, key_column: str
) -> DataFrame:
    """Predict `cpe_vendor` and `cpe_product` from `cues`, with a `confidence`, for each value of `key_column`.

    The product columns are null if no prediction reaches `MIN_CONFIDENCE`. Votes are weighted by squared rule
    strength, so one strong feature outweighs many weak ones. Confidence is the strength of the winning product's
    best rule, multiplied by that product's share of all votes.
    """
    examples = materialize(examples.select(key_column, _hash_features().alias("cues")))
    feature_count = examples.agg(F.sum(length("cues"))).first()[0]
    features = spread(examples, feature_count or 0, [key_column]).select(
        key_column, explode_outer("cues").alias("cue")
    )
    matched_rules = lookup_join(features, rules, ["cue"])
    vote_totals = (
        spread(matched_rules, feature_count or 0, [key_column])
        .groupBy(key_column, "product")
        .agg(
            F.sum(ceil(col("strength") ** 2 * _VOTE_SCALE)).alias("votes"),
            F.max("strength").alias("strength"),
        )
    )
    winner = F.max(struct("votes", "strength", "product"))
    confidence = coalesce(
        winner["strength"] * winner["votes"] / F.sum("votes"), lit(0.0)
    )
    predictions = vote_totals.groupBy(key_column).agg(
        when(confidence >= MIN_CONFIDENCE, winner["product"]).alias("product"),
        confidence.alias("confidence"),
    )
    return predictions.select(key_column, "product.*", "confidence")
