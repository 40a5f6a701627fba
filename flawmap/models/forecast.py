"""Forecasting which CVEs will be revised again."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    isnull,
    lit,
    sqrt,
    struct,
    unix_seconds,
    when,
)

from flawmap.distributed.checkpoints import materialize
from flawmap.functions.times import SECONDS_PER_DAY
from flawmap.operators.items import with_products
from flawmap.operators.revisions import select_accepted_revisions

# Time constant of the exponential decay features: activity on a CVE declines over a few years.
_DECAY_DAYS = 1_000


def forecast_revisions(
    cves: DataFrame, revisions: DataFrame, as_of: datetime
) -> DataFrame:
    """Predict `revision_chance` for each CVE, using only revisions fetched before `as_of`.

    The observation period is split in half. A logistic regression is trained on each CVE's age, state and activity
    at the midpoint, labelled by whether it was revised in the second half, and then scores the features at `as_of`.
    The forecast horizon is therefore half the observation period.
    """
    observed = revisions.where(col("fetched_at") < as_of)
    accepted = select_accepted_revisions(
        observed, cves, unix_seconds("fetched_at").alias("fetched"), "or_matches"
    )
    start_seconds = accepted.agg(F.min("fetched")).first()[0]
    if start_seconds is None or cves.isEmpty():
        return cves.select("cve_id", lit(0.0).alias("revision_chance"))
    as_of_seconds = as_of.timestamp()
    midpoint = (start_seconds + as_of_seconds) / 2

    state = struct("last_modified", isnull("matches").alias("unmatched"))
    in_first_half = col("fetched") < midpoint
    activity = (
        with_products(accepted)
        .groupBy("cve_id")
        .agg(
            count_if(in_first_half).alias("early_count"),
            count_if(~in_first_half).alias("late_count"),
            F.max(when(in_first_half, state)).alias("early_state"),
            F.max(state).alias("late_state"),
        )
    )
    stored_states = cves.select("cve_id", "published", state.alias("stored_state"))
    history = materialize(stored_states.join(activity, "cve_id", "left").fillna(0))

    training_data = history.select(
        _feature_vector(
            midpoint, coalesce("early_state", "stored_state"), col("early_count")
        ),
        (col("late_count") > 0).cast("double").alias("label"),
    )
    model = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-5
    ).fit(training_data)
    mean_revision_count = (col("early_count") + col("late_count")) / 2
    scoring_data = history.select(
        "cve_id",
        _feature_vector(
            as_of_seconds, coalesce("late_state", "stored_state"), mean_revision_count
        ),
    )
    # Floating-point sums depend on task order; rounding to four decimals keeps the result reproducible.
    probability = F.round(vector_to_array("probability")[1], 4)
    return model.transform(scoring_data).select(
        "cve_id", probability.alias("revision_chance")
    )


def _feature_vector(
    reference_seconds: float, state: Column, revision_count: Column
) -> Column:
    def days_since(timestamp: Column) -> Column:
        return greatest(
            (reference_seconds - unix_seconds(timestamp)) / SECONDS_PER_DAY, lit(0.0)
        )

    features = array(
        exp(-days_since(col("published")) / _DECAY_DAYS),
        exp(-days_since(state["last_modified"]) / _DECAY_DAYS),
        state["unmatched"].cast("double"),
        sqrt(revision_count),
    )
    return array_to_vector(features).alias("features")
