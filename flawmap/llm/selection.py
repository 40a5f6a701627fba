"""Exact top-k selection by score, for when k is too large for a limit but too small to justify a full sort.

A quantile sketch estimates lower and upper bounds for the cutoff score. Exact counts of the rows above and between the
bounds either confirm the bracket or show which side must be widened. Only the rows inside the bracket are then sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    percentile_approx,
    struct,
)

from flawmap.distributed.scans import count_before, scan

_MARGIN_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class Bracket:
    """A score range from `low` to `high` (None means unbounded), with exact row counts `above` and `inside` it."""

    low: float | None
    high: float | None
    above: int
    inside: int


def _score_between(low: float | None, high: float | None) -> Column:
    return coalesce(col("score").between(lit(low), lit(high)), lit(True))


def bracket_cutoff(
    df: DataFrame, total_rows: int, k: int, sketch_error: float, margin: float
) -> Bracket:
    """Return a bracket guaranteed to contain the `k`-th highest of the `total_rows` scores. `score` must not be null.

    The initial bracket extends `margin`, as a fraction of all rows, to either side of the cutoff estimated by a sketch
    with relative error `sketch_error`. Both affect only the number of passes and the number of rows left to sort.
    """
    quantile = 1 - (k - 0.5) / total_rows
    lower_margin = margin
    upper_margin = margin
    while True:
        quantile_bounds = quantile - lower_margin, quantile + upper_margin
        sketch = percentile_approx(
            "score",
            [min(max(q, 0.0), 1.0) for q in quantile_bounds],
            round(1 / sketch_error),
        )
        low, high = (
            score if 0 < q < 1 else None
            for score, q in zip(df.agg(sketch).first()[0], quantile_bounds)
        )
        num_above, num_inside = df.agg(
            count_if(col("score") > lit(high)), count_if(_score_between(low, high))
        ).first()
        if num_above >= k:
            upper_margin *= _MARGIN_GROWTH_FACTOR
        elif num_above + num_inside < k:
            lower_margin *= _MARGIN_GROWTH_FACTOR
        else:
            return Bracket(low, high, num_above, num_inside)


def top_k_condition(
    df: DataFrame,
    total_rows: int,
    k: int,
    tiebreak_cols: Sequence[str],
    sketch_error: float = 1e-3,
    margin: float = 1e-3,
) -> Column:
    """Return a predicate matching the top `k` of `total_rows` rows, ordered by descending `score`, then `tiebreak_cols`.

    The `tiebreak_cols` must be non-null and form a unique key. The bracket is sorted in partitions, so it can be
    arbitrarily large, as happens when many rows tie at the cutoff.
    """
    if not 0 < sketch_error <= 1 or margin <= 0:
        raise ValueError("the error and the margin must be positive shares")
    if not 0 < k < total_rows:
        return lit(k > 0)
    bracket = bracket_cutoff(df, total_rows, k, sketch_error, margin)
    sort_key = struct((-col("score")).alias("falling"), *tiebreak_cols)
    bracket_df = (
        df.where(_score_between(bracket.low, bracket.high))
        .select(sort_key.alias("place"))
        .select("place.*")
    )
    ranked_df = scan(bracket_df, [], bracket_df.columns, ahead=count_before())
    (cutoff_row,) = ranked_df.where(col("ahead") == k - bracket.above - 1).collect()
    return sort_key <= struct(
        *(
            lit(cutoff_row[name]).cast(dtype).alias(name)
            for name, dtype in bracket_df.dtypes
        )
    )
