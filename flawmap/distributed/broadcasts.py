"""Helpers for joining a small batch with a large table without shuffling the table.

Adaptive query execution only detects that one side is small after it has started shuffling the other. These
helpers measure the batch first, so the batch should be cheap to recompute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

from flawmap.distributed.bloom_filters import split_by_bloom_filter
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import lookup_join

MAX_BROADCAST_BYTES_SETTING = "spark.flawmap.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 32 << 20

# Per-field overhead in a row, in addition to the field's length as a string.
_BYTES_PER_FIELD = 16


def _get_max_broadcast_bytes(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)
        )
    )


def _is_broadcastable(df: DataFrame) -> bool:
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    size_bytes = df.agg(
        F.sum(octet_length(row_text) + _BYTES_PER_FIELD * len(df.columns))
    ).collect()[0][0]
    return (size_bytes or 0) <= _get_max_broadcast_bytes(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of `df` is within the limit. Otherwise joins with it shuffle."""
    return broadcast(df) if _is_broadcastable(df) else df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter `df` for a join: keep exact matches if `keys_df` is broadcastable, otherwise all possible matches."""
    return (
        df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if _is_broadcastable(keys_df)
        else split_by_possible_match(df, keys_df)[0]
    )


def split_by_possible_match(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys_df` and rows that cannot, so only the former need a shuffle.

    Uses a Bloom filter within the broadcast limit. If the limit is too low for one, all rows are possible matches.
    """
    return split_by_bloom_filter(df, keys_df, _get_max_broadcast_bytes(keys_df)) or (
        df,
        df.limit(0),
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows of `df` that match `keys_df`. For large key sets, only possible matches are shuffled."""
    if _is_broadcastable(keys_df):
        return lookup_join(df, broadcast(keys_df), keys_df.columns, "left_semi")
    return lookup_join(
        split_by_possible_match(df, keys_df)[0], keys_df, keys_df.columns, "left_semi"
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows of `df` with no match in `keys_df`. For large key sets, only possible matches are shuffled."""
    if _is_broadcastable(keys_df):
        return lookup_join(df, broadcast(keys_df), keys_df.columns, "left_anti")
    candidates_df, unmatched_df = split_by_possible_match(df, keys_df)
    return lookup_join(
        candidates_df, keys_df, keys_df.columns, "left_anti"
    ).unionByName(unmatched_df)


def eager_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Materialize and measure `lookup_df`, then run `lookup_join`. Shuffles `df` only if `lookup_df` is large."""
    return lookup_join(df, broadcast_if_small(materialize(lookup_df)), keys, how)
