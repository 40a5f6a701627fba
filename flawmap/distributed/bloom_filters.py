"""Bloom filter pruning of join inputs, without a shuffle, for key sets that are too large to broadcast.

The keys are stored in a split-block Bloom filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007). The filter is a DataFrame with one row per block: a key's hash selects a block and one bit in
each of its words. It is built with an aggregation and probed with a broadcast join, so both steps use codegen.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from flawmap.distributed.checkpoints import materialize

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
# Size of a block in a broadcast hash table: its words, block id, null bitmap and two pointers.
_BYTES_PER_BLOCK = 96
# The false positive rate is about 1 in 1,000 at the target load and 1 in 3 at the maximum load.
_KEYS_PER_BLOCK = 32
_MAX_KEYS_PER_BLOCK = 128


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame] | None:
    """Split `df` into rows that may match `keys_df` on all key columns and rows that definitely do not.

    Each row is in exactly one output, and `df` is not shuffled. Broadcasts at most `max_bytes`, and returns None
    if a filter of that size would have too many false positives. `keys_df` is scanned twice.
    """
    # Cast to common types, since equal numbers of different types can hash differently.
    common_schema = df.select(*keys_df.columns).union(keys_df).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    )
    max_blocks = max_bytes // _BYTES_PER_BLOCK
    key_count = max_blocks and keys_df.agg(approx_count_distinct(key_hash)).first()[0]
    if key_count >= max_blocks * _MAX_KEYS_PER_BLOCK:
        return None

    block_id = pmod(key_hash, lit(min(1 + key_count // _KEYS_PER_BLOCK, max_blocks)))
    bit_indexes = {
        word: _extract_bit_index(xxhash64(key_hash), index)
        for index, word in enumerate(_WORD_COLUMNS)
    }
    one = lit(1).cast("bigint")
    word_aggs = [
        bit_or(call_function("shiftleft", one, bit)).alias(word)
        for word, bit in bit_indexes.items()
    ]
    blocks_df = broadcast(
        materialize(keys_df.groupBy(block_id.alias("_block")).agg(*word_aggs))
    )
    may_match = reduce(
        and_,
        (getbit(word, bit) == 1 for word, bit in bit_indexes.items()),
        block_id == col("_block"),
    )
    return df.join(blocks_df, may_match, "left_semi"), df.join(
        blocks_df, may_match, "left_anti"
    )


def _extract_bit_index(key_hash: Column, word_index: int) -> Column:
    return shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
