"""Pack documents into training sequences that interleave the sources in their target proportions.

Each source is a queue of tokens. Deficit round-robin (Shreedhar and Varghese, 1995) visits every queue once per
window. A visit credits the queue with its quantum (its share of a window), dequeues as many whole tokens as the credit
covers, and carries the deficit over to the next window. The number of tokens served after any number of visits depends
only on the quantum, so a document's *turns* (its token ranges, one per visit) can be computed without reading the
partitions that hold earlier windows. The schedule is the table of all turns, and a running sum over it gives each
turn's global position. Token ids are shuffled only once, to join them to their turns.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import lookup_join
from flawmap.distributed.scans import count_before, scan, sum_before
from flawmap.llm.ragged import (
    from_binary,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    to_binary,
)
from flawmap.llm.tasks import ColumnBatch, map_groups, map_slices
from flawmap.llm.tokenizing import SharedTokenizer

# Credit units per token. Fixed-point arithmetic keeps the schedule exact.
CREDIT_PER_TOKEN = 1 << 14
# Default number of sequences per source in a window, large enough for most documents to fit in one turn.
SEQUENCES_PER_SOURCE = 4

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint,
    offset bigint, source string, copy int, window_id bigint"""


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
    sequence_tokens: int = 1024,
    window_sequences: int | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the token ids into pieces that fill sequences without gaps.

    Returns per piece: `doc_id`; `start`, its token offset in the document; `length`; `ids`, as little-endian 32-bit
    integers; `doc_tokens`; `sequence_id`; its `offset` in the sequence; `source`; `copy`; and `window_id`. Only the last
    sequence can be short. Each source gets its share of every window to within one token, for any number of sources.
    A window has `window_sequences` sequences, by default `SEQUENCES_PER_SOURCE` per source; smaller windows interleave
    more finely but split documents into more pieces.

    Sources missing from `weights` get `other_weight`. Once a queue is exhausted, the others fill the sequences.
    Without `weights`, each source is weighted by its token count, so that all queues finish together. Documents are
    ordered by hash within a queue, regardless of partitioning.

    Null and empty texts become a single `end_id`, and long texts span multiple sequences. Null is a separate source,
    and rows with a null id are packed normally. Duplicate rows are all packed, numbered by `copy`. Other columns are
    ignored, and empty input returns no rows. Invalid UTF-8 bytes are read as replacement characters.
    """
    numeric_args = (
        sequence_tokens,
        window_sequences,
        other_weight,
        *(weights or {}).values(),
    )
    if any(value is not None and value <= 0 for value in numeric_args):
        raise ValueError("sizes and weights must be positive")

    def tokenize(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        ids, offsets = tokenizer.encode(batch["text"])
        terminated_ids = to_binary(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield {name: batch[name] for name in ("doc_id", "source", "ticket")} | {
            "ids": terminated_ids
        }

    texts = docs.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "cast(source AS string) AS source", "text"
    )
    texts = texts.withColumns(
        {"ticket": xxhash64("doc_id", "text"), "text": make_valid_utf8("text")}
    )
    tokens = map_slices(
        texts, tokenize, "doc_id bigint, source string, ticket bigint, ids binary"
    )
    tokens = materialize(
        tokens.withColumns(
            {"queue": xxhash64("source"), "row": monotonically_increasing_id()}
        )
    )
    doc_tokens = (F.length("ids") / tokenizer.id_type.itemsize).cast("bigint")
    lengths = tokens.withColumn("doc_tokens", doc_tokens).drop("ids")
    numbered = scan(
        lengths, ["queue", "ticket", "doc_id"], ["row"], copy=count_before()
    )
    queued = scan(
        numbered.drop("source"),
        ["queue"],
        ["ticket", "doc_id", "copy"],
        ahead=sum_before("doc_tokens"),
    )

    quanta = _compute_queue_quanta(
        numbered, weights, other_weight, sequence_tokens, window_sequences
    )
    turns = schedule_turns(
        lookup_join(queued, quanta, ["queue"], "inner").drop("ticket", "doc_id")
    )
    turn = struct(
        (col("token") - col("ahead")).alias("start"), "length", "place", "visit"
    )
    turns_by_row = turns.groupBy("row", "copy").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    scheduled = tokens.select("row", "doc_id", "source", "ids").join(
        turns_by_row, "row"
    )
    return map_slices(
        scheduled,
        partial(_split_into_pieces, sequence_tokens, tokenizer.id_type),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into `(sequence_id, n_tokens, ids)` rows.

    A short sequence is padded unless its length is a power of two.
    """

    def concat_pieces(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        ids, offsets = from_binary(batch["ids"], _TOKEN_ID_DTYPE)
        sequence_bounds = run_offsets(batch["sequence_id"].to_numpy())
        lengths = np.diff(offsets[sequence_bounds])
        padded_offsets = sizes_to_offsets(
            np.where(lengths & lengths - 1, sequence_tokens, lengths)
        )
        padded = np.full(padded_offsets[-1], pad_id, np.int32)
        padded[concat_ranges(padded_offsets[:-1], lengths)] = ids
        yield {
            "sequence_id": batch["sequence_id"].take(sequence_bounds[:-1]),
            "n_tokens": lengths,
            "ids": pa.ListArray.from_arrays(padded_offsets, padded),
        }

    schema = "sequence_id bigint, n_tokens bigint, ids array<int>"
    return map_groups(
        pieces.select("sequence_id", "offset", "ids"),
        ["sequence_id"],
        concat_pieces,
        schema,
        ["offset"],
    )


def schedule_turns(token_ranges: DataFrame) -> DataFrame:
    """Split token ranges into turns at visit boundaries, and compute each turn's global token position, `place`.

    Each input row covers `doc_tokens` tokens starting at offset `ahead` in its `queue`, which receives `quantum` credit
    per visit. Each turn has its `visit`, the queue offset of its first `token`, its `length`, and any extra columns.
    """

    def tokens_served(visits: str) -> str:
        """Return SQL for the number of tokens served after `visits` visits. The remainder is the queue's deficit."""
        return f"({visits}) * quantum DIV {CREDIT_PER_TOKEN}"

    def visit_index(token: str) -> str:
        return f"((({token}) + 1) * {CREDIT_PER_TOKEN} - 1) DIV quantum"

    # With a quantum below one token, some visits are empty and each token becomes a separate turn.
    last_step = f"least({visit_index('ahead + doc_tokens - 1')} - {visit_index('ahead')}, doc_tokens - 1)"
    turns = (
        token_ranges.selectExpr("*", f"explode(sequence(0L, {last_step})) AS step")
        .selectExpr(
            "*",
            f"greatest({tokens_served(visit_index('ahead') + ' + step')}, ahead + step) AS token",
        )
        .selectExpr("*", f"{visit_index('token')} AS visit")
        .selectExpr(
            "*",
            f"least({tokens_served('visit + 1')}, ahead + doc_tokens) - token AS length",
        )
        .drop("step", "quantum", "doc_tokens")
    )
    return scan(turns, [], ["visit", "queue", "token"], place=sum_before("length"))


def _compute_queue_quanta(
    lengths: DataFrame,
    weights: Mapping[str, float] | None,
    other_weight: float,
    sequence_tokens: int,
    window_sequences: int | None,
) -> DataFrame:
    """Return each `queue` with its `quantum`, its weighted share of one window's credit."""
    queues = lengths.groupBy("queue").agg(
        F.min("source").alias("source"), F.sum("doc_tokens").alias("weight")
    )
    if weights is not None:
        # Quantize the weights to integers so that their sum does not depend on aggregation order.
        resolution = max([other_weight, *weights.values()]) / 2**32
        weight_rows = [
            (source, round(weight / resolution)) for source, weight in weights.items()
        ]
        weights_df = lengths.sparkSession.createDataFrame(
            weight_rows, "source string, weight bigint"
        )
        queues = (
            queues.drop("weight")
            .join(weights_df, "source", "left")
            .fillna(round(other_weight / resolution), "weight")
        )
    queues = materialize(queues)
    num_sources, total_weight = queues.agg(count("*"), F.sum("weight")).first()
    window_credit = (
        sequence_tokens
        * (window_sequences or SEQUENCES_PER_SOURCE * num_sources)
        * CREDIT_PER_TOKEN
    )
    quantum = greatest(
        F.round(col("weight") * (window_credit / (total_weight or 1))), lit(1)
    )
    return queues.select("queue", quantum.cast("bigint").alias("quantum"))


def _split_into_pieces(
    sequence_tokens: int, id_type: np.dtype, batch: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Split documents into pieces at turn and sequence boundaries."""
    ids, offsets = from_binary(batch["ids"], id_type)
    start, length, position, visit = (
        field.to_numpy() for field in batch["turns"].flatten().flatten()
    )

    first_sequence = position // sequence_tokens
    sequences_spanned = (position + length - 1) // sequence_tokens - first_sequence + 1
    turn_index = segment_ids(sequences_spanned)
    sequence_id = concat_ranges(first_sequence, sequences_spanned)
    piece_start = np.maximum(position[turn_index], sequence_id * sequence_tokens)
    piece_end = np.minimum(
        (position + length)[turn_index], (sequence_id + 1) * sequence_tokens
    )
    doc_index = segment_ids(batch["turns"].value_lengths().to_numpy())[turn_index]
    yield {
        name: batch[name].take(doc_index) for name in ("doc_id", "source", "copy")
    } | {
        "start": start[turn_index] + piece_start - position[turn_index],
        "length": piece_end - piece_start,
        "ids": to_binary(
            ids.astype(_TOKEN_ID_DTYPE), sizes_to_offsets(piece_end - piece_start)
        ),
        "doc_tokens": np.diff(offsets)[doc_index],
        "sequence_id": sequence_id,
        "offset": piece_start % sequence_tokens,
        "window_id": visit[turn_index],
    }
