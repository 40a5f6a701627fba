import random
from collections import Counter, defaultdict
from statistics import median
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from flawmap.llm.packing import (
    CREDIT_PER_TOKEN,
    assemble_sequences,
    pack_documents,
    schedule_turns,
)
from flawmap.llm.queries import packed_pieces
from flawmap.session import derive_session
from tests.llm.corpora import (
    make_doc,
    make_documents_df,
    make_edge_case_rows,
    random_words,
)
from tests.support.results import assert_same_rows, dicts


def decode_token_ids(piece):
    return np.frombuffer(piece["ids"], "<u4").tolist()


def assert_contiguous(pieces, sequence_tokens):
    position = 0
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_tokens
        )
        assert 0 < piece["length"] <= sequence_tokens - piece["offset"]
        position += piece["length"]


@pytest.mark.parametrize("tokens_per_visit", [0.3, 3, 20])
def test_schedule_matches_sequential_deficit_round_robin(
    strained_spark, tokens_per_visit
):
    rng = random.Random(0)
    quanta = [
        CREDIT_PER_TOKEN,
        *(
            int(rng.uniform(0.1, 2) * tokens_per_visit * CREDIT_PER_TOKEN)
            for _ in range(99)
        ),
    ]
    sizes = [rng.randrange(60) for _ in quanta]
    expected = []
    deficits = [0] * len(quanta)
    emitted_counts = [0] * len(quanta)
    while len(expected) < sum(sizes):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while (
                deficits[queue] >= CREDIT_PER_TOKEN
                and emitted_counts[queue] < sizes[queue]
            ):
                expected.append((queue, emitted_counts[queue]))
                deficits[queue] -= CREDIT_PER_TOKEN
                emitted_counts[queue] += 1

    rows = [
        (n, quanta[n], start, min(7, size - start))
        for n, size in enumerate(sizes)
        for start in range(0, size, 7)
    ]
    spans_df = strained_spark.createDataFrame(
        rows, "queue bigint, quantum bigint, ahead bigint, doc_tokens bigint"
    )
    turns = schedule_turns(spans_df).collect()
    actual = [
        (turn.place + offset, (turn.queue, turn.token + offset))
        for turn in turns
        for offset in range(turn.length)
    ]
    assert sorted(actual) == list(enumerate(expected))


def test_windows_preserve_source_proportions_with_1000_sources(spark, tokenizer):
    rows = [
        make_doc(
            n, " ".join(random_words(n, 10 + n % 30)), f"site{n if n < 1000 else 0}"
        )
        for n in range(1500)
    ]
    pieces = dicts(
        pack_documents(
            make_documents_df(spark, rows),
            tokenizer,
            sequence_tokens=100,
            window_sequences=100,
        )
    )
    assert_contiguous(pieces, 100)
    source_tokens = Counter()
    window_tokens = Counter()
    for piece in pieces:
        source_tokens[piece["source"]] += piece["length"]
        window_tokens[piece["window_id"], piece["source"]] += piece["length"]
        # A window starts early by the sum of its carried-over deficits, which are less than one token per source.
        assert (
            -1000
            < piece["sequence_id"] * 100 + piece["offset"] - piece["window_id"] * 10_000
            < 10_000
        )
    num_windows = source_tokens.total() / 10_000
    assert len(source_tokens) == 1000 and num_windows > 10
    assert all(
        abs(window_tokens[n, source] - size / num_windows) < 1.01
        for source, size in source_tokens.items()
        for n in range(int(num_windows))
    )


def test_edge_case_token_ids_round_trip_through_pieces_and_sequences(
    strained_spark, tokenizer, plain_ids
):
    rows = make_edge_case_rows() + [
        make_doc(n, " ".join(random_words(n, 30)), f"site{n % 5}") for n in range(30)
    ]
    packed_df = pack_documents(
        make_documents_df(strained_spark, rows), tokenizer, sequence_tokens=100
    )
    pieces = dicts(packed_df)
    assert_contiguous(pieces, 100)

    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(restored[piece["doc_id"], piece["copy"]])
        restored[piece["doc_id"], piece["copy"]] += decode_token_ids(piece)
    expected = [(row["doc_id"], *plain_ids(row["text"]), 0) for row in rows]
    assert_same_rows(
        [(doc_id, *ids) for (doc_id, _), ids in restored.items()], expected
    )

    token_stream = [
        token_id
        for piece in sorted(pieces, key=lambda row: (row["sequence_id"], row["offset"]))
        for token_id in decode_token_ids(piece)
    ]
    sequences = sorted(
        dicts(assemble_sequences(packed_df, 100)), key=lambda row: row["sequence_id"]
    )
    assert [
        token_id for row in sequences for token_id in row["ids"][: row["n_tokens"]]
    ] == token_stream


def test_windows_match_target_proportions_for_any_partitioning(spark, tokenizer):
    rows = [make_doc(n, " ".join(random_words(n, 40)), "abc"[n % 3]) for n in range(90)]
    weights = {"a": 5, "b": 2}
    shares = {"a": 5 / 8, "b": 2 / 8, "c": 1 / 8}
    packing_options = {"sequence_tokens": 100, "window_sequences": 1}
    pieces = dicts(
        pack_documents(
            make_documents_df(spark, rows), tokenizer, weights, **packing_options
        )
    )
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece["sequence_id"], piece["source"]] += piece["length"]
    first_exhausted_at = max(
        sequence for sequence, source in token_counts if source == "a"
    )
    for source, share in shares.items():
        counts = [
            token_counts[sequence, source] for sequence in range(first_exhausted_at - 1)
        ]
        assert (
            counts == pytest.approx([100 * share] * len(counts), abs=2)
            and len(counts) > 30
        )
        assert sum(counts) == pytest.approx(100 * share * len(counts), abs=2)

    repartitioned_df = make_documents_df(
        derive_session(spark, {"spark.sql.shuffle.partitions": "3"}),
        rows[::-1],
        partitions=5,
    )
    assert_same_rows(
        dicts(pack_documents(repartitioned_df, tokenizer, weights, **packing_options)),
        pieces,
    )


def test_invalid_utf8_is_packed_as_replacement_characters(spark, tokenizer, plain_ids):
    # The text intentionally contains an invalid UTF-8 byte.
    invalid_utf8_df = make_documents_df(spark, [make_doc(1, "")]).selectExpr(
        "doc_id", "source", "cast(x'6120ff62' AS string) AS text"
    )
    (piece,) = dicts(pack_documents(invalid_utf8_df, tokenizer))
    assert decode_token_ids(piece) == [*plain_ids("a \N{REPLACEMENT CHARACTER}b"), 0]


def test_short_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(length, 0, np.full(length, 7, "<u4").tobytes()) for length in (3, 4)]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id bigint, offset bigint, ids binary"
    )
    assert sorted(assemble_sequences(pieces_df, 8, pad_id=9).collect()) == [
        (3, 3, [7] * 3 + [9] * 5),
        (4, 4, [7] * 4),
    ]


def test_packed_pieces_query_covers_every_document_with_valid_checksums(
    spark, sample_folder, plain_ids
):
    rows = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    tokens_by_doc = {
        row["doc_id"]: np.array([*plain_ids(row["text"]), 0], "<u4") for row in rows
    }
    pieces = dicts(packed_pieces(spark, sample_folder))
    packed_counts = Counter()
    assert_contiguous(pieces, 1024)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = (
            tokens_by_doc[piece["doc_id"]],
            packed_counts[piece["doc_id"]],
        )
        checksum = crc32(token_ids[start : start + piece["length"]])
        assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (
            start,
            len(token_ids),
            checksum,
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        median(piece["length"] for piece in pieces)
        >= median(packed_counts.values()) / 2
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert dicts(pack_documents(make_documents_df(spark, []), tokenizer)) == []
