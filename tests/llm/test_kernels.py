from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flawmap.llm import forests, tokenizing
from flawmap.llm.documents import compress, decompress
from flawmap.llm.signature_trees import (
    Components,
    build_tree,
    make_leaves,
    find_similar_leaves,
)
from flawmap.llm.tasks import split_by_keys, map_groups, split_by_bytes
from flawmap.llm.words import shingle_sets, split_words
from flawmap.session import derive_session
from tests.llm.corpora import (
    find_connected_components,
    random_words,
    make_shingles,
    find_similar_pairs,
    words_of,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\0",
    *"aAbé1.<😀€",
    "'s",
    "  ",
    "\n\n",
    "longerthaneight",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


def split(values, offsets):
    return [part.tolist() for part in np.split(values, offsets[1:-1])]


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_words_match(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    expected_words = [word for text in texts for word in words_of(text)]
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, size):
    hashed = split(*shingle_sets(pa.array(texts, pa.string()), size))
    expected = [make_shingles(text, size) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert [len({*a} & {*b}) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


@given(texts=TEXTS)
@settings(deadline=None, max_examples=500)
def test_cached_encoding_matches_reference_tokenizer(tokenizer, plain_ids, texts):
    assert split(*tokenizer.encode(pa.array(texts, pa.string()))) == list(
        map(plain_ids, texts)
    )


def test_token_ids_are_correct_after_cache_overflow(tokenizer, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_SLOTS", 16)
    monkeypatch.setattr(tokenizing, "_MEMO_IDS", 1000)
    tokenizing._create_encoder.cache_clear()
    for seed in range(30):
        text = " ".join(random_words(seed, 10 * seed, vocabulary=30))
        assert tokenizer.encode(pa.array([text]))[0].tolist() == plain_ids(text)
    tokenizing._create_encoder.cache_clear()


@given(
    st.lists(st.sets(st.integers(0, 9)), min_size=2, max_size=14),
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
@settings(deadline=None)
def test_signature_trees_find_every_similar_pair(sets, threshold):
    leaves = make_leaves([np.array(sorted(tokens), np.uint64) for tokens in sets])
    tree = build_tree(leaves)
    expected = find_similar_pairs(dict(enumerate(sets)), threshold)
    actual = [
        (min(a, b), max(a, b), similarity)
        for a, b, similarity in find_similar_leaves(tree, tree, threshold)
    ]
    assert sorted(actual) == [
        (a, b, float(similarity)) for (a, b), similarity in expected.items()
    ]

    cross_tree_pairs = find_similar_leaves(
        build_tree(leaves[::2]), build_tree(leaves[1::2]), threshold
    )
    assert {(min(a, b), max(a, b)) for a, b, _ in cross_tree_pairs} == {
        (a, b) for a, b in expected if (a + b) % 2
    }

    members = range(len(sets))
    spanning_edges = [
        (a, b)
        for a, b, _ in find_similar_leaves(tree, tree, threshold, Components(members))
    ]
    assert find_connected_components(
        members, spanning_edges
    ) == find_connected_components(members, expected)
    assert len(spanning_edges) == len(sets) - len(
        set(find_connected_components(members, expected).values())
    )


@given(
    st.lists(st.sets(st.integers(0, 150), max_size=30), min_size=2, max_size=8),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_signature_filter_has_no_false_negatives_at_any_bitmap_saturation(
    excluded_tokens, bitmap_words
):
    sets = dict(enumerate(set(range(150)) - tokens for tokens in excluded_tokens))
    signatures = forests.compute_signatures(
        pa.array([" ".join(map(str, tokens)) for tokens in sets.values()]),
        1,
        bitmap_words,
    )
    members = np.array(
        [(doc_id, len(tokens), doc_id) for doc_id, tokens in sets.items()]
    )
    tile = forests._Tile(
        {
            "members": members,
            "bitmaps": b"".join(signatures["bitmap"].to_pylist()),
            "partners": [],
        }
    )
    candidate_mask = tile.may_link(tile, Fraction(9, 10))
    assert all(
        candidate_mask[pair] for pair in find_similar_pairs(sets, Fraction(9, 10))
    )


def test_text_compression_round_trips():
    assert decompress(pa.array(compress(pa.array(["é😀", None, ""])))).to_pylist() == [
        "é😀",
        None,
        "",
    ]


def test_split_by_bytes_splits_on_row_boundaries():
    batch = pa.record_batch({"text": ["aaaa", None, "bbbb", "c" * 30, "d"]})
    assert [len(chunk) for chunk in split_by_bytes(batch, max_bytes=8)] == [3, 1, 1]


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    def count_group_rows(batch):
        for group in split_by_keys(batch, ["key"]):
            yield {"key": group["key"][:1], "rows": [len(group)]}

    session = derive_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    df = session.range(20).selectExpr("id AS key", "explode(sequence(0, id))")
    assert sorted(
        map_groups(df, ["key"], count_group_rows, "key bigint, rows int").collect()
    ) == [(n, n + 1) for n in range(20)]
