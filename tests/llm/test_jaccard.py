from collections import Counter
from fractions import Fraction
from hashlib import sha256

import pyarrow as pa
import pytest

from flawmap.distributed.broadcasts import MAX_BROADCAST_BYTES_SETTING
from flawmap.distributed.checkpoints import materialize
from flawmap.llm import forests
from flawmap.llm.documents import compress_texts
from flawmap.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
    build_prefix_neighbourhoods,
)
from flawmap.llm.neighbourhoods import Similarity
from flawmap.session import derive_session
from tests.llm.corpora import (
    find_connected_components,
    make_doc,
    make_documents_df,
    make_near_duplicates,
    random_words,
    make_shingles,
    find_similar_pairs,
    make_template_pages,
)
from tests.support.results import assert_same_rows, dicts


def shingle_sets_by_id(rows, size):
    return {
        row["doc_id"]: make_shingles(row["text"], size)
        for row in rows
        if row["doc_id"] is not None
    }


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(4, Fraction(85, 100), tile_documents=4)]
)
def test_components_match_brute_force_for_any_tile_size(strained_spark, similarity):
    sets = shingle_sets_by_id(make_near_duplicates(), similarity.shingle_words)
    expected = find_connected_components(
        sets, find_similar_pairs(sets, similarity.threshold)
    )
    result = jaccard_components(
        make_documents_df(strained_spark, make_near_duplicates()), similarity
    )
    assert_same_rows(
        dicts(result),
        [(doc_id, len(sets[doc_id]), expected[doc_id]) for doc_id in sets],
    )


def test_links_and_degrees_match_brute_force(spark):
    sets = shingle_sets_by_id(make_near_duplicates(), 5)
    expected = find_similar_pairs(sets, Fraction(4, 5))
    links, documents = map(
        dicts,
        jaccard_links(
            make_documents_df(spark, make_near_duplicates()),
            Similarity(tile_documents=16),
        ),
    )

    canonical_ids = {row["original"] for row in documents}
    assert_same_rows(
        links,
        [
            (a, b, float(similarity))
            for (a, b), similarity in expected.items()
            if {a, b} <= canonical_ids
        ],
    )
    degrees = Counter(doc_id for pair in expected for doc_id in pair)
    assert {row["doc_id"]: row["n_links"] for row in documents} == {
        doc_id: degrees[doc_id] for doc_id in sets
    }


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    at_threshold = [f"a{n}" for n in range(20)]
    below_threshold = [f"b{n}" for n in range(20)]
    texts = {
        5: at_threshold,
        2: at_threshold[:17],
        6: below_threshold,
        1: below_threshold[:16],
        7: "",
        8: "",
        None: at_threshold,
    }
    docs_df = make_documents_df(
        spark, [make_doc(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    deduplicated_df = drop_near_duplicates(docs_df, Similarity(1, 0.85))
    assert_same_rows(
        dicts(deduplicated_df), [row for row in dicts(docs_df) if row["doc_id"] != 5]
    )


def test_removes_duplicate_rows_but_keeps_distinct_texts_sharing_an_id(strained_spark):
    texts = (" ".join(random_words(seed, 30)) for seed in range(3))
    duplicate_text, shared_id_text, unique_text = sorted(
        texts, key=lambda text: sha256(text.encode()).digest()
    )
    rows = [
        make_doc(1, duplicate_text),
        make_doc(1, duplicate_text, "mirror"),
        make_doc(2, duplicate_text),
        make_doc(2, shared_id_text),
        make_doc(2, shared_id_text),
        make_doc(3, unique_text),
    ]
    docs_df = make_documents_df(strained_spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        dicts(deduplicated_df.select("doc_id", "text")),
        [(1, duplicate_text), (2, shared_id_text), (3, unique_text)],
    )


def test_shuffles_only_duplicates_and_candidates_when_ids_exceed_broadcast_limit(
    spark, monkeypatch
):
    shuffled_counts = []

    def compress_texts_spy(texts_df):
        shuffled_counts.append(texts_df.count())
        return compress_texts(texts_df)

    for module in ("documents", "neighbourhoods"):
        monkeypatch.setattr(f"flawmap.llm.{module}.compress_texts", compress_texts_spy)
    texts = [" ".join(random_words(seed, 40, vocabulary=10**9)) for seed in range(2000)]
    texts += texts[:200] + [f"{text} more" for text in texts[200:300]]
    docs_df = make_documents_df(
        derive_session(spark, {MAX_BROADCAST_BYTES_SETTING: "300"}),
        [make_doc(*row) for row in enumerate(texts)],
    )
    assert_same_rows(
        dicts(drop_near_duplicates(docs_df)),
        [row for row in dicts(docs_df) if row["doc_id"] < 2000],
    )
    # A filter this small yields false positives, which are also shuffled but must be left intact.
    assert len(shuffled_counts) == 2 and all(
        200 < count < 400 for count in shuffled_counts
    )


def test_common_passage_generates_no_candidate_pairs_and_loses_no_links(
    spark, sent_texts
):
    passage = random_words("everywhere", 88)
    rows = [
        make_doc(i, " ".join(passage + random_words(i, 14, vocabulary=10**9)))
        for i in range(1500)
    ]
    texts_df = make_documents_df(spark, rows).select("doc_id", "text")
    assert build_prefix_neighbourhoods(texts_df, Similarity())[1].count() == 0

    with_passage_doc_df = make_documents_df(
        spark, [*rows, make_doc(2000, " ".join(passage))]
    )
    assert {
        row["component_id"] for row in dicts(jaccard_components(with_passage_doc_df))
    } == {0}
    assert len(sent_texts) == 1


def test_template_page_shuffle_scales_linearly_and_only_similar_texts_cross_tiles(
    spark, sent_texts
):
    similarity = Similarity(4, Fraction(85, 100))
    for count in (1000, 4000):
        pages = make_template_pages(count)
        near_duplicates = [
            make_doc(count + page["doc_id"], page["text"].replace("page15-", "new"))
            for page in pages[:40]
        ]
        components_df = jaccard_components(
            make_documents_df(spark, pages + near_duplicates), similarity
        ).where("doc_id != component_id")
        assert sorted(components_df.select("doc_id", "component_id").collect()) == [
            (count + n, n) for n in range(40)
        ]
    within_tile_small, cross_tile_small, within_tile_large, cross_tile_large = (
        sent_texts
    )
    assert (
        within_tile_large < 4.5 * within_tile_small
        and max(cross_tile_small, cross_tile_large) < 500
    )


def test_upper_tree_levels_prune_tile_pairs_by_template_size_and_component(
    spark, monkeypatch
):
    monkeypatch.setattr(forests, "_FAN_OUT", 3)
    texts = [
        f"{page['text']} own{page['doc_id']}"
        for template in "abcd"
        for page in make_template_pages(64, template)
    ]
    texts += [page["text"][:300] for page in make_template_pages(64, "a")]
    members = {
        "doc_id": range(len(texts)),
        "size": [len(make_shingles(text, 4)) for text in texts],
        "component": [max(i, 63) for i in range(len(texts))],
    }
    signatures_df = spark.createDataFrame(
        pa.table(members | forests.compute_signatures(pa.array(texts), 4, 20))
    )
    tiles_df = materialize(
        forests.pack_tiles(
            signatures_df.selectExpr(
                "*", "0L AS leader", "component = 63 AS is_largest"
            ),
            16,
        )
    )
    assert tiles_df.count() == 20
    assert forests.find_candidate_tile_pairs(
        tiles_df, Fraction(85, 100)
    ).count() == 4 * (4 + 3 + 2 + 1)


def test_empty_input_returns_no_rows(spark):
    assert dicts(jaccard_components(make_documents_df(spark, []))) == []
