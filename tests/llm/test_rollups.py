import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, raise_error
from tokenizers import Tokenizer

from flawmap.llm.rollups import TokenRollup, as_deletes, row_image, as_inserts
from flawmap.llm.tokenizing import TOKENIZER_FOLDER_VARIABLE, SharedTokenizer
from tests.llm.corpora import (
    make_doc,
    make_documents_df,
    make_edge_case_rows,
    random_words,
)
from tests.support.results import assert_same_rows, dicts

ROWS = [
    make_doc(n, " ".join(random_words(n, 20)), f"site{n % 3}", "ed"[n % 2])
    for n in range(12)
]


def reference_rollup(rows, version, tokenize):
    totals = defaultdict(lambda: np.zeros(3, int))
    for row in rows:
        totals[row["source"], row["lang"], version] += (
            1,
            len((row["text"] or "").encode()),
            len(tokenize(row["text"])),
        )
    return [(*group_key, *measures) for group_key, measures in totals.items()]


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "totals"))


def test_inserts_updates_and_deletes_match_full_recompute(
    spark, rollup, tokenizer, plain_ids
):
    initial_rows = ROWS + make_edge_case_rows()
    deleted_rows = [
        row for row in ROWS if row["source"] == "site0"
    ] + make_edge_case_rows()[-2:]
    rollup.commit(1, as_inserts(make_documents_df(spark, initial_rows)), tokenizer)
    after_image = (
        row_image().withField("text", lit("new words")).withField("lang", lit("fr"))
    )
    updates_df = make_documents_df(spark, ROWS[1:2]).select(
        row_image().alias("before"), after_image.alias("after")
    )
    rollup.commit(
        2,
        updates_df.union(as_deletes(make_documents_df(spark, deleted_rows))),
        tokenizer,
    )

    final_rows = (
        [row for row in ROWS[2:] if row not in deleted_rows]
        + make_edge_case_rows()[:-2]
        + [ROWS[1] | {"text": "new words", "lang": "fr"}]
    )
    assert_same_rows(
        dicts(rollup.totals()),
        reference_rollup(final_rows, tokenizer.version, plain_ids),
    )
    assert_same_rows(
        dicts(rollup.totals(1)),
        reference_rollup(initial_rows, tokenizer.version, plain_ids),
    )


def test_batch_is_applied_exactly_once_after_failure_and_replay(
    spark, rollup, tokenizer, plain_ids
):
    docs_df = make_documents_df(spark, ROWS)
    with pytest.raises(Exception, match="lost"):
        rollup.commit(
            10,
            as_inserts(docs_df.withColumn("text", raise_error("lost").cast("string"))),
            tokenizer,
        )
    assert rollup.batches() == [] and dicts(rollup.totals()) == []

    assert [rollup.commit(10, as_inserts(docs_df), tokenizer) for _ in range(2)] == [
        True,
        False,
    ]
    assert rollup.commit(11, as_inserts(make_documents_df(spark, [])), tokenizer)
    with pytest.raises(ValueError, match="older"):
        rollup.commit(9, as_inserts(docs_df), tokenizer)
    assert_same_rows(
        dicts(rollup.totals()), reference_rollup(ROWS, tokenizer.version, plain_ids)
    )


def test_totals_are_grouped_by_tokenizer_version(spark, rollup, tokenizer, plain_ids):
    path = os.path.join(os.environ[TOKENIZER_FOLDER_VARIABLE], "word_bpe_49k.json")
    other_tokenizer = SharedTokenizer.load(spark, path)
    reference_tokenizer = Tokenizer.from_file(path)
    rollup.commit(
        0, as_inserts(make_documents_df(spark, ROWS)), tokenizer, other_tokenizer
    )
    other_totals = reference_rollup(
        ROWS,
        other_tokenizer.version,
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )
    assert_same_rows(
        dicts(rollup.totals()),
        reference_rollup(ROWS, tokenizer.version, plain_ids) + other_totals,
    )


def test_empty_input_returns_no_rows(spark, rollup, tokenizer):
    assert (
        rollup.commit(0, as_inserts(make_documents_df(spark, [])), tokenizer)
        and dicts(rollup.totals()) == []
    )
