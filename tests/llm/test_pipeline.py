from collections import Counter
from fractions import Fraction
from statistics import median

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    find_connected_components,
    make_doc,
    make_documents_df,
    labels,
    make_edge_case_rows,
    random_words,
    make_shingles,
    find_similar_pairs,
)


def read_stage_outputs(output_dir):
    return [pq.read_table(f"{output_dir}/{name}") for name, _ in STAGES]


def test_each_stage_processes_previous_stage_output(
    spark, sample_folder, tmp_path, plain_ids
):
    run(spark, sample_folder, str(tmp_path))
    docs = pq.read_table(f"{sample_folder}/documents.parquet")
    tables = read_stage_outputs(tmp_path)
    assert all(table.column_names == docs.column_names for table in tables[:-1])
    filtered, cleaned, deduplicated = (
        {row["doc_id"]: row for row in table.to_pylist()} for table in tables[:3]
    )
    mixed, pieces = (table.to_pylist() for table in tables[3:])

    label_rows = pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in label_rows
    ) > 0.98 * len(label_rows)

    (most_common_line, _), *_ = Counter(
        line for row in filtered.values() for line in row["text"].split("\n")
    ).most_common()
    assert cleaned.keys() <= filtered.keys() and len(cleaned) > 0.98 * len(filtered)
    assert all(
        most_common_line not in row["text"].split("\n")
        and row["n_chars"] == len(row["text"])
        for row in cleaned.values()
    )

    sets = {
        doc_id: set(map(hash, make_shingles(row["text"], 5)))
        for doc_id, row in cleaned.items()
    }
    assert (
        deduplicated.keys()
        == set(
            find_connected_components(
                sets, find_similar_pairs(sets, Fraction(4, 5))
            ).values()
        )
        < cleaned.keys()
    )

    assert all(row == deduplicated[row["doc_id"]] for row in mixed) and len(
        mixed
    ) > 1.3 * len(deduplicated)
    assert sum(piece["length"] for piece in pieces) == sum(
        len(plain_ids(row["text"])) + 1 for row in mixed
    )
    doc_lengths = [piece["doc_tokens"] for piece in pieces if piece["start"] == 0]
    assert median(piece["length"] for piece in pieces) >= median(doc_lengths) / 2


def test_keeps_one_copy_of_article_duplicated_across_sites(spark):
    article = "\n".join(" ".join(random_words(seed, 30)) for seed in "abc")
    stages = dict(STAGES)
    pages = {20 + n: " ".join(random_words(n, 30)) for n in range(12)}
    rows = [make_doc(n, article, f"site{n}") for n in range(12)] + [
        make_doc(n, f"Menu\n{pages[n]}", f"site{n}") for n in pages
    ]
    deduplicated_df = stages["ngram_jaccard_join"](
        spark, stages["line_dedup"](spark, make_documents_df(spark, rows), ""), ""
    )
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        0: article,
        **pages,
    }


@pytest.mark.parametrize("name, stage", STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    labels(spark, "quality", []).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = make_documents_df(spark, make_edge_case_rows())
    result = stage(spark, docs_df, str(tmp_path))
    assert name == "packing" or result.columns == docs_df.columns
    non_blank_ids = {
        row["doc_id"] for row in make_edge_case_rows() if (row["text"] or "").strip()
    }
    all_ids = {row["doc_id"] for row in make_edge_case_rows()}
    output_ids = set(result.toArrow()["doc_id"].to_pylist())
    if name == "source_mixing":
        assert set() < output_ids <= non_blank_ids
    else:
        assert output_ids == {
            "ngram_jaccard_join": all_ids - {9006},
            "packing": all_ids,
        }.get(name, non_blank_ids)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, "quality", []).write.parquet(f"{tmp_path}/labels.parquet")
    assert run(spark, str(tmp_path)).count() == 0
