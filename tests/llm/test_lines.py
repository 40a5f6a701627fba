import random
from collections import defaultdict

from flawmap.llm.lines import (
    boilerplate_report,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpora import make_doc, make_documents_df, make_edge_case_rows
from tests.support.results import assert_same_rows, dicts


def test_removes_only_lines_that_reach_min_sites(strained_spark):
    cases = [
        ("a", "Menu\nown\n\nMenu\nTwo sites", "own\n\nTwo sites"),
        ("b", "  Menu\r\n\nTwo sites\n", "\nTwo sites\n"),
        (None, "Menu", ""),
        (None, "menu\n\nlast", "menu\n\nlast"),
        *[("a", "One site\nOne site", "One site\nOne site")] * 4,
        ("a", "\n".join(["Menu", "x"] * 30_000), "\n".join(["x"] * 30_000)),
    ]
    input_rows, expected_rows = (
        [make_doc(i or None, row[text_index], row[0]) for i, row in enumerate(cases)]
        * 2
        + make_edge_case_rows()
        for text_index in (1, 2)
    )
    cleaned_df = remove_boilerplate(
        make_documents_df(strained_spark, input_rows), min_sites=3
    )
    assert cleaned_df.columns == make_documents_df(strained_spark, []).columns
    assert_same_rows(
        dicts(cleaned_df), dicts(make_documents_df(strained_spark, expected_rows))
    )


def test_boilerplate_removal_matches_brute_force_on_random_pages(spark):
    rng = random.Random(0)
    sites_by_line = defaultdict(set)
    pages = [
        [" " * (n % 2) + str(int(rng.paretovariate(0.6))) for _ in range(n % 9)]
        for n in range(600)
    ]
    for i, lines in enumerate(pages):
        for line in lines:
            sites_by_line[line.strip()].add(i % 40)
    docs_df = make_documents_df(
        spark,
        [
            make_doc(i, "\n".join(lines), f"site{i % 40}")
            for i, lines in enumerate(pages)
        ],
    )
    expected = [
        "\n".join(line for line in lines if len(sites_by_line[line.strip()]) < 10)
        for lines in pages
    ]
    assert {9, 10} <= set(map(len, sites_by_line.values()))
    assert_same_rows(
        dicts(remove_boilerplate(docs_df).select("doc_id", "text")), enumerate(expected)
    )


def test_exact_counts_correct_low_precision_sketch_errors(spark):
    lines_df = spark.range(1, 700).selectExpr(
        "id AS line", "explode(sequence(1000 * id + 1, 1001 * id)) AS site"
    )
    boilerplate_df = find_boilerplate_lines(
        lines_df.union(lines_df), min_sites=200, sketch_bits=6
    )
    assert sorted(row.line for row in boilerplate_df.collect()) == list(range(200, 700))


def test_empty_input_returns_no_rows(spark):
    assert dicts(boilerplate_report(make_documents_df(spark, []))) == []
