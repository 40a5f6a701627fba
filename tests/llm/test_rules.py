import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from flawmap.llm import measures
from flawmap.llm.queries import rule_verdicts
from flawmap.llm.rules import (
    PROSE_RULES,
    Rule,
    Trial,
    check_rules,
    filter_by_rules,
    run_cascade,
)
from flawmap.llm.words import split_words
from tests.llm.corpora import make_doc, make_documents_df, make_edge_case_rows, words_of
from tests.support.results import assert_same_rows, dicts

FRAGMENTS = [
    *" \n\t\r\x1c \0aAé1.#<-*•…😀",
    "a ",
    "a b ",
    "a\n",
    "\n\n",
    "...",
    "longerthaneight ",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def plain_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_capitals": len(re.findall("[A-Z]", text or "")),
        "n_letterless_words": sum(
            word.isascii() and not re.search("[A-Za-z]", word) for word in words
        ),
        "n_lines": len(lines),
        "n_bullet_lines": sum(
            words_of(line)[0] in ("-", "*", "•", "‣", "▪") for line in lines
        ),
        "n_ellipsis_lines": sum(
            words_of(line)[-1].endswith(("...", "…")) for line in lines
        ),
    }


def reference_failed_rules(text):
    counts, failed_rules = plain_counts(text), set()
    for rule in PROSE_RULES:
        count = counts[rule.count.__name__]
        denominator = counts[rule.whole.__name__] if rule.whole else 100
        if (
            100 * count < rule.least * denominator
            or rule.most is not None
            and 100 * count > rule.most * denominator
        ):
            failed_rules.add(rule.name)
    return failed_rules


def make_rule_violations():
    """Return synthetic texts that each violate one rule, keyed by rule name."""
    words = [f"word{i}" for i in range(60)]
    return {
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words + words[:21]),
        "word_length": " ".join(word * 2 for word in words),
        "symbols": " ".join(words) + "#" * 7,
        "capitals": " ".join(words).upper(),
        "letterless_words": " ".join(words + [f"{i}.000" for i in range(16)]),
        "repeated_lines": "\n".join(f"{word}\nagain" for word in words),
        "bullet_lines": "\n".join(f"• {word}" for word in words),
        "ellipsis_lines": "…\n".join(words),
    }


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_counts_match_reference(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = list(map(plain_counts, texts))
    for name in expected[0]:
        assert getattr(measures, name)(words).tolist() == [
            counts[name] for counts in expected
        ], name


@given(st.permutations(PROSE_RULES))
@settings(deadline=None, max_examples=20)
def test_cascade_is_order_independent_and_thresholds_are_inclusive(rules):
    words = [f"word{i}" for i in range(60)]
    boundary_texts = [
        " ".join(words[:50]),
        " ".join(words + words[:20]),
        " ".join(words) + "#" * 6,
    ]
    failed_rule_indices, _ = run_cascade(
        pa.array([*make_rule_violations().values(), *boundary_texts]), rules
    )
    assert [
        rules[index].name if index >= 0 else None for index in failed_rule_indices
    ] == [*make_rule_violations(), None, None, None]


def test_cascade_skips_texts_rejected_by_earlier_rules():
    calls = []

    def spy_count(words):
        calls.append(words.counts.tolist())
        return words.counts

    rules = [
        Rule("short", measures.n_words, least=2),
        Rule("long", spy_count, most=2),
        Rule("again", spy_count, least=3),
    ]
    unreachable_rule = Rule("never", lambda words: calls.append("unreachable"))
    assert run_cascade(
        pa.array(["a", "a b", None, "a b c"]), [*rules, unreachable_rule]
    )[0].tolist() == [0, 2, 0, 1]
    assert calls == [[2, 3]]


def test_orders_rules_by_marginal_rejections_per_marginal_cost():
    broad, redundant, narrow, slow = (
        Rule(name, name) for name in ("broad", "echo", "narrow", "slow")
    )
    rejection_counts = {
        frozenset({broad, redundant, slow}): 50,
        frozenset({broad}): 5,
        frozenset({narrow}): 9,
        frozenset(): 99,
    }
    trial = Trial({"broad": 1, "echo": 1, "narrow": 1, "slow": 30}, rejection_counts)
    assert trial.order([slow, redundant, narrow, broad]) == [
        broad,
        narrow,
        redundant,
        slow,
    ]
    assert trial.order([redundant, narrow, broad, slow], counted=["slow"]) == [
        slow,
        narrow,
        broad,
        redundant,
    ]


def test_trial_measures_cost_and_selectivity_on_sample(spark):
    def slow_count(words):
        deadline = time.thread_time() + 0.05
        while time.thread_time() < deadline:
            pass
        return words.counts

    slow = Rule("slow", slow_count, least=8)
    fast = Rule("fast", measures.n_words, least=3)
    trial = Trial.run(
        make_documents_df(spark, [make_doc(n, "a " * (n % 10)) for n in range(5000)]),
        [slow, fast],
        1000,
    )
    expected_counts = {
        frozenset(): 200,
        frozenset({slow}): 500,
        frozenset({slow, fast}): 300,
    }
    assert np.allclose(
        [trial.rejected[failed_rules] for failed_rules in expected_counts],
        list(expected_counts.values()),
        rtol=0.25,
    )
    assert trial.order([slow, fast]) == [fast, slow]


def test_checking_and_filtering_agree_on_edge_case_rows(strained_spark):
    rows = [
        make_doc(doc_id, text)
        for doc_id, text in enumerate(make_rule_violations().values())
    ] + make_edge_case_rows()
    docs_df = make_documents_df(strained_spark, rows)
    failed_rules = {row["doc_id"]: reference_failed_rules(row["text"]) for row in rows}
    checked_rows = dicts(check_rules(docs_df))
    assert len(checked_rows) == len(rows) and all(
        row["kept"] == (not failed_rules[row["doc_id"]]) for row in checked_rows
    )
    assert all(
        row["rejected_by"] in (failed_rules[row["doc_id"]] or {None})
        for row in checked_rows
    )
    valid_rows = dicts(filter_by_rules(docs_df))
    assert_same_rows(
        valid_rows, [row for row in dicts(docs_df) if not failed_rules[row["doc_id"]]]
    )
    assert len(valid_rows) == 4


def test_query_matches_reference_and_keeps_high_quality_documents(spark, sample_folder):
    expected = []
    for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist():
        counts = list(plain_counts(row["text"]).values())[:5]
        base_failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        expected.append(
            (
                row["doc_id"],
                *counts,
                base_failed,
                not reference_failed_rules(row["text"]),
            )
        )
    result = dicts(rule_verdicts(spark, sample_folder))
    assert_same_rows(result, expected)

    quality_by_id = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    }
    confusion_matrix = Counter(
        (quality_by_id.get(row["doc_id"]), row["kept"])
        for row in result
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        dicts(check_rules(make_documents_df(spark, [])))
        == dicts(filter_by_rules(make_documents_df(spark, [])))
        == []
    )
