import random
import re
from functools import cmp_to_key
from itertools import pairwise, zip_longest

from flawmap.functions.versions import compare_versions, version_key

# The version strings in each inner list compare equal.
ASCENDING_VERSION_GROUPS = [
    ["dev", "Snapshot"],
    ["0.dev"],
    ["", "0", "0.0", "...", "٣"],
    ["0.9"],
    ["1.0dev"],
    ["1.0a1", "1.0alpha1", "1.0-ALPHA.1"],
    ["1.0b2", "1.0beta2"],
    ["1.0milestone"],
    ["1.0pre", "1.0preview"],
    ["1.0rc1"],
    ["1.0.0rc1"],
    ["1", "1.0", "01.0.0", " 1 ", "1K"],
    ["1.0a"],
    ["1.0a.1"],
    ["1.0p1"],
    ["1.0z"],
    ["1.0za"],
    ["1.0.1"],
    ["1.0-2", "1.0.2"],
    ["1.2", "1.02"],
    ["1.9"],
    ["1.10"],
    ["10"],
    ["9" * 22],
    ["1" + "0" * 22],
    ["1" + "0" * 1200],
]
PRE_RELEASES = [
    {"dev", "snapshot"},
    {"alpha"},
    {"beta"},
    {"milestone"},
    {"pre", "preview"},
    {"rc"},
]


def compute_version_keys(spark, versions):
    df = spark.createDataFrame([(version,) for version in versions], "version string")
    return dict(df.select("version", version_key("version")).collect())


def tokenize_version(version):
    for token_match in re.finditer(r"[0-9]+|[A-Za-z]+", version):
        token = token_match.group().lower()
        if re.match("[0-9]", version[token_match.end() :]):
            token = {"a": "alpha", "b": "beta"}.get(token, token)
        if token.isdigit():
            yield (3, int(token)) if int(token) else (1, 0)
        else:
            yield next(
                (
                    (0, rank)
                    for rank, labels in enumerate(PRE_RELEASES)
                    if token in labels
                ),
                (2, token),
            )


def compare(left, right):
    pairs = zip_longest(
        tokenize_version(left), tokenize_version(right), fillvalue=(1, 0)
    )
    return next((-1 if a < b else 1 for a, b in pairs if a != b), 0)


def test_version_keys_sort_known_versions_in_release_order(spark):
    keys = compute_version_keys(
        spark, [version for group in ASCENDING_VERSION_GROUPS for version in group]
    )
    for group in ASCENDING_VERSION_GROUPS:
        assert len({keys[version] for version in group}) == 1, group
    for lower, higher in pairwise(ASCENDING_VERSION_GROUPS):
        assert keys[lower[0]] < keys[higher[0]], (lower, higher)


def test_version_key_order_matches_reference_comparator(spark):
    fragments = [
        "0",
        "0",
        "00",
        "1",
        "2",
        "10",
        ".",
        ".",
        "-",
        "a",
        "B",
        "rc",
        "pre",
        "dev",
        "z",
        "ab",
        "İ",
        " ",
    ]
    rng = random.Random(1)
    keys = compute_version_keys(
        spark,
        {"".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(4_000)},
    )
    for left, right in pairwise(sorted(keys, key=cmp_to_key(compare))):
        assert (keys[left] > keys[right]) - (keys[left] < keys[right]) == compare(
            left, right
        ), (left, right)


def test_compare_versions_returns_sign_and_propagates_null(spark):
    pairs = spark.createDataFrame(
        [("1.9", "1.10"), ("1", "1.0"), ("2", "2rc1"), (None, "1")],
        "a string, b string",
    )
    assert [row[0] for row in pairs.select(compare_versions("a", "b")).collect()] == [
        -1,
        0,
        1,
        None,
    ]
