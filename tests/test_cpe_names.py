import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from flawmap.functions.cpe import (
    NAME_FIELDS,
    format_name,
    has_all_fields,
    is_pinned_name,
)
from flawmap.operators.dictionary import parse_cpe_names
from tests.support.results import dicts


def parse(spark, *names):
    return parse_cpe_names(
        spark.createDataFrame([(name,) for name in names], "cpe_name string")
    )


def parse_fields(spark, name):
    (row,) = dicts(parse(spark, name))
    return [row[field] for field in NAME_FIELDS]


def test_parses_fields_in_order_and_allows_empty_fields(spark):
    assert parse_fields(spark, "cpe:2.3:a:b:c:d:e:f:g:h:i:j:") == [*"abcdefghij", ""]


def test_preserves_escape_sequences_within_fields(spark):
    assert parse_fields(spark, r"cpe:2.3:a:x\$y:x\:y:x\\y:*:*:*:*:*:*:")[1:4] == [
        r"x\$y",
        r"x\:y",
        r"x\\y",
    ]


def test_colon_after_escaped_backslash_is_a_delimiter(spark):
    assert parse_fields(spark, r"cpe:2.3:a:v\\:p:1:*:*:*:*:*:*:*")[1:3] == [
        "v\\\\",
        "p",
    ]


def test_drops_dangling_backslash(spark):
    assert parse_fields(spark, "cpe:2.3:a:v:p:1:*:*:*:*:*:*:x\\")[-1] == "x"


def test_does_not_validate_prefix(spark):
    assert parse_fields(spark, "foo:bar:a:v:p:1:*:*:*:*:*:*:*")[:4] == [
        "a",
        "v",
        "p",
        "1",
    ]


def test_wrong_field_count_returns_count_and_null_fields(spark):
    rows = dicts(parse(spark, "", "cpe:2.3:a:v:p", "cpe:2.3:a:v:p:1:*:*:*:*:*:*:*:*"))
    assert [row["field_count"] for row in rows] == [1, 5, 14]
    assert {row[field] for row in rows for field in NAME_FIELDS} == {None}


def test_parses_very_long_escaped_field(spark):
    product = r"x\:" * 50_000
    assert parse_fields(spark, f"cpe:2.3:a:v:{product}:1:*:*:*:*:*:*:*")[2] == product


CHARACTER = st.sampled_from(
    ["a", "*", " ", "é", "\n", "\\:", "\\\\", "\\\n", "\\\U0001f600"]
)
FIELD = st.lists(CHARACTER, max_size=4).map("".join)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.lists(FIELD, min_size=11, max_size=11), min_size=1, max_size=20))
def test_parse_and_format_round_trip(spark, names):
    parsed_df = parse(spark, *(":".join(["cpe", "2.3", *fields]) for fields in names))
    rows = dicts(
        parsed_df.withColumn(
            "formatted", format_name({field: col(field) for field in NAME_FIELDS})
        )
    )
    assert [[row[field] for field in NAME_FIELDS] for row in rows] == names
    assert all(row["formatted"] == row["cpe_name"] for row in rows)


def test_name_predicates_agree_with_parsed_fields(spark):
    rng = random.Random(0)
    names = [
        "".join(rng.choices(":::::\\*-a\n", k=rng.randrange(18, 30)))
        for _ in range(5_000)
    ]
    name_col = col("cpe_name")
    result_df = parse(spark, *names).select(
        "field_count", "cpe_version", has_all_fields(name_col), is_pinned_name(name_col)
    )
    for field_count, version, is_complete, is_pinned in result_df.collect():
        assert is_complete == (field_count == 13)
        assert not is_complete or is_pinned == (version not in ("*", "-"))
