"""Test that Python workers process documents in small batches, using synthetic and deliberately truncated files."""

from unittest.mock import patch

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_type

from flawmap.functions.feeds import CPE_DICT
from flawmap.queries.updates import source_state_merge
from flawmap.sources import cpe_xml
from flawmap.sources.archive import read_documents
from tests.support import frames
from tests.support.archives import write_archive
from tests.support.records import (
    DICTIONARY_URL,
    make_dictionary_body,
    make_document,
    entry,
    make_fetch,
    name,
)


def make_padded_body(product):
    """Return a single-product CPE dictionary padded to 256 KiB."""
    return make_dictionary_body(entry(name(product))).ljust(1 << 18)


def collect_batch_sizes(documents_df):
    """Return the number of files in each Arrow batch when a single task reads all documents."""

    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"files": [len(batch)]})

    return [
        row.files
        for row in documents_df.coalesce(1)
        .mapInArrow(count_batch_rows, "files bigint")
        .collect()
    ]


def test_parser_splits_large_input_into_small_output_batches(spark):
    bodies = [
        [make_padded_body(f"p{n}"), make_padded_body(f"p{n}").rstrip()[:-n], None][
            n % 3
        ]
        for n in range(60)
    ]
    records_type = to_arrow_type(
        cpe_xml.open_dictionaries(frames.documents(spark)).schema["records"].dataType
    )
    batches = list(
        cpe_xml._parse_bodies(
            records_type, [pa.record_batch({"file_id": range(60), "body": bodies})]
        )
    )
    assert max(map(len, batches)) <= 12

    files = pa.Table.from_batches(batches).to_pydict()
    assert (
        files["file_id"] == list(range(60))
        and files["intact"] == [True, False, False] * 20
    )
    assert files["broken_body"] == [
        body if n % 3 else None for n, body in enumerate(bodies)
    ]
    cpe_names = [
        records and records[0]["cpe23_items"][0]["cpe_name"]
        for records in files["records"]
    ]
    assert cpe_names == [None if n % 3 else name(f"p{n}") for n in range(60)]


def test_archived_documents_are_read_in_small_arrow_batches(spark, tmp_path):
    files = [
        make_document(n, make_padded_body("tool"), url=DICTIONARY_URL)
        for n in range(1, 65)
    ]
    documents_df = read_documents(
        spark, write_archive(tmp_path, cpe_dict_files=files), CPE_DICT
    )
    batch_sizes = collect_batch_sizes(documents_df)
    assert sum(batch_sizes) == 64 and max(batch_sizes) <= 17


def test_update_parses_archived_dictionaries_in_small_batches_and_counts_all_updates(
    spark, tmp_path
):
    files = [
        {
            **make_document(1, make_padded_body(f"p{n}"), url=DICTIONARY_URL),
            "file_id": n,
        }
        for n in range(64)
    ]
    archive = write_archive(
        tmp_path,
        cpe_dict_files=files,
        fetch_log=[make_fetch(1, DICTIONARY_URL) | {"http_status": 200}],
    )
    with patch.object(
        cpe_xml, "open_dictionaries", wraps=cpe_xml.open_dictionaries
    ) as open_spy:
        source_state_df = source_state_merge(spark, archive)
    assert source_state_df.select("url", "total_updates").collect() == [
        (DICTIONARY_URL, 64)
    ]
    batch_sizes = collect_batch_sizes(open_spy.call_args.args[0])
    assert sum(batch_sizes) == 64 and max(batch_sizes) <= 17
