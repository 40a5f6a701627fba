"""Parsing of CPE dictionary documents: XML with a `cpe-list` root and one `cpe-item` per product release.

A load overwrites the whole dictionary, so incomplete files must be detected reliably. Spark's XML reader accepts
a file truncated between two entries, and ignores case, namespaces and declared entities. Each task therefore uses
the standard library's conforming parser, which also validates downloads when they land. That parser never
fetches external entities, and rejects a file whose entities expand to 100 times its size.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from xml.etree.ElementTree import Element, ParseError, XMLPullParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flawmap.distributed.shipping import distribute_package
from flawmap.sources.packed import repartition_files, unpack_bodies

# Schema of the `cpe23-item` elements, using the library's column names.
CPE23_ITEMS_TYPE = """array<struct<
    cpe_name string,
    deprecations array<struct<
        deprecation_date string,
        deprecated_by array<struct<cpe_name string, child_elements array<string>>>>>>>"""

_OPENED_SCHEMA = f"""intact boolean, broken_body string,
    records array<struct<legacy_name string, title string, deprecated string, cpe23_items {CPE23_ITEMS_TYPE}>>"""

ROOT = "cpe-list"
# Chunk size fed to the parser, in bytes or characters. Only the current chunk's elements are kept in memory.
READ_SIZE = 1 << 16
# Emit an output batch after roughly this many bytes of documents, regardless of the input batch size.
_PORTION_BYTES = 1 << 20


def iter_cpe_items(chunks: Iterable[str | bytes]) -> Iterator[Element]:
    """Incrementally parse XML chunks and yield the root's `cpe-item` children, matching elements by local name.

    Raises `ValueError`, possibly after yielding some entries, if the XML is malformed or its root is not `cpe-list`.
    """
    parser, root = XMLPullParser(["start"]), None

    def pop_completed_items(num_pending: int) -> list[Element]:
        nonlocal root
        for _, element in parser.read_events():
            root = element if root is None else root
        if root is None:
            return []
        if _local_name(root) != ROOT:
            raise ValueError("not a product dictionary")
        completed = root[: len(root) - num_pending]
        del root[: len(completed)]
        return _children(completed, "cpe-item")

    try:
        for chunk in chunks:
            parser.feed(chunk)
            yield from pop_completed_items(num_pending=1)
        parser.close()
        yield from pop_completed_items(num_pending=0)
    except (ParseError, LookupError) as error:
        raise ValueError(f"not well-formed: {error}") from error


def open_dictionaries(documents: DataFrame) -> DataFrame:
    """Parse each document, replacing its `body` or gzip file `path` with `intact`, `broken_body` and `records`.

    A corrupt file keeps its body in `broken_body` and has null `records`, even if truncated exactly between entries.
    """
    distribute_package(documents.sparkSession)
    parsed_schema = StructType.fromDDL(_OPENED_SCHEMA)
    output_schema = StructType([*documents.drop("body", "path").schema, *parsed_schema])
    parse = partial(_parse_bodies, to_arrow_type(parsed_schema["records"].dataType))
    if "body" in documents.columns:
        return documents.drop("path").mapInArrow(parse, output_schema)
    return repartition_files(documents).mapInArrow(
        lambda batches: parse(unpack_bodies(batches)), output_schema
    )


def read_dictionary_entries(documents: DataFrame) -> DataFrame:
    """Return one row per entry, with its file's columns, `entry_pos` and the parsed entry columns.

    A file with no entries produces one row with null `entry_pos`. If it is corrupt, `broken_body` holds its body.
    """
    entries = open_dictionaries(documents).select(
        "*", posexplode_outer("records").alias("entry_pos", "_entry")
    )
    return entries.select("*", "_entry.*").drop("records", "_entry")


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _children(elements: Iterable[Element], name: str) -> list[Element]:
    return [element for element in elements if _local_name(element) == name]


def _parse_deprecation(element: Element) -> tuple:
    deprecated_by = [
        (child.get("name"), [*map(_local_name, child)] or None)
        for child in _children(element, "deprecated-by")
    ]
    return element.get("date"), deprecated_by or None


def _entry(element: Element) -> tuple:
    title = next((title.text for title in _children(element, "title")), None)
    cpe23_items = [
        (
            child.get("name"),
            [*map(_parse_deprecation, _children(child, "deprecation"))] or None,
        )
        for child in _children(element, "cpe23-item")
    ]
    return element.get("name"), title, element.get("deprecated"), cpe23_items or None


def _records(body: str) -> list[tuple] | None:
    try:
        return [
            *map(
                _entry,
                iter_cpe_items(
                    body[offset : offset + READ_SIZE]
                    for offset in range(0, len(body), READ_SIZE)
                ),
            )
        ]
    except ValueError:
        return None


def _split_batch_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start, slice_bytes = 0, 0
    for end, body_bytes in enumerate(
        pc.binary_length(batch["body"]).to_pylist(), start=1
    ):
        slice_bytes += body_bytes or 0
        if slice_bytes >= _PORTION_BYTES or end == batch.num_rows:
            yield batch.slice(start, end - start)
            start, slice_bytes = end, 0


def _parse_bodies(
    records_type: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(map(_split_batch_by_size, batches)):
        records = pa.array(
            [_records(body.as_py() or "") for body in batch["body"]], records_type
        )
        files = batch.drop_columns("body").append_column("intact", records.is_valid())
        broken_body = batch["body"].take(
            pc.if_else(records.is_null(), pa.array(range(len(batch))), None)
        )
        yield files.append_column("broken_body", broken_body).append_column(
            "records", records
        )
