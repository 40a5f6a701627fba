"""Split a downloaded feed into small documents, streaming a few records at a time.

Publishers serve each snapshot as a single gzip file, which is not splittable across tasks. Each download is therefore
split once into small documents of the same format, so downstream stages run in parallel and use little memory.
"""

import gzip
import io
import json
import re
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree

from flawmap.functions.feeds import CPE_DICT
from flawmap.sources.cpe_xml import READ_SIZE, ROOT, iter_cpe_items

RECORDS_PER_PART = 400

_READ_CHARACTERS = 1 << 16
# A value that ends or fails to parse within this many characters of the buffer's end may just be incomplete.
_UNCERTAIN_TAIL = 16
_SPACE = re.compile(r"[ \t\r\n]*")


def split_download(
    gzip_file: BinaryIO, source_type: str, part_size: int = RECORDS_PER_PART
) -> Iterator[bytes]:
    """Yield a gzip file's records as one or more documents. May raise one of `CORRUPT_FILE_ERRORS` mid-iteration."""
    with gzip.open(gzip_file) as stream:
        yield from (_split_dictionary if source_type == CPE_DICT else _split_feed)(
            stream, part_size
        )


def _chunk_records(records: Iterator[str], part_size: int) -> Iterator[list[str]]:
    chunk = list(islice(records, part_size))
    while chunk is not None:
        yield chunk
        chunk = list(islice(records, part_size)) or None


def _split_dictionary(stream: BinaryIO, part_size: int) -> Iterator[bytes]:
    def serialise_entry(entry: ElementTree.Element) -> str:
        # Prune deeper elements: they are never read, and Python cannot serialise arbitrarily deep nesting.
        for descendant in entry.findall("*/*/*/*"):
            descendant.clear()
        return ElementTree.tostring(entry, "unicode")

    for chunk in _chunk_records(
        map(serialise_entry, iter_cpe_items(iter(lambda: stream.read(READ_SIZE), b""))),
        part_size,
    ):
        yield f"<{ROOT}>{''.join(chunk)}</{ROOT}>".encode()


def _split_feed(stream: BinaryIO, part_size: int) -> Iterator[bytes]:
    reader = _StreamingJsonReader(io.TextIOWrapper(stream, "utf-8", newline=""))
    item_array_count = 0
    for _ in reader.members("{", "}"):
        key = json.loads(reader.value())
        reader.expect(":")
        if not isinstance(key, str):
            raise ValueError("a key is not text")
        if key != "CVE_Items":
            reader.value()
            continue
        item_array_count += 1
        for chunk in _chunk_records(
            (reader.value() for _ in reader.members("[", "]")), part_size
        ):
            yield f'{{"CVE_Items":[{",".join(chunk)}]}}'.encode()
    if item_array_count != 1 or reader.peek():
        raise ValueError("not a CVE feed")


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


class _StreamingJsonReader:
    """Incremental reader for the outer levels of a JSON document that buffers only one nested value at a time."""

    def __init__(self, stream: io.TextIOBase) -> None:
        self._stream, self._text, self._at = stream, "", 0
        self._decoder = json.JSONDecoder(parse_constant=_reject_json_constant)

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while True:
            self._at = _SPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def expect(self, character: str) -> None:
        if self.peek() != character:
            raise ValueError(f"expected {character}")
        self._at += 1

    def members(self, opening: str, closing: str) -> Iterator[None]:
        """Yield once before each member of an object or array. The caller must consume the member."""
        self.expect(opening)
        if self.peek() != closing:
            yield
            while self.peek() == ",":
                self._at += 1
                yield
        self.expect(closing)

    def value(self) -> str:
        """Consume the next JSON value and return its raw text."""
        self.peek()
        while True:
            try:
                size = self._decoder.raw_decode(self._text, self._at)[1] - self._at
            except json.JSONDecodeError as error:
                is_incomplete = (
                    error.msg.startswith("Unterminated")
                    or error.pos > len(self._text) - _UNCERTAIN_TAIL
                )
                if not (is_incomplete and self._read_on()):
                    raise
            else:
                if (
                    self._at + size < len(self._text) - _UNCERTAIN_TAIL
                    or not self._read_on()
                ):
                    self._at += size
                    return self._text[self._at - size : self._at]

    def _read_on(self) -> bool:
        chunk = self._stream.read(max(_READ_CHARACTERS, len(self._text) - self._at))
        self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)
