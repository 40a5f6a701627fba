"""Vectorized CRC-32 over many byte spans. Results match `zlib.crc32` and Spark's `crc32`."""

import zlib

import numpy as np

# Per-byte lookup table: the CRC of each byte without the initial and final bit inversions.
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)], np.uint32
)
# Longer spans are rare and fall back to one zlib call each.
_SHORT_SPAN_BYTES = 32


def crc32_spans(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray, running_crcs: np.ndarray
) -> np.ndarray:
    """Update each checksum in `running_crcs` with its span of `content`. Use 0 to start a new checksum."""
    sizes = np.minimum(ends - starts, _SHORT_SPAN_BYTES + 1).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")
    # After sorting by size, the spans with bytes remaining always form a contiguous suffix.
    *finished_counts, short_count = np.searchsorted(
        sizes[order], np.arange(_SHORT_SPAN_BYTES + 1, dtype=np.uint8), "right"
    )
    registers = ~running_crcs[order[:short_count]]
    short_starts = starts[order[:short_count]]
    for offset, first_active in enumerate(finished_counts):
        if first_active < short_count:
            registers[first_active:] = _update_registers(
                registers[first_active:],
                content[offset:].take(short_starts[first_active:]),
            )

    checksums = np.empty(len(starts), np.uint32)
    checksums[order[:short_count]] = ~registers
    for span_index in order[short_count:].tolist():
        checksums[span_index] = zlib.crc32(
            content[starts[span_index] : ends[span_index]], running_crcs[span_index]
        )
    return checksums


def crc32_byte(running_crcs: np.ndarray, byte: int) -> np.ndarray:
    """Update every checksum in `running_crcs` with the same byte."""
    return ~_update_registers(~running_crcs, np.uint8(byte))


def _update_registers(
    registers: np.ndarray, next_bytes: np.ndarray | np.uint8
) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ next_bytes) ^ registers >> 8
