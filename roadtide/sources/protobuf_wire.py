"""Minimal Protocol Buffers wire format decoder for reading OpenStreetMap extracts."""

from collections import defaultdict

import numpy as np

from roadtide.functions import ragged

_VARINT, _LENGTH_DELIMITED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}


def _read_varint(data: memoryview, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value |= (data[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | data[pos] << shift, pos + 1


def fields(message: bytes | memoryview) -> defaultdict[int, list]:
    """Parse a message into values by field number: unsigned integers for varints, else bytes."""
    data = memoryview(message)
    pos = 0
    values_by_field = defaultdict(list)
    while pos < len(data):
        tag, pos = _read_varint(data, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(data, pos)
        else:
            size = _FIXED_BYTES.get(wire_type)
            if wire_type == _LENGTH_DELIMITED:
                size, pos = _read_varint(data, pos)
            if size is None or pos + size > len(data):
                raise ValueError("damaged Protocol Buffers message")
            value, pos = data[pos : pos + size], pos + size
        values_by_field[field_number].append(value)
    return values_by_field


def decode_packed(buffers: list) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed varint buffers into one flat array and the number of values per buffer."""
    data = np.frombuffer(b"".join(buffers), np.uint8)
    ends = np.flatnonzero(data < 0x80) + 1
    widths = np.diff(ends, prepend=0)
    shifts = ragged.concat_ranges(np.zeros_like(widths), widths, 7).astype(np.uint64)
    values = np.add.reduceat((data & 0x7F).astype(np.uint64) << shifts, ends - widths)
    buffer_ends = np.cumsum([len(buffer) for buffer in buffers], dtype=np.int64)
    return values, np.diff(np.searchsorted(ends, buffer_ends, side="right"), prepend=0)


def decode_zigzag(values: np.ndarray | list[int]) -> np.ndarray:
    """Decode `sint64` values."""
    values = np.asarray(values, np.uint64)
    return (values >> 1).astype(np.int64) ^ -(values & 1).astype(np.int64)


def decode_twos_complement(value: int) -> int:
    """Decode an `int64` value."""
    return value - 2**64 if value >= 2**63 else value
