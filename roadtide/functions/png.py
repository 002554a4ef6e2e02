"""PNG and animated PNG (APNG) encoding for small RGB images."""

import struct
import zlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    crc32,
    greatest,
    length,
    lit,
    lpad,
    substring,
    unhex,
    when,
)

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Byte layout of `encode` output: the end of the IHDR chunk, the 1-based position of the image
# dimensions, and the number of bytes before and after the pixel data.
_HEADER_END, _SIZE_AT = 33, 17
_BEFORE_DATA, _AFTER_DATA = 41, 16


def _encode_chunk(chunk_type: bytes, payload: bytes) -> bytes:
    checksum = zlib.crc32(chunk_type + payload)
    return (
        struct.pack(">I", len(payload))
        + chunk_type
        + payload
        + struct.pack(">I", checksum)
    )


def encode(pixels: np.ndarray) -> bytes:
    """Encode a uint8 array of shape (height, width, 3) as a PNG, top row first."""
    height, width, _ = pixels.shape
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    unfiltered_rows = np.pad(pixels.reshape(height, -1), ((0, 0), (1, 0)))
    data = zlib.compress(unfiltered_rows.tobytes(), 1)
    return (
        SIGNATURE
        + _encode_chunk(b"IHDR", header)
        + _encode_chunk(b"IDAT", data)
        + _encode_chunk(b"IEND", b"")
    )


def _encode_uint32(value: Column) -> Column:
    return unhex(lpad(F.hex(value), 8, "0"))


def _encode_chunk_column(chunk_type: bytes, *payload: Column) -> Column:
    body = concat(lit(chunk_type), *payload)
    return concat(
        _encode_uint32(length(body) - len(chunk_type)),
        body,
        _encode_uint32(crc32(body)),
    )


def frame(image: Column, frame_index: Column, frames_per_second: int) -> Column:
    """Convert an image from `encode` into the APNG chunks for the 0-based `frame_index`."""
    data = substring(
        image, _BEFORE_DATA + 1, length(image) - _BEFORE_DATA - _AFTER_DATA
    )
    timing = lit(struct.pack(">IIHHBB", 0, 0, 1, frames_per_second, 0, 0))
    sequence_number = _encode_uint32(greatest(2 * frame_index - 1, lit(0)))
    fctl_chunk = _encode_chunk_column(
        b"fcTL", sequence_number, substring(image, _SIZE_AT, 8), timing
    )
    fdat_chunk = _encode_chunk_column(b"fdAT", _encode_uint32(2 * frame_index), data)
    return concat(
        fctl_chunk,
        when(frame_index == 0, _encode_chunk_column(b"IDAT", data)).otherwise(
            fdat_chunk
        ),
    )


def encode_animation(
    sample_image: Column, num_frames: Column, frames: Column
) -> Column:
    """Build a looping APNG from concatenated frames, which must all have the same dimensions."""
    actl_chunk = _encode_chunk_column(
        b"acTL", _encode_uint32(num_frames), lit(bytes(4))
    )
    header = substring(sample_image, 1, _HEADER_END)
    return concat(header, actl_chunk, frames, lit(_encode_chunk(b"IEND", b"")))
