"""Vectorized encoding and decoding of LineStrings in well-known binary (WKB)."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit, substr

from roadtide.functions import ragged

# WKB type codes for 2D geometries, the EWKB SRID flag, and sizes in bytes.
POINT = 1
LINESTRING = 2
HAS_SRID = 0x20000000
WKB_HEADER_BYTES = 9
EWKB_HEADER_BYTES = 13
POINT_BYTES = 16

WGS84_SRID = 4326

# Batch size for encoding.
POINTS_PER_BATCH = 50_000


def decode_line(geometry: Column) -> Column:
    """Decode a LineString into a struct of `longitudes` and `latitudes`.

    Return null unless the bytes are exactly one two-dimensional LineString in WKB or EWKB.
    """
    decode_udf = arrow_udf(
        _decode, "struct<longitudes: array<double>, latitudes: array<double>>"
    )
    # Mark as nondeterministic so the optimizer does not inline it into every filter on its result.
    return decode_udf.asNondeterministic()(geometry)


def encode_line(longitudes: Column, latitudes: Column) -> Column:
    """Encode a line with coordinates in degrees as little-endian EWKB."""
    return arrow_udf(_encode, "binary")(longitudes, latitudes)


def encode_standard_wkb(xs: Column, ys: Column, as_point: bool = False) -> Column:
    """Encode a line, or a single point if `as_point` is set, as standard little-endian WKB."""
    header = bytes([1, POINT if as_point else LINESTRING, 0, 0, 0])
    skip_bytes = EWKB_HEADER_BYTES if as_point else WKB_HEADER_BYTES
    return concat(lit(header), substr(encode_line(xs, ys), lit(skip_bytes + 1)))


def _read_numbers(
    data: np.ndarray, offsets: np.ndarray, big_endian: np.ndarray, dtype: str
) -> np.ndarray:
    raw = sliding_window_view(data, np.dtype(dtype).itemsize)[offsets]
    raw[big_endian] = raw[big_endian, ::-1]
    return raw.view(dtype).ravel()


def _decode(geometries: pa.Array) -> pa.Array:
    blobs = geometries.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[blobs.offset :][: len(blobs) + 1]
    starts, sizes = offsets[:-1], np.diff(offsets)
    # Pad the buffer so header reads stay in bounds if the last blob is truncated.
    data = np.pad(np.frombuffer(data_buffer or b"", np.uint8), (0, EWKB_HEADER_BYTES))

    big_endian = data[starts] == 0
    type_codes = _read_numbers(data, starts + 1, big_endian, "<u4")
    header_sizes = np.where(type_codes & HAS_SRID, EWKB_HEADER_BYTES, WKB_HEADER_BYTES)
    num_points = _read_numbers(
        data, starts + header_sizes - 4, big_endian, "<u4"
    ).astype(np.int64)
    is_valid = (data[starts] <= 1) & (type_codes | HAS_SRID == LINESTRING | HAS_SRID)
    is_valid &= sizes == header_sizes + POINT_BYTES * num_points

    num_points[~is_valid] = 0
    point_offsets = ragged.concat_ranges(starts + header_sizes, num_points, POINT_BYTES)
    needs_swap = big_endian.repeat(num_points)
    axes = [
        ragged.to_arrow(
            _read_numbers(data, point_offsets + shift, needs_swap, "<f8"), num_points
        )
        for shift in (0, 8)
    ]
    return pa.StructArray.from_arrays(
        axes, ["longitudes", "latitudes"], mask=pa.array(~is_valid)
    )


def _encode(longitudes: pa.Array, latitudes: pa.Array) -> pa.Array:
    batches = ragged.batch_slices(
        longitudes.value_lengths().fill_null(0).to_numpy(), POINTS_PER_BATCH
    )
    encoded = [_encode_batch(longitudes[batch], latitudes[batch]) for batch in batches]
    return pa.chunked_array(encoded, pa.binary()).combine_chunks()


def _encode_batch(longitudes: pa.Array, latitudes: pa.Array) -> pa.Array:
    (x, num_points), (y, _) = ragged.from_arrow(longitudes), ragged.from_arrow(
        latitudes
    )
    header_fields = np.empty((len(num_points), 3), "<u4")
    header_fields[:, 0], header_fields[:, 1], header_fields[:, 2] = (
        LINESTRING | HAS_SRID,
        WGS84_SRID,
        num_points,
    )
    headers = np.insert(header_fields.view(np.uint8), 0, 1, axis=1)
    bodies = np.column_stack([x, y]).astype("<f8").view(np.uint8).ravel()
    body_starts = ragged.starts(num_points) * POINT_BYTES
    data = np.insert(bodies, body_starts.repeat(EWKB_HEADER_BYTES), headers.ravel())
    offsets = np.r_[0, np.cumsum(EWKB_HEADER_BYTES + POINT_BYTES * num_points)].astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(num_points), buffers)
