"""Reader for extracts in the OpenStreetMap PBF format.

A file is a sequence of compressed blocks that can be decoded independently. Only their headers are
read up front. Executors decode the blocks into nodes and ways, which are then joined, so
no node location index has to fit on a single machine. Relations are skipped.
Corrupt blocks and ways with missing nodes are reported with a rejection reason.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    isnull,
    lit,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadtide.functions import ragged, wkb
from roadtide.operators.numbering import number_rows
from roadtide.runtime import (
    broadcast_if_small,
    materialize,
    materialize_counted,
    parallelism,
    repartition_for_fanout,
)
from roadtide.sources import protobuf_wire as wire
from roadtide.sources.files import task_file_system
from roadtide.sources.schemas import SCHEMAS

BLOCKS_PER_TASK = 200

# Protobuf field numbers of the PBF messages.
HEADER_TYPE, HEADER_DATA_SIZE = 1, 3
BLOB_RAW, BLOB_RAW_SIZE, BLOB_ZLIB = 1, 2, 3
BLOCK_STRINGS, BLOCK_GROUPS = 1, 2
BLOCK_GRANULARITY = 17
BLOCK_LATITUDE_OFFSET = 19
BLOCK_LONGITUDE_OFFSET = 20
STRING = 1
GROUP_NODES = 1
GROUP_DENSE_NODES = 2
GROUP_WAYS = 3
NODE_ID, NODE_LATITUDE, NODE_LONGITUDE = 1, 8, 9
WAY_ID = 1
WAY_KEYS = 2
WAY_VALUES = 3
WAY_NODES = 8

# Nodes have coordinates, ways have node ids and tags. A corrupt block is one row with `fault` set.
ELEMENT_SCHEMA = pa.schema(
    {
        "block_id": pa.int64(),
        "fault": pa.string(),
        "id": pa.int64(),
        "longitude": pa.float64(),
        "latitude": pa.float64(),
        "nodes": pa.list_(pa.int64()),
        "keys": pa.list_(pa.string()),
        "vals": pa.list_(pa.string()),
    }
)


def _scan_block_offsets(uri: str) -> Iterator[tuple[int, int]]:
    """Yield the offset and size of each block, header included, reading only the headers."""
    file_system, path = task_file_system(uri)
    with file_system.open_input_file(path) as file:
        while length_prefix := file.read(4):
            header = wire.fields(file.read(int.from_bytes(length_prefix, "big")))
            offset, size = file.tell(), sum(header[HEADER_DATA_SIZE])
            if not header[HEADER_TYPE] or offset + size > file.size():
                raise ValueError(f"{uri} is cut short or is not a PBF extract")
            header_size = 4 + int.from_bytes(length_prefix, "big")
            yield offset - header_size, header_size + size
            file.seek(offset + size)


def _decompress_blob(blob: bytes) -> bytes | memoryview:
    blob_fields = wire.fields(blob)
    if blob_fields[BLOB_ZLIB]:
        decompressed = zlib.decompress(blob_fields[BLOB_ZLIB][0])
        if blob_fields[BLOB_RAW_SIZE] not in ([], [len(decompressed)]):
            raise ValueError("the content does not have its stated size")
        return decompressed
    if blob_fields[BLOB_RAW]:
        return blob_fields[BLOB_RAW][0]
    raise ValueError("only plain and zlib-compressed PBF blocks can be read")


def _decode_nodes(group: dict, block: dict) -> dict:
    field_numbers = NODE_ID, NODE_LONGITUDE, NODE_LATITUDE
    if group[GROUP_DENSE_NODES]:
        dense = wire.fields(group[GROUP_DENSE_NODES][0])
        ids, lons, lats = (
            wire.decode_zigzag(wire.decode_packed(dense[f])[0]).cumsum()
            for f in field_numbers
        )
    else:
        nodes = [wire.fields(node) for node in group[GROUP_NODES]]
        ids, lons, lats = (
            wire.decode_zigzag([node[f][0] for node in nodes]) for f in field_numbers
        )
    if not len(ids) == len(lons) == len(lats):
        raise ValueError("the lists of dense nodes differ in length")

    def to_degrees(units: np.ndarray, offset_field: int) -> np.ndarray:
        nanodegrees_per_unit = sum(block[BLOCK_GRANULARITY]) or 100
        return (
            wire.decode_twos_complement(sum(block[offset_field]))
            + nanodegrees_per_unit * units
        ) / 1e9

    return {
        "id": ids,
        "longitude": to_degrees(lons, BLOCK_LONGITUDE_OFFSET),
        "latitude": to_degrees(lats, BLOCK_LATITUDE_OFFSET),
    }


def _decode_ways(group: dict, block: dict) -> dict:
    string_table = wire.fields(block[BLOCK_STRINGS][0])[STRING]
    strings = pa.array(
        [str(text, "utf-8", "replace") for text in string_table], pa.string()
    )
    ways = [wire.fields(way) for way in group[GROUP_WAYS]]
    (deltas, node_counts), (keys, tag_counts), (values, value_counts) = (
        wire.decode_packed([b"".join(way[field]) for way in ways])
        for field in (WAY_NODES, WAY_KEYS, WAY_VALUES)
    )
    way_offsets = np.arange(len(ways)).repeat(tag_counts) * len(strings)
    way_key_ids = way_offsets + strings.dictionary_encode().indices.to_numpy()[keys]
    if (tag_counts != value_counts).any() or len(np.unique(way_key_ids)) < len(keys):
        raise ValueError("a way's tags are unpaired or repeat a key")
    # Node ids are delta-encoded, and the encoding restarts for each way.
    prefix_sums = np.r_[0, wire.decode_zigzag(deltas).cumsum()]
    node_ids = prefix_sums[1:] - prefix_sums[ragged.starts(node_counts)].repeat(
        node_counts
    )
    return {
        "id": [wire.decode_twos_complement(way[WAY_ID][0]) for way in ways],
        "nodes": ragged.to_arrow(node_ids, node_counts),
        "keys": ragged.to_arrow(strings.take(keys), tag_counts),
        "vals": ragged.to_arrow(strings.take(values), tag_counts),
    }


def _decode_groups(file_block: bytes) -> Iterator[dict]:
    header_size = 4 + int.from_bytes(file_block[:4], "big")
    header = wire.fields(file_block[4:header_size])
    blob = file_block[header_size:]
    if header[HEADER_DATA_SIZE] != [len(blob)]:
        raise ValueError("the block does not have its stated size")
    block = wire.fields(_decompress_blob(blob))
    if header[HEADER_TYPE][0] == b"OSMData":
        for group in map(wire.fields, block[BLOCK_GROUPS]):
            yield (
                _decode_ways(group, block)
                if group[GROUP_WAYS]
                else _decode_nodes(group, block)
            )


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        try:
            groups = list(_decode_groups(row["block"]))
        except (ValueError, IndexError, TypeError, OverflowError, zlib.error) as error:
            groups = [{"id": [None], "fault": [str(error)]}]
        for group in groups:
            num_rows = len(group["id"])
            null_columns = {
                field.name: pa.nulls(num_rows, field.type) for field in ELEMENT_SCHEMA
            }
            block_id_column = {"block_id": np.full(num_rows, row["block_id"])}
            yield pa.record_batch(
                null_columns | group | block_id_column, schema=ELEMENT_SCHEMA
            )


def _list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [
            (uri, *span)
            for uri in batch["path"].to_pylist()
            for span in _scan_block_offsets(uri)
        ]
        if blocks:
            yield pa.record_batch(list(zip(*blocks)), ["path", "offset", "size"])


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        file_system, path = task_file_system(block["path"])
        with file_system.open_input_file(path) as file:
            content = file.read_at(block["size"], block["offset"])
        file_name = path.rpartition("/")[2]
        row = {"block_id": block["block_id"], "file_name": file_name, "block": content}
        yield pa.RecordBatch.from_pylist([row])


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read the blocks of a PBF file or directory, numbered in order of file path and offset."""
    files = spark.read.format("binaryFile").load(path).select("path")
    block_index = files.mapInArrow(
        _list_blocks, "path string, offset bigint, size bigint"
    )
    block_index, num_blocks = materialize_counted(block_index)
    num_partitions = max(parallelism(spark), math.ceil(num_blocks / BLOCKS_PER_TASK))
    numbered_blocks = number_rows(
        block_index, "block_id", ["path", "offset"]
    ).repartition(num_partitions)
    return numbered_blocks.mapInArrow(_read_blocks, SCHEMAS["road_extract"])


def decode(blocks: DataFrame) -> DataFrame:
    """Decode blocks into nodes and ways. A block with any error yields only a `fault` row."""
    return repartition_for_fanout(blocks, "block_id").mapInArrow(
        _decode_blocks, from_arrow_schema(ELEMENT_SCHEMA)
    )


def unreadable_blocks(elements: DataFrame, blocks: DataFrame) -> DataFrame:
    return blocks.join(
        broadcast_if_small(elements.select("block_id", "fault").dropna()), "block_id"
    )


def _newest(elements: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate elements from overlapping files by id, keeping the latest block's version."""
    latest = F.max(struct("block_id", *columns)).alias("latest")
    return (
        elements.groupBy("id")
        .agg(latest)
        .select("id", *(f"latest.{c}" for c in columns))
    )


def _quoted(text: Column) -> Column:
    return concat(lit('"'), regexp_replace(text, r'(["\\])', r"\\$1"), lit('"'))


def _tag(key: str) -> Column:
    return get("vals", array_position("keys", key).cast("int") - 1).alias(key)


def _other_tags() -> Column:
    tags = F.filter(
        arrays_zip("keys", "vals"), lambda t: ~t["keys"].isin("name", "highway")
    )
    pairs = transform(
        tags, lambda t: concat_ws("=>", _quoted(t["keys"]), _quoted(t["vals"]))
    )
    return nullif(array_join(pairs, ","), lit("")).alias("other_tags")


def assemble_ways(elements: DataFrame) -> DataFrame:
    """Build raw lines from ways tagged `highway`, with their `nodes` and any rejection `reason`.

    A way with a missing node gets a null geometry, since bridging the gap would create a false road.
    """
    ways = _newest(elements.where("nodes IS NOT NULL"), "nodes", "keys", "vals")
    ways = ways.where("array_contains(keys, 'highway')")
    nodes = _newest(elements.where("longitude IS NOT NULL"), "longitude", "latitude")
    nodes = materialize(nodes.withColumnRenamed("id", "node"))
    points = ways.selectExpr("id", "posexplode(nodes) AS (seq, node)").join(
        broadcast_if_small(nodes), "node"
    )
    sorted_points = sort_array(collect_list(struct("seq", "longitude", "latitude")))
    geometries = points.groupBy("id").agg(sorted_points.alias("points"))
    line_wkb = wkb.encode_line(col("points.longitude"), col("points.latitude"))
    geometries = geometries.select(
        "id", F.size("points").alias("found"), line_wkb.alias("line")
    )
    reason_sql = """
        CASE WHEN size(nodes) = 0 THEN 'no_nodes'
             WHEN coalesce(found, 0) < size(nodes) THEN 'missing_node'
        END"""
    return (
        ways.join(geometries, "id", "left")
        .withColumn("reason", expr(reason_sql))
        .select(
            col("id").alias("ogc_fid"),
            when(isnull("reason"), col("line")).alias("_ogr_geometry_"),
            col("id").cast("string").alias("osm_id"),
            _tag("name"),
            _tag("highway"),
            _other_tags(),
            "nodes",
            "reason",
        )
    )


def to_raw_lines(ways: DataFrame) -> DataFrame:
    """Return the valid ways in the `raw_lines` schema."""
    return ways.where("reason IS NULL").drop("nodes", "reason")
