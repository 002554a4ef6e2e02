"""Tables maintained by streaming queries.

Each function takes a streaming DataFrame from any source, and an output directory. Bookings may
arrive weeks late and must still be counted, so there are no watermarks: state grows with the
number of result keys, and large streams should use the RocksDB state store.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, pmod, window
from pyspark.sql.streaming import DataStreamWriter

from roadtide.functions import parsing
from roadtide.functions.travel import trip_key
from roadtide.operators import demand, flows, reservations, trips
from roadtide.runtime import broadcast_if_small, materialize
from roadtide.sources import csv_export
from roadtide.sources.ledger import KeyedCommitLog, CommitLog
from roadtide.streaming import sinks

JOIN_SALTS = 16


class StreamingTable(NamedTuple):
    """A stream writer that can be started with any trigger, and a function to read its output."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]


def _upsert_aggregates(
    counts: DataFrame, key_columns: Sequence[str], folder: str
) -> StreamingTable:
    """Upsert the rows of a streaming aggregation that change in each micro-batch."""
    commit_log = KeyedCommitLog(
        counts.sparkSession, folder, key_columns, rows=counts.schema
    )
    return StreamingTable(
        sinks.to_commit_log(counts, commit_log).outputMode("update"), commit_log.read
    )


def _append_to_tables(
    stream: DataFrame, folder: str, **transforms: Callable
) -> tuple[DataStreamWriter, CommitLog]:
    """Append each micro-batch to several tables in a single commit."""
    schemas = {name: transform(stream).schema for name, transform in transforms.items()}
    commit_log = CommitLog(stream.sparkSession, folder, **schemas)
    return sinks.to_commit_log(stream, commit_log, **transforms), commit_log


def clean_reservations(screened: DataFrame, folder: str) -> StreamingTable:
    """Append valid reservations to the main table and rejected ones to a quarantine table."""
    writer, commit_log = _append_to_tables(
        screened, folder, rows=reservations.kept, rejects=reservations.rejected
    )
    return StreamingTable(writer, commit_log.read)


def export_files(lines: DataFrame, folder: str) -> StreamingTable:
    """Ingest CSV records and malformed lines. Reading the table returns a load report per file.

    Every line's key is kept in state, so a retried download is deduplicated however late it is.
    """
    classified = csv_export.classify(lines.dropDuplicates(csv_export.LINE_KEY))
    writer, commit_log = _append_to_tables(
        classified,
        folder,
        records=csv_export.records,
        broken_lines=csv_export.broken_lines,
        reports=csv_export.load_report,
    )
    return StreamingTable(
        writer, lambda: csv_export.merge_load_reports(commit_log.read("reports"))
    )


def facility_people(screened: DataFrame, folder: str) -> StreamingTable:
    """Count people per facility and day."""
    daily_stays = reservations.stays(reservations.kept(screened)).selectExpr(
        "*", "explode(sequence(0, stay_days - 1)) AS day"
    )
    counts = daily_stays.groupBy(
        "facilityid", date_add("startdate", "day").alias("flow_date")
    ).agg(
        *demand.reservation_and_people_counts(),
        demand.sum_people_where("day = 0").alias("arriving_people")
    )
    return _upsert_aggregates(counts, ["facilityid", "flow_date"], folder)


def order_windows(raw: DataFrame, folder: str) -> StreamingTable:
    """Count bookings per destination state in seven-day order time windows that slide daily."""
    orders = reservations.with_types(raw).filter("bad_fields IS NULL")
    windows = orders.withColumn(
        "people", reservations.party_size("typed_numberofpeople")
    ).groupBy(
        parsing.to_state(col("facilitystate")).alias("dest_state"),
        window("typed_orderdate", "7 days", "1 day"),
    )
    counts = windows.agg(*demand.reservation_and_people_counts()).selectExpr(
        "dest_state", "date(window.start) AS window_start", "reservations", "people"
    )
    return _upsert_aggregates(counts, ["dest_state", "window_start"], folder)


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(batch.schema.names).aggregate(
            []
        ).to_batches()


def new_trips(screened: DataFrame, folder: str) -> StreamingTable:
    """Append each distinct zip-to-facility trip once, in the micro-batch of its first booking."""
    bookings = reservations.kept(screened).filter("facilityid != ''")
    bookings = bookings.select(
        trip_key("customerzip", "facilityid").alias("trip_id_detail"),
        "customerzip",
        "facilityid",
        "zip_x",
        "zip_y",
    )
    # Streaming deduplication has no map-side step, so deduplicate locally first to limit skew.
    locally_deduped = bookings.mapInArrow(_deduplicate_per_batch, bookings.schema)
    writer = sinks.to_files(locally_deduped.dropDuplicates(["trip_id_detail"]), folder)
    return StreamingTable(
        writer,
        lambda: bookings.sparkSession.read.schema(bookings.schema).parquet(folder),
    )


def segment_people(
    screened: DataFrame, unique_trips: DataFrame, segments: DataFrame, folder: str
) -> StreamingTable:
    """Count people per day and route segment, for bookings whose trip has a stored route.

    The stored trips are first reduced to their origin and destination cluster labels, which are
    usually small enough to broadcast. A stateful stream has no automatic skew join handling,
    so the lookup tables are also salted.
    """

    def replicate_with_salt(df: DataFrame) -> DataFrame:
        return materialize(df.withColumn("salt", explode(lit(list(range(JOIN_SALTS))))))

    labels = replicate_with_salt(trips.extract_cluster_labels(unique_trips))
    driving_days = replicate_with_salt(
        segments.filter("segment_no = 1").select("trip_id", "num_days_drivng")
    )
    bookings = reservations.kept(screened).withColumn(
        "salt", pmod(F.hash("ogc_fid"), JOIN_SALTS)
    )
    matched = trips.with_clusters(bookings, labels, "salt").join(
        broadcast_if_small(driving_days), ["trip_id", "salt"]
    )
    counts = flows.in_transit(trips.with_defaults(matched))
    return _upsert_aggregates(counts, ["flow_date", *flows.SEGMENT], folder)
