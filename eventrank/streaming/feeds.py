"""Continuous ingest of the text feed, the fetched archives and the JSON records.

Parsing is stateless, so each micro-batch is parsed on its own and its rows and
rejects are written under its batch id.  The archive stream also keeps, in the
query's state store, the set of paths already loaded, so a later fetch of the
same path adds nothing; the state lives in the checkpoint and survives restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.plans.archive_feed import ARCHIVE_EVENT_SCHEMA, BAD_ARCHIVE_SCHEMA, BAD_LINE_SCHEMA, unpack_to_events
from eventrank.plans.text_feed import TYPED_SCHEMA
from eventrank.schema import ARCHIVE_FILE_SCHEMA, EVENT_RECORD_SCHEMA, EXPORT_LINE_SCHEMA
from eventrank.session import output_path
from eventrank.sources.export_text import parse_export_lines
from eventrank.sources.json_records import decode_json_events
from eventrank.streaming.common import read_batches, read_stream, run_batches, table_glob, write_batch

TEXT_QUARANTINE_SCHEMA = "path string, line_no int, n_fields int, line string, file_date date"
JSON_SCHEMA = (
    "record_id bigint, year_text string, year int, sqldate int, actor1_country string, actor2_country string, event_code string"
)
JSON_QUARANTINE_SCHEMA = "record_id bigint, payload string"


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def ingest_text_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Parses export lines as they land into typed events (by file day) and quarantined lines."""
    lines = read_stream(spark, source, EXPORT_LINE_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed, quarantine = parse_export_lines(batch)
        write_batch(typed, out, "events", batch_id, ("file_date",))
        write_batch(quarantine.select(*_names(TEXT_QUARANTINE_SCHEMA)), out, "quarantine", batch_id)

    run_batches(lines, handle, f"{out}/_checkpoint")


def streaming_text_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams the export lines into the typed event table and returns the table after the stream."""
    out = out_dir or output_path(spark, "streaming_text_ingest")
    ingest_text_stream(spark, source or table_glob(data_dir, "export_lines"), out, max_files_per_trigger)
    return read_batches(spark, out, "events", TYPED_SCHEMA).select(*_names(TYPED_SCHEMA))


def ingest_archive_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Unpacks archives as they are fetched; each path is loaded once, at its first fetch."""
    archives = read_stream(spark, source, ARCHIVE_FILE_SCHEMA, max_files_per_trigger)
    first_fetch = archives.where(F.col("path").endswith(".zip")).dropDuplicates(["path"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed, bad_archives, bad_lines = unpack_to_events(batch)
        write_batch(typed, out, "events", batch_id, ("file_date",))
        write_batch(bad_archives, out, "bad_archives", batch_id)
        write_batch(bad_lines, out, "bad_lines", batch_id)

    run_batches(first_fetch, handle, f"{out}/_checkpoint")


def streaming_archive_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams fetched archives into the typed event table and returns the table after the stream."""
    out = out_dir or output_path(spark, "streaming_archive_ingest")
    ingest_archive_stream(spark, source or table_glob(data_dir, "archive_files"), out, max_files_per_trigger)
    return read_batches(spark, out, "events", ARCHIVE_EVENT_SCHEMA).select(*_names(ARCHIVE_EVENT_SCHEMA))


def archive_stream_quarantine(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    return read_batches(spark, out, "bad_archives", BAD_ARCHIVE_SCHEMA), read_batches(spark, out, "bad_lines", BAD_LINE_SCHEMA)


def decode_json_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Decodes JSON records as they arrive; payloads that are not JSON objects go to quarantine."""
    records = read_stream(spark, source, EVENT_RECORD_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_json_events(batch)
        write_batch(decoded.where(F.col("valid")).select(*_names(JSON_SCHEMA)), out, "records", batch_id)
        write_batch(decoded.where(~F.col("valid")).select("record_id", "payload"), out, "quarantine", batch_id)

    run_batches(records, handle, f"{out}/_checkpoint")


def streaming_json_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams connector records through the decoder and returns the decoded good records."""
    out = out_dir or output_path(spark, "streaming_json_decode")
    decode_json_stream(spark, source or table_glob(data_dir, "event_records"), out, max_files_per_trigger)
    return read_batches(spark, out, "records", JSON_SCHEMA)
