"""Column names and positions shared by the readers and operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Number of tab-separated fields in a well-formed line of the daily export files.
EXPORT_WIDTH = 58

# Zero-based positions of the export fields the jobs read, in the public
# layout of the daily event export files.
EXPORT_POSITIONS = {
    "event_id": 0,
    "sqldate": 1,
    "month_year": 2,
    "year": 3,
    "fraction_date": 4,
    "actor1_code": 5,
    "actor1_name": 6,
    "actor1_country": 7,
    "actor1_type": 12,
    "actor2_code": 15,
    "actor2_name": 16,
    "actor2_country": 17,
    "actor2_type": 22,
    "is_root_event": 25,
    "event_code": 26,
    "event_base_code": 27,
    "event_root_code": 28,
    "quad_class": 29,
    "goldstein": 30,
    "num_mentions": 31,
    "num_sources": 32,
    "num_articles": 33,
    "avg_tone": 34,
    "date_added": 56,
    "source_url": 57,
}

# Columns of the typed event table loaded from export text or archives, with
# their types.  Integers that do not parse become NULL; text stays as written.
TYPED_EVENT_FIELDS = [
    ("event_id", "bigint"),
    ("sqldate", "int"),
    ("year", "int"),
    ("actor1_code", "string"),
    ("actor1_country", "string"),
    ("actor2_code", "string"),
    ("actor2_country", "string"),
    ("event_code", "string"),
    ("event_base_code", "string"),
    ("event_root_code", "string"),
    ("num_mentions", "int"),
    ("date_added", "date"),
    ("source_url", "string"),
]

# The warehouse event table, one row per event version.
WORLD_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("sqldate", T.IntegerType()),
        T.StructField("month_year", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("fraction_date", T.DoubleType()),
        T.StructField("actor1_code", T.StringType()),
        T.StructField("actor1_name", T.StringType()),
        T.StructField("actor1_country", T.StringType()),
        T.StructField("actor1_type", T.StringType()),
        T.StructField("actor2_code", T.StringType()),
        T.StructField("actor2_name", T.StringType()),
        T.StructField("actor2_country", T.StringType()),
        T.StructField("actor2_type", T.StringType()),
        T.StructField("is_root_event", T.IntegerType()),
        T.StructField("event_code", T.StringType()),
        T.StructField("event_base_code", T.StringType()),
        T.StructField("event_root_code", T.StringType()),
        T.StructField("quad_class", T.IntegerType()),
        T.StructField("goldstein", T.DoubleType()),
        T.StructField("num_mentions", T.IntegerType()),
        T.StructField("num_sources", T.IntegerType()),
        T.StructField("num_articles", T.IntegerType()),
        T.StructField("avg_tone", T.DoubleType()),
        T.StructField("action_country", T.StringType()),
        T.StructField("date_added", T.TimestampType()),
        T.StructField("source_url", T.StringType()),
    ]
)

WORLD_EVENT_COLUMNS = [f.name for f in WORLD_EVENT_SCHEMA.fields]

EXPORT_LINE_SCHEMA = "line_id bigint, path string, line_no int, line string"
ARCHIVE_FILE_SCHEMA = "file_id bigint, path string, fetched_at timestamp, content binary"
EVENT_RECORD_SCHEMA = "record_id bigint, payload string"
INDEX_PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp, html string"
CODE_FILE_SCHEMA = "line_no int, line string"
