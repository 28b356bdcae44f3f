"""The event-code lookup: loading it, labelling counts, and codes it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.operators.events import latest_versions
from eventrank.sources.code_lookup import parse_code_lookup
from eventrank.sources.tables import read_table

# Lookup rows above which the lookup is joined without a broadcast.
BROADCAST_LOOKUP_ROWS = 100_000


def code_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup file as ``(event_code, description)``, one row per code."""
    return parse_code_lookup(read_table(spark, data_dir, "code_file"))


def _small(lookup: DataFrame) -> DataFrame:
    return F.broadcast(lookup) if lookup.count() <= BROADCAST_LOOKUP_ROWS else lookup


def label_event_codes(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds each code's description; codes the lookup lacks keep their rows with NULL.

    The lookup has one row per code, so the left join never multiplies rows.
    """
    return df.join(_small(lookup), "event_code", "left")


def event_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per year and code, each event once as its latest version, with the code's label."""
    cols = ["year", "event_code"]
    events = latest_versions(read_table(spark, data_dir, "world_events").select("event_id", "date_added", *cols), cols)
    counts = events.groupBy("year", "event_code").agg(F.count(F.lit(1)).alias("n_events"))
    return label_event_codes(counts, code_lookup_load(spark, data_dir)).select("year", "event_code", "n_events", "description")


def unknown_event_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event codes of the table that the lookup does not list, with their rows and first and last day."""
    world = read_table(spark, data_dir, "world_events")
    per_code = world.groupBy("event_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("sqldate").alias("first_sqldate"), F.max("sqldate").alias("last_sqldate")
    )
    return per_code.join(_small(code_lookup_load(spark, data_dir)), "event_code", "left_anti")


LOOKUP_SQL = """
lines AS (
  SELECT line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM code_file WHERE line_no > (SELECT min(line_no) FROM code_file)
),
split AS (
  SELECT line_no, trim(text[1:strpos(text, chr(9)) - 1]) AS event_code, text[strpos(text, chr(9)) + 1:] AS description
  FROM lines WHERE text <> '' AND strpos(text, chr(9)) > 0
),
lookup AS (
  SELECT event_code, arg_max(description, line_no) AS description FROM split WHERE event_code <> '' GROUP BY event_code
)"""

CODE_LOOKUP_LOAD_SQL = "WITH" + LOOKUP_SQL + "\nSELECT event_code, description FROM lookup"

UNKNOWN_EVENT_CODES_SQL = (
    "WITH"
    + LOOKUP_SQL
    + """
SELECT event_code, count(*) AS n_rows, min(sqldate) AS first_sqldate, max(sqldate) AS last_sqldate
FROM world_events WHERE event_code NOT IN (SELECT event_code FROM lookup)
GROUP BY event_code"""
)

EVENT_CODE_LABELS_SQL = (
    "WITH"
    + LOOKUP_SQL
    + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY date_added DESC) AS rn FROM world_events
  ) WHERE rn = 1
),
c AS (SELECT year, event_code, count(*) AS n_events FROM latest GROUP BY year, event_code)
SELECT c.year, c.event_code, c.n_events, lookup.description FROM c LEFT JOIN lookup USING (event_code)"""
)
