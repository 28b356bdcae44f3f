"""Connector JSON event records: decoding and the forms of the year field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.sources.json_records import decode_json_events, year_form
from eventrank.sources.tables import read_table


def json_record_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record decoded into typed columns, with ``valid`` false for payloads that are not JSON objects."""
    decoded = decode_json_events(read_table(spark, data_dir, "event_records"))
    return decoded.select("record_id", "valid", "year_text", "year", "sqldate", "actor1_country", "actor2_country", "event_code")


def json_year_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records carry the year as a number, digit string, other string, null, or not at all."""
    records = read_table(spark, data_dir, "event_records")
    return records.groupBy(year_form("payload").alias("form")).agg(F.count(F.lit(1)).alias("n_records"))


JSON_RECORD_DECODE_SQL = """
WITH ok AS (SELECT record_id FROM event_records WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (
  SELECT e.record_id, CASE WHEN ok.record_id IS NOT NULL THEN e.payload END AS payload, ok.record_id IS NOT NULL AS valid
  FROM event_records e LEFT JOIN ok USING (record_id)
)
SELECT record_id, valid,
       CASE WHEN valid THEN json_extract_string(payload, '$.Year') END AS year_text,
       CASE WHEN valid THEN TRY_CAST(trim(json_extract_string(payload, '$.Year')) AS INTEGER) END AS year,
       CASE WHEN valid THEN TRY_CAST(json_extract_string(payload, '$.SQLDATE') AS INTEGER) END AS sqldate,
       CASE WHEN valid THEN json_extract_string(payload, '$.Actor1CountryCode') END AS actor1_country,
       CASE WHEN valid THEN json_extract_string(payload, '$.Actor2CountryCode') END AS actor2_country,
       CASE WHEN valid THEN json_extract_string(payload, '$.EventCode') END AS event_code
FROM r"""

JSON_YEAR_FORMS_SQL = """
WITH ok AS (SELECT record_id FROM event_records WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (
  SELECT CASE WHEN ok.record_id IS NOT NULL THEN e.payload END AS payload, ok.record_id IS NOT NULL AS valid
  FROM event_records e LEFT JOIN ok USING (record_id)
),
f AS (
  SELECT CASE
    WHEN NOT valid THEN 'invalid'
    WHEN json_type(payload, '$.Year') IS NULL THEN 'missing'
    WHEN json_type(payload, '$.Year') = 'NULL' THEN 'null'
    WHEN json_type(payload, '$.Year') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    WHEN json_type(payload, '$.Year') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.Year'), '[0-9]+') THEN 'digits'
    WHEN json_type(payload, '$.Year') = 'VARCHAR' THEN 'other_string'
    ELSE 'other' END AS form
  FROM r
)
SELECT form, count(*) AS n_records FROM f GROUP BY form"""
