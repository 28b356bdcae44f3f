"""Connector JSON event records decoded with Spark's variant type.

Each key that is read becomes a variant, which tells numbers, strings and nulls apart, so
the year can be read as text whatever its JSON form.  Of a repeated key the last value
counts.  All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["Year", "SQLDATE", "Actor1CountryCode", "Actor2CountryCode", "EventCode"]


def _record(payload: str) -> Column:
    """The variants of ``KEYS``; NULL unless the payload is one whole JSON object.

    The payload is read as a value of an object in which its own checksum follows.  Only a
    payload that is a single value leaves both as the two keys of that object.
    """
    end = F.md5(F.col(payload))
    listed = F.concat(F.lit('{"record":'), F.col(payload), F.lit(',"end":"'), end, F.lit('"}'))
    found = F.from_json(listed, f"record struct<{', '.join(f'{key}: variant' for key in KEYS)}>, end string")
    return F.when((F.size(F.json_object_keys(listed)) == 2) & (found["end"] == end), found["record"])


def _is_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")


def _text(v: Column) -> Column:
    """A string as it is, and a number in plain decimal without trailing zeros."""
    text = F.try_variant_get(v, "$", "string")
    plain = F.regexp_replace(F.try_variant_get(v, "$", "decimal(38,9)").cast("string"), r"\.?0+$", "")
    # Nine decimals follow the point, so zeros at the end are never those of a whole number.
    return F.when(_is_number(v), F.coalesce(plain, text)).otherwise(text)


def decode_json_events(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds decoded columns to JSON records.

    ``valid`` is true when the payload is a JSON object; otherwise every decoded
    column is NULL.  ``year_text`` is Year as text (a number in plain decimal, a
    string as is); ``year`` is it trimmed and read as an integer; ``sqldate`` is
    SQLDATE as an integer; countries and the event code are text.  A missing key
    or a JSON null gives NULL, an empty string stays empty.
    """
    record = _record(payload)
    ok = record.isNotNull()
    year_text = _text(record["Year"])
    cols = {
        "valid": ok,
        "year_text": year_text,
        "year": F.trim(year_text).try_cast("int"),
        "sqldate": _text(record["SQLDATE"]).try_cast("int"),
        "actor1_country": _text(record["Actor1CountryCode"]),
        "actor2_country": _text(record["Actor2CountryCode"]),
        "event_code": _text(record["EventCode"]),
    }
    out = [F.col(c) for c in records.columns]
    for name, expr in cols.items():
        out.append(expr.alias(name) if name == "valid" else F.when(ok, expr).alias(name))
    return records.select(*out)


def year_form(payload: str = "payload") -> Column:
    """How a record carries its year: invalid, missing, null, number, digits, other_string or other."""
    record = _record(payload)
    year = record["Year"]
    kind = F.schema_of_variant(year)
    text = F.try_variant_get(year, "$", "string")
    return (
        F.when(record.isNull(), "invalid")
        .when(year.isNull(), "missing")
        .when(F.is_variant_null(year), "null")
        .when(_is_number(year), "number")
        .when((kind == "STRING") & text.rlike(r"^[0-9]+\z"), "digits")
        .when(kind == "STRING", "other_string")
        .otherwise("other")
    )
