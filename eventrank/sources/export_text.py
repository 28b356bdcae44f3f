"""Daily export text: raw lines split into fields and projected by position.

Lines are split on tabs with no quoting (a double quote is an ordinary
character) and empty fields kept, using ``split(line, '\\t', -1)``; fields are
read with ``get`` so a short line yields NULL instead of failing.  A CSV reader
is not used: it would turn empty fields into NULL and let a stray quote swallow
tabs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.functions.scalars import file_date_of_path, yyyymmdd_to_date
from eventrank.schema import EXPORT_POSITIONS, EXPORT_WIDTH, TYPED_EVENT_FIELDS


def split_fields(line: str | Column = "line") -> Column:
    """The tab-separated fields of a line, empty fields kept; a blank line has one field."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, "\t", -1)


def field(fields: str | Column, position: int) -> Column:
    """Zero-based field ``position``, NULL when the line is shorter."""
    c = F.col(fields) if isinstance(fields, str) else fields
    return F.get(c, position)


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``fields`` (array) and ``n_fields`` to a frame of raw lines."""
    return lines.withColumn("fields", split_fields(line)).withColumn("n_fields", F.size("fields"))


def filter_record_width(lines: DataFrame, width: int = EXPORT_WIDTH) -> DataFrame:
    """Keeps lines of exactly ``width`` fields; blank, short and long lines are dropped."""
    if "fields" not in lines.columns:
        lines = with_fields(lines)
    return lines.where(F.col("n_fields") == width)


def _typed(name: str, kind: str, positions: dict) -> Column:
    text = field("fields", positions[name])
    if kind in ("bigint", "int"):
        return text.try_cast(kind).alias(name)
    if kind == "date":
        return yyyymmdd_to_date(text).alias(name)
    return text.alias(name)


def typed_event_columns(positions: dict | None = None) -> list[Column]:
    """The typed event columns of a valid line: integers NULL when unparsable, text as written."""
    pos = positions or EXPORT_POSITIONS
    return [_typed(name, kind, pos) for name, kind in TYPED_EVENT_FIELDS]


def parse_export_lines(lines: DataFrame, keys: Sequence[str] = ("path", "line_no"), width: int = EXPORT_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Typed events and quarantined lines from raw export lines.

    ``lines`` has ``path``, ``line`` and the ``keys``.  Returns ``(typed, quarantine)``:
    typed rows carry ``keys``, ``file_date`` and the typed event columns; the
    quarantine holds every line without exactly ``width`` fields, with its keys,
    ``n_fields`` and text.
    """
    parsed = with_fields(lines).withColumn("file_date", file_date_of_path("path"))
    typed = parsed.where(F.col("n_fields") == width).select(*keys, "file_date", *typed_event_columns())
    quarantine = parsed.where(F.col("n_fields") != width).select(*keys, "file_date", "n_fields", "line")
    return typed, quarantine


def scan_event_tsv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headerless daily export files as ``(path, file_date, line)``, one scan over all paths.

    Reads text, not CSV; the file name comes from the scan's file metadata.
    """
    ps = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(ps)
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        file_date_of_path(F.col("_metadata.file_name")).alias("file_date"),
        F.col("value").alias("line"),
    )


def conflict_lines(lines: DataFrame, min_fields: int | None = 29, exact_width: int | None = None, root: str = "19") -> DataFrame:
    """Lines whose countries (fields 7, 17) are non-empty and whose root code (field 28) is ``root``.

    ``exact_width`` requires that many fields; otherwise ``min_fields`` is the
    least width that holds the fields read.
    """
    if "fields" not in lines.columns:
        lines = with_fields(lines)
    p = EXPORT_POSITIONS
    a1 = field("fields", p["actor1_country"])
    a2 = field("fields", p["actor2_country"])
    rc = field("fields", p["event_root_code"])
    width_ok = F.col("n_fields") == exact_width if exact_width is not None else F.col("n_fields") >= (min_fields or 0)
    return lines.where(width_ok & (a1 != "") & (a2 != "") & (rc == F.lit(root))).withColumn("src", a1).withColumn("dst", a2)
