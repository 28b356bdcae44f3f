"""Scalar column functions, all built from JVM-side expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix of a daily archive name: YYYYMMDD followed by this text.
ARCHIVE_SUFFIX = ".export.CSV.zip"

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vertex_id(name) -> Column:
    """The JVM string hash of ``name`` as a signed 32-bit value widened to long.

    h = sum(c_i * 31^(L-1-i)) over the UTF-16 code units of the string, wrapped
    to 32 bits.  The empty string gives 0; NULL stays NULL.  Built from
    ``encode(.., 'UTF-16BE')`` so characters outside the basic plane count as
    two code units, as on the JVM.
    """
    c = _col(name)
    units = F.hex(F.encode(c, "UTF-16BE"))
    n_units = (F.length(units) / 4).cast("int")
    unsigned = F.aggregate(
        F.sequence(F.lit(0), n_units - 1),
        F.lit(0).cast("long"),
        lambda h, i: F.pmod(h * 31 + F.conv(units.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("long"), F.lit(_TWO_32)),
    )
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(c.isNull(), F.lit(None).cast("long")).when(F.length(c) == 0, F.lit(0).cast("long")).otherwise(signed)


def edge_relation(src, dst) -> Column:
    """The edge label ``SRC:DST``."""
    return F.concat(_col(src), F.lit(":"), _col(dst))


def archive_name(day) -> Column:
    """The daily archive file name of a date: ``YYYYMMDD.export.CSV.zip``."""
    return F.concat(F.date_format(_col(day), "yyyyMMdd"), F.lit(ARCHIVE_SUFFIX))


def yyyymmdd_to_date(text) -> Column:
    """A date from eight digits ``YYYYMMDD``; anything else, or an impossible date, gives NULL."""
    t = _col(text).cast("string")
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def file_date_of_path(path) -> Column:
    """The ``YYYYMMDD`` date at the start of a daily file name (``...YYYYMMDD.export.CSV[.zip]``)."""
    digits = F.regexp_extract(_col(path), r"(?:^|/)([0-9]{8})\.export\.CSV[^/]*$", 1)
    return yyyymmdd_to_date(digits)


def display_rank(ranking) -> Column:
    """A stored zero-based position shown one-based."""
    return _col(ranking).cast("long") + 1


def is_clean_country(country) -> Column:
    """True for exactly three upper-case letters A to Z."""
    return _col(country).rlike(r"^[A-Z]{3}\z")


def strip_one_cr(text) -> Column:
    """The text without one trailing carriage return (a CRLF line read as LF)."""
    c = _col(text)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
