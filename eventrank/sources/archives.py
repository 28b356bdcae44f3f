"""Daily zip archives: every line of every member, unpacked inside Spark tasks.

Archives arrive as rows ``(file_id, path, content)`` (a Parquet table of
fetched files, or ``spark.read.format('binaryFile')``).  A zip cannot be split,
so each archive is unpacked by one task and parallelism comes from the number of
archives.  Unpacking runs in ``mapInPandas``: the zip is checked first
(``testzip`` reads every member and verifies its CRC without keeping it), then
members are streamed line by line and emitted in bounded batches, so memory per
task does not grow with the archive.  An archive that cannot be read yields a
single status row instead of lines, so callers can quarantine it.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines emitted per Arrow batch while unpacking.
BATCH_LINES = 50_000

# The functions of this module run in Python workers.  They are shipped by value
# with each task, so workers need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_LINE_SCHEMA = "file_id long, path string, member string, line_no int, line string, error string"


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import io
    import zipfile

    cols = ["file_id", "path", "member", "line_no", "line", "error"]

    for pdf in batches:
        for file_id, path, content in zip(pdf["file_id"], pdf["path"], pdf["content"]):
            data = bytes(content) if content is not None else b""
            try:
                if not data:
                    raise ValueError("empty file")
                zf = zipfile.ZipFile(io.BytesIO(data))
                bad = zf.testzip()
                if bad is not None:
                    raise ValueError(f"bad member {bad}")
            except Exception as exc:  # unreadable archive: report it, emit no lines
                yield pd.DataFrame([[file_id, path, None, None, None, f"{type(exc).__name__}: {exc}"]], columns=cols)
                continue
            rows = []
            with zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    with zf.open(info) as member:
                        line_no = 0
                        # Split at LF only; a CR before it stays in the line.
                        for raw in member:
                            line_no += 1
                            if raw.endswith(b"\n"):
                                raw = raw[:-1]
                            rows.append([file_id, path, info.filename, line_no, raw.decode("utf-8", "replace"), None])
                            if len(rows) >= BATCH_LINES:
                                yield pd.DataFrame(rows, columns=cols)
                                rows = []
            if rows:
                yield pd.DataFrame(rows, columns=cols)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Every line of every member of each archive row, plus one error row per unreadable archive.

    Input columns ``file_id, path, content``.  Output ``file_id, path, member,
    line_no, line, error``: ``line_no`` is one-based within the member, lines are
    split at LF (the empty piece after a final LF is not a line, a CR is kept),
    and ``error`` is NULL except on the single row of an unreadable archive.
    """
    return archives.select("file_id", "path", "content").mapInPandas(_unpack, MEMBER_LINE_SCHEMA)


def member_lines(archives: DataFrame) -> DataFrame:
    """Lines of readable archives only: ``file_id, path, member, line_no, line``."""
    return unpack_archives(archives).where(F.col("error").isNull()).drop("error")


def scan_zip_archives(spark, paths) -> DataFrame:
    """Zip files on a file system as ``(file_id, path, content)`` via the ``binaryFile`` source."""
    raw = spark.read.format("binaryFile").load(paths)
    return raw.select(F.xxhash64("path").alias("file_id"), "path", "content")
