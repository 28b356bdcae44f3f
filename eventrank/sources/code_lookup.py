"""The event-code lookup file: a header line, then ``CODE<TAB>LABEL`` lines.

Lines may end in CRLF.  Codes stay text so leading zeros survive.  A code listed
twice takes its later line, and one row per code is kept so a join with the
lookup can never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.functions.scalars import strip_one_cr


def parse_code_lookup(lines: DataFrame) -> DataFrame:
    """``(event_code, description)`` from numbered lines ``(line_no, line)``.

    The first line (smallest ``line_no``) is the header.  One trailing CR is
    removed, lines empty after that are skipped, the code is the text before the
    first tab with surrounding blanks trimmed and the label the rest as is; lines
    with no tab or an empty code are dropped; the larger ``line_no`` wins.
    """
    first = lines.agg(F.min("line_no")).first()[0]
    text = strip_one_cr("line")
    body = (
        lines.where(F.col("line_no") > F.lit(first))
        .select("line_no", text.alias("text"))
        .where(F.col("text") != "")
        .withColumn("_tab", F.instr("text", "\t"))
        .where(F.col("_tab") > 0)
        .select(
            "line_no",
            F.trim(F.expr("substring(text, 1, _tab - 1)")).alias("event_code"),
            F.expr("substring(text, _tab + 1)").alias("description"),
        )
        .where(F.col("event_code") != "")
    )
    return body.groupBy("event_code").agg(F.max_by("description", "line_no").alias("description"))
