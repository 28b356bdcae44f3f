"""Column functions and the choice of input days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventrank.functions.scalars import archive_name, display_rank, file_date_of_path, strip_one_cr, vertex_id, yyyymmdd_to_date
from eventrank.operators.days import latest_available_days, missing_days, trailing_days


def java_hash(s: str) -> int:
    """The JVM string hash over UTF-16 code units, computed directly."""
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_vertex_id(spark):
    names = ["USA", "NATION_1", "Aa", "BB", "", "usa ", "Ünïcode", "a\U0001F600b", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: r["id"] for r in df.select("name", vertex_id("name").alias("id")).collect()}
    assert got["USA"] == 84323
    assert got["NATION_1"] == -1466853063
    assert got["Aa"] == got["BB"] == 2112
    assert got[""] == 0
    assert got[None] is None
    for n in names[:-1]:
        assert got[n] == java_hash(n), n


def test_dates_and_names(spark):
    df = spark.createDataFrame(
        [("a/20161104.export.CSV",), ("b/x/20161131.export.CSV.zip",), ("md5sums",), ("20160229.export.CSV.zip",)], "path string"
    )
    got = [r[0] for r in df.select(file_date_of_path("path")).collect()]
    assert got == [dt.date(2016, 11, 4), None, None, dt.date(2016, 2, 29)]
    row = spark.range(1).select(
        archive_name(F.lit(dt.date(2016, 3, 1))).alias("n"),
        yyyymmdd_to_date(F.lit("2016030")).alias("short"),
        yyyymmdd_to_date(F.lit(20160301)).alias("ok"),
        display_rank(F.lit(0)).alias("r"),
        strip_one_cr(F.lit("a\r\r")).alias("cr"),
    ).first()
    assert row["n"] == "20160301.export.CSV.zip"
    assert row["short"] is None and row["ok"] == dt.date(2016, 3, 1)
    assert row["r"] == 1 and row["cr"] == "a\r"


def test_trailing_and_latest_days(spark):
    days = [dt.date(2016, 2, 27), dt.date(2016, 2, 28), dt.date(2016, 3, 1), dt.date(2016, 3, 2), dt.date(2016, 3, 3)]
    df = spark.createDataFrame([(d,) for d in days], "day date")
    trailing = sorted(r[0] for r in trailing_days(df, "day", "2016-03-02", 3).collect())
    assert trailing == [dt.date(2016, 2, 28), dt.date(2016, 3, 1)]
    latest = sorted(r[0] for r in latest_available_days(df, "day", "2016-03-02", 3).collect())
    assert latest == [dt.date(2016, 2, 28), dt.date(2016, 3, 1), dt.date(2016, 3, 2)]
    gaps = sorted(r[0] for r in missing_days(df.withColumnRenamed("day", "file_date")).collect())
    assert gaps == [dt.date(2016, 2, 29)]
