"""Inputs that look right at a glance: trailing text, line ends, blanks, second loads."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

from pyspark.sql import functions as F

from eventrank.functions.scalars import is_clean_country
from eventrank.operators.events import latest_versions_where
from eventrank.plans import archive_feed, event_quality, rankings, text_feed
from eventrank.plans.archive_feed import filter_dated_links
from eventrank.sinks.files import export_csv, read_csv
from eventrank.sources.json_records import decode_json_events, year_form


def test_json_payload_must_be_one_whole_object(spark):
    payloads = ['{"Year":2016}', ' {"Year":"2016"} ', '{"Year":2016} x', "{}{}", "{},{}", "[{}]", "{}] [{}", '{"Year":"2016\\n"}', "", None]
    rows = spark.createDataFrame(list(enumerate(payloads)), "id int, payload string")
    found = decode_json_events(rows).withColumn("form", year_form()).orderBy("id").collect()
    assert [r["valid"] for r in found] == [True, True, False, False, False, False, False, True, False, False]
    assert [r["form"] for r in found[:3]] == ["number", "digits", "invalid"] and found[7]["form"] == "other_string"


def test_line_ends_are_no_letters_or_digits(spark):
    codes = spark.createDataFrame([("USA",), ("USA\n",)], "c string")
    assert [r[0] for r in codes.select(is_clean_country("c")).collect()] == [True, False]
    links = spark.createDataFrame([("12",), ("12\n",)], "href string")
    assert [r["href"] for r in filter_dated_links(links).collect()] == ["12"]


def test_csv_keeps_blanks_and_line_breaks(spark, scratch):
    rows = [(1, " A", "B "), (2, "two\nlines", ""), (3, None, 'a "quote", b'), (4, "\t", "x\r\ny")]
    export_csv(spark.createDataFrame(rows, "id int, a string, b string"), f"{scratch}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv", "id int, a string, b string").collect())) == rows


def test_estimates_keep_groups_without_values(spark, scratch):
    events = spark.createDataFrame([(2015, None, ""), (2016, "USA", "FRA")], "year int, actor1_country string, actor2_country string")
    events.write.parquet(f"{scratch}/world_events.parquet")
    assert sorted(map(tuple, event_quality.approx_distinct_countries_by_year(spark, scratch).collect())) == [(2015, 0), (2016, 2)]
    lines = [(1, "a/20161101.export.CSV", 1, "short"), (2, "a/20161102.export.CSV", 1, "7" + "\t" * 57)]
    spark.createDataFrame(lines, "line_id long, path string, line_no int, line string").write.parquet(f"{scratch}/export_lines.parquet")
    assert sorted(r["n_events"] for r in text_feed.approx_feed_distinct_events(spark, scratch).collect()) == [0, 1]


def test_latest_versions_of_a_slice_take_one_scan_and_one_shuffle(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (2, 1, "b"), (2, 2, "a"), (3, 1, "a"), (3, 1, "a"), (4, 1, None)]
    events = spark.createDataFrame(rows, "event_id int, date_added int, code string")
    found = latest_versions_where(events, ["code"], F.col("code") == "a")
    assert sorted(r["event_id"] for r in found.collect()) == [2, 3]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_extract_is_always_the_table_at_its_path(spark, scratch):
    rows = [(i, 20160101 + i, 2016, "USA", "FRA", "061") for i in range(5)]
    extract = spark.createDataFrame(rows, "event_id long, sqldate int, year int, actor1_country string, actor2_country string, event_code string")
    for cap, left in ((2, 2), (None, 5), (3, 3)):
        rankings.store_capped_extract(extract, f"{scratch}/extract", cap)
        assert spark.read.parquet(f"{scratch}/extract").count() == left


def archive(file_id: int, day: int, events: int) -> tuple:
    """A made-up archive of one member; its last line is too short."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        lines = ["\t".join([str(day * 100 + i), str(day)] + [""] * 56) for i in range(events)]
        z.writestr(f"{day}.export.CSV", "\n".join([*lines, "short"]) + "\n")
    return file_id, f"a/{day}.export.CSV.zip", datetime(2016, 12, 1), bytearray(data.getvalue())


def test_archives_load_again_after_more_arrive(spark, scratch):
    schema = "file_id long, path string, fetched_at timestamp, content binary"
    first = [archive(1, 20161101, 3), (2, "a/20161102.export.CSV.zip", datetime(2016, 12, 1), bytearray(b"cut off"))]
    expected = [20161101 * 100 + i for i in range(3)]
    for number, new in enumerate(([], [archive(3, 20161103, 2)], [])):
        first += new
        expected += [20161103 * 100 + i for i in range(2)] if new else []
        spark.createDataFrame(first, schema).write.parquet(f"{scratch}/in{number}/archive_files.parquet")
        loaded = archive_feed.daily_archive_ingest(spark, f"{scratch}/in{number}", out_dir=f"{scratch}/out")
        assert sorted(r["event_id"] for r in loaded.collect()) == expected
        bad_archives, bad_lines = archive_feed.archive_quarantine(spark, f"{scratch}/out")
        assert [r["file_id"] for r in bad_archives.collect()] == [2]
        assert bad_lines.count() == len(first) - 1


def test_number_forms_repeated_keys_and_payloads_of_several_values(spark):
    payloads = {
        '{"Year": 2.016e3, "SQLDATE": 2.0160101e7}': (True, "2016", 2016, 20160101, "number"),
        '{"Year": 1e20}': (True, "100000000000000000000", None, None, "number"),
        '{"Year": 2016.50}': (True, "2016.5", None, None, "number"),
        '{"Year": 0}': (True, "0", 0, None, "number"),
        '{"Year": 2010, "SQLDATE": 20101010}': (True, "2010", 2010, 20101010, "number"),
        '{"Year": "2.016e3"}': (True, "2.016e3", None, None, "other_string"),
        '{"Year": 2015, "Year": " 2016"}': (True, " 2016", 2016, None, "other_string"),
        '{"a": 1, "a": {"b": 1, "b": 2}}': (True, None, None, None, "missing"),
        '{}, "end of record"': (False, None, None, None, "invalid"),
        '{}, "record": {"Year": 1}': (False, None, None, None, "invalid"),
        '{"Year": 1} {"Year": 2}': (False, None, None, None, "invalid"),
        '{"Year": 1}}': (False, None, None, None, "invalid"),
        "null": (False, None, None, None, "invalid"),
    }
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string")
    found = decode_json_events(rows).withColumn("form", year_form()).collect()
    assert {r["payload"]: (r["valid"], r["year_text"], r["year"], r["sqldate"], r["form"]) for r in found} == payloads
