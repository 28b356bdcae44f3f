"""Readers of export text, zip archives, JSON records, index pages and the code lookup."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from eventrank.sources.archives import member_lines, unpack_archives
from eventrank.sources.code_lookup import parse_code_lookup
from eventrank.sources.export_text import conflict_lines, filter_record_width, parse_export_lines, with_fields
from eventrank.sources.index_pages import extract_index_links, list_links
from eventrank.sources.json_records import decode_json_events, year_form


def line(fields: dict, width: int = 58) -> str:
    parts = [""] * width
    for k, v in fields.items():
        parts[k] = v
    return "\t".join(parts)


def test_widths_and_quotes(spark):
    good = line({0: "1", 1: "20161101", 3: "2016", 7: "USA", 17: "CHN", 26: "190", 28: "19", 56: "20161102"})
    quoted = line({0: "2", 6: '"ODD NAME', 7: "FRA", 17: "DEU", 28: "19"})
    rows = [(good,), (line({0: "3"}, 57),), (line({0: "4"}, 59),), ("",), (quoted,)]
    df = spark.createDataFrame(rows, "line string")
    widths = [r["n_fields"] for r in with_fields(df).collect()]
    assert widths == [58, 57, 59, 1, 58]
    kept = [r["line"] for r in filter_record_width(df).collect()]
    assert kept == [good, quoted]
    fights = conflict_lines(df, exact_width=58).select("src", "dst").collect()
    assert [tuple(r) for r in fights] == [("USA", "CHN"), ("FRA", "DEU")]


def test_typed_projection(spark):
    good = line({0: "12", 1: "20161101", 3: "x", 5: "USAGOV", 7: "USA", 17: "", 26: "061", 31: "7", 56: "20161131", 57: "http://u"})
    df = spark.createDataFrame([("d/20161102.export.CSV", 1, good), ("d/20161102.export.CSV", 2, "")], "path string, line_no int, line string")
    typed, bad = parse_export_lines(df)
    r = typed.first()
    assert (r["event_id"], r["sqldate"], r["year"], r["num_mentions"]) == (12, 20161101, None, 7)
    assert r["actor2_country"] == "" and r["event_code"] == "061" and r["date_added"] is None
    assert str(r["file_date"]) == "2016-11-02"
    assert [(b["line_no"], b["n_fields"]) for b in bad.collect()] == [(2, 1)]


def make_zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_archives(spark):
    # Made-up archive contents for the test.
    two = make_zip({"20161101.export.CSV": "a\tb\nc\n\nlast", "20161101.export.part2.CSV": "x\r\ny\r\n"})
    truncated = two[: len(two) // 2]
    rows = [(1, "m/20161101.export.CSV.zip", two), (2, "m/20161102.export.CSV.zip", truncated), (3, "m/20161103.export.CSV.zip", b"")]
    df = spark.createDataFrame(rows, "file_id long, path string, content binary")
    got = sorted((r["file_id"], r["member"], r["line_no"], r["line"]) for r in member_lines(df).collect())
    assert got == [
        (1, "20161101.export.CSV", 1, "a\tb"),
        (1, "20161101.export.CSV", 2, "c"),
        (1, "20161101.export.CSV", 3, ""),
        (1, "20161101.export.CSV", 4, "last"),
        (1, "20161101.export.part2.CSV", 1, "x\r"),
        (1, "20161101.export.part2.CSV", 2, "y\r"),
    ]
    errors = sorted(r["file_id"] for r in unpack_archives(df).where(F.col("error").isNotNull()).collect())
    assert errors == [2, 3]


def test_json_records(spark):
    rows = [
        (1, '{"Year": 2015, "Actor1CountryCode": "USA", "Actor2CountryCode": null, "SQLDATE": 20150101}'),
        (2, '{"SQLDATE":20160101,"Year":"2016","EventCode":"061","Actor1CountryCode":""}'),
        (3, '{"Year": " 2016"}'),
        (4, '{"Year": 20'),
        (5, '{"Year": null}'),
        (6, '{"EventCode": "190"}'),
        (7, '[1, 2]'),
        (8, '{"Year": "20x6"}'),
        (9, '{"Year": true}'),
    ]
    df = spark.createDataFrame(rows, "record_id long, payload string")
    got = {r["record_id"]: r for r in decode_json_events(df).collect()}
    assert (got[1]["valid"], got[1]["year_text"], got[1]["year"], got[1]["actor2_country"]) == (True, "2015", 2015, None)
    assert (got[2]["year"], got[2]["actor1_country"], got[2]["event_code"], got[2]["sqldate"]) == (2016, "", "061", 20160101)
    assert (got[3]["year_text"], got[3]["year"]) == (" 2016", 2016)
    assert got[4]["valid"] is False and got[4]["year"] is None
    assert got[7]["valid"] is False
    forms = {r["record_id"]: r["f"] for r in df.select("record_id", year_form("payload").alias("f")).collect()}
    assert forms == {1: "number", 2: "digits", 3: "other_string", 4: "invalid", 5: "null", 6: "missing", 7: "invalid", 8: "other_string", 9: "other"}


def test_index_links(spark):
    html = (
        "<html><body><UL><LI><A HREF='20160301.export.CSV.zip'>x</A></LI><li><a href=\"\">e</a></li>"
        "<li><span><a href='wrapped'>s</a></span></li><li><a>no href</a></li></UL>"
        "<ol><li><a href='ordered'>o</a></li></ol><p><a href='../'>up</a></p>"
        "<ul><li><a href='12'>12</a><br></li></ul></body></html>"
    )
    assert list_links(html) == ["20160301.export.CSV.zip", "", "12"]
    # Items whose end tags are left out, as HTML allows.
    assert list_links("<ul><li><a href='a'>a</a><li><a href='b'>b</a><li>text<li><a href='c'>c</a></ul>") == ["a", "b", "c"]
    assert list_links("<ul><li><ol><li><a href='inner'>x</a></ol><li><a href='outer'>y</a></ul>") == ["outer"]
    df = spark.createDataFrame([(7, html)], "page_id long, html string")
    got = [(r["link_no"], r["href"]) for r in extract_index_links(df).orderBy("link_no").collect()]
    assert got == [(1, "20160301.export.CSV.zip"), (2, ""), (3, "12")]


def test_code_lookup(spark):
    lines = ["CODE\tLABEL\r", "01\tPublic remark\r", "\r", "061\tCooperate, economically\r", " 19 \tFight\r", "NOTAB\r", "061\tLater label\r", "\tno code"]
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no int, line string")
    got = {r["event_code"]: r["description"] for r in parse_code_lookup(df).collect()}
    assert got == {"01": "Public remark", "061": "Later label", "19": "Fight"}
