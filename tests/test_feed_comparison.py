"""The jobs that compare and join both feeds, against results worked out by hand on made-up lines."""

from __future__ import annotations

import io
import zipfile
from datetime import date, datetime

from eventrank.plans.feed_comparison import archive_vs_text_agreement, feed_gap_repair
from eventrank.schema import ARCHIVE_FILE_SCHEMA, EXPORT_LINE_SCHEMA


def line(event_id: str, added: str = "20160101", mentions: str = "1", width: int = 58) -> str:
    fields = [""] * width
    fields[0], fields[1], fields[3], fields[31 % width] = event_id, "20160101", "2016", mentions
    if width == 58:
        fields[7], fields[56], fields[57] = "USA", added, "http://made-up.example/" + mentions
    return "\t".join(fields)


def packed(*members: list[str], end: str = "\n") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for number, lines in enumerate(members):
            archive.writestr(f"{number}.CSV", "".join(text + end for text in lines))
    return buffer.getvalue()


def store(spark, folder, lines, archives) -> str:
    rows = [(n, path, n, text) for n, (path, text) in enumerate(lines)]
    spark.createDataFrame(rows, EXPORT_LINE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/export_lines.parquet")
    rows = [(n, path, datetime(2016, 1, day), data) for n, (path, day, data) in enumerate(archives)]
    spark.createDataFrame(rows, ARCHIVE_FILE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/day_archives.parquet")
    return folder


def test_agreement_per_day(spark, scratch):
    lines = [
        ("in/20160101.export.CSV", line("1")), ("in/20160101.export.CSV", line("1", mentions="2")), ("in/20160101.export.CSV", line("2")),
        ("in/20160101.export.CSV", line("9", width=57)), ("in/20160102.export.CSV", line("3")), ("in/20161399.export.CSV", line("4")),
        ("in/20160101.export.CSV.old", line("5")),
    ]
    archives = [
        ("z/20160101.export.CSV.zip", 2, packed([line("1")], [line("3"), line("6")])),
        ("z/20160101.export.CSV.zip", 1, packed([line("7")])),  # an earlier fetch
        ("z/20160103.export.CSV.zip", 1, b"no archive"), ("z/20160104.export.CSV.zip", 1, packed([])), ("z/readme.zip", 1, packed([line("8")])),
    ]
    folder = store(spark, scratch, lines, archives)
    got = {tuple(r) for r in archive_vs_text_agreement(spark, folder, f"{scratch}/out").collect()}
    assert got == {
        (date(2016, 1, 1), 2, 3, 1, 2, 1), (date(2016, 1, 2), 1, 0, 0, 0, 1),
        (date(2016, 1, 3), 0, 0, 0, 0, 0), (date(2016, 1, 4), 0, 0, 0, 0, 0),
    }
    missing = {tuple(r) for r in spark.read.parquet(f"{scratch}/out/missing_events").collect()}
    assert missing == {
        (date(2016, 1, 1), "2", "archive"), (date(2016, 1, 1), "3", "text"), (date(2016, 1, 1), "6", "text"), (date(2016, 1, 2), "3", "archive"),
    }


def test_gaps_are_filled_and_later_runs_add_no_duplicates(spark, scratch):
    lines = [("a", line("1", "20160101", "5")), ("a", line("2", mentions="x")), ("a", line("+3")), ("a", line("4", width=57)), ("a", line("9" * 20))]
    archives = [("b.zip", 1, packed([line("1", "20160102", "6"), line("007", mentions="9" * 12)], end="\r\n")), ("c.zip", 1, b"")]
    folder, out = store(spark, f"{scratch}/one", lines, archives), f"{scratch}/out"

    def events() -> dict:
        found = feed_gap_repair(spark, folder, out).collect()
        assert len({r["event_id"] for r in found}) == len(found)
        return {r["event_id"]: (r["num_mentions"], r["source_url"], r["in_text"], r["in_archive"]) for r in found}

    url = "http://made-up.example/"
    first = {1: (6, url + "6", True, True), 2: (None, url + "x", True, False), 7: (None, url + "9" * 12, False, True)}
    assert events() == first
    assert spark.read.parquet(f"{out}/bad_archives").count() == 1
    assert spark.read.parquet(f"{out}/bad_lines").count() == 3

    folder = store(spark, f"{scratch}/two", [*lines, ("d", line("7", "20170101", "3")), ("d", line("8"))], archives)
    assert events() == first | {7: (3, url + "3", True, True), 8: (1, url + "1", True, False)}
    assert events() == first | {7: (3, url + "3", True, True), 8: (1, url + "1", True, False)}
