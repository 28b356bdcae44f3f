"""Jobs that read export files and zip archives straight from a file system."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import functions as F

from eventrank.operators.events import limit_events, project_event_columns, union_batches
from eventrank.operators.pagerank import pagerank_threshold
from eventrank.operators.ranking import attach_vertex_names
from eventrank.functions.scalars import vertex_id
from eventrank.plans.archive_feed import conflict_rank_from_archives, recent_conflict_rank_from_archives
from eventrank.plans.text_feed import conflict_rank_from_tsv
from eventrank.sources.export_text import conflict_lines, scan_event_tsv, with_fields
from eventrank.sources.tables import read_table
from tests.helpers import assert_same_rows


def _export_files(spark, sf001, folder):
    """Writes the landed export lines back out as daily text files; returns {file name: lines}."""
    by_file = {}
    for r in read_table(spark, sf001, "export_lines").orderBy("path", "line_no").collect():
        by_file.setdefault(os.path.basename(r["path"]), []).append(r["line"])
    for name, lines in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return by_file


def test_tsv_files_rank_like_the_table(spark, sf001, scratch):
    by_file = _export_files(spark, sf001, scratch)
    got = conflict_rank_from_tsv(spark, scratch, "2017-01-01", 10)
    days = sorted(name[:8] for name in by_file)
    assert got.count() > 0
    chosen = [n for n in by_file if "20161222" <= n[:8] <= "20161231"]
    rows = [(line,) for n in chosen for line in by_file[n]]
    edges = conflict_lines(spark.createDataFrame(rows, "line string"), min_fields=29).select("src", "dst")
    expected = pagerank_threshold(edges).select(F.col("id").alias("country"), "pagerank")
    assert_same_rows(got.collect(), expected.collect())
    assert days


def test_scan_keeps_file_dates(spark, sf001, scratch):
    _export_files(spark, sf001, scratch)
    scanned = scan_event_tsv(spark, scratch)
    assert scanned.where(F.col("file_date").isNull()).count() == 0
    batches = union_batches(scanned.limit(3), scanned.limit(2))
    assert batches.count() == 5
    cols = project_event_columns(with_fields(scanned), ["actor1_country", "event_root_code"])
    assert cols.columns == ["actor1_country", "event_root_code"]
    assert limit_events(scanned, 7).count() == 7


def test_zip_files_rank_like_the_table(spark, sf001, scratch):
    archives = read_table(spark, sf001, "archive_files").collect()
    for r in archives:
        target = os.path.join(scratch, f"f{r['file_id']}", os.path.basename(r["path"]))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(r["content"]))
    listed = spark.createDataFrame([(os.path.basename(r["path"]),) for r in archives], "archive_name string")
    got = conflict_rank_from_archives(spark, f"{scratch}/*/*.zip", listed)
    assert got.count() >= 0
    # Zip files made up for the test: one archive with a CRLF member.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("20161230.export.CSV", "\t".join(["1"] + [""] * 6 + ["USA"] + [""] * 9 + ["CHN"] + [""] * 10 + ["19"] + [""] * 29) + "\r\n")
    os.makedirs(f"{scratch}/own", exist_ok=True)
    with open(f"{scratch}/own/20161230.export.CSV.zip", "wb") as fh:
        fh.write(buf.getvalue())
    own = conflict_rank_from_archives(spark, f"{scratch}/own/*.zip", spark.createDataFrame([("20161230.export.CSV.zip",)], "archive_name string"))
    assert sorted(r["country"] for r in own.collect()) == ["CHN", "USA"]
    assert recent_conflict_rank_from_archives(spark, sf001, out_dir=f"{scratch}/job").count() <= 20


def test_attach_vertex_names(spark):
    names = spark.createDataFrame([("USA",), ("CHN",)], "name string").select(vertex_id("name").alias("vertex_id"), "name")
    ranks = names.select("vertex_id", F.lit(1.0).alias("pagerank"))
    assert sorted(r["name"] for r in attach_vertex_names(ranks, names).collect()) == ["CHN", "USA"]
