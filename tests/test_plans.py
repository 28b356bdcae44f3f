"""Plans: filters and column choice reach the Parquet scan; table jobs run without Python workers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventrank.operators.events import filter_actors_nonempty
from eventrank.plans import archive_feed, event_quality, graph_profiles, text_feed
from eventrank.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_conflict_filters_are_pushed(spark, sf001):
    rows = filter_actors_nonempty(read_table(spark, sf001, "world_events")).where(F.col("event_root_code") == "19")
    plan = plan_text(rows.select("actor1_country", "actor2_country"))
    assert "EqualTo(event_root_code,19)" in plan
    assert "IsNotNull(actor1_country)" in plan
    assert "ReadSchema: struct<actor1_country:string,actor2_country:string,event_root_code:string>" in plan


@pytest.mark.parametrize(
    "job",
    [graph_profiles.weighted_country_edges, graph_profiles.country_event_balance, event_quality.code_hierarchy_rollup, text_feed.daily_feed_profile],
)
def test_table_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_graph_reads_only_needed_columns(spark, sf001):
    plan = plan_text(graph_profiles.weighted_country_edges(spark, sf001))
    assert "ReadSchema: struct<event_id:bigint,year:int,actor1_country:string,actor2_country:string,date_added:timestamp>" in plan


def test_only_chosen_archives_are_read(spark, sf001):
    archives = read_table(spark, sf001, "archive_files")
    newest = archives.orderBy(F.desc("file_id")).limit(2)
    plan = plan_text(archive_feed._keep_ids(archives, newest.select("file_id"), "file_id"))
    assert "PushedFilters: [In(file_id" in plan or "PushedFilters: [Or(EqualTo(file_id" in plan
    assert "Join" not in plan
