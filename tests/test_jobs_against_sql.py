"""Every job with reference SQL gives the same rows as DuckDB over the same tables.

Runs at sf0.01 and on the odd copy of the tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from eventrank.plans import archive_feed, code_labels, conflict_patterns, event_quality, graph_profiles, json_feed, rankings, text_feed
from tests.conftest import duck_for
from tests.helpers import assert_same_rows

CHEAP = [
    (graph_profiles.country_vertex_set, graph_profiles.COUNTRY_VERTEX_SET_SQL),
    (graph_profiles.weighted_country_edges, graph_profiles.WEIGHTED_COUNTRY_EDGES_SQL),
    (graph_profiles.conflict_graph_sizes, graph_profiles.CONFLICT_GRAPH_SIZES_SQL),
    (graph_profiles.country_event_balance, graph_profiles.COUNTRY_EVENT_BALANCE_SQL),
    (graph_profiles.sink_countries, graph_profiles.SINK_COUNTRIES_SQL),
    (graph_profiles.country_pair_yearly_trend, graph_profiles.COUNTRY_PAIR_YEARLY_TREND_SQL),
    (graph_profiles.top_targets_per_source, graph_profiles.TOP_TARGETS_PER_SOURCE_SQL),
    (graph_profiles.country_vertex_ids, graph_profiles.COUNTRY_VERTEX_IDS_SQL),
    (graph_profiles.hash_id_collisions, graph_profiles.HASH_ID_COLLISIONS_SQL),
    (graph_profiles.pair_reciprocity, graph_profiles.PAIR_RECIPROCITY_SQL),
    (conflict_patterns.conflict_episodes, conflict_patterns.CONFLICT_EPISODES_SQL),
    (conflict_patterns.alliance_triangles, conflict_patterns.ALLIANCE_TRIANGLES_SQL),
    (event_quality.code_hierarchy_rollup, event_quality.CODE_HIERARCHY_ROLLUP_SQL),
    (event_quality.event_version_history, event_quality.EVENT_VERSION_HISTORY_SQL),
    (event_quality.dirty_country_codes, event_quality.DIRTY_COUNTRY_CODES_SQL),
    (event_quality.late_arrivals, event_quality.LATE_ARRIVALS_SQL),
    (event_quality.code_prefix_integrity, event_quality.CODE_PREFIX_INTEGRITY_SQL),
    (event_quality.newest_events_cap, event_quality.NEWEST_EVENTS_CAP_SQL),
    (event_quality.extract_materialize, event_quality.EXTRACT_MATERIALIZE_SQL),
    (event_quality.csv_actor_export, event_quality.CSV_ACTOR_EXPORT_SQL),
    (event_quality.event_version_merge, event_quality.EVENT_VERSION_MERGE_SQL),
    (text_feed.export_line_fields, text_feed.EXPORT_LINE_FIELDS_SQL),
    (text_feed.valid_width_lines, text_feed.VALID_WIDTH_LINES_SQL),
    (text_feed.daily_feed_profile, text_feed.DAILY_FEED_PROFILE_SQL),
    (text_feed.file_day_gaps, text_feed.FILE_DAY_GAPS_SQL),
    (text_feed.repeated_export_lines, text_feed.REPEATED_EXPORT_LINES_SQL),
    (text_feed.trailing_day_files, text_feed.TRAILING_DAY_FILES_SQL),
    (text_feed.text_export_ingest, text_feed.TEXT_EXPORT_INGEST_SQL),
    (archive_feed.archive_fetch_duplicates, archive_feed.ARCHIVE_FETCH_DUPLICATES_SQL),
    (archive_feed.latest_available_days, archive_feed.LATEST_AVAILABLE_DAYS_SQL),
    (archive_feed.archive_names_for_days, archive_feed.ARCHIVE_NAMES_FOR_DAYS_SQL),
    (code_labels.code_lookup_load, code_labels.CODE_LOOKUP_LOAD_SQL),
    (code_labels.event_code_labels, code_labels.EVENT_CODE_LABELS_SQL),
    (code_labels.unknown_event_codes, code_labels.UNKNOWN_EVENT_CODES_SQL),
    (json_feed.json_record_decode, json_feed.JSON_RECORD_DECODE_SQL),
    (json_feed.json_year_forms, json_feed.JSON_YEAR_FORMS_SQL),
]

RANKINGS = [
    (rankings.two_year_code_ranking, rankings.TWO_YEAR_CODE_RANKING_SQL),
    (rankings.two_year_root_ranking, rankings.TWO_YEAR_ROOT_RANKING_SQL),
    (rankings.event_family_rank_report, rankings.EVENT_FAMILY_RANK_REPORT_SQL),
    (rankings.pagerank_all_years, rankings.PAGERANK_ALL_YEARS_SQL),
    (conflict_patterns.id_keyed_conflict_rank, conflict_patterns.ID_KEYED_CONFLICT_RANK_SQL),
    (rankings.monthly_country_pagerank, rankings.MONTHLY_COUNTRY_PAGERANK_SQL),
    (rankings.pagerank_by_root_family, rankings.PAGERANK_BY_ROOT_FAMILY_SQL),
    (rankings.consecutive_year_rank_changes, rankings.CONSECUTIVE_YEAR_RANK_CHANGES_SQL),
    (rankings.conflict_rank_from_table, rankings.CONFLICT_RANK_FROM_TABLE_SQL),
    (rankings.pagerank_fixed_rounds, rankings.PAGERANK_FIXED_ROUNDS_SQL),
    (rankings.rank_movers, rankings.RANK_MOVERS_SQL),
    (rankings.country_rank_streaks, rankings.COUNTRY_RANK_STREAKS_SQL),
    (rankings.all_family_reports, rankings.ALL_FAMILY_REPORTS_SQL),
    (rankings.json_two_year_ranking, rankings.JSON_TWO_YEAR_RANKING_SQL),
    (text_feed.recent_conflict_rank_from_text, text_feed.RECENT_CONFLICT_RANK_FROM_TEXT_SQL),
    (text_feed.rolling_conflict_rank, text_feed.ROLLING_CONFLICT_RANK_SQL),
]


@pytest.fixture(scope="module")
def duck001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("job, sql", CHEAP + RANKINGS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_sf001(spark, sf001, duck001, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duck001.execute(sql).fetchall())


@pytest.mark.parametrize("job, sql", CHEAP + RANKINGS[:2], ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duck_odd.execute(sql).fetchall())
