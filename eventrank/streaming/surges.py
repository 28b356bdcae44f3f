"""Weeks in which a country suddenly becomes the target of far more fight events than before.

The stream keeps, in tables of its own, the ids of the events seen so far and the number
of events per country and week.  Late events change the week they belong to, and so can
raise a surge or withdraw one in any week.  Every micro-batch writes what it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrank.functions.scalars import yyyymmdd_to_date
from eventrank.operators.events import A1, A2, drop_self_loops, filter_actors_nonempty, filter_root_code
from eventrank.session import cut_lineage, output_path
from eventrank.streaming.common import read_batches, table_glob, write_batch
from eventrank.streaming.keyed import track_first_arrivals

WEEK_SCHEMA = "country string, week_start date, n_events bigint"
SURGE_SCHEMA = f"{WEEK_SCHEMA}, usual double"
CHANGE_SCHEMA = f"{SURGE_SCHEMA}, stands boolean"


def surges(weeks: DataFrame, least: int = 3, times: int = 3, usual_weeks: int = 8) -> DataFrame:
    """Weeks of ``weeks`` (country, week_start, n_events) with more than ``times`` the usual events, and at least ``least``.

    ``usual`` is the mean of the weeks before; weeks without a row count as 0.
    """
    number = F.floor(F.datediff(F.col("week_start"), F.lit("1970-01-05").cast("date")) / 7)
    earlier = Window.partitionBy("country").orderBy("week").rangeBetween(-usual_weeks, -1)
    total = F.coalesce(F.sum("n_events").over(earlier), F.lit(0))
    counted = weeks.withColumn("week", number).withColumn("total", total)
    return counted.where((F.col("n_events") >= least) & (usual_weeks * F.col("n_events") > times * F.col("total"))).select(
        "country", "week_start", "n_events", (F.col("total") / usual_weeks).alias("usual")
    )


def watch_surges(spark: SparkSession, source: str, out: str, root: str = "19", max_files_per_trigger: int | None = None) -> None:
    """Keeps ``week_counts`` and ``surges`` up to date and writes each batch's ``changes``.

    A change is a surge as it now stands, or one that no longer does (``stands`` false, with
    its last values).  Counts have at most a row per country and week, however many events come.
    """

    def latest(name: str, schema: str, batch_id: int) -> DataFrame:
        return read_batches(spark, out, name, schema, keep_batch_id=True).where(F.col("batch_id") == batch_id).drop("batch_id")

    def update(new: DataFrame, batch_id: int) -> None:
        fights = filter_root_code(drop_self_loops(filter_actors_nonempty(new, A1, A2)), root)
        week = F.trunc(yyyymmdd_to_date("sqldate"), "week")
        added = fights.select(F.col(A2).alias("country"), week.alias("week_start")).where("week_start IS NOT NULL")
        added = added.groupBy("country", "week_start").agg(F.count(F.lit(1)).alias("n_events"))
        both = latest("week_counts", WEEK_SCHEMA, batch_id - 1).unionByName(added)
        weeks = cut_lineage(both.groupBy("country", "week_start").agg(F.sum("n_events").alias("n_events")))
        write_batch(weeks, out, "week_counts", batch_id)

        now, before = cut_lineage(surges(weeks)), latest("surges", SURGE_SCHEMA, batch_id - 1)
        gone = before.join(now, ["country", "week_start"], "left_anti").withColumn("stands", F.lit(False))
        write_batch(now.exceptAll(before).withColumn("stands", F.lit(True)).unionByName(gone), out, "changes", batch_id)
        write_batch(now, out, "surges", batch_id)

    track_first_arrivals(spark, source, out, max_files_per_trigger, also=update, more=["event_root_code"])


def current_surges(spark: SparkSession, out: str) -> DataFrame:
    """The surges that stand after the last batch."""
    found = read_batches(spark, out, "surges", SURGE_SCHEMA, keep_batch_id=True)
    counted = read_batches(spark, out, "week_counts", WEEK_SCHEMA, keep_batch_id=True)
    last = counted.agg(F.max("batch_id")).first()[0]
    return found.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def streaming_conflict_surges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams world events and returns the surges that stand in the end."""
    out = out_dir or output_path(spark, "streaming_conflict_surges")
    watch_surges(spark, source or table_glob(data_dir, "world_events"), out, max_files_per_trigger=max_files_per_trigger)
    return current_surges(spark, out)


STREAMING_CONFLICT_SURGES_SQL = """
WITH arrived AS (SELECT * FROM world_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY date_added) = 1),
days AS (SELECT actor2_country AS country, TRY_STRPTIME(CAST(sqldate AS VARCHAR), '%Y%m%d')::DATE AS day FROM arrived
         WHERE event_root_code = '19' AND actor1_country <> '' AND actor2_country <> '' AND actor1_country <> actor2_country),
weeks AS (SELECT country, date_trunc('week', day)::DATE AS week_start, count(*) AS n_events FROM days WHERE day IS NOT NULL GROUP BY ALL),
compared AS (SELECT *, coalesce(sum(n_events) OVER (PARTITION BY country ORDER BY week_start
                    RANGE BETWEEN INTERVAL 56 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING), 0) / 8 AS usual FROM weeks)
SELECT country, week_start, n_events, CAST(usual AS DOUBLE) AS usual FROM compared WHERE n_events >= 3 AND n_events > 3 * usual"""
