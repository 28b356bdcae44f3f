"""How many articles cover a country over any range of days, from small daily summaries.

A summary is a sketch of the distinct article addresses of one country and day.  Sketches
can be united, so an article that appears on several days counts once in a range, and later
rows are added to the summaries without another look at the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.functions.scalars import yyyymmdd_to_date
from eventrank.operators.events import A1, A2
from eventrank.session import output_path
from eventrank.sinks.versions import merge_into
from eventrank.sources.tables import read_table

# Sketches of 2^14 cells err by 0.8% (standard error), and are far smaller for few articles.
PRECISION = 14


def daily_summaries(world_events: DataFrame) -> DataFrame:
    """``country, day, articles`` with a sketch of the addresses; every row counts, and repeats add nothing."""
    covered = world_events.select(F.explode(F.array(A1, A2)).alias("country"), yyyymmdd_to_date("sqldate").alias("day"), "source_url")
    sound = covered.where("country != '' AND source_url != '' AND day IS NOT NULL")
    return sound.groupBy("country", "day").agg(F.hll_sketch_agg("source_url", PRECISION).alias("articles"))


def update_summaries(spark: SparkSession, table_dir: str, world_events: DataFrame) -> DataFrame:
    """Adds new event rows to the stored summaries and returns them; old events are not read."""

    def united(summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("country", "day").agg(F.hll_union_agg("articles").alias("articles"))

    return merge_into(spark, table_dir, daily_summaries(world_events), united)


def articles_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated articles per country from day ``first`` to day ``last``, both included."""
    days = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.groupBy("country").agg(F.hll_sketch_estimate(F.hll_union_agg("articles")).alias("articles"))


def monthly_reach(summaries: DataFrame, ranges: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Estimated articles per country over the last 1, 3 and 12 months, for every month with an article.

    Days are united to months first; a month then counts in each range that reaches it.
    """
    months = summaries.groupBy("country", F.trunc("day", "month").alias("own")).agg(F.hll_union_agg("articles").alias("articles"))
    reached = months.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1)))).withColumn("month", F.add_months("own", F.col("age")))
    estimates = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("articles")))).alias(f"articles_{n}m") for n in ranges]
    return reached.groupBy("country", "month").agg(F.min("age").alias("newest"), *estimates).where("newest = 0").drop("newest")


def article_reach(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the daily summaries of all events and answers the monthly ranges from them."""
    out = out_dir or output_path(spark, "article_reach")
    return monthly_reach(update_summaries(spark, f"{out}/daily_articles", read_table(spark, data_dir, "world_events")))
