"""Blocs of countries that cooperate more among themselves than with others.

Blocs are found by greedy modularity.  At first each country is a bloc of its own.  Then
countries move to the bloc that they share more cooperation with than the sizes of both
suggest, for all years at once, until no move gains anything.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.operators.events import A1, A2, latest_versions_where
from eventrank.plans.conflict_patterns import between_two
from eventrank.session import cut_lineage, output_path, static_plans
from eventrank.sources.tables import read_table

LINKS_PER_PARTITION = 100_000


def find_blocs(ties: DataFrame, by: Sequence[str] = (), most_rounds: int = 60) -> DataFrame:
    """``(*by, country, bloc)`` for the graph of each group in ``ties`` (*by, a, b, weight).

    Ties have no direction: a and b may come in either order and repeatedly, and a tie of a
    country with itself doesn't count, nor does one without a positive weight.  A bloc is
    named by its smallest country.  Equal gains are decided by name, so reruns agree.
    Moves end after ``most_rounds`` at the latest.
    """
    keys = [*by]
    spark, root = ties.sparkSession, output_path(ties.sparkSession, "blocs")

    def written(df: DataFrame, name: str) -> DataFrame:
        # Written tables have a known size.  After a checkpoint, Spark goes on multiplying the sizes that it
        # expects of joins, and within some rounds these numbers take longer than the joins.
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    sound = ties.where((F.col("a") != F.col("b")) & (F.col("weight") > 0))
    both = sound.select(*keys, F.col("a").alias("country"), F.col("b").alias("other"), "weight")
    both = both.union(sound.select(*keys, "b", "a", "weight"))
    links = written(both.groupBy(*keys, "country", "other").agg(F.sum("weight").cast("double").alias("weight")), "links")
    members = written(links.groupBy(*keys, "country").agg(F.sum("weight").alias("degree")).withColumn("bloc", F.col("country")), "members")
    totals = written(members.groupBy(*keys).agg(F.sum("degree").alias("total")), "totals")
    # A bloc that a country is in counts also without a tie.
    own = members.select(*keys, "country", F.col("country").alias("other"), F.lit(0.0).alias("weight"))
    parts = max(2, math.ceil(links.count() / LINKS_PER_PARTITION))
    with static_plans(spark, parts):
        # The ties of a country lie in one partition, so its offers are summed and compared where they are.
        links = cut_lineage(links.unionByName(own).repartition(parts, *keys, "country"))
        still = 0
        for number in range(most_rounds):
            # Half of the countries may move, and the other half in the next round, so that no two swap places for ever.
            may_move = F.pmod(F.xxhash64("country", F.lit(number // 2)) + number, F.lit(2)) == 0
            sizes = members.groupBy(*keys, "bloc").agg(F.sum("degree").alias("size"))
            blocs = sizes.join(totals, keys) if keys else sizes.crossJoin(totals)
            others = members.select(*keys, F.col("country").alias("other"), "bloc")
            offers = links.join(others, [*keys, "other"]).groupBy(*keys, "country", "bloc").agg(F.sum("weight").alias("weight"))
            placed = offers.join(members.withColumnRenamed("bloc", "now"), [*keys, "country"]).join(blocs, [*keys, "bloc"])
            stays = F.col("bloc") == F.col("now")
            size = F.col("size") - F.when(stays, F.col("degree")).otherwise(0.0)
            gain = F.round(F.col("weight") - F.col("degree") * size / F.col("total"), 9)
            best = placed.groupBy(*keys, "country").agg(
                F.first("degree").alias("degree"), F.first("now").alias("now"), F.max(F.struct(gain.alias("gain"), stays.alias("stays"), "bloc")).alias("best")
            )
            chosen = F.when(may_move, F.col("best.bloc")).otherwise(F.col("now"))
            best = best.select(*keys, "country", "degree", chosen.alias("bloc"), (chosen != F.col("now")).alias("moved"))
            moved = written(best, f"round_{number}")
            still = 0 if moved.where("moved").take(1) else still + 1
            members = moved.drop("moved")
            if still == 2:
                break
    names = members.groupBy(*keys, "bloc").agg(F.min("country").alias("name"))
    return members.join(names, [*keys, "bloc"]).select(*keys, "country", F.col("name").alias("bloc"))


def cooperation_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bloc of every country that cooperates in a year, and how much of its cooperation stays inside.

    Cooperation is the number of events between two countries with a positive impact score,
    each event in its latest version.  ``share_inside`` is the part of a country's
    cooperation that its own bloc gets, and ``share_expected`` the bloc's part of everyone's.
    """
    keep = between_two() & (F.col("goldstein") > 0) & ~F.isnan("goldstein")
    events = latest_versions_where(read_table(spark, data_dir, "world_events"), ["year", A1, A2], keep)
    ties = cut_lineage(events.groupBy("year", F.least(A1, A2).alias("a"), F.greatest(A1, A2).alias("b")).agg(F.count(F.lit(1)).alias("weight")))
    blocs = cut_lineage(find_blocs(ties, ["year"]))

    both = ties.select("year", F.col("a").alias("country"), F.col("b").alias("other"), "weight")
    both = both.union(ties.select("year", "b", "a", "weight"))
    others = blocs.withColumnsRenamed({"country": "other", "bloc": "other_bloc"})
    placed = both.join(blocs, ["year", "country"]).join(others, ["year", "other"])
    inside = F.sum(F.when(F.col("bloc") == F.col("other_bloc"), F.col("weight")).otherwise(0))
    countries = cut_lineage(placed.groupBy("year", "country", "bloc").agg(F.sum("weight").alias("n_events"), inside.alias("n_inside")))
    years = countries.groupBy("year").agg(F.sum("n_events").alias("all_events"))
    sizes = countries.groupBy("year", "bloc").agg(F.count(F.lit(1)).alias("bloc_size"), F.sum("n_events").alias("bloc_events"))
    return countries.join(sizes, ["year", "bloc"]).join(years, "year").select(
        "year", "country", "bloc", "bloc_size", "n_events",
        (F.col("n_inside") / F.col("n_events")).alias("share_inside"), (F.col("bloc_events") / F.col("all_events")).alias("share_expected"),
    )
