"""How many fight events each country will be the target of in the coming month, learned from past months.

A forecast is a blend of a country's mean monthly counts over the last 1, 3, 12 and 24
months.  The shares of the blend are learned: those that would have been best over the
last twelve months, by Poisson deviance.  Each past month is forecast from what was known
when it began, so events that entered the table later don't help.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.operators.events import A1, A2
from eventrank.session import cut_lineage, output_path
from eventrank.sources.tables import read_table

HORIZONS = (1, 3, 12, 24)
# Shares of a blend are multiples of one in so many.
STEPS = 5
LEARNED_MONTHS, TESTED_MONTHS = 12, 6
# Events a month that a forecast of none counts as in the deviance.
LEAST = 1 / 24
BLENDS = [shares for shares in itertools.product(range(STEPS + 1), repeat=len(HORIZONS)) if sum(shares) == STEPS]


def _number(month_year: Column) -> Column:
    """Months since year 0 of a ``yyyymm`` number."""
    return F.floor(month_year / 100) * 12 + month_year % 100


def fight_counts(world_events: DataFrame, month: int, root: str = "19") -> DataFrame:
    """Fight events per target ``country``, month and month of arrival, known before ``month`` began; and those of ``month``.

    Known events have ``known`` true and are taken as known then; the others are as known now.
    """
    begin = dt.datetime(month // 100, month % 100, 1, tzinfo=dt.timezone.utc)
    added = F.col("date_added")
    known = (F.unix_micros(added) < int(begin.timestamp()) * 1_000_000) & (F.col("month_year") < month)
    fight = (F.col("event_root_code") == root) & (F.col(A1) != "") & (F.col(A2) != "")
    value = F.when(fight, F.struct(F.col(A2).alias("country"), _number(F.col("month_year")).alias("number")))
    now = F.when(F.col("month_year") == month, value)
    events = world_events.groupBy("event_id").agg(
        F.max_by(value, F.when(known, added)).alias("known"), F.min(F.when(known, added)).alias("since"), F.max_by(now, added).alias("now")
    )
    # Months of arrival are those of UTC, whatever the session's time zone.
    since = F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.unix_micros("since") / 86_400_000_000).cast("int"))
    either = F.array(
        F.struct("known.*", (F.year(since) * 12 + F.month(since)).alias("since"), F.lit(True).alias("known")),
        F.struct("now.*", F.lit(None).cast("int").alias("since"), F.lit(False).alias("known")),
    )
    found = events.select(F.explode(either).alias("one")).select("one.*").where("country IS NOT NULL")
    return found.groupBy("country", "number", "since", "known").agg(F.count(F.lit(1)).alias("n"))


def histories(counts: DataFrame, first: int, last: int) -> DataFrame:
    """Per country and month from ``first`` to ``last``: its mean counts before the month, as known then, and its count in it."""
    months = counts.where("known").withColumn("target", F.explode(F.sequence(F.lit(first), F.lit(last))))
    age = F.col("target") - F.col("number")
    before = (age >= 1) & (F.col("since") < F.col("target"))
    means = [(F.coalesce(F.sum(F.when(before & (age <= h), F.col("n"))), F.lit(0)) / h).alias(f"mean_{h}") for h in HORIZONS]
    return months.where(age.between(0, max(HORIZONS))).groupBy("country", "target").agg(
        *means, F.coalesce(F.sum(F.when(age == 0, F.col("n"))), F.lit(0)).alias("actual")
    )


def _blended(shares: list[Column] | tuple[int, ...]) -> Column:
    return sum((share * F.col(f"mean_{h}") for share, h in zip(shares, HORIZONS)), F.lit(0.0)) / STEPS


def learn_blends(past: DataFrame, month: int) -> tuple[tuple[int, ...], list[tuple[int, int, float, float]]]:
    """The best blend for the month of number ``month``, and how blends learned in this way did in the months before.

    The second holds per tested month its number, its events, and the summed absolute errors
    of the forecasts and of repeating the month before.
    """
    blends = F.array(*[F.struct(F.lit(i).alias("blend"), F.array(*map(F.lit, shares)).alias("shares")) for i, shares in enumerate(BLENDS)])
    tried = past.withColumn("one", F.explode(blends)).select("*", "one.*")
    forecast = _blended([F.get("shares", F.lit(i)) for i in range(len(HORIZONS))])
    floored = F.greatest(forecast, F.lit(LEAST))
    rows = tried.groupBy("target", "blend").agg(
        F.sum(floored - F.col("actual") * F.log(floored)).alias("deviance"), F.sum(F.abs(forecast - F.col("actual"))).alias("error"),
        F.sum(F.abs(F.col("mean_1") - F.col("actual"))).alias("repeated"), F.sum("actual").alias("actual"),
    ).collect()  # a row per month and blend
    found = {(row["target"], row["blend"]): row for row in rows}

    def best(target: int) -> int:
        def deviance(blend: int) -> float:
            return round(sum(found[t, blend]["deviance"] for t in range(target - LEARNED_MONTHS, target) if (t, blend) in found), 6)

        return min(range(len(BLENDS)), key=lambda blend: (deviance(blend), blend))

    tested = [found[t, best(t)] for t in range(month - TESTED_MONTHS, month) if (t, 0) in found]
    return BLENDS[best(month)], [(row["target"], row["actual"], row["error"], row["repeated"]) for row in tested]


def _learned(spark: SparkSession, data_dir: str, month: int) -> tuple[DataFrame, DataFrame, tuple[int, ...], DataFrame]:
    counts = cut_lineage(fight_counts(read_table(spark, data_dir, "world_events"), month))
    number = month // 100 * 12 + month % 100
    seen = cut_lineage(histories(counts, number - LEARNED_MONTHS - TESTED_MONTHS, number))
    blend, tested = learn_blends(seen.where(F.col("target") < number), number)
    rows = [((t - 1) // 12 * 100 + (t - 1) % 12 + 1, int(n), float(error), float(repeated)) for t, n, error, repeated in tested]
    errors = spark.createDataFrame(rows, "month_year int, n_events long, forecast_error double, repeat_error double")
    return counts, seen.where(F.col("target") == number), blend, errors


def conflict_forecast_errors(spark: SparkSession, data_dir: str, month: int = 201612) -> DataFrame:
    """Errors of the forecasts of the six months before ``month``, beside those of repeating the month before.

    Errors are absolute and added up over all countries.  Every month's forecasts were
    learned from earlier months only.
    """
    return _learned(spark, data_dir, month)[3]


def conflict_forecast(spark: SparkSession, data_dir: str, month: int = 201612, out_dir: str | None = None) -> DataFrame:
    """Fight events expected per target country in ``month``, and their actual number.

    The errors of earlier months are written to ``errors`` under ``out_dir``.
    """
    counts, current, blend, errors = _learned(spark, data_dir, month)
    errors.write.parquet(f"{out_dir or output_path(spark, 'conflict_forecast')}/errors")
    known = counts.where("known").groupBy("country").agg(F.sum("n").alias("n_known"))
    actual = counts.where("NOT known").groupBy("country").agg(F.sum("n").alias("actual"))
    expected = current.select("country", _blended(blend).alias("forecast"))
    return known.join(expected, "country", "left").join(actual, "country", "left").select(
        "country", "n_known", F.coalesce("forecast", F.lit(0.0)).alias("forecast"), F.coalesce("actual", F.lit(0)).alias("actual")
    )
