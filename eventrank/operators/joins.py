"""Joins by time: the last state before a moment, and the spans that contain a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, states: DataFrame, by: Sequence[str], time: str, values: Sequence[str]) -> DataFrame:
    """Every row of ``left`` with the ``values`` of its key's last state before its ``time``; NULL if there is none.

    ``states`` has at most one row per key and time.  A state of the same time doesn't
    count.  Each key's distinct times are put in order with its states, and the last state
    is carried forward, so no pairs of times are made and a key with many rows in ``left``
    costs no more than its times.  Rows with a NULL key or time are kept and find nothing.
    """
    keys = [*by, time]
    state = F.struct(*[F.col(v) for v in values])
    asked = left.select(*keys).distinct()
    moments = asked.select(*keys, F.lit(None).alias("_state")).unionByName(states.select(*keys, state.alias("_state")))
    moments = moments.groupBy(*keys).agg(F.max("_state").alias("_state"))
    earlier = Window.partitionBy(*by).orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    found = moments.where(F.col(time).isNotNull()).select(*keys, F.last("_state", ignorenulls=True).over(earlier).alias("_state"))
    return left.join(found, keys, "left").select(*left.columns, *[F.col("_state")[v].alias(v) for v in values])


def span_join(points: DataFrame, spans: DataFrame, by: Sequence[str], day: str, start: str, end: str, bucket_days: int = 32) -> DataFrame:
    """Pairs of a point and a span of the same key that contains its ``day``, first and last day included.

    Both sides meet in buckets of ``bucket_days`` days.  A long span has a row in each of
    its buckets, so its points are spread over as many groups; a point has one bucket, so no
    pair comes twice.  Columns other than ``by`` must differ.
    """

    def bucket(date: str) -> Column:
        return F.floor(F.unix_date(F.col(date)) / bucket_days)

    spread = spans.withColumn("_bucket", F.explode(F.sequence(bucket(start), bucket(end))))
    inside = F.col(day).between(F.col(start), F.col(end))
    return points.withColumn("_bucket", bucket(day)).join(spread, [*by, "_bucket"]).where(inside).drop("_bucket")
