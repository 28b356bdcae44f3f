"""Selecting events: versions, country and code predicates, year filters and edges.

The warehouse table holds one row per event *version*: a republished event
keeps its ``event_id`` and gets a later ``date_added``.  Most jobs count each
event once, as its latest version.  The reduction is a ``groupBy`` on
``event_id`` whose aggregate (``max_by`` over a struct) is computed partially on
the map side, so exact repeats collapse before the shuffle and a key with many
copies cannot overload one task.  Filters are applied *after* the reduction,
because a later version decides whether the event qualifies.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

A1 = "actor1_country"
A2 = "actor2_country"


def _pick_version(events: DataFrame, columns: Sequence[str] | None, key: str, order: str, newest: bool) -> DataFrame:
    cols = [c for c in (columns or events.columns) if c != key]
    if order not in cols:
        cols.append(order)
    picker = F.max_by if newest else F.min_by
    # The struct carries every kept column.  Rows that tie on (key, order) are
    # exact copies, so whichever of them is picked gives the same values, also
    # when a lost task is recomputed.
    value = F.struct(*[F.col(c) for c in cols])
    picked = events.groupBy(key).agg(picker(value, F.col(order)).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def latest_versions(events: DataFrame, columns: Sequence[str] | None = None, key: str = "event_id", order: str = "date_added") -> DataFrame:
    """One row per ``key``: the version with the greatest ``order``, with ``columns`` (default all)."""
    return _pick_version(events, columns, key, order, newest=True)


def first_versions(events: DataFrame, columns: Sequence[str] | None = None, key: str = "event_id", order: str = "date_added") -> DataFrame:
    """One row per ``key``: the version with the smallest ``order`` (its first arrival)."""
    return _pick_version(events, columns, key, order, newest=False)


def latest_versions_where(events: DataFrame, columns: Sequence[str], predicate: Column, key: str = "event_id", order: str = "date_added") -> DataFrame:
    """Latest versions that satisfy ``predicate``, in one scan and one aggregation.

    Rows that fail the test take part as NULL, so they carry no columns through the
    shuffle; an event whose latest version fails it ends as NULL and is dropped.
    """
    value = F.when(predicate, F.struct(*[F.col(c) for c in dict.fromkeys([key, *columns, order])]))
    picked = events.groupBy(key).agg(F.max_by(value, F.col(order)).alias("_v")).where(F.col("_v").isNotNull())
    return picked.select("_v.*")


def filter_actors_nonempty(events: DataFrame, a1: str = A1, a2: str = A2) -> DataFrame:
    """Both countries are non-NULL and non-empty, compared as stored."""
    return events.where(F.col(a1).isNotNull() & (F.col(a1) != "") & F.col(a2).isNotNull() & (F.col(a2) != ""))


def filter_actors_not_null(events: DataFrame, a1: str = A1, a2: str = A2) -> DataFrame:
    """Both countries are non-NULL; an empty string passes and becomes a country."""
    return events.where(F.col(a1).isNotNull() & F.col(a2).isNotNull())


def drop_self_loops(events: DataFrame, a1: str = A1, a2: str = A2) -> DataFrame:
    """Drops events within one country; rows with a NULL country go too."""
    return events.where(F.col(a1) != F.col(a2))


def filter_root_code(events: DataFrame, code: str = "19", col: str = "event_root_code") -> DataFrame:
    """The root code equals ``code`` exactly."""
    return events.where(F.col(col) == F.lit(code))


def filter_event_code(events: DataFrame, code: str = "061", col: str = "event_code") -> DataFrame:
    """The full event code equals ``code`` exactly."""
    return events.where(F.col(col) == F.lit(code))


def filter_event_prefix(events: DataFrame, prefix: str = "061", col: str = "event_code") -> DataFrame:
    """A code and all its descendants: the code starts with ``prefix``, compared literally."""
    return events.where(F.col(col).startswith(F.lit(prefix)))


def code_predicate(code: str, match: str = "exact") -> Column:
    """The code test of the ranking jobs: ``exact`` code, ``prefix`` family or ``root`` code."""
    if match == "exact":
        return F.col("event_code") == F.lit(code)
    if match == "prefix":
        return F.col("event_code").startswith(F.lit(code))
    if match == "root":
        return F.col("event_root_code") == F.lit(code)
    raise ValueError(f"unknown code match {match!r}")


def filter_years(events: DataFrame, years: int | Iterable[int], col: str = "year") -> DataFrame:
    """Keeps one year or a set of years."""
    ys = [years] if isinstance(years, int) else list(years)
    return events.where(F.col(col).isin(ys))


def project_edges(events: DataFrame, by: Sequence[str] = (), a1: str = A1, a2: str = A2) -> DataFrame:
    """One edge per event, actor 1 to actor 2, duplicates kept: ``(*by, src, dst)``."""
    return events.select(*by, F.col(a1).alias("src"), F.col(a2).alias("dst"))


def clean_events(world_events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Latest version of every event, then both countries non-NULL and non-empty.

    This is the common input of the graph jobs: each event counted once, with
    countries compared exactly as stored (case and blanks matter).
    """
    needed = list(dict.fromkeys(["event_id", *columns, A1, A2, "date_added"]))
    return filter_actors_nonempty(latest_versions(world_events.select(*needed), needed))


def project_event_columns(df: DataFrame, columns: Sequence[str], positions: dict | None = None) -> DataFrame:
    """Selects event columns by name, or, for raw lines split into ``fields``, by position.

    With a ``fields`` array column present, each name is read from its position
    (``positions`` overrides the default layout) as text; otherwise the named
    columns are selected as they are.
    """
    if "fields" in df.columns:
        from eventrank.schema import EXPORT_POSITIONS

        pos = positions or EXPORT_POSITIONS
        return df.select(*[F.get(F.col("fields"), pos[c]).alias(c) for c in columns])
    return df.select(*columns)


def union_batches(*batches: DataFrame) -> DataFrame:
    """UNION ALL of batches with the same columns, duplicates kept (matched by name)."""
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def limit_events(events: DataFrame, n: int = 100_000, order: Sequence | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` under ``order``; the limit is the point of this operator."""
    return (events.orderBy(*order) if order else events).limit(n)
