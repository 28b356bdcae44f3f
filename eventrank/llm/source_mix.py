"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order.  A document's virtual
finish time is the number of words its queue has served by its end, over the
source's target.  Serving the queues in order of that time keeps their shares at
the target weights all along.  At time 1 the whole budget is served: the sorted
stream is cut there, within the document that fills its source's target.  A queue
whose target is above its size starts again in the same order.

Only ids and sizes are sorted.  The running sum of a source is formed from the sums
of its buckets of shuffled documents, so a source of any size is spread over many
tasks.  All of it runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrank.llm.tables import WORD, StoredTables
from eventrank.sources.tables import read_table

# Weights given to the sources in order, the budget as a share of all words, and how
# often a document may be served.
WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MOST_PASSES = 2
# Documents in a bucket of a source, on average.
BUCKET_ROWS = 50_000
SEED = 17


def n_words(text: str = "text") -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from the words of each source.

    The budget is shared by weight.  A target stops at the most that its source can
    serve, and the excess goes to the others by weight.  With sources in order of
    that limit per weight, the stopped ones come first: the first source whose share
    of what they leave is within its limit, and all after it, get that share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("place"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), ((F.col("place") - 1) % len(WEIGHTS) + 1).cast("int"))
    ranked = (
        sizes.withColumn("place", F.row_number().over(by_name)).withColumn("weight", weight)
        .withColumn("limit", F.col("source_size").cast("double") * MOST_PASSES)
        .withColumn("budget", F.sum("source_size").over(Window.partitionBy()) * BUDGET_SHARE)
        .withColumn("stopped", F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weights", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("budget") - F.col("stopped")) / F.col("weights"))
        .withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
        .withColumn("level", F.min_by(F.when(F.col("open"), F.col("level")), F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "place"))).over(Window.partitionBy()))
    )
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, tables: StoredTables, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken, finish`` for every row of ``docs``, and the columns ``carried``.

    ``taken`` is the number of words served, all passes together; ``finish`` the virtual
    time at which the first pass ends.  The rows are range-sorted by that time.
    Null texts and empty ones have no words and are never taken.  A null source is a
    source of its own, the last.  Repeated rows are served like any others.
    """
    rows = tables.store(docs.select("doc_id", "source", n_words().alias("size"), *carried), "sizes")
    n_buckets = max(1, rows.count() // BUCKET_ROWS)
    order = F.xxhash64("doc_id", F.lit(SEED))
    rows = rows.withColumn("order", order).withColumn("bucket", F.pmod(F.shiftright("order", 20), F.lit(n_buckets)))

    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("sum"))
    sums = tables.store(sums, "bucket_sums")
    targets = source_targets(sums.groupBy("source").agg(F.sum("sum").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = sums.select("source", F.col("bucket").alias("b"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    buckets = buckets.join(targets.withColumnRenamed("source", "t"), F.col("source").eqNullSafe(F.col("t"))).drop("t").withColumnRenamed("source", "s")

    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    served = F.col("before") + F.col("inside")
    words = F.floor("target")

    def cut(start: Column) -> Column:
        return F.least(F.greatest(words - start, F.lit(0)), F.col("size"))

    taken = sum((cut(served + F.col("source_size") * p) for p in range(1, MOST_PASSES)), cut(served))
    return (
        rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(buckets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .select(
            "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"),
            F.when(F.col("target") > 0, (served + F.col("size")) / F.col("target")).alias("finish"), *carried,
        )
        .orderBy("finish", "doc_id")
    )


def mixed_rows(docs: DataFrame, tables: StoredTables) -> DataFrame:
    """The rows of ``docs`` that the mix takes, in its order, each once, with ``size``, ``taken`` and ``finish``.

    These three replace columns of their names.  Rows are told apart by a number of their
    own, so those that repeat a doc_id or have none are mixed like any others.
    """
    number = "row_number"
    while any(name.startswith(number) for name in docs.columns):
        number += "_"
    rows = docs.select(*[name for name in docs.columns if name not in ("size", "taken", "finish")])
    # Only rows that their doc_id doesn't tell apart are written once more, with their numbers.
    unclear = tables.store(rows.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").select("doc_id"), "unclear_ids")
    numbered = rows.withColumn(number, F.lit(0).cast("long"))
    if not unclear.isEmpty():
        same = rows["doc_id"].eqNullSafe(unclear["doc_id"])
        some = tables.store(rows.join(unclear, same, "left_semi").withColumn(number, F.monotonically_increasing_id()), "unclear_rows")
        numbered = rows.join(unclear, same, "left_anti").withColumn(number, F.lit(0).cast("long")).union(some)
    mixed = mix_sources(numbered, tables, [number]).filter("taken > 0")
    mixed = mixed.select(F.col("doc_id").alias(f"{number}_id"), F.col(number).alias(f"{number}_at"), "size", "taken", "finish")
    found = numbered.join(mixed, F.col("doc_id").eqNullSafe(F.col(f"{number}_id")) & (F.col(number) == F.col(f"{number}_at")))
    return found.orderBy("finish", "doc_id").drop(number, f"{number}_id", f"{number}_at")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document of ``documents``."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), StoredTables(spark, "source-mix"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "finish")
