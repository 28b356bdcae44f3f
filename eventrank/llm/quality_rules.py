"""Quality rules: texts whose statistics lie far from those of their language and source.

Every text gets exact word, symbol and repetition counts.  Shares made from them
form a vector per document.  For each language and source, a minimum covariance
determinant estimate finds the centre and spread of the most concentrated part
of the vectors, so that bad texts do not shift it.  A document is rejected if its
Mahalanobis distance from that centre is beyond what a clean text reaches.

The estimate is found by concentration steps over all documents: keep the nearest
share of each group, take its mean and covariance, measure distances anew, and repeat.
It is made for the corpus, then for each language, then for each language and source.
Each leans on the one above it as if that were a fixed number of documents more, so a
small source is judged mostly by its language and a large one by itself, without a
size at which the rule changes.

Each step is two aggregations with partial sums, so a group of any size is spread over
all tasks.  Statistics are whole numbers of small units, so sums are exact and every run
gives the same verdicts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from operator import eq
from string import punctuation

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from eventrank.llm.tables import StoredTables
from eventrank.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals", "n_echoes", "n_points", "n_distinct"]
PUNCTUATION = punctuation.encode()
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Share of a group that the estimate rests on; the rest may be anything.
CORE_SHARE = 0.75
# Covariance of normal data in five dimensions over that of its nearest 75%.
CORE_FACTOR = 1.41
STEPS = 3
# Documents that the estimate above a group counts for.
PRIOR_DOCUMENTS = 50
# Squared distance that one normal document in a million exceeds (chi-squared, five degrees of freedom).
MAX_DISTANCE = 35.9

STATS = ["word_length", "points", "capitals", "distinct", "echoes"]
# Units in which statistics are rounded to whole numbers.
UNITS = 4096
# Spreads assumed above the corpus; they matter in very small corpora only.
ASSUMED_SPREAD = [0.05, 0.02, 0.015, 0.015, 0.045]
LEVELS = [["corpus"], ["corpus", "l"], ["corpus", "l", "s"]]


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; null has no words."""
    if not text:
        return (0,) * len(COUNTS)
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at ASCII white space only
    n = len(words)
    chars = len(text) - sum(text.count(c) for c in " \t\n\v\f\r")
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = 0
    if n > REPEAT_WINDOW:
        windows = list(zip(*(words[i:] for i in range(REPEAT_WINDOW))))
        if len(set(windows)) < len(windows):
            seen: dict[tuple, int] = {}
            for window in windows:
                seen[window] = seen.get(window, 0) + 1
            covered = 0  # words before this index are counted
            for at, window in enumerate(windows):
                if seen[window] > 1:
                    repeated += at + REPEAT_WINDOW - max(at, covered)
                    covered = at + REPEAT_WINDOW
    symbols = len(raw) - len(raw.translate(None, b"#*$%&|<>"))
    marks = len(raw) - len(raw.translate(None, b"!?\"'()+/:;=@[\\]^_`{}~"))
    points = len(raw) - len(raw.translate(None, PUNCTUATION))
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    echoes = sum(map(eq, words, words[1:]))
    return n, chars, symbols, len(lines) - len(set(lines)), repeated, len(lines), marks, capitals, echoes, points, len(set(words))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        counts = pd.DataFrame([text_counts(t) for t in pdf["text"]], columns=COUNTS, dtype="int64")
        yield pd.concat([pdf[["doc_id", "lang", "source"]], counts], axis=1)


def _statistics() -> list[Column]:
    """Transformed shares with a few pseudo-counts, so that short texts lie near the middle."""
    words, chars = F.col("n_words") + 20, F.col("word_chars") + 100
    found = [
        F.log(chars / words),
        F.sqrt((F.col("n_points") + 3) / chars),
        F.sqrt((F.col("n_capitals") + 1.5) / chars),
        F.log(F.col("n_distinct") + 20) / F.log(words),
        F.sqrt(F.col("n_echoes") / words),
    ]
    return [F.round(value * UNITS).cast("long").alias(name) for name, value in zip(STATS, found)]


PAIRS = [(i, j) for i in range(len(STATS)) for j in range(i, len(STATS))]
ESTIMATE = StructType([StructField(name, ArrayType(DoubleType())) for name in ("centre", "covariance", "precision")])


@F.udf(ESTIMATE)
def _estimate(n, sums, products, above, covariance):
    """Centre, covariance and its inverse (upper halves) of a core with these sums, leaning on the estimate above."""
    own = n / (n + PRIOR_DOCUMENTS)
    centre = [own * total / n + (1 - own) * c for total, c in zip(sums, above)]
    spread = np.zeros((len(sums), len(sums)))
    for k, ((i, j), product) in enumerate(zip(PAIRS, products)):
        exact = (n * product - sums[i] * sums[j]) / n**2  # of whole numbers, which do not round
        spread[i, j] = spread[j, i] = own * CORE_FACTOR * exact + (1 - own) * covariance[k]
    inverse = np.linalg.inv(spread + np.eye(len(sums)))  # one unit of rounding
    return centre, [float(spread[i, j]) for i, j in PAIRS], [float(inverse[i, j]) for i, j in PAIRS]


def _distance() -> Column:
    off = [F.col(s) - F.col("centre")[i] for i, s in enumerate(STATS)]
    terms = [off[i] * off[j] * F.col("precision")[k] * (1.0 if i == j else 2.0) for k, (i, j) in enumerate(PAIRS)]
    return sum(terms[1:], terms[0])


def _fit(rows: DataFrame, keys: list[str], above: DataFrame, tables: StoredTables) -> DataFrame:
    """The estimate of each group by ``keys``, leaning on those of ``above``, which has all keys but the last."""
    name = f"estimates_{len(keys)}"
    medians = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.array(*[F.percentile(s, F.lit(0.5)) for s in STATS]).alias("median"))
    above = above.withColumnsRenamed({"centre": "above", "covariance": "covariance_above"})
    own = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
    start = F.zip_with("median", F.coalesce("above", "median"), lambda m, a: own * m + (1 - own) * a)
    found = medians.join(above, keys[:-1] or keys).select(
        *keys, F.coalesce("above", "median").alias("above"), "covariance_above", start.alias("centre"), "precision"
    )
    for step in range(STEPS):
        found = tables.store(found, f"{name}_{step}")
        # Distances in bins of 2%, of which there are few, so their percentile is exact.
        near = rows.join(found, keys).withColumn("bin", F.floor(50 * F.log(_distance() + 0.01)))
        cut = tables.store(near.groupBy(*keys).agg(F.percentile("bin", F.lit(CORE_SHARE)).alias("cut")), f"{name}_{step}_cut")
        sums = near.join(cut, keys).where("bin <= cut").groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.sum(s) for s in STATS]).alias("sums"),
            F.array(*[F.sum(F.col(STATS[i]) * F.col(STATS[j])) for i, j in PAIRS]).alias("products"),
        )
        made = sums.join(found.select(*keys, "above", "covariance_above"), keys).withColumn("e", _estimate("n", "sums", "products", "above", "covariance_above"))
        found = made.select(*keys, "above", "covariance_above", "e.*")
    return tables.store(found.drop("above", "covariance_above"), name)


def score_documents(docs: DataFrame, tables: StoredTables) -> DataFrame:
    """Counts, statistics and squared distance for every row of ``docs`` (doc_id, text, lang, source).

    Null languages and sources count as empty ones.  A null text has no words.
    Repeated rows are scored alike and each counts in the estimates.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    rows = docs.select("doc_id", "text", "lang", "source").mapInPandas(_count, schema)
    groups = [F.lit(0).alias("corpus"), F.coalesce("lang", F.lit("")).alias("l"), F.coalesce("source", F.lit("")).alias("s")]
    rows = tables.store(rows.select("*", *groups, *_statistics()), "statistics")

    spreads = [(spread * UNITS) ** 2 for spread in ASSUMED_SPREAD]
    found = docs.sparkSession.range(1).select(
        F.lit(0).alias("corpus"), F.lit(None).cast("array<double>").alias("centre"),
        F.array(*[F.lit(spreads[i] if i == j else 0.0) for i, j in PAIRS]).alias("covariance"),
        F.array(*[F.lit(1 / spreads[i] if i == j else 0.0) for i, j in PAIRS]).alias("precision"),
    )
    for keys in LEVELS:
        found = _fit(rows, keys, found, tables)
    return rows.join(found, LEVELS[-1]).withColumn("distance", _distance()).drop(*LEVELS[-1], "centre", "covariance", "precision")


def documents_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document of ``documents``."""
    scored = score_documents(read_table(spark, data_dir, "documents"), StoredTables(spark, "quality-rules"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return scored.select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"),
        (~failed & (F.col("distance") <= MAX_DISTANCE)).alias("kept"), "distance",
    )
