"""A quality classifier trained without hand-made labels.

Several heuristic labellers vote on each document: good, bad or no opinion.  Their
votes overlap and disagree.  Expectation-maximisation over the vote patterns of all
documents estimates how far each labeller can be trusted, and so the probability
that a document with a given pattern is good.  These posterior labels train a linear
scorer on hashed word shapes, which then scores every document, also those on which
the labellers had no opinion.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.llm.quality_rules import text_counts
from eventrank.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Documents whose posterior labels train the scorer, at most.
TRAINING_ROWS = 20_000
# Parts that the training texts are chosen from.
TRAINING_PARTS = 4_096
N_FEATURES = 1 << 14
# A document is kept if it is at least this likely to be good: only probably bad ones go.
LEAST_SCORE = 0.3
SEED = 29

SHAPES = bytes(
    ord("A") if 0x41 <= b <= 0x5A else ord("a") if 0x61 <= b <= 0x7A or b >= 0x80 else ord("0") if 0x30 <= b <= 0x39 else b
    for b in range(256)
)
REPEATED = re.compile(rb"(.)\1+", re.S)

# Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in is a that it for was on are with as be this by le la les de des du et un une est que qui dans pour "
    "der die das und von zu mit den ist nicht sich ein eine el los las y en del se por con su al es".encode().split()
)
# Shapes of plain words, with or without a mark after them.
PLAIN = frozenset(word + mark for word in (b"a", b"Aa", b"A", b"0") for mark in (b"", b",", b".", b";", b":", b"?", b"!"))

GOOD, BAD, UNSURE = "1", "0", "-"


def _vote(share: float, good: float, bad: float) -> str:
    return GOOD if share <= good else BAD if share >= bad else UNSURE


def word_shapes(text: str | None) -> Counter:
    """Words by shape: letters, capitals and digits as ``a``, ``A`` and ``0``, and repeated characters once."""
    return Counter(REPEATED.sub(rb"\1", (text or "").encode("utf-8", "surrogatepass").translate(SHAPES)).split())


def votes(text: str | None) -> str:
    """One character per labeller; thresholds are shares of words or lines."""
    words, chars, symbols, dup_lines, repeats, lines, marks, capitals, echoes, *_ = text_counts(text)
    if not words:
        return BAD + UNSURE * 9
    odd = 1 - sum(n for shape, n in word_shapes(text).items() if shape in PLAIN) / words
    function = sum(map(FUNCTION_WORDS.__contains__, text.lower().encode("utf-8", "surrogatepass").split())) / words
    return "".join([
        BAD if words < 3 else UNSURE if words < 40 else GOOD,
        _vote(symbols / words, 0.03, 0.25),
        _vote(marks / words, 0.15, 0.8),
        _vote(capitals / chars, 0.1, 0.4),
        _vote(repeats / words, 0.02, 0.3) if words >= 20 else UNSURE,
        _vote(dup_lines / lines, 0.0, 0.3) if lines >= 4 else UNSURE,
        _vote(echoes / words, 0.03, 0.2),
        GOOD if 3 <= chars / words <= 9 else BAD if not 2 <= chars / words <= 14 else UNSURE,
        _vote(odd, 0.1, 0.3),
        _vote(-function, -0.12, -0.03) if words >= 20 else UNSURE,
    ])


def fit_label_model(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability that a document is good, for each pattern of votes.

    Labellers err independently given the truth.  A labeller objects to one kind of fault
    and is content with all others, so the start takes any objection for a bad document;
    the rounds then find which objections to trust.
    """
    kinds = GOOD + BAD + UNSURE
    names = sorted(patterns)
    counts = np.array([patterns[p] for p in names], float)
    votes_of = np.array([[kinds.index(v) for v in p] for p in names])
    truth = np.where((votes_of == 1).any(1), 0.05, 0.95)
    for _ in range(rounds):
        loglik = np.zeros((2, len(names)))
        for side, weight in enumerate((truth * counts, (1 - truth) * counts)):
            loglik[side] = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for labeller in votes_of.T:
                rates = np.bincount(labeller, weight, 3)[:2] + 0.5
                loglik[side] += np.append(np.log(rates / rates.sum()), 0.0)[labeller]  # no opinion, no evidence
        new = 1 / (1 + np.exp(np.clip(loglik[1] - loglik[0], -50, 50)))
        if np.abs(new - truth).max() < 1e-6:
            break
        truth = new
    return dict(zip(names, truth.tolist()))


def features(text: str | None) -> tuple[list[int], list[float]]:
    """Hashed features: the share of each word shape (``Ab,`` is ``Aa,``), and how much of the text repeats."""
    shapes = word_shapes(text)
    words, _, _, dup_lines, repeats, lines, _, _, echoes, *_ = text_counts(text)
    values: dict[int, float] = {0: 1.0}
    for shape, n in shapes.items():
        at = zlib.crc32(shape) % N_FEATURES
        values[at] = values.get(at, 0.0) + n / words
    for name, share in ((b"repeats", repeats / max(1, words)), (b"echoes", echoes / max(1, words)), (b"lines", dup_lines / max(1, lines)), (b"short", 5 / (words + 5))):
        at = zlib.crc32(b" " + name) % N_FEATURES
        values[at] = values.get(at, 0.0) + share
    return list(values), [v**0.5 for v in values.values()]


def fit_scorer(rows: list[tuple[list[int], list[float], float]], rounds: int = 300) -> np.ndarray:
    """Logistic regression on sparse rows ``(indices, values, probability)`` by AdaGrad over all rows."""
    weights, seen = np.zeros(N_FEATURES), np.full(N_FEATURES, 1e-6)
    if not rows:
        return weights
    columns = np.concatenate([np.asarray(r[0], np.int64) for r in rows])
    values = np.concatenate([np.asarray(r[1], float) for r in rows])
    row_of = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    labels = np.array([r[2] for r in rows])
    for _ in range(rounds):
        score = np.bincount(row_of, weights[columns] * values, len(rows))
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels
        slope = np.bincount(columns, error[row_of] * values, N_FEATURES) / len(rows) + 1e-5 * weights
        seen += slope**2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights


def training_texts(docs: DataFrame) -> DataFrame:
    """At most ``TRAINING_ROWS`` texts of ``docs``, the same in every run.

    Texts are dealt to parts by a hash, and the first parts that fit are taken whole.  A part
    with more copies of a text than there is room for is passed over.
    """
    part = F.pmod(F.xxhash64("text", F.lit(SEED)), F.lit(TRAINING_PARTS))
    sizes = {row["part"]: row["count"] for row in docs.groupBy(part.alias("part")).count().collect()}
    taken, left = [], TRAINING_ROWS
    for number in sorted(sizes):
        if sizes[number] <= left:
            taken.append(number)
            left -= sizes[number]
    return docs.select("text").filter(part.isin(taken)) if len(taken) < len(sizes) else docs.select("text")


def train_scorer(docs: DataFrame) -> Callable[[str], Column]:
    """Learn from the texts of ``docs``; returns a function from a text column to its score.

    The label model covers all documents.  Null and empty texts have no words and are
    labelled bad.  Without any documents every text scores 0.5.
    """

    @F.pandas_udf("string")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(t) for t in texts], dtype=object)

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(votes(t), *(np.array(part, float).tobytes() for part in features(t))) for t in pdf["text"]]
            yield pd.DataFrame(rows, columns=["votes", "columns", "values"])

    counted = docs.select(vote("text").alias("votes")).groupBy("votes").count()
    patterns = {row["votes"]: row["count"] for row in counted.collect()}  # at most 3 to the number of labellers
    truth = fit_label_model(patterns) if patterns else {}
    rows = training_texts(docs).mapInPandas(prepare, "votes string, columns binary, values binary").collect()
    weights = fit_scorer([(np.frombuffer(r["columns"]), np.frombuffer(r["values"]), truth.get(r["votes"], 0.5)) for r in rows])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            columns, values = features(text)
            out.append(1 / (1 + np.exp(-np.clip(np.dot(weights[columns], values), -50, 50))))
        return pd.Series(out, dtype=float)

    return lambda text: score(text)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, with all their columns."""
    return docs.filter(train_scorer(docs)("text") >= LEAST_SCORE)


def documents_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", train_scorer(docs)("text").alias("score")).withColumn("kept", F.col("score") >= LEAST_SCORE)
