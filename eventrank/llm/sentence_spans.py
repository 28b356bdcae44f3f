"""Removal of repeated sentence spans across a corpus.

Every run of several consecutive sentences is hashed.  Runs slide by one sentence;
a run grows until it has enough sentences and words to be a passage rather than a
phrase.  Hashes are joined over all documents, and sentences covered by any run
that also occurs earlier (smaller document id, or earlier in the text) are removed.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventrank.llm.tables import StoredTables
from eventrank.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A run has at least SENTENCES sentences and SOME_WORDS words, or MANY_WORDS words in
# fewer sentences.
SENTENCES = 3
SOME_WORDS = 20
MANY_WORDS = 40

SENTENCE_END = re.compile(r"[.!?]\s+|[\n。！？]\s*")


def sentence_runs(text: str) -> list[tuple[int, int, int]]:
    """Hash, start and end (code points) of each run: the shortest from every sentence and to every sentence."""
    cuts = [0, *(m.end() for m in SENTENCE_END.finditer(text))]
    if cuts[-1] < len(text):
        cuts.append(len(text))
    sentences = []
    for start, end in zip(cuts, cuts[1:]):
        if words := text[start:end].split():
            sentences.append((start, end, len(words), " ".join(words)))
    runs, last, n_words = {}, 0, 0  # the run in hand is sentences[first:last]

    def long_enough(size: int, words: int) -> bool:
        return words >= (SOME_WORDS if size >= SENTENCES else MANY_WORDS)

    for first, sentence in enumerate(sentences):
        while last < len(sentences) and not long_enough(last - first, n_words):
            n_words += sentences[last][2]
            last += 1
        if long_enough(last - first, n_words):
            runs[first, last] = None
        n_words -= sentence[2]
    first, n_words = len(sentences), 0
    for last in range(len(sentences), 0, -1):
        while first > 0 and not long_enough(last - first, n_words):
            first -= 1
            n_words += sentences[first][2]
        if long_enough(last - first, n_words):
            runs[first, last] = None
        n_words -= sentences[last - 1][2]
    out = []
    for first, last in sorted(runs):
        joined = " ".join(s[3] for s in sentences[first:last]).encode("utf-8", "surrogatepass")
        digest = int.from_bytes(hashlib.blake2b(joined, digest_size=8).digest(), "little", signed=True)
        out.append((digest, sentences[first][0], sentences[last - 1][1]))
    return out


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows, seen = [], set()
        for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
            seen.clear()
            for digest, start, end in sentence_runs(text):
                rows.append((digest, doc_id, start, end, digest in seen))
                seen.add(digest)
            if len(rows) > 100_000:
                yield pd.DataFrame(rows, columns=["run", "doc_id", "start", "end", "again"])
                rows = []
        yield pd.DataFrame(rows, columns=["run", "doc_id", "start", "end", "again"])


@F.pandas_udf(StructType().add("text", "string").add("n_removed", "long").add("n_spans", "long"))
def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for text, found in zip(texts, spans):
        text, kept, reached, removed, merged = text or "", [], 0, 0, 0
        for start, end in sorted((s["start"], s["end"]) for s in (found if found is not None else [])):
            if start > reached or not merged:
                kept.append(text[reached:start])
                merged += 1
                reached = start
            removed += max(0, end - reached)
            reached = max(reached, end)
        kept.append(text[reached:])
        out.append(("".join(kept).rstrip() if merged else text, removed, merged))
    return pd.DataFrame(out, columns=["text", "n_removed", "n_spans"])


def remove_repeated_spans(docs: DataFrame, tables: StoredTables) -> DataFrame:
    """``doc_id, text, n_removed, n_spans`` for every row of ``docs``: the text left, removed characters and spans.

    A null text is empty.  A row without a doc_id keeps its text and is compared with
    none.  Rows that repeat a doc_id must repeat its text; they get equal results.
    """
    docs = docs.select("doc_id", "text")
    schema = f"run long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, start int, end int, again boolean"
    runs = tables.store(docs.filter("doc_id is not null and text is not null").mapInPandas(_runs, schema), "runs")
    # Repeats within a text are known already; the join is for repeats across documents.
    once = runs.filter("not again").select("run", "doc_id", "start", "end")
    firsts = once.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    later = once.join(firsts, "run").filter("doc_id > first_id").select("doc_id", "start", "end")
    later = later.union(runs.filter("again").select("doc_id", "start", "end"))
    spans = later.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")).withColumnRenamed("doc_id", "id")
    done = docs.join(spans, F.col("doc_id") == F.col("id"), "left").select("doc_id", _without("text", "spans").alias("r"))
    return done.select("doc_id", "r.text", "r.n_removed", "r.n_spans")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` without the sentence spans that occur earlier."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"), StoredTables(spark, "sentence-spans"))
