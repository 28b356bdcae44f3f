"""Benchmark decontamination by winnowing.

Texts become lower-case words.  Every run of ``GRAM`` words is hashed, and of the
hashes in each sliding window the smallest is kept as a fingerprint.  A window
covers ``SPAN`` words in all, so any span of that many words which a document
shares with a benchmark item leaves the same fingerprint in both.  Fingerprints
of documents are joined with those of the benchmark, and each hit is extended:
the runs of ``SPAN`` words around it are compared word by word.

The benchmark is a stated query set.  It is loaded in blocks of bounded size, and
each block meets all documents in one scan, without a shuffle of texts.  One block
is the rule; a larger benchmark takes more scans, not more memory.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventrank.llm.hashing import gram_hashes, word_hashes
from eventrank.llm.tables import StoredTables
from eventrank.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words of a span that counts as taken from the benchmark, and words per hash.
SPAN = 13
GRAM = 8
# Hit words that make a document contaminated, as a share: one in twenty.
LEAST_SHARE = 20
# Characters of benchmark text held by a task at once.
BLOCK_CHARS = 32_000_000
# Bytes of document text hashed at once.
SLICE_BYTES = 2_000_000

# Letters, digits and all non-ASCII bytes stay, A-Z in lower case; other bytes separate words.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the smallest hash of some window, the leftmost if several do."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least, at = hashes[:n].copy(), np.arange(n)
    for i in range(1, window):
        other = hashes[i : i + n]
        smaller = other < least
        least[smaller] = other[smaller]
        at[smaller] = np.flatnonzero(smaller) + i
    return np.unique(at)


def build_index(items: Iterator[tuple[str, str]]) -> dict:
    """Item ids, word spans (with the items that hold them) and fingerprints by span size."""
    ids: list[str] = []
    spans: dict[bytes, list[int]] = {}
    prints: dict[int, list[np.ndarray]] = {}
    for item_id, text in items:
        data = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES)
        words = data.split()
        if not words:
            continue
        size = min(SPAN, len(words))
        for span in {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}:
            spans.setdefault(span, []).append(len(ids))
        ids.append(item_id)
        grams = gram_hashes(word_hashes(data), min(GRAM, size))
        # Short items are one span each; all hashes of their length are compared.
        prints.setdefault(size, []).append(grams[winnow(grams, size - min(GRAM, size) + 1)])
    return {"ids": ids, "spans": spans, "prints": {size: np.unique(np.concatenate(found)) for size, found in prints.items()}}


def shared_prints(index: dict, hashes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Span size, words per hash, and positions whose fingerprint the index has."""
    grams: dict[int, np.ndarray] = {}
    for size, prints in index["prints"].items():
        gram = min(GRAM, size)
        if gram not in grams:
            grams[gram] = gram_hashes(hashes, gram)
        at = winnow(grams[gram], size - gram + 1)
        found = grams[gram][at]
        near = np.minimum(np.searchsorted(prints, found), len(prints) - 1)
        yield size, gram, at[prints[near] == found]


def match_texts(index: dict, texts: list[bytes]) -> list[tuple[int, list, list]]:
    """Number of words, hit word ranges and items of each text."""
    ends = np.cumsum([len(text.split()) for text in texts]).tolist()
    hits: dict[int, set[tuple[int, int]]] = {}
    for size, gram, found in shared_prints(index, word_hashes(b" ".join(texts))):
        for doc, at in zip(np.searchsorted(ends, found, side="right").tolist(), found.tolist()):
            hits.setdefault(doc, set()).update((size, start) for start in range(at - size + gram, at + 1))
    out = []
    for doc, text in enumerate(texts):
        first = ends[doc - 1] if doc else 0
        count, ranges, items = ends[doc] - first, [], set()
        if doc in hits:
            words = text.split()
            for size, start in sorted(hits[doc]):
                start -= first
                if 0 <= start <= count - size and (known := index["spans"].get(b" ".join(words[start : start + size]))):
                    ranges.append((start, start + size))
                    items.update(known)
        out.append((count, ranges, [index["ids"][i] for i in items]))
    return out


def _covered(ranges) -> int:
    total = reached = 0
    for start, end in sorted(ranges):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, ranges`` (start and end of hit words) ``, items`` for every row of ``docs``.

    An item of fewer than ``SPAN`` words is one span; one without words hits nothing.
    Null texts have no words.  Repeated rows give repeated results.  With a benchmark
    of several blocks, the rows are stored with a key that brings their results together.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.filter("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(1.5 * chars / BLOCK_CHARS))
    if n_blocks > 1:
        docs = StoredTables(docs.sparkSession, "benchmark-hits").store(docs.withColumn("row", F.monotonically_increasing_id()), "rows")
    keys = [name for name in docs.columns if name != "text"]
    schema = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in keys) + ", n_words long, ranges array<array<int>>, items array<string>"

    def scan(index):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                rows, texts, size = [], [], 0
                for at, text in enumerate(pdf["text"]):
                    texts.append((text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES))
                    size += len(texts[-1])
                    if size > SLICE_BYTES or at == len(pdf) - 1:
                        rows += match_texts(index.value, texts)
                        texts, size = [], 0
                out = pd.DataFrame(rows, columns=["n_words", "ranges", "items"])
                for at, name in enumerate(keys):
                    out.insert(at, name, pdf[name].to_numpy())
                yield out

        return run

    parts = []
    for block in range(n_blocks):
        chosen = items if n_blocks == 1 else items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        index = docs.sparkSession.sparkContext.broadcast(build_index(chosen.toLocalIterator()))
        parts.append(docs.mapInPandas(scan(index), schema))
    if n_blocks == 1:
        return parts[0]
    return (
        reduce(DataFrame.union, parts).groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("ranges")).alias("ranges"), F.flatten(F.collect_list("items")).alias("items"))
        .drop("row")
    )


@F.pandas_udf(StructType().add("n_hit", "long").add("items_sha256", "string"))
def _digest(ranges: pd.Series, items: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({
        "n_hit": [_covered([tuple(r) for r in found]) for found in ranges],
        "items_sha256": [hashlib.sha256(",".join(sorted(found)).encode()).hexdigest() for found in items],
    })


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hit words, items and verdict for every row of ``docs``."""
    found = benchmark_hits(docs, benchmark).withColumn("items", F.array_distinct("items")).withColumn("d", _digest("ranges", "items"))
    n_hit = F.col("d.n_hit")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.col("d.items_sha256").alias("items_sha256"),
        ((n_hit > 0) & (LEAST_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document of ``documents`` by ``benchmark``."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
