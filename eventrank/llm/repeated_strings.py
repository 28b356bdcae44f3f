"""Exact removal of repeated byte strings by a distributed suffix array.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier in the
corpus.  To find such strings, suffixes are ordered by their leading bytes: sampled
splitters deal them to range partitions, each partition sorts its own, and equal
neighbours are repeats, also across the boundary of two partitions.  A suffix is stood
for by fingerprints of its leading bytes, and its place in the corpus takes part in the
order, so that even a string found everywhere is spread over many partitions.

Most suffixes never need a row of their own.  The ``GRAM`` bytes of smallest hash within
a string are its anchor, and neighbouring strings with the same anchor form a block.
Equal strings have equal anchors.  So the work is done in two sorts:

1. One row per block.  An equal block earlier on settles all its strings.  Blocks with
   an anchor that no other block has hold no repeat.
2. One row per string, for the few blocks that share an anchor but differ: the edges of
   repeated passages.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventrank.llm.hashing import BASE, mixed
from eventrank.llm.tables import StoredTables
from eventrank.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 100
GRAM = 40
SLICE_BYTES = 1_000_000
# Rows sorted in one range partition.
PARTITION_ROWS = 1_000_000


class PowerTable:
    """Powers of an odd base and of its inverse modulo 2**64."""

    def __init__(self, base: int = BASE):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            self.up, self.down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, x, np.uint64))) for x in (self.base, self.inverse))


def prefix_sums(data: bytes, powers: PowerTable) -> np.ndarray:
    """Sums from which ``string_hashes`` takes the hash of any substring."""
    codes = np.frombuffer(data, np.uint8)
    powers.reach(len(codes) + 1)
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    return np.append(np.uint64(0), np.cumsum(values[codes] * powers.up[: len(codes)]))


def string_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: PowerTable) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers.down[starts] + (ends - starts).astype(np.uint64))


def anchors(grams: np.ndarray, window: int) -> np.ndarray:
    """For each window of ``grams``, the position of its smallest value, the leftmost if several are equal."""
    least, at, size = grams, np.arange(len(grams), dtype=np.int32), 1
    while size < window:
        step = min(size, window - size)
        n = len(least) - step
        later = least[step:] < least[:n]
        least = np.minimum(least[:n], least[step:])
        at = np.where(later, at[step:], at[:n])
        size += step
    return at


def blocks_of(texts: list[bytes], powers: PowerTable) -> tuple[np.ndarray, ...]:
    """Anchor hash, block hash, text number, first and last start of every block of strings."""
    data = b"".join(texts)
    sizes = np.array([len(t) for t in texts])
    if len(data) < LENGTH:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.int64, np.int64))
    sums = prefix_sums(data, powers)
    at = np.arange(len(data) - GRAM + 1)
    grams = string_hashes(sums, at, at + GRAM, powers)
    anchor = anchors(grams, LENGTH - GRAM + 1)
    # Strings that would run from one text into the next do not exist.
    first = np.cumsum(sizes) - sizes
    text_of = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[: len(anchor)]
    inside = text_of == np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[LENGTH - 1 :]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text_of[1:] != text_of[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    lasts = np.append(starts[1:], len(anchor)) - 1
    kept = inside[starts]
    starts, lasts = starts[kept], lasts[kept]
    owner = text_of[starts].astype(np.int64)
    whole = string_hashes(sums, starts, lasts + LENGTH, powers)
    return grams[anchor[starts]].view(np.int64), whole.view(np.int64), owner, starts - first[owner], lasts - first[owner]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    powers = PowerTable()
    for pdf in batches:
        ids, texts, size, done = pdf["doc_id"].to_numpy(), [], 0, 0
        for number, text in enumerate(pdf["text"], 1):
            texts.append(text.encode("utf-8", "surrogatepass"))
            size += len(texts[-1])
            if size > SLICE_BYTES or number == len(pdf):
                lead, rest, owner, start, last = blocks_of(texts, powers)
                yield pd.DataFrame({"lead": lead, "rest": rest, "doc_id": ids[done:number][owner], "start": start, "last": last})
                texts, size, done = [], 0, number


def sorted_suffixes(rows: DataFrame) -> DataFrame:
    """``rows`` (lead, rest, doc_id, start, ...) dealt to range partitions by sampled splitters."""
    n = max(1, -(-rows.count() // PARTITION_ROWS))
    return rows.repartitionByRange(max(n, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "lead", "rest", "doc_id", "start")


def _ordered(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    """A whole range partition in suffix order, each place once."""
    parts = [pdf for pdf in batches if len(pdf)]
    if not parts:
        return None
    pdf = pd.concat(parts, ignore_index=True)
    return pdf.sort_values(["lead", "rest", "doc_id", "start"], ignore_index=True).drop_duplicates(["lead", "rest", "doc_id", "start"], ignore_index=True)


def _judge_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks that repeat an earlier one (``open`` false), and those whose strings must be compared (true)."""
    pdf = _ordered(batches)
    if pdf is None:
        return
    lead, rest = pdf["lead"].to_numpy(), pdf["rest"].to_numpy()
    same_lead = lead[1:] == lead[:-1]
    again = np.append(False, same_lead & (rest[1:] == rest[:-1]))
    # A lead with more than one rest, or one that may go on in the next partition.
    group = np.append(0, np.cumsum(~same_lead))
    differs = np.bincount(group, ~again) > 1
    differs[[0, -1]] = True
    pdf["open"] = ~again
    pdf["lead"] = np.where(again, 0, lead)
    yield pdf.loc[again | differs[group], ["doc_id", "start", "last", "lead", "open"]]


def _judge_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings that repeat an earlier one, and (with ``edge``) the first and last row of the partition."""
    from pyspark import TaskContext

    pdf = _ordered(batches)
    if pdf is None:
        return
    again = np.append(False, (np.diff(pdf["lead"]) == 0) & (np.diff(pdf["rest"]) == 0))
    pdf["edge"] = -1
    edges = pdf.iloc[[0, -1]].assign(edge=TaskContext.get().partitionId())
    yield pd.concat([pdf[again], edges])


def repeated_ranges(docs: DataFrame, tables: StoredTables) -> DataFrame:
    """``doc_id, ranges``: for documents with repeats, the first and last start of repeated strings."""
    docs = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()

    blocks = tables.store(docs.mapInPandas(_blocks, f"lead long, rest long, doc_id {kind}, start int, last int"), "blocks")
    judged = tables.store(sorted_suffixes(blocks).mapInPandas(_judge_blocks, f"doc_id {kind}, start int, last int, lead long, open boolean"), "judged")
    tables.drop("blocks")

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = PowerTable()
        for pdf in batches:
            for doc_id, text, spans in zip(pdf["doc_id"], pdf["text"], pdf["spans"]):
                sums = prefix_sums(text.encode("utf-8", "surrogatepass"), powers)
                at = np.concatenate([np.arange(s["start"], s["last"] + 1) for s in spans])
                yield pd.DataFrame({
                    "lead": np.repeat([s["lead"] for s in spans], [s["last"] - s["start"] + 1 for s in spans]),
                    "rest": string_hashes(sums, at, at + LENGTH, powers).view(np.int64),
                    "doc_id": doc_id, "start": at,
                })

    undecided = judged.filter("open").groupBy("doc_id").agg(F.collect_set(F.struct("start", "last", "lead")).alias("spans"))
    suffixes = tables.store(docs.join(undecided, "doc_id").mapInPandas(strings, f"lead long, rest long, doc_id {kind}, start int"), "suffixes")
    found = tables.store(
        sorted_suffixes(suffixes).mapInPandas(_judge_strings, f"lead long, rest long, doc_id {kind}, start int, edge int"), "found"
    )
    tables.drop("suffixes")
    # The first row of a partition repeats the last row of the one before, if they are equal.
    edges = {}
    for row in found.filter("edge >= 0").collect():
        edges.setdefault(row["edge"], []).append(row)
    crossing, before = [], None
    for _, (one, other) in sorted(edges.items()):
        first, last = sorted((one, other), key=lambda r: (r["lead"], r["rest"], r["doc_id"], r["start"]))
        if before and (before["lead"], before["rest"]) == (first["lead"], first["rest"]) and (before["doc_id"], before["start"]) != (first["doc_id"], first["start"]):
            crossing.append((first["doc_id"], first["start"]))
        before = last
    single = found.filter("edge < 0").select("doc_id", "start")
    if crossing:
        single = single.union(docs.sparkSession.createDataFrame(crossing, f"doc_id {kind}, start int"))
    settled = judged.filter("not open").select("doc_id", "start", "last")
    return settled.union(single.select("doc_id", "start", F.col("start").alias("last"))).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "last")).alias("ranges")
    )


@F.pandas_udf(StructType().add("kept", "binary").add("n_removed", "long").add("n_spans", "long"))
def _cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    out = []
    for text, found in zip(texts, ranges):
        data = (text or "").encode("utf-8", "surrogatepass")
        kept, reached, removed, spans = [], 0, 0, 0
        for start, last in sorted((r["start"], r["last"]) for r in (found if found is not None else [])):
            if start > reached or not spans:
                kept.append(data[reached:start])
                reached = start
                spans += 1
            removed += max(0, last + LENGTH - reached)
            reached = max(reached, last + LENGTH)
        out.append((b"".join([*kept, data[reached:]]), removed, spans))
    return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])


def remove_repeated_strings(docs: DataFrame, tables: StoredTables) -> DataFrame:
    """``doc_id, n_bytes, kept, n_removed, n_spans`` for every row of ``docs``; ``kept`` holds the bytes left.

    Earlier means a smaller doc_id, or an earlier start in the same text.  A null text is
    empty.  A row without a doc_id keeps its text and is compared with none.  Rows that
    repeat a doc_id must repeat its text; they count as one document and get equal results.
    """
    ranges = repeated_ranges(docs, tables).withColumnRenamed("doc_id", "id")
    cut = docs.select("doc_id", "text").join(ranges, F.col("doc_id") == F.col("id"), "left")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), _cut("text", "ranges").alias("r")).select("doc_id", "n_bytes", "r.*")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of ``documents``, as counts and a digest."""
    done = remove_repeated_strings(read_table(spark, data_dir, "documents"), StoredTables(spark, "repeated-strings"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
