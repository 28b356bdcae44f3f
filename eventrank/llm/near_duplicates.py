"""Near-duplicate documents by consistent weighted sampling.

A document is a weighted set: its runs of five words, each weighted by how often it
occurs in the text and how rare it is in the corpus (TF-IDF).  Improved consistent
weighted sampling draws ``ROWS * BANDS`` samples from each set such that two sets draw
the same sample with a probability equal to their weighted Jaccard similarity.  Documents
that agree in all samples of a band are candidates.

Pairs of similarity 0.8 or more are links, and connected documents form a class.  First
only a maximum spanning forest of the estimated similarities is compared text by text:
it has fewer pairs than documents and finds most classes.  Estimates can err, so then all
candidates that still lie between two classes are compared.  This happens in blocks, as a
product of matrices, and a block gives no more links than it has classes.  Exact copies are
one document throughout.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.llm.components import connected_groups
from eventrank.llm.hashing import BASE, MIX, gram_hashes, mixed, word_edges, word_hashes
from eventrank.llm.tables import StoredTables
from eventrank.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
SIMILARITY = 0.8
# At similarity 0.8 a pair shares a band with probability 0.9998.
ROWS, BANDS = 4, 16
# Estimated similarity from which a pair is compared: 0.8 less four standard errors.
CANDIDATE = 0.6
# Document frequencies are counted in so many cells.  A shingle in fewer than about one
# of 500 documents counts as rare, however large the corpus is.
FREQUENCY_BITS = 18
# Bits of a hash that choose among equally likely values of a random number.
QUANTILE_BITS = 12
# Candidates compared in one block.  For the forest, larger bands are dealt to blocks anew in
# each band, and every block holds the band's hub.  Later any two parts of a band share a block.
BLOCK = 1_000
# Shingles whose weights are added up at once when a block is compared.
PRODUCT_WIDTH = 4_096
# Cells of the filter that spares most texts the shuffle to their pair; at most so many are broadcast.
FILTER_CELLS = 1 << 20
SLICE_BYTES = 500_000

SPACES = bytes(0x20 if b in b"\t\n\v\f\r" else b for b in range(256))


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in a row, their counts, and the number of each text.

    A text of fewer words is one shingle; a text without words has none.
    """
    data = [t.encode("utf-8", "surrogatepass").translate(SPACES) for t in texts]
    joined = b" ".join(data)
    hashes = word_hashes(joined)
    grams = gram_hashes(hashes, SHINGLE)
    ends = np.searchsorted(word_edges(joined)[0], np.cumsum([len(raw) + 1 for raw in data])).tolist()
    parts, counts, sizes = [], [], []
    for start, end in zip([0, *ends], ends):
        n = end - start
        own = grams[start : end - SHINGLE + 1] if n >= SHINGLE else gram_hashes(hashes[start:end], n) if n else hashes[:0]
        found, repeats = np.unique(own, return_counts=True)
        parts.append(found)
        counts.append(repeats)
        sizes.append(len(found))
    return np.concatenate(parts), np.concatenate(counts), np.array(sizes)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each cell of shingles, from all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(1 << FREQUENCY_BITS, np.int64), 0
        for pdf in batches:
            for texts in _slices(list(pdf["text"])):
                total += np.bincount(_cells(shingle_sets(texts)[0]), minlength=len(total))
                n += len(texts)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"cell": np.append(used, -1), "n": np.append(total[used], n)})

    counted = docs.select("text").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    n_docs = int(counted.loc[counted["cell"] == -1, "n"].sum())
    counted = counted[counted["cell"] >= 0]
    seen = np.zeros(1 << FREQUENCY_BITS)
    seen[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    return 1 + np.log((1 + n_docs) / (1 + np.minimum(seen, n_docs)))


def random_numbers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables that turn parts of a hash into x, y and ln c, in the terms of ``sample_sets``.

    Large y decide which shingle of a long text is drawn.  So the table of y has 1,024
    entries for every halving of the hash, and stays as fine however long a text is.
    """
    middles = (np.arange(1 << QUANTILE_BITS) + 0.5) / (1 << QUANTILE_BITS)
    grid = np.linspace(0, 40, 400_001)
    c = np.interp(middles, 1 - (1 + grid) * np.exp(-grid), grid)
    hashes = (((np.arange((64 << 10) + 1) + (1023 << 10)) << 42) + (1 << 41)).view(np.float64)
    return -np.log(middles), np.maximum(64 * np.log(2) - np.log(hashes), 0), np.log(c)


def sample_sets(shingles: np.ndarray, weights: np.ndarray, sizes: np.ndarray, tables: tuple) -> np.ndarray:
    """Samples of each set, as hashes: one row per set, ``ROWS * BANDS`` columns.

    For a shingle of weight S and random numbers x, y (exponential) and c (gamma) that a
    hash of it and of the sample's number gives, t = floor((ln S + x) / (x + y)) and
    ln a = ln c - y - (x + y) t; the shingle with the smallest a is the sample.  That a
    tells the shingle and its t apart.
    """
    out = np.zeros((len(sizes), ROWS * BANDS), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    starts = (np.cumsum(sizes) - sizes)[full]
    logs = np.log(weights)
    x, y, least, t = np.empty((4, len(logs)))
    low = np.uint64((1 << QUANTILE_BITS) - 1)
    factors = mixed(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64)) | np.uint64(1)
    for k, factor in enumerate(factors):
        own = shingles * factor
        own ^= own >> np.uint64(32)
        own *= np.uint64(MIX)
        # Every index but that of hash 0 is in range; "clip" also lets take() write to the array as it goes.
        tables[0].take((own & low).view(np.int64), out=x, mode="clip")
        tables[2].take((own >> np.uint64(QUANTILE_BITS) & low).view(np.int64), out=least, mode="clip")
        tables[1].take((own.astype(np.float64).view(np.int64) >> 42) - (1023 << 10), out=y, mode="clip")
        least -= y
        y += x
        np.add(logs, x, out=t)
        t /= y
        np.floor(t, out=t)
        t *= y
        least -= t
        out[full, k] = mixed(np.minimum.reduceat(least, starts).view(np.uint64) + np.uint64(k))
    return out


def spanning_forest(samples: np.ndarray) -> list[tuple[int, int]]:
    """Edges of a maximum spanning forest of the estimated similarities, from ``CANDIDATE`` up."""
    n, need = len(samples), CANDIDATE * samples.shape[1]
    columns = np.ascontiguousarray(samples.T)
    best, near, left = np.zeros(n, np.int64), np.zeros(n, np.int64), np.ones(n, bool)
    at, edges = 0, []
    for _ in range(n - 1):
        left[at] = False
        same = (columns == columns[:, at, None]).view(np.uint8).sum(axis=0, dtype=np.uint16)
        closer = left & (same > best)
        best[closer], near[closer] = same[closer], at
        at = int(np.argmax(np.where(left, best, -1)))
        if best[at] >= need:
            edges.append((int(near[at]), at))
    return edges


def _forest(block: pa.Table) -> pa.Table:
    ids, rows = np.unique(block["doc_id"].to_numpy(), return_index=True)
    samples = block["samples"].to_pylist()
    edges = spanning_forest(np.array([np.frombuffer(samples[row], np.uint32) for row in rows]))
    kind = block.schema.field("doc_id").type
    return pa.table({
        "a": pa.array([ids[min(edge)] for edge in edges], kind),
        "b": pa.array([ids[max(edge)] for edge in edges], kind),
    })


def band_members(signed: DataFrame) -> DataFrame:
    """``band, doc_id, n`` for the bands that ``n`` > 1 documents of ``signed`` share."""
    placed = signed.select("doc_id", F.explode("bands").alias("band"))
    return placed.join(placed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "band")


def forest_pairs(signed: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs ``a, b`` to compare first, from ``signed`` (doc_id, bands, samples)."""
    id_type = signed.schema["doc_id"].dataType.simpleString()
    # Close copies share many bands.  Small bands of the same documents are compared once.
    alike = members.groupBy("band", "n").agg(F.bit_xor(F.xxhash64("doc_id")).alias("set"))
    alike = alike.withColumn("large", F.when(F.col("n") > BLOCK, F.col("band"))).dropDuplicates(["n", "set", "large"])
    blocks = F.ceil(F.col("n") / BLOCK)
    # The hub of a large band shares the most bands with the most documents.
    large = members.filter(F.col("n") > BLOCK)
    weight = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    hubs = large.join(weight, "doc_id").groupBy("band").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("doc_id"), F.first("n").alias("n"))
    dealt = members.join(alike.select("band"), "band", "left_semi").select("doc_id", "band", F.pmod(F.xxhash64("doc_id", "band"), blocks).alias("block")).union(
        hubs.select("doc_id", "band", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    )
    dealt = dealt.join(signed.select("doc_id", "samples"), "doc_id")
    return dealt.groupBy("band", "block").applyInArrow(_forest, f"a {id_type}, b {id_type}").distinct()


def shared_weights(texts: list[str], first: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each text, and the weight that each of the texts ``first`` shares with every other one.

    A shingle that occurs n times counts as n shingles of one occurrence.  Then the smaller
    of two weights is a product, and all pairs are one product of matrices.
    """
    found = [shingle_sets(part) for part in _slices(texts)]
    shingles, counts, sizes = (np.concatenate(parts) for parts in zip(*found))
    rows = np.repeat(np.repeat(np.arange(len(texts)), sizes), counts)
    weights = np.repeat(idf[_cells(shingles)], counts)
    occurrence = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = mixed(np.repeat(shingles, counts) + occurrence.astype(np.uint64) * np.uint64(BASE))
    totals = np.bincount(rows, weights, len(texts))

    order = np.argsort(keys, kind="stable")
    keys, rows, weights = keys[order], rows[order], weights[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    repeats = np.diff(starts, append=len(keys))
    shared = np.repeat(repeats > 1, repeats)
    columns = np.repeat(np.cumsum(repeats > 1) - 1, repeats)[shared]
    rows, weights = rows[shared], weights[shared]
    place = np.full(len(texts), -1)
    place[first], place[~first] = np.arange(first.sum()), np.arange((~first).sum())
    out = np.zeros((first.sum(), (~first).sum()))
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, PRODUCT_WIDTH):
        part = slice(*np.searchsorted(columns, [at, at + PRODUCT_WIDTH]))
        left, right = np.zeros((out.shape[0], PRODUCT_WIDTH)), np.zeros((out.shape[1], PRODUCT_WIDTH))
        own, row, column = first[rows[part]], place[rows[part]], columns[part] - at
        left[row[own], column[own]] = weights[part][own]
        right[row[~own], column[~own]] = 1
        out += left @ right.T
    return totals, out


def _joined_classes(idf: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Links of a block that join its classes, one for each time that two of them become one."""

    def links(block: pa.Table) -> pa.Table:
        ids, outside = block["doc_id"].to_numpy(), block["outside"].to_numpy()
        a, b = [], []
        if outside.any() and not outside.all():
            totals, shared = shared_weights(block["text"].to_pylist(), outside, idf)
            alike = shared >= (SIMILARITY - 1e-9) * (totals[outside][:, None] + totals[~outside] - shared)
            group = np.unique(block["class"].to_numpy(), return_inverse=True)[1]
            own, others = np.flatnonzero(outside), np.flatnonzero(~outside)
            for row, near in enumerate(alike):
                near = others[near]
                for at in near[np.unique(group[near], return_index=True)[1]]:
                    if group[at] != group[own[row]]:
                        group[group == group[at]] = group[own[row]]
                        a.append(ids[own[row]])
                        b.append(ids[at])
        kind = block.schema.field("doc_id").type
        return pa.table({"a": pa.array(a, kind), "b": pa.array(b, kind)})

    return links


def blocks_between_classes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``doc_id, band, class, outside, row, column``: blocks in which all pairs of different classes of a band meet.

    Of two such texts at least one is outside the largest class of their band, so only
    those outside it look for others.  Both sides of a large band are dealt to parts, and
    every part of the one meets every part of the other.
    """
    placed = members.join(roots, F.col("doc_id") == F.col("node"), "left").select("doc_id", "band", F.coalesce("root", "doc_id").alias("class"))
    parts = placed.groupBy("band", "class").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("set"))
    bands = (
        parts.groupBy("band")
        .agg(F.count(F.lit(1)).alias("classes"), F.sum("size").alias("n"), F.bit_xor("set").alias("set"), F.max("size").alias("most"), F.max_by("class", F.struct("size", "class")).alias("largest"))
        .filter("classes > 1").groupBy("n", "set").agg(F.min(F.struct("band", "largest", "most")).alias("one")).select("n", "one.*")
    )
    sides = F.when(F.col("class") != F.col("largest"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    # A band of up to BLOCK texts is one block; of a larger one, each part fills half a block.
    rows, columns = (F.when(F.col("n") > BLOCK, F.ceil(2 * size / BLOCK)).otherwise(F.lit(1).cast("long")) for size in (F.col("n") - F.col("most"), F.col("n")))
    dealt = placed.join(bands, "band").select("doc_id", "band", "class", rows.alias("rows"), columns.alias("columns"), F.explode(sides).alias("outside"))
    outside = F.col("outside")
    own = F.pmod(F.xxhash64("doc_id", "band"), F.when(outside, F.col("rows")).otherwise(F.col("columns")))
    met = F.sequence(F.lit(0).cast("long"), F.when(outside, F.col("columns")).otherwise(F.col("rows")) - 1)
    dealt = dealt.select("doc_id", "band", "class", "outside", own.alias("own"), F.explode(met).alias("met"))
    return dealt.select("doc_id", "band", "class", "outside", F.when(outside, F.col("own")).otherwise(F.col("met")).alias("row"), F.when(outside, F.col("met")).otherwise(F.col("own")).alias("column"))


def near_duplicate_classes(docs: DataFrame, tables: StoredTables) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs``; the class is named by its smallest document id.

    Texts without words, null ones included, are each a class of their own.  A row
    without a doc_id has a null class.  Rows that repeat a doc_id must repeat its text.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    texts = docs.filter(F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    idf = rarity(texts)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draws = random_numbers()
        for pdf in batches:
            at = 0
            for part in _slices(list(pdf["text"])):
                shingles, counts, sizes = shingle_sets(part)
                drawn = sample_sets(shingles, counts * idf[_cells(shingles)], sizes, draws)
                bands = np.zeros((len(part), BANDS), np.uint64)
                for band in range(BANDS):
                    for row in range(ROWS):
                        bands[:, band] = mixed(bands[:, band] + drawn[:, band * ROWS + row])
                yield pd.DataFrame({
                    "doc_id": pdf["doc_id"].iloc[at : at + len(part)].to_numpy(),
                    "copy_key": [hashlib.blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in part],
                    "bands": list(bands.view(np.int64)),
                    "samples": [row.tobytes() for row in drawn.astype(np.uint32)],
                })
                at += len(part)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            alike = []
            for one, other in zip(pdf["text_a"], pdf["text_b"]):
                shingles, counts, sizes = shingle_sets([one, other])
                weights = counts * idf[_cells(shingles)]
                mine, yours = np.split(shingles, [sizes[0]])
                _, i, j = np.intersect1d(mine, yours, assume_unique=True, return_indices=True)
                shared = np.minimum(weights[i], weights[sizes[0] + j]).sum()
                alike.append(shared / (weights.sum() - shared) >= SIMILARITY - 1e-9)
            yield pdf.loc[np.array(alike, bool), ["a", "b"]]

    signed = tables.store(texts.mapInPandas(sign, f"doc_id {id_type}, copy_key binary, bands array<long>, samples binary"), "signed")
    firsts = tables.store(signed.groupBy("copy_key").agg(F.min("doc_id").alias("first_id")), "firsts")
    alone = signed.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = tables.store(band_members(alone), "members")

    def texts_of(ids: DataFrame, name: str) -> DataFrame:
        needed = ids.distinct()
        cell = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_CELLS))
        likely = texts.join(F.broadcast(needed.select(cell.alias("cell")).distinct()), cell == F.col("cell"), "left_semi")
        return tables.store(likely.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"]), name)

    pairs = tables.store(forest_pairs(alone, members), "pairs")
    compared = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "compared")
    links = (
        pairs.join(compared.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(compared.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInPandas(compare, f"a {id_type}, b {id_type}")
    )
    roots = connected_groups(links, tables)
    tables.drop("compared")
    blocks = tables.store(blocks_between_classes(members, roots), "blocks")
    if not blocks.isEmpty():
        dealt = blocks.join(texts_of(blocks.select("doc_id"), "between"), "doc_id")
        found = tables.store(dealt.groupBy("band", "row", "column").applyInArrow(_joined_classes(idf), f"a {id_type}, b {id_type}"), "found")
        if not found.isEmpty():
            roots = connected_groups(found.union(roots.select("node", "root")), tables, "joined")
    copies = signed.select("doc_id", "copy_key").distinct().join(firsts, "copy_key").join(roots, F.col("first_id") == F.col("node"), "left")
    classes = copies.select(F.col("doc_id").alias("id"), F.coalesce("root", "first_id").alias("class"))
    return docs.select("doc_id").join(classes, F.col("doc_id") == F.col("id"), "left").select("doc_id", F.coalesce("class", "doc_id").alias("class_id"))


def first_of_each_class(docs: DataFrame, tables: StoredTables) -> DataFrame:
    """One row of ``docs`` for each class, that of the smallest doc_id, with all its columns.

    Of rows that repeat a doc_id one stays.  Rows without a doc_id all stay.
    """
    classes = tables.store(near_duplicate_classes(docs, tables), "classes")
    others = classes.filter("class_id != doc_id").select("doc_id")
    repeated = tables.store(classes.filter("class_id = doc_id").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return docs.join(others, "doc_id", "left_anti")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(others.union(repeated), "doc_id", "left_anti").unionByName(once)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document of ``documents``."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"), StoredTables(spark, "near-duplicates"))
