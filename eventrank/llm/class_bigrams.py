"""Scores of texts under a bigram model over word classes.

A word's probability is that of its class after the class before it, times the word's share
of its class.  Classes are learned by the exchange method: a word moves to the class in
which the class bigrams make the corpus most probable.  The most frequent words exchange
their classes in rounds, on the counts of all their bigrams.  Then every other word that
occurs twice or more moves once, by the classes it follows and precedes.

Words seen once share a class with unseen words.  Each of these counts as half a word, and
there are taken to be as many of them as of rare words, so random strings stay improbable.

Texts are stored in blocks, as numbers in a list of the block's own words.  Only these lists
are joined with the vocabulary, so no task needs to hold the whole of it, and common words
cost no more than others.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.llm.hashing import word_edges, word_hashes
from eventrank.llm.tables import StoredTables
from eventrank.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Classes in all; the first is for ends of texts, the second for rare and unseen words.
CLASSES = 32
END_CLASS, RARE_CLASS = 0, 1
# So many of the most frequent words exchange their classes in rounds.
CORE = 512
ROUNDS = 20
# Weight of a class's overall share against its share after a given class, in words.
PRIOR = 20.0
# How often an unseen word counts as seen.
UNSEEN = 0.5
# A block of texts ends at so many bytes; hashes are computed for so many at once.
BLOCK_BYTES, SLICE_BYTES = 16_000_000, 1_000_000
# The hash that stands for the end of a text.
END = np.uint64(0x5BD1E9955BD1E995)

LOWERED = bytes(0x20 if b in b"\t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by ``END``, and the number of tokens of each."""
    data = [text.encode("utf-8", "surrogatepass").translate(LOWERED) for text in texts]
    joined, bounds = b" ".join(data), np.cumsum([len(part) + 1 for part in data], dtype=np.int64)
    del data
    found, ends, at, n = [], [], 0, 0
    while at < len(joined):
        end = joined.find(b" ", at + SLICE_BYTES)
        part = joined[at : end if end >= 0 else len(joined)]
        words, starts = word_hashes(part), word_edges(part)[0] + at
        first, last = np.searchsorted(bounds, [at + 1, at + len(part) + 1])  # the texts that end in this slice
        own = np.searchsorted(starts, bounds[first:last])
        found.append(np.insert(words, own, END))
        ends.append(own + n)
        at, n = at + len(part), n + len(words)
    # No space follows the last text.
    found.append(np.full(len(bounds[-1:]), END))
    ends.append(np.full(len(bounds[-1:]), n))
    return np.concatenate(found), np.diff(np.concatenate(ends), prepend=0) + 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of texts; its words come with how often they occur in texts to learn from.

    The most frequent words have the lowest codes, so that most bytes but the codes' last
    ones are 0.  These lie apart and take next to no space.
    """
    number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32

    def block() -> pa.RecordBatch:
        found, sizes = tokens(texts)
        # As np.unique does, in less memory.
        order = np.argsort(found)
        found = found[order]
        first = np.concatenate([[True], found[1:] != found[:-1]])
        words, n = found[first], np.diff(np.flatnonzero(first), append=len(found))
        codes = np.empty(len(found), "<u4")
        codes[order] = np.cumsum(first, dtype=np.uint32) - 1
        del found, first
        order = np.argsort(-n, kind="stable")
        code = np.empty(len(order), "<u4")
        code[order] = np.arange(len(order))
        words, codes = words[order], code[codes]
        counts = np.bincount(codes[np.repeat(np.array(learn), sizes)], minlength=len(words))
        return pa.RecordBatch.from_pydict({
            "block": [number], "doc_ids": pa.array([ids], pa.list_(kind)), "learn": [learn], "sizes": [sizes.astype(np.int32)],
            "codes": [codes.view(np.uint8).reshape(-1, 4).T.tobytes()], "words": [words.tobytes()], "counts": [counts.tobytes()],
        })

    ids, texts, learn, size, kind = [], [], [], 0, None
    for batch in batches:
        kind = batch.column("doc_id").type
        for doc_id, text, own in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "learn"))):
            ids.append(doc_id)
            texts.append(text)
            learn.append(own)
            size += len(text)
            if size >= BLOCK_BYTES:
                yield block()
                ids, texts, learn, size, number = [], [], [], 0, number + 1
    if ids:
        yield block()


class Block:
    """A stored block: ``codes`` are places in ``words``, one token after the other, over all its texts.

    Rows may come without ``words`` where only their places count.
    """

    def __init__(self, row: dict):
        self.words = np.frombuffer(row.get("words", b""), np.uint64)
        self.codes = np.frombuffer(row["codes"], np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
        self.sizes = np.array(row["sizes"])
        self.learn = np.repeat(np.array(row["learn"], bool), self.sizes)

    def pairs(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token to learn from, the value before it and its own; before a text stands an end."""
        own = values[self.codes]
        before = np.concatenate([values[self.codes[-1:]], own[:-1]])
        return before[self.learn], own[self.learn]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _summed(blocks: DataFrame, count: Callable[[dict], np.ndarray]) -> dict[int, int]:
    """The sum of the counts of all blocks, by cell; there are as many cells as ``count`` has, whatever the input."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for row in _rows(batches):
            total = total + count(row)
        if np.ndim(total):
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"cell": cells, "n": total[cells]})

    return {row["cell"]: row["n"] for row in blocks.mapInArrow(part, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()}


def _dense(cells: dict[int, int], size: int) -> np.ndarray:
    out = np.zeros(size * size)
    out[list(cells)] = list(cells.values())
    return out.reshape(size, size)


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """A class for each word of ``bigrams`` (counts of word after word), whose first word is the end of a text.

    Words move one at a time to where the likelihood of the class bigrams is greatest,
    until a round moves none.
    """
    free = np.arange(RARE_CLASS + 1, classes)
    own = np.concatenate([[END_CLASS], free[np.arange(len(bigrams) - 1) % len(free)]])
    member = np.eye(classes)[own]
    counts = member.T @ bigrams @ member
    for _ in range(rounds):
        moved = False
        for word in range(1, len(bigrams)):
            itself = bigrams[word, word]
            after = np.bincount(own, bigrams[word], classes)
            before = np.bincount(own, bigrams[:, word], classes)
            old = own[word]
            after[old] -= itself
            before[old] -= itself
            counts[old] -= after
            counts[:, old] -= before
            counts[old, old] -= itself
            as_row, as_column = _x_log_x(counts + after) - _x_log_x(counts), _x_log_x(counts + before[:, None]) - _x_log_x(counts)
            diagonal = np.diag(counts)
            gain = as_row.sum(axis=1) - np.diag(as_row) + as_column.sum(axis=0) - np.diag(as_column)
            gain += _x_log_x(diagonal + after + before + itself) - _x_log_x(diagonal)
            for total, more in ((counts.sum(axis=1), after.sum() + itself), (counts.sum(axis=0), before.sum() + itself)):
                gain -= _x_log_x(total + more) - _x_log_x(total)
            new = free[np.argmax(gain[free])]
            if gain[new] <= gain[old] + 1e-6:
                new = old
            moved |= bool(new != old)
            own[word] = new
            counts[new] += after
            counts[:, new] += before
            counts[new, new] += itself
        if not moved:
            break
    return own


def _core_classes(blocks: DataFrame, vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent words in order of their hashes, their classes, and the counts of class after class among them."""
    end = int(END.view(np.int64))
    frequent = vocabulary.where((F.col("n") > 1) & (F.col("word") != end)).orderBy(F.desc("n"), "word").limit(CORE).collect()
    core = np.array([end, *[row["word"] for row in frequent]], np.int64).view(np.uint64)
    order = np.argsort(core)

    def pairs(row: dict) -> np.ndarray:
        block = Block(row)
        before, own = block.pairs(_places(core[order], block.words, order))
        both = (before >= 0) & (own >= 0)
        return np.bincount(before[both] * len(core) + own[both], minlength=len(core) ** 2)

    bigrams = _dense(_summed(blocks, pairs), len(core))
    classes = exchange_classes(bigrams)
    member = np.eye(CLASSES)[classes]
    return core[order], classes[order], member.T @ bigrams @ member


def _places(known: np.ndarray, words: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each word that is in ``known``, which is in order, and -1 for all others."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, values[at], -1)


def _other_classes(blocks: DataFrame, core: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> DataFrame:
    """``word, class`` for the words outside ``core`` that stand beside one of it."""
    before, after = (counts + 1) / counts.sum(axis=1, keepdims=True).clip(1), (counts + 1).T / counts.sum(axis=0)[:, None].clip(1)
    # Rows: a class before the word, then a class after it.  Columns: the word's own class.
    gains = np.log(np.vstack([before / counts.sum(axis=0).clip(1), after / counts.sum(axis=1).clip(1)])).astype(np.float32)
    gains[:, [END_CLASS, RARE_CLASS]] = -np.inf

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row)
            near = _places(core, block.words, classes)
            width = 2 * CLASSES
            first, second = block.pairs(np.arange(len(block.words)))
            follows = (near[first] >= 0) & (near[second] < 0)
            precedes = (near[second] >= 0) & (near[first] < 0)
            cells = np.concatenate([second[follows] * width + near[first[follows]], first[precedes] * width + CLASSES + near[second[precedes]]])
            cells, n = np.unique(cells, return_counts=True)
            for at in range(0, len(cells), 100_000):
                part = cells[at : at + 100_000]
                yield pa.RecordBatch.from_pydict({"word": block.words[part // width].view(np.int64), "cell": (part % width).astype(np.int16), "n": n[at : at + 100_000]})

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("word", "cell", "n")]
            rest = columns if rest is None else [np.concatenate(both) for both in zip(rest, columns)]
            done = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0
            if done:
                yield placed(*[column[:done] for column in rest])
                rest = [column[done:] for column in rest]
        if rest is not None and len(rest[0]):
            yield placed(*rest)

    def placed(words: np.ndarray, cells: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        words, starts = np.unique(words, return_index=True)
        sums = np.add.reduceat(gains[cells] * n[:, None].astype(np.float32), starts)
        return pa.RecordBatch.from_pydict({"word": words, "class": sums.argmax(axis=1).astype(np.int16)})

    near = blocks.mapInArrow(neighbours, "word long, cell short, n long").repartition("word").groupBy("word", "cell").agg(F.sum("n").alias("n"))
    return near.sortWithinPartitions("word").mapInArrow(best, "word long, class short")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        words, counts = np.frombuffer(row["words"], np.int64), np.frombuffer(row["counts"], np.int64)
        for at in range(0, len(words), 100_000):
            own = words[at : at + 100_000]
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(own), row["block"]), "place": np.arange(at, at + len(own), dtype=np.int32), "word": own, "n": counts[at : at + 100_000],
            })


def class_bigram_scores(docs: DataFrame, tables: StoredTables, learn: Column) -> DataFrame:
    """The log10 probability of every text (``score``), and that of its words alone (``base_score``).

    The model learns from the rows for which ``learn`` is true.  Letters A-Z count as lower
    case, and the end of a text is a token.  ``n_known`` counts tokens that occur in texts
    the model learns from, and ``train_tokens`` all of those texts.  Each row is scored on its
    own, repeated ones and those without a doc_id too.  A null text counts as empty.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = tables.store(
        texts.mapInArrow(_blocks, f"block long, doc_ids array<{id_type}>, learn array<boolean>, sizes array<int>, codes binary, words binary, counts binary"), "blocks"
    )
    listed = blocks.select("block", "words", "counts").mapInArrow(_listed, "block long, place int, word long, n long")
    vocabulary = tables.store(listed.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), "vocabulary")
    n_tokens, n_words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    sequences = blocks.select("learn", "sizes", "codes", "words")
    core, core_classes, counts = _core_classes(sequences, vocabulary)
    spark = docs.sparkSession
    classes = spark.createDataFrame(list(zip(core.view(np.int64).tolist(), core_classes.tolist())), "word long, class short")
    classes = classes.union(_other_classes(sequences, core, core_classes, counts))
    chosen = F.when(F.col("n") > 1, F.col("class"))
    chosen = F.when(F.col("word") == int(END.view(np.int64)), F.lit(END_CLASS)).otherwise(F.coalesce(chosen, F.lit(RARE_CLASS))).cast("short")
    known = tables.store(vocabulary.join(classes, "word", "left").select("word", "n", chosen.alias("class")), "known")

    tables.drop("vocabulary")

    class_tokens, class_words = np.zeros((2, CLASSES))
    for row in known.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        class_tokens[row["class"]], class_words[row["class"]] = row["n"], row["words"]
    shares = class_tokens.clip(1)
    shares[RARE_CLASS] = class_tokens[RARE_CLASS] + UNSEEN * (class_words[RARE_CLASS] + 1)

    def classify(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        own = Block(row)
        n_own = int(own.codes.max()) + 1
        seen, kinds = np.zeros(n_own), np.full(n_own, RARE_CLASS, np.uint8)
        places = found["place"].to_numpy()
        seen[places], kinds[places] = found["n"].to_numpy(), found["class"].to_numpy()
        values = np.vstack([
            seen > 0, np.log10((seen + 0.5) / (n_tokens + 0.5 * (n_words + 1))), np.log10(np.where(seen > 0, seen, UNSEEN) / shares[kinds]),
        ])
        starts = np.cumsum(own.sizes) - own.sizes
        n_known, base, words = (np.add.reduceat(value[own.codes], starts) for value in values)
        return pa.table({
            "doc_ids": block["doc_ids"], "learn": block["learn"], "sizes": block["sizes"], "classes": [kinds[own.codes].tobytes()],
            "n_known": [n_known.astype(np.int64)], "base": [base], "words": [words],
        })

    ours = listed.select("block", "place", "word").join(known, "word").select("block", "place", "n", "class")
    # Hashes hardly compress, so the words stay behind when the blocks move.
    moving = blocks.select("block", "doc_ids", "learn", "sizes", "codes")
    classified = tables.store(
        moving.groupBy("block").cogroup(ours.groupBy("block")).applyInArrow(
            classify, f"doc_ids array<{id_type}>, learn array<boolean>, sizes array<int>, classes binary, n_known array<long>, base array<double>, words array<double>"
        ),
        "classified",
    )

    def moves(row: dict) -> tuple[np.ndarray, np.ndarray]:
        own = np.frombuffer(row["classes"], np.uint8).astype(np.int64)
        return np.concatenate([[END_CLASS], own[:-1]]) * CLASSES + own, np.repeat(np.array(row["learn"], bool), row["sizes"])

    def learned_moves(row: dict) -> np.ndarray:
        cells, learned = moves(row)
        return np.bincount(cells[learned], minlength=CLASSES**2)

    seen_moves = _dense(_summed(classified.select("classes", "learn", "sizes"), learned_moves), CLASSES)
    overall = (class_tokens + 0.5) / (class_tokens + 0.5).sum()
    chances = np.log10((seen_moves + PRIOR * overall) / (seen_moves.sum(axis=1, keepdims=True) + PRIOR)).ravel()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                one = batch.slice(at, 1)
                row = one.select(["classes", "learn", "sizes"]).to_pylist()[0]
                sizes = np.array(row["sizes"])
                steps = np.add.reduceat(chances[moves(row)[0]], np.cumsum(sizes) - sizes)
                doc_ids, n_known, base, words = (one.column(name).flatten() for name in ("doc_ids", "n_known", "base", "words"))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(~np.array(row["learn"], bool)), pa.array(sizes.astype(np.int64)), n_known, base, pa.array(words.to_numpy() + steps)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
                )

    scored = classified.mapInArrow(score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that learns from about four fifths of them, chosen by a checksum of their ids."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    return class_bigram_scores(read_table(spark, data_dir, "documents"), StoredTables(spark, "class-bigrams"), F.coalesce(learn, F.lit(True)))
