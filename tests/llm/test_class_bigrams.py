"""Class bigrams: exact word counts, learned classes, and better scores on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventrank.llm import class_bigrams
from eventrank.llm.class_bigrams import class_bigram_scores, exchange_classes, tokens
from eventrank.llm.tables import StoredTables

SCHEMA = "doc_id long, text string, score string"


def test_tokens_in_slices(monkeypatch):
    texts = ["One two\tONE", "", " \n ", "x" * 100 + " é two"]
    whole, sizes = tokens(texts)
    monkeypatch.setattr(class_bigrams, "SLICE_BYTES", 3)
    assert (tokens(texts)[0] == whole).all() and sizes.tolist() == [4, 1, 1, 4]
    assert whole[0] == whole[2] and whole[1] == whole[8] and len(set(whole.tolist())) == 5


def test_exchange_finds_words_that_alternate():
    words = np.arange(1, 41)
    bigrams = np.zeros((41, 41))
    rng = np.random.default_rng(0)
    for _ in range(20_000):  # odd words follow even ones, and the other way round
        first = rng.choice(words)
        bigrams[first, rng.choice(words[words % 2 != first % 2])] += 1
    found = exchange_classes(bigrams, classes=4)
    assert found[0] == 0 and set(found[1::2]) | set(found[2::2]) == {2, 3}
    assert len(set(found[1::2])) == len(set(found[2::2])) == 1


def made_up_texts(n: int) -> list[str]:
    """Texts of two invented languages, whose words never mix."""
    rng = random.Random(1)
    words = [[f"{letter}{i}" for i in range(400)] for letter in "ab"]
    weights = [1 / (i + 1) for i in range(400)]
    return [" ".join(rng.choices(words[i % 2], weights, k=rng.randint(20, 200))) for i in range(n)]


@pytest.mark.parametrize("block_bytes", [16_000_000, 2_000])
def test_scores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(class_bigrams, "BLOCK_BYTES", block_bytes)
    texts = dict(enumerate(made_up_texts(200))) | {500: None, 501: "", 502: "A1 unheard " * 30_000, 505: "junk0 junk1 junk2"}
    rows = [(doc_id, text, "clash") for doc_id, text in texts.items()] + [(7, texts[7], ""), (None, "a1 a2", "")]
    learn = F.col("doc_id") % 5 != 0
    found = class_bigram_scores(spark.createDataFrame(rows, SCHEMA), StoredTables(spark, "test"), learn).collect()
    split = [(doc_id, [*(text or "").lower().split(), None]) for doc_id, text, _ in rows]
    counts = Counter(w for doc_id, words in split if doc_id is not None and doc_id % 5 for w in words)
    total = sum(counts.values())

    def plain(doc_id, words):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        return doc_id, doc_id is None or doc_id % 5 == 0, len(words), sum(w in counts for w in words), total, pytest.approx(base)

    def order(row):
        return row[0] is None, row[0] or 0

    assert [tuple(r)[:6] for r in sorted(found, key=order)] == [plain(*row) for row in sorted(split, key=order)]
    held_out = [r for r in found if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 200]
    assert sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out) > 0.2
    junk = next(r for r in found if r["doc_id"] == 505)
    assert junk["score"] / junk["n_tokens"] < min(r["score"] / r["n_tokens"] for r in held_out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", ""), (2, None, "")], SCHEMA)
    assert [r["train_tokens"] for r in class_bigram_scores(docs, StoredTables(spark, "test"), F.lit(False)).collect()] == [0, 0]
    assert class_bigram_scores(docs.limit(0), StoredTables(spark, "test"), F.lit(True)).isEmpty()
