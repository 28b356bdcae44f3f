"""Removal of repeated strings and spans, near duplicates and benchmark hits, against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from eventrank.llm import near_duplicates
from eventrank.llm.components import connected_groups
from eventrank.llm.decontamination import benchmark_hits, contamination
from eventrank.llm.near_duplicates import (
    blocks_between_classes,
    first_of_each_class,
    near_duplicate_classes,
    random_numbers,
    sample_sets,
)
from eventrank.llm.repeated_strings import remove_repeated_strings
from eventrank.llm.sentence_spans import remove_repeated_spans
from eventrank.llm.tables import StoredTables

SCHEMA = "doc_id long, text string, kept string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijé", k=rng.randint(2, 9))) for _ in range(n)]


def strings_left(texts: dict[int, str], length: int = 100) -> dict[int, bytes]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        gone = set()
        for at in range(len(data) - length + 1):
            piece = data[at : at + length]
            if piece in seen:
                gone.update(range(at, at + length))
            seen.add(piece)
        out[doc_id] = bytes(b for i, b in enumerate(data) if i not in gone)
    return out


def test_repeated_strings_match_brute_force(spark):
    shared = " ".join(words(0, 60))
    texts = {i: " ".join(words(i, 40)) + shared[i % 7 : len(shared) - i % 11] + " ".join(words(-i, 30)) for i in range(1, 30)}
    texts |= {40: "ab" * 300, 41: "x" * 99, 42: "x" * 250, 43: "", 44: shared, 45: texts[3], 46: texts[3].replace("a", "b", 4)}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(43, "", "clash"), (44, shared, "clash"), (None, shared, None), (50, None, None)]
    done = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), StoredTables(spark, "test")).collect()
    expected = strings_left(texts) | {None: shared.encode(), 50: b""}
    assert len(done) == len(rows)
    assert {r["doc_id"]: bytes(r["kept"]) for r in done} == expected
    assert all(r["n_bytes"] == len(r["kept"]) + r["n_removed"] for r in done)


def test_repeated_sentence_spans(spark):
    def sentences(seed):
        return ". ".join(" ".join(words(seed * 50 + i, 9)) for i in range(6)) + ".\n"

    passage = sentences(99)
    rows = [(1, sentences(1) + passage, ""), (2, sentences(2) + passage + sentences(3), ""), (3, passage + passage, ""), (4, "Yes. No. Yes. No. Yes.", ""), (5, "Yes. No. Yes. No. Yes.", "")]
    rows += [(None, passage, ""), (6, None, ""), (7, "", "")]
    done = {r["doc_id"]: r for r in remove_repeated_spans(spark.createDataFrame(rows, SCHEMA), StoredTables(spark, "test")).collect()}
    assert done[1]["text"] == rows[0][1]
    assert done[2]["text"] == (sentences(2) + sentences(3)).rstrip()
    assert done[3]["text"] == "" and done[None]["text"] == passage
    assert done[4]["text"] == done[5]["text"] == rows[3][1]
    assert done[6]["text"] == done[7]["text"] == ""


def test_near_duplicates(spark):
    base = words(5, 300)
    edited = base[:100] + ["changed"] + base[101:]
    other = [w if i % 8 else "new" for i, w in enumerate(base)]
    rows = [(9, " ".join(base), ""), (3, " ".join(base), ""), (7, " ".join(edited), ""), (5, " ".join(other), ""), (1, " ".join(words(6, 300)), "")]
    rows += [(20, None, ""), (21, " ", ""), (22, "", ""), (23, "two words", ""), (24, "two words", ""), (None, " ".join(base), "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs, StoredTables(spark, "test")).collect()}
    assert found == {9: 3, 3: 3, 7: 3, 5: 5, 1: 1, 20: 20, 21: 21, 22: 22, 23: 23, 24: 23, None: None}
    kept = first_of_each_class(docs, StoredTables(spark, "test"))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, 5, 1, 20, 21, 22, 23, None}


def with_changes(text: list[str], places: range | set[int]) -> list[str]:
    return [f"changed{i}" if i in places else w for i, w in enumerate(text)]


def test_near_duplicates_in_chains(spark):
    rows = []
    for i in range(60):
        first = words(100 + i, 320)
        second = with_changes(first, range(20, 21))
        third = with_changes(second, range(40, 280, 40))  # 0.81 from the second, 0.78 from the first
        rows += [(10 * i + j, " ".join(text), "") for j, text in enumerate((first, second, third))]
    found = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA), StoredTables(spark, "test")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {doc_id: doc_id // 10 * 10 for doc_id, *_ in rows}


def weighted_sets(texts: list[str], idf: np.ndarray) -> list[dict[int, float]]:
    out = []
    for text in texts:
        shingles, counts, _ = near_duplicates.shingle_sets([text])
        out.append(dict(zip(shingles.tolist(), counts * idf[near_duplicates._cells(shingles)])))
    return out


def test_shared_weights_match_pair_by_pair_sums(monkeypatch):
    monkeypatch.setattr(near_duplicates, "PRODUCT_WIDTH", 7)
    base = words(8, 60)
    texts = [" ".join(with_changes(base, range(i, 60, 9 + i))) for i in range(12)] + ["a b " * 30, "a b " * 20, "alone"]
    idf = np.random.default_rng(0).uniform(1, 9, 1 << near_duplicates.FREQUENCY_BITS)
    first = np.arange(len(texts)) % 3 == 0
    totals, shared = near_duplicates.shared_weights(texts, first, idf)
    sets = weighted_sets(texts, idf)
    assert totals == pytest.approx([sum(one.values()) for one in sets])
    expected = [[sum(min(w, two[k]) for k, w in one.items() if k in two) for two, f in zip(sets, first) if not f] for one, f in zip(sets, first) if f]
    assert shared == pytest.approx(np.array(expected))


@pytest.mark.parametrize("block", [6, 1_000])
def test_all_texts_of_a_large_band_meet(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    members = spark.createDataFrame([(i, 1, 40) for i in range(40)], "doc_id long, band long, n long")
    roots = spark.createDataFrame([(node, 0) for node in range(1, 12)], "node long, root long")
    met = set()
    placed = defaultdict(lambda: ([], []))
    for r in blocks_between_classes(members, roots).collect():
        placed[r["row"], r["column"]][r["outside"]].append(r["doc_id"])
    assert max(len(one) + len(other) for one, other in placed.values()) <= 40 * 2
    for others, outside in placed.values():
        met |= {(min(a, b), max(a, b)) for a in outside for b in others}
    assert met >= {(a, b) for b in range(12, 40) for a in range(b)}


def test_similar_texts_without_links_hide_no_link(spark):
    """Hundreds of variants of one text, most of them too far apart, against all pairs."""
    base = words(9, 600)
    rng = random.Random(9)
    texts = [" ".join(with_changes(base, set(rng.sample(range(600), rng.randint(1, 7))))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs, StoredTables(spark, "test")).collect()}
    idf = near_duplicates.rarity(docs)
    linked = set()
    for bit in range(9):  # any two numbers differ in a bit
        first = np.arange(300) >> bit & 1 == 1
        totals, shared = near_duplicates.shared_weights(texts, first, idf)
        alike = shared >= (0.8 - 1e-9) * (totals[first][:, None] + totals[~first] - shared)
        linked |= {tuple(sorted((np.flatnonzero(first)[i], np.flatnonzero(~first)[j]))) for i, j in zip(*np.nonzero(alike))}
    group = list(range(300))
    for i, j in linked:
        low, high = sorted((group[i], group[j]))
        group = [low if g == high else g for g in group]
    assert 300 < len(linked) < 300 * 299 / 4 and len(set(group)) > 30
    assert found == dict(enumerate(group))


def test_samples_of_long_texts():
    n = 100_000
    shingles = np.random.default_rng(1).integers(0, 2**64, 2 * n, dtype=np.uint64)
    sets = np.concatenate([shingles[:n], shingles[n // 9 : n + n // 9], shingles[n:]])  # 0.8, then nearly nothing in common
    one, near, other = sample_sets(sets, np.full(len(sets), 5.0), np.array([n] * 3), random_numbers())
    assert 0.6 < (one == near).mean() < 0.95
    assert (one == other).mean() < 0.05


def test_components(spark):
    pairs = [(i, i + 1) for i in range(10, 60)] + [(5, 60), (70, 71), (72, 71), (80, 80), (90, 91), (91, 90)]
    found = connected_groups(spark.createDataFrame(pairs, "a long, b long"), StoredTables(spark, "test")).collect()
    assert {r["node"]: r["root"] for r in found} == {i: 5 for i in range(10, 61)} | {71: 70, 72: 70, 91: 90}


@pytest.mark.parametrize("block_chars", [32_000_000, 400])
def test_benchmark_hits(spark, monkeypatch, block_chars):
    monkeypatch.setattr("eventrank.llm.decontamination.BLOCK_CHARS", block_chars)
    item, short = words(1, 30), words(2, 4)
    benchmark = [(1, " ".join(item)), (10, " ".join(item[5:25])), (2, " ".join(short).replace("a", "A").replace("e", "E")), (3, None), (4, "?!")]
    docs = {
        1: words(3, 50) + item[3:16] + words(4, 10), 2: item[:12] + words(5, 20), 3: words(6, 5) + short, 4: item + item,
        5: ["the"] * 500, 6: [], 7: words(7, 400) + short,
    }
    rows = [(i, ", ".join(w), "") for i, w in docs.items()] + [(8, None, "")]
    docs_frame, items = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(benchmark, "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) for r in contamination(docs_frame, items).collect()}
    assert found == {
        1: (73, 13, 1, True), 2: (32, 0, 0, False), 3: (9, 4, 1, True), 4: (60, 60, 2, True), 5: (500, 0, 0, False), 6: (0, 0, 0, False),
        7: (404, 4, 1, False), 8: (0, 0, 0, False),
    }
    assert benchmark_hits(docs_frame, items.limit(0)).count() == len(rows)


def test_repeated_rows_with_a_large_benchmark(spark, monkeypatch):
    monkeypatch.setattr("eventrank.llm.decontamination.BLOCK_CHARS", 400)
    items = [words(i, 20) for i in range(1, 9)]
    rows = [(1, " ".join(items[0]), ""), (1, " ".join(items[0]), ""), (None, " ".join(items[1]), ""), (None, "nothing", "")]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = contamination(spark.createDataFrame(rows, SCHEMA), benchmark).select("doc_id", "n_words", "n_hit", "n_items").collect()
    assert sorted(map(tuple, found), key=repr) == [(1, 20, 20, 1), (1, 20, 20, 1), (None, 1, 0, 0), (None, 20, 20, 1)]
