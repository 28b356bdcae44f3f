"""The trie of shared openings on small conversations, whole and in many shards."""

from __future__ import annotations

import hashlib

import pytest

from eventrank.llm import prefix_trie
from eventrank.llm.prefix_trie import conversation_trie
from eventrank.llm.tables import StoredTables

SCHEMA = "conv_id long, turn int, role string, text string, n_convs string"


def sha(ids: str) -> str:
    return hashlib.sha256(ids.encode()).hexdigest()


@pytest.mark.parametrize("shard", [4_096, 1, 2])
def test_nodes_of_shared_openings(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    turns = [("user", "one two three"), ("assistant", "four five"), ("user", "six")]
    rows = [(conv_id, turn, *turns[turn], "clash") for conv_id in (3, 5, 11) for turn in range(3)]
    rows += [(4, 7, *turns[0], ""), (4, 9, *turns[1], "")]  # stops where others go on
    rows += [(8, None, *turns[0], ""), (8, 0, "user", "four five", "")]  # null comes first; another role
    rows += [(9, 0, None, None, ""), (10, 0, "", "", ""), (None, 0, "user", "lost", "")]
    conversations = spark.createDataFrame([(2,), (3,), (4,)], "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), StoredTables(spark, "test"), conversations).collect()
    assert sorted(map(tuple, found)) == [
        (2, 0, None, 8, 2, 3, 4 * 3 + 3 * 2 + 2 * 1, sha("2")),
        (3, 1, 2, 5, 2, 2, 4 * 3 + 3 * 2 + 2 * 1, sha("")),
        (3, 2, 3, 4, 1, 1, 3 * 2 + 2 * 1, sha("4")),
        (3, 3, 3, 3, 0, 1, 2 * 1, sha("3,5,11")),
        (8, 2, 3, 1, 0, 1, 0, sha("8")),
        (9, 1, 2, 2, 0, 1, 0, sha("9,10")),
    ]


def test_long_and_repeated_turns(spark):
    rows = [(conv_id, turn, "user", "x " * 50_000 if turn == 500 else f"turn {turn}", "") for conv_id in (1, 2) for turn in range(1_000)]
    found = conversation_trie(spark.createDataFrame(rows + rows[:1], SCHEMA), StoredTables(spark, "test")).collect()
    assert len(found) == 1 + 1_001 + 999  # conversation 1 says its first turn twice, so the two part after it
    root = next(r for r in found if r["depth"] == 0)
    assert (root["n_convs"], root["n_leaves"], root["saved_tokens"]) == (2, 2, 2)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA), StoredTables(spark, "test")).isEmpty()
