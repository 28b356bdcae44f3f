"""The trie of shared openings of conversations, by vertical bitmaps.

Every distinct sequence of first turns is a node, and conversations that open with it are
its members.  A model that serves or trains on these conversations can compute a shared
opening once, so the trie tells what that saves and where.

Conversations are cut into shards by ranges of their ids.  Within a shard, each pair of a
position and a turn has a bitmap of the conversations that hold the turn there.  A
depth-first walk intersects a node's bitmap with these to get its children.  Nodes of
different shards are the same if their digests are, so counts are then added up over all
shards.  No step holds more than a shard or one conversation's digests at once, however
many conversations share an opening.
"""

from __future__ import annotations

import hashlib
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.llm.tables import WORD, StoredTables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A shard ends once it has so many conversations or turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 4_096, 200_000
NODE_SCHEMA = (
    "shard long, place int, size int, node binary, parent binary, depth int, conv_id long, n_convs long, words long, ends string"
)
ROOT = bytes(16)


def shard_nodes(conv_ids: list[int], turns: list[list[tuple[bytes, int]]]) -> dict[str, list]:
    """The nodes of one shard, each before those below it; ``size`` counts a node and all below it.

    ``turns`` has the digest and the number of words of each turn, in order.
    """
    holders: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for number, own in enumerate(turns):
        ending[len(own)] |= 1 << number
        for position, (turn, _) in enumerate(own):
            holders[position, turn] |= 1 << number

    def lowest(members: int) -> int:
        return (members & -members).bit_length() - 1

    out: dict[str, list] = {name: [] for name in ("place", "node", "parent", "depth", "conv_id", "n_convs", "words", "ends")}
    above = []
    stack = [((1 << len(turns)) - 1, ROOT, None, 0, 0, -1)]
    while stack:
        members, node, parent, depth, words, parent_place = stack.pop()
        place = len(above)
        above.append(parent_place)
        ended = members & ending[depth]
        going = members ^ ended
        ends = []
        while ended:
            ends.append(str(conv_ids[lowest(ended)]))
            ended &= ended - 1
        row = (place, node, parent, depth, conv_ids[lowest(members)], members.bit_count(), words, ",".join(ends) or None)
        for column, value in zip(out.values(), row):
            column.append(value)
        while going:
            turn, turn_words = turns[lowest(going)][depth]
            child = going & holders[depth, turn]
            going ^= child
            stack.append((child, hashlib.blake2b(node + turn, digest_size=16).digest(), node, depth + 1, turn_words, place))
    sizes = [1] * len(above)
    for place in range(len(above) - 1, 0, -1):
        sizes[above[place]] += sizes[place]
    return out | {"size": sizes, "shard": [conv_ids[0]] * len(above)}


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
    schema = pa.schema([
        ("shard", pa.int64()), ("place", pa.int32()), ("size", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()),
        ("depth", pa.int32()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("words", pa.int64()), ("ends", pa.string()),
    ])

    def nodes() -> pa.RecordBatch:
        found = shard_nodes(conv_ids, turns)
        return pa.RecordBatch.from_pydict({name: found[name] for name in names}, schema)

    conv_ids, turns, n_turns = [], [], 0
    for batch in batches:
        for conv_id, digest, words in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "digest", "words"))):
            if not conv_ids or conv_ids[-1] != conv_id:
                if len(conv_ids) >= SHARD_CONVERSATIONS or n_turns >= SHARD_TURNS:
                    yield nodes()
                    conv_ids, turns, n_turns = [], [], 0
                conv_ids.append(conv_id)
                turns.append([])
            if digest is not None:
                turns[-1].append((digest, words))
                n_turns += 1
    if conv_ids:
        yield nodes()


def _subtree_sums(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("place")
    first = np.arange(len(shard))
    end = first + shard["size"].to_numpy()
    out = {"node": shard["node"]}
    for name in ("n_leaves", "saved_tokens"):
        sums = np.concatenate([[0], np.cumsum(shard[name].to_numpy())])
        out[name] = sums[end] - sums[first]
    return pa.table(out)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; its rows follow each other, in order of the ids."""
    node, digest = None, None
    for batch in batches:
        done = []
        for own, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if own == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            digest.update(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def conversation_trie(turns: DataFrame, tables: StoredTables, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node is named by its smallest member and its depth, the number of turns.
    ``n_leaves`` and ``saved_tokens`` cover the node and all below it; a turn that n
    conversations share saves n - 1 times its words.  ``ends_sha256`` is a digest of the
    ids of the conversations that are over at the node.

    Turns are ordered by ``turn``, null first, and equal ones by a digest of their content.
    A null role or text counts as empty, and rows without a conv_id are left out.
    Conversations without turns are members of the root if ``conversations`` lists them.
    Without any conversation there are no nodes.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    listed = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        none = [F.lit(None).cast(kind) for kind in ("long", "binary", "long")]
        listed = listed.union(conversations.select(F.col("conv_id").cast("long"), *none))
    ordered = listed.where("conv_id IS NOT NULL").repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    local = tables.store(ordered.mapInArrow(_shards, NODE_SCHEMA), "shard_nodes")

    nodes = tables.store(
        local.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.first("depth").alias("depth"),
            F.sum("n_convs").alias("n_convs"), F.first("words").alias("words"),
        ),
        "nodes",
    )
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    # What a node adds to those above it is added in the shard of its smallest member only.
    adds = counted.select("node", "conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    placed = local.select("shard", "place", "size", "node", "conv_id").join(adds, ["node", "conv_id"], "left").na.fill(0, ["n_leaves", "saved_tokens"])
    sums = placed.groupBy("shard").applyInArrow(_subtree_sums, "node binary, n_leaves long, saved_tokens long")
    sums = sums.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    ended = local.where("ends IS NOT NULL").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    ends = ended.mapInArrow(_digests, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return counted.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
