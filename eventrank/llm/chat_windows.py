"""Conversations as training samples: budgeted windows of whole turns.

Each turn is written in a template and its tokens are counted once.  Prefix sums
of the tokens then choose the windows, so every turn is placed from its own sum alone,
without walking through the conversation.  The sums are cut into steps shorter than
the budget.  A window takes the turns that start in a step and end within the budget
from the step's start.  The last turn may end beyond that; it then has a window of
its own.  A window repeats the opening system turn and as many whole turns before it as
the history budget allows.  The loss covers the texts of the assistant turns that are
new in the window; repeated turns are masked, so each assistant text is learnt once.

Template: ``<turn>ROLE`` newline ``TEXT</turn>`` newline.  Inside roles and texts
a backslash is written ``\\\\``, ``<`` is written ``\\l`` and a role's line break ``\\n``, so
no text can hold a mark and each reads back as it was.

Turns are never cut.  Only a single turn longer than the budget makes a longer window.
The repeated system turn comes on top of both budgets.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrank.llm.tables import StoredTables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tokens of new turns in a window, and of repeated turns before them.
BUDGET = 1536
HISTORY = 512
# Tokens from the start of one window's step to that of the next.  What is left of the
# budget takes in the turn that crosses the end of the step.
STEP = BUDGET - HISTORY
# Turns of a conversation that are summed as one block before prefix sums are
# formed, so that a very long conversation is spread over many tasks.
BLOCK_TURNS = 512

START, END = "<turn>", "</turn>\n"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\l")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "l": "<"}.get(m[1], m[1]), text, flags=re.S)


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """The turn in the template, and where its text starts and ends in it."""
    head = START + escape(role or "").replace("\n", "\\n") + "\n"
    body = escape(text or "")
    return head + body + END, len(head), len(head) + len(body)


def parse_turns(sample: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted sample."""
    turns = []
    for part in sample.split(END)[:-1]:
        role, _, text = part.removeprefix(START).partition("\n")
        turns.append((unescape(role), unescape(text)))
    return turns


def bpe_counter(path: str | None = None) -> Callable[[list[str]], list[int]]:
    """Counts tokens by a public byte-pair vocabulary of ranks; the default lies in ``TOKENIZER_DIR``."""
    import base64

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        lines = file.read()
    made = []

    def count(texts: list[str]) -> list[int]:
        if not made:
            import tiktoken

            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
            made.append(tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}))
        return [len(made[0].encode_ordinary(text)) for text in texts]

    return count


def chat_windows(turns: DataFrame, count_tokens: Callable[[list[str]], list[int]]) -> DataFrame:
    """Samples of ``turns`` (conv_id, turn, role, text): one row per conversation and window.

    Columns: ``conv_id, window, text, n_turns, n_repeated`` (leading turns seen before),
    ``loss`` (start and end of each learnt text, in code points of ``text``) and ``n_tokens``.

    Turns are ordered by turn number, nulls first; equal numbers by role and text.
    Null roles and texts count as empty.  Repeated rows are turns of their own.  A null
    conv_id is a conversation like any other.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            made = [format_turn(r, t) for r, t in zip(pdf["role"], pdf["text"])]
            pdf["body"], pdf["starts"], pdf["ends"] = zip(*made) if made else ((), (), ())
            pdf["tokens"] = count_tokens(list(pdf["body"]))
            yield pdf.drop(columns="text")

    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "text")
    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    turns = turns.withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK_TURNS)).mapInPandas(
        measure, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, block long, body string, starts int, ends int, tokens long"
    )
    turns = StoredTables(turns.sparkSession, "chat-windows").store(turns, "turns")

    # Tokens before each turn: those of earlier blocks, and of earlier turns in its block.
    order = [F.col("turn").asc_nulls_first(), "role", "body"]
    in_block = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("sum"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    place = F.struct("block", "at")
    turns = (
        turns.withColumn("inside", F.coalesce(F.sum("tokens").over(in_block), F.lit(0)))
        .withColumn("at", F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(*order)))
        .join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
        .withColumn("before", F.col("before") + F.col("inside"))
        .withColumn("place", place)
    )
    step = F.floor(F.col("before") / STEP)
    alone = F.col("before") + F.col("tokens") > step * STEP + BUDGET
    turn = F.struct("place", "role", "body", "starts", "ends", "tokens", "before", step.alias("step"), alone.alias("alone"))
    # A step also gets the last turns of the one before it, which its windows may repeat.
    late = turns.filter(F.col("before") >= (step + 1) * STEP - HISTORY)
    steps = turns.select("conv_id", step.alias("step"), turn.alias("t")).union(late.select("conv_id", step + 1, turn.alias("t")))
    steps = steps.groupBy("conv_id", "step").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def window(alone: bool) -> Column:
        new = F.filter("turns", lambda t: (t["step"] == F.col("step")) & (t["alone"] == F.lit(alone)))
        start = F.try_element_at(new, F.lit(1))
        history = F.filter("turns", lambda t: (t["place"] < start["place"]) & (t["before"] >= start["before"] - HISTORY))

        def marked(turns: Column, repeated: bool) -> Column:
            return F.transform(turns, lambda t: F.struct(t["place"].alias("place"), F.lit(repeated).alias("repeated"), t.alias("t")))

        turns = F.when(F.size(new) > 0, F.concat(marked(history, True), marked(new, False)))
        return F.struct((2 * F.col("step") + int(alone)).alias("window"), turns.alias("turns"))

    samples = steps.select("conv_id", F.explode(F.array(window(False), window(True))).alias("w")).select("conv_id", "w.*").filter("turns is not null")

    # The opening turn, if it is the system's, leads every window that does not hold it already.
    opening = turns.groupBy("conv_id").agg(F.min_by(turn, "place").alias("opening"))
    opening = opening.filter("opening.role = 'system'").select(F.col("conv_id").alias("c"), "opening")
    lead = F.when(
        F.col("opening").isNotNull() & (F.col("turns")[0]["place"] != F.col("opening.place")),
        F.array(F.struct(F.col("opening.place").alias("place"), F.lit(True).alias("repeated"), F.col("opening").alias("t"))),
    )
    samples = samples.join(opening, F.col("conv_id").eqNullSafe(F.col("c")), "left").select(
        "conv_id", "window", F.when(lead.isNotNull(), F.concat(lead, "turns")).otherwise(F.col("turns")).alias("turns")
    )
    # Where each turn starts in the sample is the length of those before it.
    shift = F.aggregate(
        F.transform("turns", lambda t: F.struct(
            F.char_length(t["t"]["body"]).cast("long").alias("size"), t["t"]["starts"].cast("long").alias("a"), t["t"]["ends"].cast("long").alias("b"),
            (~t["repeated"] & (t["t"]["role"] == "assistant")).alias("learnt"),
        )),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("loss")),
        lambda done, t: F.struct(
            (done["at"] + t["size"]).alias("at"),
            F.when(t["learnt"], F.concat(done["loss"], F.array(F.struct((done["at"] + t["a"]).alias("start"), (done["at"] + t["b"]).alias("end")))))
            .otherwise(done["loss"]).alias("loss"),
        ),
        lambda done: done["loss"],
    )
    return samples.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: t["t"]["body"]), "").alias("text"),
        F.size("turns").alias("n_turns"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        shift.alias("loss"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["t"]["tokens"]).alias("n_tokens"),
    )


def digest_conversations(samples: DataFrame) -> DataFrame:
    """Conversations read back from their samples, as counts and SHA-256 digests.

    ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline per turn),
    ``loss_chars, loss_sha256`` (all learnt text), ``formatted_chars, n_windows``.
    The samples of a conversation pass through one task in order, as a digest needs,
    but only one batch of them is in memory at a time.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for pdf in batches:
            done = []
            for conv, text, repeated, loss in zip(pdf["conv_id"], pdf["text"], pdf["n_repeated"], pdf["loss"]):
                conv = None if pd.isna(conv) else conv
                if now is None or now[0] != conv:
                    if now is not None:
                        done.append(finished(now))
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for role, said in parse_turns(text)[repeated:]:
                    now[1] += 1
                    now[2].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                for span in loss:
                    said = unescape(text[span["start"] : span["end"]])
                    now[3] += len(said)
                    now[4].update(said.encode("utf-8", "surrogatepass"))
                now[5] += len(text)
                now[6] += 1
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": object})
        if now is not None:
            yield pd.DataFrame([finished(now)], columns=columns).astype({"conv_id": object})

    def finished(now: list) -> list:
        return [now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5], now[6]]

    kind = samples.schema["conv_id"].dataType.simpleString()
    return (
        samples.repartition("conv_id").sortWithinPartitions("conv_id", "window").select("conv_id", "text", "n_repeated", "loss")
        .mapInPandas(read_back, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long")
    )
