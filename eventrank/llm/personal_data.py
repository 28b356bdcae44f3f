"""Personal data in texts, found by generators and boosted trees.

Strict patterns with their checks give base spans: mail addresses, IP addresses, card
numbers and phone numbers.  Loose generators propose further spans, many of them wrong
and some overlapping: long numbers, long tokens, mail addresses in disguise.  Gradient
boosted trees score each proposal by its format and by the words around it.  They learn
from the proposals of all texts.  The labels rest on evidence that the trees do not see:
check digits, and for secrets the words that introduce them (``token = "..."``).  What is
confirmed in one place counts wherever the same string occurs.  So the trees learn what a
secret looks like, and find those that nothing introduces.  The score that each kind needs is
calibrated on a part of the proposals that the trees did not see.

Proposals that look the same to the trees become one row with a weight, so the training
table stays small.  The trees become column expressions, so texts are read twice, to learn
and to search, and never shuffled, and all of it runs as DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrank.llm.tables import StoredTables
from eventrank.sources.tables import read_table

# Strict patterns.  Possessive parts and looks behind keep each search linear and find
# the same leftmost matches as the plain patterns do.
LOCAL = r"[A-Za-z0-9._%+-]"
BASE_PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Loose patterns, and a cheap test that a text must pass to hold any match.
PROPOSALS = {
    "number": (r"(?<![0-9A-Za-z])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,24}(?![0-9A-Za-z])", r"[0-9][0-9\x20().-]{5}"),
    "secret": (r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{20,}+", r"[A-Za-z0-9_/+=-]{20}"),
    "address": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9.-]{2,255}", r"[\[(](?:at|AT)[\])]"),
}
CONTEXT = 24
# The share of proposals kept for calibration.
HELD_OUT = 0.3
# Of the held-out proposals of a kind that reach the score needed, at least this share is confirmed.
PRECISION = 0.9
SEED = 41


def find_spans(text: Column, pattern: str, test: str | None = None) -> Column:
    """``start, end, found`` of the matches of ``pattern``, in code points, end exclusive.

    The pieces between matches give their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    spans = F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, piece: F.struct(
            (done["at"] + F.char_length(piece["gap"]) + F.coalesce(F.char_length(piece["found"]), F.lit(0))).alias("at"),
            F.when(piece["found"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.char_length(piece["gap"])).alias("start"),
                (done["at"] + F.char_length(piece["gap"]) + F.char_length(piece["found"])).alias("end"),
                piece["found"].alias("found"),
            )))).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.when(text.rlike(test or pattern), spans).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(found: Column) -> Column:
    digits = F.reverse(_digits(found))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


CHECKS = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: F.forall(F.split(found, r"\."), lambda part: part.cast("double") <= 255),
    "card": passes_luhn,
    "phone": lambda found: F.char_length(_digits(found)).between(9, 15),
}


def base_spans(text: Column) -> Column:
    """Confirmed spans ``kind, start, end``, kinds in their order and then by start."""

    def confirmed(kind: str) -> Column:
        right = F.filter(find_spans(text, BASE_PATTERNS[kind]), lambda s: CHECKS[kind](s["found"]))
        return F.transform(right, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return F.concat(*map(confirmed, BASE_PATTERNS))


def proposed_spans(text: Column) -> Column:
    """Spans of the loose generators, with the text around them."""

    def proposed(kind: str) -> Column:
        return F.transform(find_spans(text, *PROPOSALS[kind]), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"),
            F.lower(F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))).alias("before"),
            F.substring(text, s["end"] + 1, F.lit(2)).alias("after"),
        ))

    return F.concat(*map(proposed, PROPOSALS))


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _confirmed(s: Column, base: Column) -> Column:
    """Whether strict checks, or for secrets the words before them, confirm a proposed span."""
    named = s["before"].rlike("(token|key|secret|password|passwd|auth|bearer)[^a-z]*$") & s["found"].rlike("[0-9]")
    restored = F.regexp_replace(s["found"], r"\x20?[\[(](?:at|AT)[\])]\x20?", "@")
    return (
        F.exists(base, lambda b: _overlaps(b, s)) | ((s["kind"] == "secret") & named)
        | ((s["kind"] == "address") & restored.rlike(rf"^{LOCAL}+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{{2,}}\.?$"))
    )


def span_features(s: Column) -> list[Column]:
    """Format and context of a proposed span, as numbers.

    For secrets, what stands right around them is left out, as their labels rest on it.
    """
    found, before = s["found"], s["before"]

    def count(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(found, f"[^{pattern}]", ""))

    number = s["kind"] == "number"
    flags = [
        number, s["kind"] == "secret", found.startswith("+"), found.rlike("^[0-9a-fA-F]+$"),
        before.rlike("(phone|tel|call|fax|mobile|cell)[^a-z]*$"), before.rlike("(card|visa|pay|iban|account)[^a-z]*$"),
        number & before.rlike("[=:][^a-z0-9]*$"), number & before.rlike("[0-9.,$][^a-z]*$"), number & s["after"].rlike("^[\"']"),
    ]
    return [F.char_length(found), count("0-9"), count("a-z"), count("A-Z"), count(r"\x20().-"), count(".")] + [f.cast("int") for f in flags]


def _tree_score(node, features: Column) -> Column:
    """A tree of the fitted model as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= float(split.threshold()), _tree_score(node.leftChild(), features)).otherwise(
        _tree_score(node.rightChild(), features)
    )


def train_selector(docs: DataFrame, tables: StoredTables):
    """Learn from ``docs``; returns a function from a proposed span to whether it is personal data.

    Without both confirmed and unconfirmed proposals there is nothing to learn, and no span is added.
    """
    proposals = docs.select(base_spans(F.col("text")).alias("base"), F.explode(proposed_spans(F.col("text"))).alias("s"))
    s = F.col("s")
    names = [f"f{i}" for i in range(len(span_features(s)))]
    proposals = proposals.select(
        "s.kind", "s.found", _confirmed(s, F.col("base")).alias("confirmed"), (F.pmod(F.xxhash64("s"), F.lit(1000)) < 1000 * HELD_OUT).alias("held_out"),
        *[f.cast("double").alias(n) for f, n in zip(span_features(s), names)],
    )
    # Only a few rows are left of each string, however often it occurs, before its places are compared.
    strings = proposals.groupBy("kind", "found", "held_out", *names).agg(F.max("confirmed").alias("confirmed"), F.count(F.lit(1)).alias("n"))
    label = F.max("confirmed").over(Window.partitionBy("kind", "found")).cast("double")
    looks = ["kind", "held_out", "label", *names]
    rows = strings.withColumn("label", label).groupBy(*looks).agg(F.sum("n").cast("double").alias("weight")).sortWithinPartitions(*looks)
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(tables.store(rows, "proposals"))
    train = rows.filter("not held_out")
    if train.select("label").distinct().count() < 2:
        return lambda span: F.lit(False)
    # Spark looks for places to split among the square of maxBins rows, so this many bins make it look at all.
    bins = max(32, math.isqrt(train.count()) + 1)
    model = GBTClassifier(maxIter=12, maxDepth=3, maxBins=bins, weightCol="weight", seed=SEED).fit(train)
    # For each kind, the lowest held-out score from which on enough proposals are confirmed.
    scored = model.transform(rows.filter("held_out")).select("kind", F.round(vector_to_array("rawPrediction")[1] / 2, 3).alias("score"), "label", "weight")
    higher = Window.partitionBy("kind").orderBy(F.desc("score"))
    steps = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n"))
    steps = steps.select("kind", "score", F.sum("right").over(higher).alias("right"), F.sum("n").over(higher).alias("n"))
    needed = steps.filter(F.col("right") >= PRECISION * F.col("n")).groupBy("kind").agg(F.min("score")).collect()
    if not needed:
        return lambda span: F.lit(False)
    trees = list(zip(model.treeWeights, [tree._java_obj.rootNode() for tree in model.trees]))

    def select(span: Column) -> Column:
        features = F.array(*[f.cast("double") for f in span_features(span)])
        score = F.aggregate(F.array(features), F.lit(0.0), lambda _, f: sum((_tree_score(root, f) * weight for weight, root in trees), F.lit(0.0)))
        return F.coalesce(*[F.when(span["kind"] == kind, score >= least - 0.0005) for kind, least in needed], F.lit(False))

    return select


def with_personal_data(docs: DataFrame, tables: StoredTables) -> DataFrame:
    """``docs`` with columns ``pii_base`` and ``pii_added``: arrays of ``kind, start, end``.

    Added spans overlap no base span.  Null texts count as empty.  Rows are independent,
    so repeated rows get equal spans, and all other columns stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    select = train_selector(docs.select(text.alias("text")), tables)
    found = docs.withColumns({"pii_base": base_spans(text), "pii_added": proposed_spans(text)})
    new = F.filter("pii_added", lambda s: ~F.exists("pii_base", lambda b: _overlaps(b, s)))
    kept = F.transform(F.filter(new, select), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.withColumn("pii_added", F.when(F.size("pii_added") > 0, kept).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int>>")))


def redacted(docs: DataFrame, tables: StoredTables) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    spans = F.array_sort(F.transform(F.concat("pii_base", "pii_added"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(done: Column, s: Column) -> Column:
        part = F.concat(F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], F.array(part))).alias("parts"))

    text = F.aggregate(spans, start, cut, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, F.char_length("text"))))
    # The other columns travel in one of their own, so that none of their names can clash.
    others = F.struct(F.lit(0).alias("none"), *[F.col(name) for name in docs.columns if name != "text"])
    found = with_personal_data(docs.select("text", others.alias("others")), tables)
    new = F.when(F.size("pii_base") + F.size("pii_added") > 0, text).otherwise(F.col("text"))
    return found.select(*[(new if name == "text" else F.col("others")[name]).alias(name) for name in docs.columns])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document of ``documents``."""
    found = with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), StoredTables(spark, "personal-data"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pii_base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_PATTERNS), F.sha2(listed(F.col("pii_base")), 256).alias("base_sha256"), listed(F.concat("pii_base", "pii_added")).alias("spans"))
