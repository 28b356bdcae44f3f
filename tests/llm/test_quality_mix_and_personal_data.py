"""Quality rules and classifier, source mixing and personal data, with brute force where a result is exact."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from eventrank.llm import quality_model, quality_rules, source_mix
from eventrank.llm.personal_data import base_spans, redacted, train_selector, with_personal_data
from eventrank.llm.tables import StoredTables
from eventrank.sources.tables import read_table


def test_text_counts():
    text = "a b c d e f\na b c d e f\n \nx #1\n"
    n_words, chars, symbols, dup_lines, repeated, *_ = quality_rules.text_counts(text)
    assert (n_words, chars, symbols, dup_lines, repeated) == (14, 15, 1, 1, 12)
    assert quality_rules.text_counts("a " * 7)[4] == 7
    assert quality_rules.text_counts("é é")[:2] == (1, 3)
    assert set(quality_rules.text_counts(None)) == set(quality_rules.text_counts("")) == {0}


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = text.split("\n")
    repeated = sum(bool(line.strip(" \t\v\f\r")) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered)


def test_text_counts_match_a_plain_version():
    draw = random.Random(7)
    for _ in range(300):
        text = "".join(draw.choice(["a", "a ", "b ", "\n", "é", "\u00a0", "\x1c", "<#", "\t", "a b a b "]) for _ in range(draw.randrange(60)))
        assert quality_rules.text_counts(text)[:5] == plain_counts(text)
    assert quality_rules.text_counts("word " * 300_000)[:5] == (300_000, 1_200_000, 0, 0, 300_000)


def test_a_text_is_judged_by_the_spread_of_its_own_language_and_source(spark):
    draw = random.Random(3)

    def text(size: float) -> str:
        """Made up: 200 different words of about this length."""
        return " ".join(f"{draw.randrange(16**12):012x}"[: max(3, round(draw.gauss(size, 1)))] for _ in range(200))

    rows = [(i, text(draw.uniform(4, 10)), "en", "wide") for i in range(300)] + [(i, text(7), "en", "narrow") for i in range(300, 600)]
    probe = text(9.5)
    rows += [(1000, probe, "en", "wide"), (1001, probe, "en", "narrow")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r["doc_id"]: r["distance"] for r in quality_rules.score_documents(docs, StoredTables(spark, "test")).collect()}
    assert found[1000] < quality_rules.MAX_DISTANCE < found[1001]
    again = quality_rules.score_documents(docs.repartition(5), StoredTables(spark, "test")).collect()
    assert found == {r["doc_id"]: r["distance"] for r in again}


def verdicts(spark, sf001, query):
    labels = read_table(spark, sf001, "labels").filter("quality is not null")
    kept = query(spark, sf001).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    return dict(map(tuple, kept))


def test_rules_and_classifier_agree_with_labels_they_never_saw(spark, sf001):
    rules = verdicts(spark, sf001, quality_rules.documents_by_rule)
    model = verdicts(spark, sf001, quality_model.documents_by_quality)
    assert rules[1] > 0.93 and rules[0] < 0.15
    assert model[1] > 0.97 and model[0] < 0.15


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (1, "", "en", "s"), (None, "a b", "en", "s")], "doc_id long, text string, lang string, source string")
    assert quality_rules.score_documents(docs, StoredTables(spark, "test")).count() == 3
    assert quality_rules.score_documents(docs.limit(0), StoredTables(spark, "test")).count() == 0
    assert quality_model.good_documents(docs).columns == docs.columns
    assert quality_model.good_documents(docs.limit(0)).count() == 0


def targets(sizes: dict, weights: dict) -> dict:
    left, open_, found = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * sizes[s]] or list(open_)
        for s in over:
            found[s] = min(share[s], 2 * sizes[s])
            left -= found[s]
            open_.discard(s)
    return found


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BUCKET_ROWS", 50)
    rows = [(i, "w " * (i * 7 % 90), "big" if i % 3 else f"s{i % 5}") for i in range(900)] + [(1000, "a b c", None), (1000, "a b c", None), (None, None, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clash"))
    mixed = source_mix.mix_sources(docs, StoredTables(spark, "test")).collect()
    order = sorted({r[2] for r in rows}, key=lambda s: (s is None, s))
    sizes = {s: sum(len((t or "").split()) for _, t, o in rows if o == s) for s in order}
    expected = targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)})
    assert len(mixed) == len(rows)
    for source in order:
        own = [r for r in mixed if r["source"] == source]
        assert all(abs(r["target"] - expected[source]) < 1e-6 and r["taken"] <= 2 * r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - expected[source]) <= 1
    assert sorted(map(str, mixed)) == sorted(map(str, source_mix.mix_sources(docs.repartition(5), StoredTables(spark, "test")).collect()))
    assert source_mix.mix_sources(docs.limit(0), StoredTables(spark, "test")).count() == 0


# Made up: strings shaped like personal data, and near misses.
SHAPED = [
    "a@b.c_x@d.ef", "é x@y.z@w.q 1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111-1111 1111 4111111111111112", "4111111111111111 12", "+1 (603) 555-8791 ) +12 34",
    "", "1-4111111111111111", "..@..a@b.c.", "1" * 5000, "+" * 50,
]


def luhn(digits: str) -> bool:
    twice = [int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(digits))]
    return 13 <= len(digits) <= 19 and sum(twice) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, right in kinds for m in re.finditer(p, text) if right(m[0])]


def test_base_spans_match_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(SHAPED)), "doc_id int, text string")
    for row in docs.select("text", base_spans(F.col("text")).alias("spans")).collect():
        assert [tuple(s) for s in row["spans"]] == plain_spans(row["text"])


def test_trees_add_secrets_and_redaction_covers_all_spans(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = with_personal_data(docs, StoredTables(spark, "test"))
    assert found.filter(F.exists("pii_added", lambda s: s["kind"] == "secret")).count() >= 5
    done = redacted(docs, StoredTables(spark, "test"))
    assert done.columns == docs.columns and done.count() == docs.count()
    assert done.filter(F.size(base_spans(F.col("text"))) > 0).count() == 0
    odd = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert sorted(redacted(odd, StoredTables(spark, "test")).collect(), key=str) == [(1, ""), (None, None)]


def test_trees_find_secrets_that_nothing_introduces(spark):
    draw = random.Random(5)

    def secret() -> str:
        """Made up: looks like an access token."""
        return f"{draw.randrange(16**40):040x}"

    def long_word() -> str:
        return "".join(draw.choice(["ment", "lich", "keit", "tion", "ung"]) for _ in range(7))

    rows = [(i, f'the token = "{secret()}" is set') for i in range(200)] + [(i, f"we say {long_word()} here") for i in range(200, 400)]
    bare = [(i, f"please log in with {secret()} today") for i in range(400, 420)]
    docs = spark.createDataFrame(rows + bare, "doc_id long, text string")
    found = {r["doc_id"]: [s["kind"] for s in r["pii_added"]] for r in with_personal_data(docs, StoredTables(spark, "test")).collect()}
    planted = {*range(200), *range(400, 420)}
    added = {doc for doc, kinds in found.items() if kinds}
    assert len(added & planted) >= 0.95 * len(added)
    assert len(added & set(range(400, 420))) >= 18 and len(added & set(range(200))) >= 190


def test_trees_learn_from_the_proposals_of_all_texts(spark):
    tables = StoredTables(spark, "test")
    # Made up: strings shaped like access tokens, every other one introduced as such.
    text = F.concat(F.when(F.col("id") % 2 == 0, "token = ").otherwise("see "), F.sha1(F.col("id").cast("string")))
    train_selector(spark.range(30_000).select(text.alias("text")), tables)
    proposals = spark.read.parquet(f"{tables.root}/proposals").where("f1 + f2 = 40 and kind = 'secret'")
    assert proposals.agg(F.sum("weight")).first()[0] == 30_000


def test_training_texts_are_bounded_and_the_same_in_every_run(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "TRAINING_ROWS", 100)
    docs = spark.createDataFrame([(f"text {i}",) for i in range(2_000)] + [("copy",)] * 500 + [(None,)], "text string")
    taken = sorted(r["text"] for r in quality_model.training_texts(docs).collect())
    assert 90 < len(taken) <= 100 and "copy" not in taken
    assert taken == sorted(r["text"] for r in quality_model.training_texts(docs.repartition(7)).collect())
