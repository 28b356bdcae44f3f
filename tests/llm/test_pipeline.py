"""All stages of the corpus pipeline on documents with repeated rows, missing ids and clashing columns."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, pii_base string, row_number int"


def test_stages_keep_each_document_once(spark, scratch):
    rng = random.Random(5)
    common = "the of and to in is that for it with as was on be by this are from at not".split()

    def text(seed: int) -> str:
        own = random.Random(seed)
        sentences = (" ".join(own.choice(common) if own.random() < 0.5 else f"word{own.randrange(3000)}" for _ in range(own.randint(8, 16))) for _ in range(12))
        return " ".join(s.capitalize() + "." for s in sentences)

    texts = {i: text(i) for i in range(60)}
    texts[50] = texts[10]  # an exact copy
    texts[51] = texts[11] + " Mail anna@example.org."  # made up; a near copy with an address
    texts[12] += " Write to bob@example.org."  # made up
    rows = [(i, t, "en", f"src{i % 3}", len(t), "own", "own", rng.randrange(9)) for i, t in texts.items()]
    rows += [rows[5], rows[5], (None, text(900), "en", None, 5, "own", "own", 1), (61, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, texts[7])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[1:]):
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns or number == 3
        found.write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        kept.append(sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is None, i)))
    unique, clean, redacted, mixed = kept
    assert unique == [*(i for i in range(60) if i not in (50, 51)), 61, None]
    assert clean == redacted == [i for i in unique if i != 7]
    assert len(mixed) == len(set(mixed)) and set(mixed) < set(clean) and 61 not in mixed
    last = {r["doc_id"]: r for r in docs.collect()}
    assert all(r["pii_base"] == "own" and 0 < r["taken"] <= 2 * r["size"] for r in last.values())
    mail = spark.read.parquet(f"{scratch}/2").where("doc_id = 12").first()["text"]
    assert mail == texts[12].replace("bob@example.org", "[email]")

    run = corpus_pipeline.run(spark, scratch).collect()
    assert len(run) == len({r["doc_id"] for r in run})
