"""From raw documents to a training mix, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written
and read again as the next stage's documents.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.llm.decontamination import contamination
from eventrank.llm.near_duplicates import first_of_each_class
from eventrank.llm.personal_data import redacted
from eventrank.llm.quality_model import good_documents
from eventrank.llm.source_mix import mixed_rows
from eventrank.llm.tables import StoredTables
from eventrank.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return good_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id stays of each near-duplicate class, once."""
    return first_of_each_class(docs, StoredTables(spark, "pipeline-near-duplicates"))


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold too much of a benchmark go."""
    hit = contamination(docs, read_table(spark, data_dir, "benchmark")).filter("contaminated").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data in the texts is replaced by its kind."""
    done = redacted(docs, StoredTables(spark, "pipeline-personal-data"))
    size = F.when(F.col("text").isNotNull(), F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return done.withColumn("n_chars", size)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, in its order, with the words taken of each and its virtual finish time."""
    return mixed_rows(docs, StoredTables(spark, "pipeline-source-mix"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_target_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written to the shared folder."""
    tables = StoredTables(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.store(stage(spark, docs, data_dir), f"stage_{number}")
        if number:
            tables.drop(f"stage_{number - 1}")
    return docs
