"""Writing results as files that read back equal.

All writers overwrite their target, so a re-run with the same inputs replaces
the earlier output instead of adding to it.  Each reader pairs with a writer and
passes an explicit schema, so nothing is inferred on the way back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def materialize_extract(df: DataFrame, target: str, partition_by: Sequence[str] = ("year",)) -> DataFrame:
    """Stores ``df`` as Parquet partitioned by ``partition_by`` and returns the stored table.

    Later stages read the stored files, so the extract is computed once and its
    partitions can be pruned by year.
    """
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(target)
    # Reading with the written schema keeps partition values as their own type
    # (a code such as "01" stays text instead of being inferred as a number).
    stored = df.sparkSession.read.schema(df.schema).parquet(target)
    return stored.select(*df.columns)


def rank_table_schema(current: int, previous: int) -> T.StructType:
    """The comparison table: country, then score and position of each year, newer first."""
    return T.StructType(
        [
            T.StructField("country", T.StringType()),
            T.StructField(f"pagerank{current}", T.DoubleType()),
            T.StructField(f"ranking{current}", T.LongType()),
            T.StructField(f"pagerank{previous}", T.DoubleType()),
            T.StructField(f"ranking{previous}", T.LongType()),
        ]
    )


def write_rank_table(df: DataFrame, target: str, current: int, previous: int) -> DataFrame:
    """Writes the five-column comparison under its fixed schema; returns it read back."""
    schema = rank_table_schema(current, previous)
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(schema).parquet(target)


def export_json(df: DataFrame, path: str) -> None:
    """Each row as one JSON object per line; NULL fields are written as JSON nulls."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads rows written by ``export_json`` with their original schema."""
    return spark.read.schema(schema).json(path)


def export_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """CSV files with a header line; NULL becomes an empty field, an empty string is quoted."""
    out = df.select(*(columns or df.columns))
    out = out.write.mode("overwrite").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    out.option("header", "true").option("nullValue", "").option("emptyValue", '""').csv(path)


# Read-side stand-in for a quoted empty field, mapped back to '' after parsing.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads files written by ``export_csv``: an empty field is NULL, a quoted empty field is ''."""
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)
