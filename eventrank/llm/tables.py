"""Helpers shared by the corpus operators: written intermediate tables and word patterns."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from eventrank.session import output_path

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


class StoredTables:
    """Intermediate tables of one run, written to the shared folder and removed when asked.

    A written table cuts lineage: a lost executor costs a re-read, not a recomputation
    of everything before it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root = spark, output_path(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote, once nothing reads it any more.

        The collection lets Spark's cleaner delete the shuffle files of the jobs that are over.
        """
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        gc.collect()
        jvm.System.gc()
