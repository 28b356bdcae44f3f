"""Reading landing folders as streams and keeping per-batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventrank.sinks.versions import _fs


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching the files of table ``name`` (a single file or a folder of files)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, source: str, schema: T.StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing at ``source`` (a folder or a path pattern)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True):
    """Runs ``handle(batch, batch_id)`` for every micro-batch, keeping progress in ``checkpoint``.

    With ``available_now`` the query processes what has landed and stops; call
    again later to continue from the saved progress.  Returns the query.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def write_batch(df: DataFrame, root: str, name: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Writes ``df`` as the slice ``batch_id`` of output ``name``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root.rstrip('/')}/{name}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, name: str, schema: str, before: int | None = None, keep_batch_id: bool = False) -> DataFrame:
    """All slices of output ``name`` (only those of batches before ``before`` when given)."""
    path = f"{root.rstrip('/')}/{name}"
    fs, p = _fs(spark, path)
    full = f"{schema}, batch_id bigint"
    if not fs.exists(p):
        df = spark.createDataFrame([], full)
    else:
        df = spark.read.schema(full).parquet(path)
        if before is not None:
            df = df.where(df["batch_id"] < before)
    return df if keep_batch_id else df.drop("batch_id")
