"""A keyed table that takes merges: each merge writes a new committed snapshot.

Parquet files cannot be updated in place, so a merge reads the newest committed
snapshot, reduces it together with the incoming rows to one row per key, and
writes the result as the next numbered snapshot ``v00000001``, ``v00000002``...
A snapshot counts once Spark has committed it (its ``_SUCCESS`` marker), so a
merge that stops half way leaves the table as it was.  Merges that name their
snapshot number (streaming micro-batches pass their batch id) are skipped when
that snapshot is already committed, which makes a replayed batch a no-op.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the committed snapshots of ``table_dir``, ascending."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def snapshot_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v{version:08d}"


def read_current(spark: SparkSession, table_dir: str, schema=None, before: int | None = None) -> DataFrame | None:
    """The newest committed snapshot (older than ``before`` when given), or None."""
    versions = [v for v in committed_versions(spark, table_dir) if before is None or v < before]
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snapshot_path(table_dir, versions[-1]))


def merge_into(
    spark: SparkSession,
    table_dir: str,
    updates: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    version: int | None = None,
) -> DataFrame:
    """Merges ``updates`` into the keyed table and returns the new snapshot.

    ``reduce`` turns the union of the current rows and the updates into one row
    per key (for example: the latest version of each event).  With ``version``
    given, the snapshot of that number is written unless it already exists.
    """
    existing = committed_versions(spark, table_dir)
    target = version if version is not None else (existing[-1] + 1 if existing else 1)
    if target in existing:
        return spark.read.parquet(snapshot_path(table_dir, target))
    current = read_current(spark, table_dir, schema=updates.schema, before=target)
    combined = updates if current is None else current.select(*updates.columns).unionByName(updates)
    reduce(combined).write.mode("overwrite").parquet(snapshot_path(table_dir, target))
    return spark.read.parquet(snapshot_path(table_dir, target))
