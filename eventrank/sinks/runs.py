"""Incremental loads that resume exactly once after a stop.

Each part of a load is one table, ``<root>/<part>/run_id=<run>/...``, and every run
adds a partition to it.  The list of inputs it loaded, ``loaded``, is written last.
A run counts only once Spark has committed that list (its ``_SUCCESS`` marker).
Readers ignore a run that stopped earlier, and its inputs are loaded again by the
next run, so every input ends up in exactly one committed run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.sinks.versions import _fs


def part_path(root: str, part: str, run: str) -> str:
    return f"{root.rstrip('/')}/{part}/run_id={run}"


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Ids of the committed runs under ``root``, oldest first."""
    fs, base = _fs(spark, f"{root.rstrip('/')}/loaded")
    if not fs.exists(base):
        return []
    folders = [status.getPath() for status in fs.listStatus(base) if status.isDirectory()]
    return sorted(p.getName().removeprefix("run_id=") for p in folders if fs.exists(p.suffix("/_SUCCESS")))


def new_run() -> str:
    """A fresh run id; ids sort by start time."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def read_committed(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    """Table ``part`` over all committed runs (empty with ``schema`` when there are none)."""
    runs = committed_runs(spark, root)
    if not runs:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, run_id string").parquet(f"{root.rstrip('/')}/{part}")
    return rows.where(F.col("run_id").isin(runs)).drop("run_id")
