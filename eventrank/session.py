"""Session helpers: where jobs keep lineage cuts and the tables they write.

On a cluster the folder comes from ``spark.checkpoint.dir``, which must name a
shared file system that every executor can reach.  The helpers never invent a
machine-local folder; a caller that runs locally (tests, notebooks) sets the
setting itself before calling a job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, registered for checkpoints."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root:
        if not current:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder that all executors can reach"
    )


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/eventrank-output/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint so later plans start from its files.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a local checkpoint or a cache.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def static_plans(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Plans the rounds of a loop once and cheaply, then restores the session settings.

    For rounds that move a few rows per vertex of a graph.  Adaptive execution would
    re-optimise the whole plan after every stage.  Constraint propagation only adds
    not-null filters here, but grows faster than the plan, and checkpoints hand its
    constraints on to later rounds.  Neither gains anything on data this small.

    Without adaptive execution, every shuffle has as many tasks as the session's number of
    shuffle partitions, however few its rows; ``partitions`` replaces that number.
    """
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.constraintPropagation.enabled": "false"}
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
