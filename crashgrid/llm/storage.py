"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a temporary folder; a cluster must name a shared one.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="spark-checkpoints-"))
    return context.getCheckpointDir()


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once; later steps read it from the shared folder, also after executors are lost."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, most_bytes: int = 128 << 20, rows: int | None = None) -> DataFrame:
    """A table of a few numbers or short ids per row as one side of a join.

    ``rows`` is a known bound on its rows; without one they are counted, so it should be materialised.
    With at most about ``most_bytes`` it is broadcast, so that the other side need not move;
    beyond that Spark shuffles both sides. The rows are the same either way.
    """
    leaves = sum(len(f.dataType.fields) if isinstance(f.dataType, StructType) else 1 for f in df.schema)
    return F.broadcast(df) if (df.count() if rows is None else rows) * (24 + 8 * leaves) <= most_bytes else df
