"""Cutting lineage: reliable checkpoints in the session's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Keep Spark from generating methods of over 8,000 bytes while a job runs.

    The JVM never compiles such long methods, so typing and cleaning wide rows in one is slow.
    """
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, "8000")
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    When the session names a checkpoint folder (``spark.checkpoint.dir``, a shared folder on
    a cluster) this is a reliable checkpoint, which survives the loss of any executor.
    Without one it falls back to a memory-and-disk cache, which Spark recomputes from the
    source if blocks are lost.
    """
    with compiled_methods(df.sparkSession):
        if df.sparkSession.sparkContext.getCheckpointDir():
            return df.checkpoint(eager=True)
        out = df.persist(StorageLevel.MEMORY_AND_DISK)
        out.count()
        return out
