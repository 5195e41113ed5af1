"""Results that a session keeps for as long as the files they were built from stay the same."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from crashgrid.sources.tables import table_path

_KEPT: dict[tuple, tuple[tuple, Any]] = {}


def input_state(spark: SparkSession, base_dir: str, tables: Sequence[str]) -> tuple:
    """Number, size and fingerprint (paths, sizes, times) of the files of some tables; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(base_dir, t) for t in tables])
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(mark)).first())


def reuse(spark: SparkSession, base_dir: str, tables: Sequence[str], name: tuple, build: Callable[[], Any]) -> Any:
    """The kept result ``name`` of a folder's tables, built anew when one of their files has changed."""
    key, state = (spark.sparkContext.applicationId, base_dir, *name), input_state(spark, base_dir, tables)
    if key not in _KEPT or _KEPT[key][0] != state:
        _release(key)
        _KEPT[key] = (state, build())
    return _KEPT[key][1]


def _release(key: tuple) -> None:
    value = _KEPT.pop(key, (None, None))[1]
    for method in ("release", "unpersist"):
        if hasattr(value, method):
            getattr(value, method)()
            return


def release_kept() -> None:
    """Let go of everything kept: indexes, feature rows and fitted models."""
    for key in list(_KEPT):
        _release(key)
