"""Stream queries: run the streams over the raw records until all input is processed and
return their results as tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crashgrid.operators.ingest import typed_records
from crashgrid.schema import RAW_COLUMNS
from crashgrid.streaming import pipelines as P


def typed_schema(spark: SparkSession):
    """Schema of the typed layer (State stays text when read back from partitions)."""
    empty = spark.createDataFrame([], P.RAW_SCHEMA)
    return typed_records(empty).schema


def streaming_typed_ingest(spark: SparkSession, base_dir: str, source: str | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """Typed layer built by the ingest stream from the raw record files."""
    ws = P.stream_workspace(spark, "typed_ingest")
    src = source or P.source_folder(base_dir)
    q = P.start_typed_ingest(spark, src, os.path.join(ws, "typed"), os.path.join(ws, "checkpoint"), fmt)
    q.awaitTermination()
    return spark.read.schema(typed_schema(spark)).parquet(os.path.join(ws, "typed")).select(*RAW_COLUMNS)


def streaming_weather_risk(spark: SparkSession, base_dir: str, source: str | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """Risk by weather group maintained by the streaming aggregation."""
    ws = P.stream_workspace(spark, "weather_risk")
    src = source or P.source_folder(base_dir)
    table = os.path.join(ws, "report")
    q = P.start_weather_risk(spark, src, table, os.path.join(ws, "checkpoint"), fmt)
    q.awaitTermination()
    return P.weather_report(spark.read.parquet(table))


def streaming_daily_risk(spark: SparkSession, base_dir: str, source: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Incidents, high-risk share and mean duration per event day, kept by a windowed stream
    that places late records in their own day."""
    ws = P.stream_workspace(spark, "daily_risk")
    src = source or P.source_folder(base_dir)
    table = os.path.join(ws, "report")
    q = P.start_daily_risk(spark, src, table, os.path.join(ws, "checkpoint"), fmt)
    q.awaitTermination()
    return P.daily_report(spark.read.parquet(table))


def streaming_open_incidents(spark: SparkSession, base_dir: str, source: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Incidents open in each state at each full hour, kept by a stream of arriving records."""
    ws = P.stream_workspace(spark, "open_incidents")
    src = source or P.source_folder(base_dir)
    table = os.path.join(ws, "counts")
    q = P.start_open_incidents(spark, src, table, os.path.join(ws, "checkpoint"), fmt)
    q.awaitTermination()
    return P.open_report(spark.read.parquet(table))
