"""Structured Streaming: the typed layer and the weather risk report kept up to date as raw
record files arrive.

Both streams read a folder of raw files (Parquet or CSV with a header, all text), apply the
same typing, cleaning and feature rules as the batch layers, and commit through a checkpoint:

* :func:`start_typed_ingest` appends typed rows to a Parquet sink partitioned by State. The
  file sink records committed files in its own log, so a restart from the checkpoint neither
  loses nor doubles rows, and readers of the sink folder only see committed files.
* :func:`start_weather_risk` keeps per-group running sums (rows, high-risk rows, whole
  seconds of duration) in the state store. Each micro-batch rewrites the small complete
  result, which makes the sink idempotent when a batch is replayed after a failure.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.functions.numeric import half_up_ratio, whole_units
from crashgrid.operators.cleaning import clean, wall_micros
from crashgrid.operators.features import build_features
from crashgrid.operators.ingest import typed_records
from crashgrid.sources.tables import CSV_OPTIONS, RAW_SCHEMA, by_header_name


def raw_stream(spark: SparkSession, source: str, fmt: str = "parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records as a stream of arriving files (all 46 columns text).

    CSV columns are matched by the header of the files that are there when the stream starts;
    a later file with another header stops the stream.
    """
    reader = spark.readStream.format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt != "csv":
        return reader.schema(RAW_SCHEMA).load(source)
    options = CSV_OPTIONS | {"multiLine": True}
    return by_header_name(reader.options(**options).schema(spark.read.options(**options).csv(source).schema).load(source))


def start_typed_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       fmt: str = "parquet", max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start the typed-layer stream; returns the running query."""
    typed = typed_records(raw_stream(spark, source, fmt, max_files_per_trigger))
    writer = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .partitionBy("State")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def weather_sums(features: DataFrame) -> DataFrame:
    """Running sums per weather group; all are integers, so merged state is exact."""
    return features.groupBy("weather_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("high_risk").alias("hi"),
        F.sum(F.round(F.col("duration_min") * 60).cast("long")).alias("secs"),
    )


def weather_report(sums: DataFrame) -> DataFrame:
    """Rounded report from the running sums."""
    return sums.select(
        "weather_group",
        F.col("n").cast("long").alias("n_accidents"),
        half_up_ratio(F.col("hi"), F.col("n"), 4).alias("high_risk_rate"),
        half_up_ratio(F.col("secs"), F.col("n") * 60, 1).alias("avg_duration_min"),
    ).orderBy(F.col("n_accidents").desc(), F.col("weather_group").asc())


def start_weather_risk(spark: SparkSession, source: str, table: str, checkpoint: str,
                       fmt: str = "parquet", max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start the running weather-risk stream; each batch rewrites ``table``."""
    feats = build_features(clean(typed_records(raw_stream(spark, source, fmt, max_files_per_trigger))))
    sums = weather_sums(feats)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_sums(clean_rows: DataFrame) -> DataFrame:
    """Running sums per event day (a one-day window on the start time's wall clock)."""
    return clean_rows.groupBy(F.window("Start_Time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("Severity") >= 3).cast("int")).alias("hi"),
        F.sum(F.round(F.col("duration_min") * 60).cast("long")).alias("secs"),
    )


def daily_report(sums: DataFrame) -> DataFrame:
    """Rounded daily report from the running sums, by day."""
    return sums.select(
        F.to_date(F.col("w.start")).alias("day"),
        F.col("n").cast("long").alias("n_accidents"),
        half_up_ratio(F.col("hi"), F.col("n"), 4).alias("high_risk_rate"),
        half_up_ratio(F.col("secs"), F.col("n") * 60, 1).alias("avg_duration_min"),
    ).orderBy("day")


def start_daily_risk(spark: SparkSession, source: str, table: str, checkpoint: str,
                     fmt: str = "parquet", max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the daily-risk stream over event time (the incident's start time).

    Records arrive out of order, some long after later incidents. Every late record still
    lands in its own day: the state holds one small row per day, so it stays bounded by the
    calendar, not by the records.
    """
    rows = clean(typed_records(raw_stream(spark, source, fmt, max_files_per_trigger)))
    sums = daily_sums(rows)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def open_hours(clean_rows: DataFrame) -> DataFrame:
    """``State, hour, ID`` for every full hour of the clock at which an incident is open."""
    hour = 3_600_000_000
    before, last = (whole_units(wall_micros(t) - 1, hour) for t in ("Start_Time", "End_Time"))
    past_start = F.explode(F.when(before < last, F.sequence(F.lit(1).cast("long"), last - before)))
    rows = clean_rows.select("State", "ID", (F.col("Start_Time") - F.make_dt_interval(secs=F.lit(0.000001))).alias("just_before"), past_start.alias("h"))
    into = F.make_dt_interval(mins=F.minute("just_before"), secs=F.date_part(F.lit("SECOND"), F.col("just_before")))
    return rows.select("State", (F.col("just_before") - into + F.make_dt_interval(hours=F.col("h").cast("int"))).alias("hour"), "ID")


def open_report(counts: DataFrame) -> DataFrame:
    """Open incidents per state and hour, from what each batch of the stream added."""
    return counts.groupBy("State", "hour").agg(F.sum("n").alias("n_open"))


def start_open_incidents(spark: SparkSession, source: str, table: str, checkpoint: str,
                         fmt: str = "parquet", max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that counts open incidents per state and full hour.

    The state store remembers which incidents were counted in which hour, so repeated and
    corrected records count once however late they come. It grows with the incidents; for a
    long-running stream set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
    store, which keeps it on disk. Each batch writes what it adds into a folder of its own, and
    a batch that is repeated after a failure overwrites that folder.
    """
    rows = clean(typed_records(raw_stream(spark, source, fmt, max_files_per_trigger)))
    new = open_hours(rows).dropDuplicates(["State", "hour", "ID"])

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("State", "hour").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = new.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_workspace(spark: SparkSession, name: str) -> str:
    """A new folder for one stream's sink and checkpoint under the session's shared
    checkpoint location (``spark.checkpoint.dir`` or the streaming checkpoint setting)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) to run streams")
    return os.path.join(root, "streams", f"{name}-{uuid.uuid4().hex}")


def source_folder(base_dir: str, table: str = "accident_records") -> str:
    """Path pattern of a table's files for the file stream source.

    The name is written as a one-character glob, which matches exactly that name whether it
    is one Parquet file or a folder of part files; a plain file path is not accepted as a
    stream source.
    """
    name = f"{table}.parquet"
    return os.path.join(base_dir, f"{name[:-1]}[{name[-1]}]")
