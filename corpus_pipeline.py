"""From raw documents to packed training sequences, in five stages.

``STAGES`` names each stage and its function of ``(spark, docs, tables_dir)``; :func:`run`
applies them in order to the ``documents`` table. Every stage's result is written as Parquet
in the shared folder and read again, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.llm.decontaminate import find_benchmark_text, remove_ranges
from crashgrid.llm.language import UNDETERMINED, identify_language, train_language_model
from crashgrid.llm.neardup import link_near_duplicates
from crashgrid.llm.packing import byte_bpe_encoder, pack_documents
from crashgrid.llm.passages import remove_repeated_passages
from crashgrid.llm.queries import read_table, tokenizer_path
from crashgrid.llm.storage import materialise, shared_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Documents are long rows. Every stage asks for Arrow batches of at most 2 MB (or one row) instead
#: of Spark's 64 MB, which bounds what a task and its Python worker hold at a time.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(2 << 20))


def _changed(docs: DataFrame) -> DataFrame:
    """Documents after a cut: those without any word left go, and ``n_chars`` follows the text."""
    return docs.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; ``lang`` becomes the predicted one."""
    spark.conf.set(*BATCH_BYTES)
    predicted = identify_language(docs, train_language_model(docs))
    return predicted.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5)).withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Rows that share an id are judged one by one."""
    spark.conf.set(*BATCH_BYTES)
    rows = docs.withColumn("row_id", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    linked = materialise(link_near_duplicates(rows, "row_id").groupBy("row_id").agg(F.min("kept").alias("kept"), F.count("*").alias("n")))
    left = rows.join(linked.where("not kept"), "row_id", "left_anti")
    again = linked.where("kept and n > 1")
    if not again.isEmpty():
        left = left.join(again, "row_id", "left_anti").union(left.join(again, "row_id", "left_semi").dropDuplicates(["row_id"]))
    return left.select(COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that they repeat from earlier ones."""
    spark.conf.set(*BATCH_BYTES)
    return _changed(remove_repeated_passages(docs))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    spark.conf.set(*BATCH_BYTES)
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    return _changed(remove_ranges(found, "text", F.col("benchmark_text.bytes")))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 1024, one row per piece of a document."""
    spark.conf.set(*BATCH_BYTES)
    path = tokenizer_path()
    return pack_documents(docs, lambda: byte_bpe_encoder(path))


STAGES = [
    ("known_language", known_language),
    ("without_near_duplicates", without_near_duplicates),
    ("without_repeated_passages", without_repeated_passages),
    ("without_benchmark_text", without_benchmark_text),
    ("packed", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
