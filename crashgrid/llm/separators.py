"""Token counts of the documents in flat token files, found by their end-of-document ids.

The files hold token ids of a fixed width and nothing else: no index, no lengths. They are
read in blocks by many tasks; each finds the separators of its blocks with one vectorised
comparison. A document may begin blocks before it ends, so a prefix scan over one small row
per block carries the last separator and the number of documents forward.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashgrid.llm.storage import materialise


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system of a path as Spark writes it, and the path within."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^(file:)?/+", "file:///", path)))


def count_document_tokens(
    spark: SparkSession, path: str, end_id: int, width: int = 2, block_bytes: int = 1 << 23, task_bytes: int = 1 << 26
) -> DataFrame:
    """``(path, number, start, n_tokens, ended)`` for every document in the files of a folder.

    Ids are little-endian and unsigned, ``width`` bytes each. ``number`` counts a file's
    documents from 0, ``start`` is a document's first token in its file, and ``n_tokens``
    leaves out the separator. Tokens after the last separator are a document that has not
    ``ended``. Empty files have no documents; a separator right after another ends an empty
    one. Bytes at a file's end that don't fill an id are ignored.
    """
    block_bytes -= block_bytes % width
    files = spark.read.format("binaryFile").load(path).select("path", (F.col("length") - F.col("length") % width).alias("size")).where("size > 0")
    total = files.agg(F.sum("size")).first()[0] or 0
    numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / block_bytes))).alias("block")
    blocks = files.select("path", "size", numbers).repartition(max(1, -(-total // task_bytes)), "path", "block")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, inner = open_store(row["path"])
                at = row["block"] * block_bytes
                with store.open_input_file(inner) as file:
                    ids = np.frombuffer(file.read_at(min(block_bytes, row["size"] - at), at), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + at // width
                yield pa.RecordBatch.from_pylist([row | {"ends": ends}], pa.schema([("path", pa.string()), ("size", pa.int64()), ("block", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    found = materialise(blocks.mapInArrow(scan, "path string, size long, block long, ends array<long>"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    brief = found.select("path", "block", last.alias("last"), F.size("ends").alias("n"))
    carried = brief.select("path", "block", F.coalesce(F.last("last", True).over(before), F.lit(-1)).alias("previous"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    stitched = found.join(carried, ["path", "block"])

    edges = F.concat(F.array("previous"), "ends")
    ended = stitched.select("path", "earlier", edges.alias("edges"), F.posexplode("ends").alias("k", "end")).select(
        "path", (F.col("earlier") + F.col("k")).alias("number"), (F.get("edges", F.col("k")) + 1).alias("start"), "end", F.lit(True).alias("ended")
    )
    final = F.col("block") == F.floor((F.col("size") - 1) / block_bytes)
    rest = stitched.where(final).select(
        "path", (F.col("earlier") + F.size("ends")).alias("number"), (F.element_at(edges, -1) + 1).alias("start"), (F.col("size") / width).cast("long").alias("end"), F.lit(False).alias("ended")
    ).where("start < end")
    return ended.union(rest).select("path", "number", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "ended")
