"""Scans of the input tables."""

from __future__ import annotations

import os
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashgrid.schema import RAW_COLUMNS

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Parquet scan of one input table."""
    return spark.read.parquet(table_path(base_dir, name))


def read_raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw incident records as delivered: 46 text columns."""
    return read_table(spark, base_dir, "accident_records").select(*RAW_COLUMNS)


#: How the feeds write CSV: a quote inside a field is doubled, a quoted empty field is an empty
#: text and an unquoted one is null, and white space belongs to the field. A file whose header
#: differs from its edition's stops the read instead of shifting columns.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "", "enforceSchema": False,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1,
}


def column_name(header: str) -> str:
    """Column name of a CSV header: units lose their brackets, as in ``Distance(mi)``."""
    return re.sub(r"\((.*)\)$", lambda m: "_" + ("pct" if m[1] == "%" else m[1]), header.strip())


def by_header_name(edition: DataFrame) -> DataFrame:
    """The raw columns in their order, taken by header name; missing ones are null, others go."""
    held = {column_name(c): c for c in edition.columns}
    return edition.select(*[
        (edition[f"`{held[c]}`"] if c in held else F.lit(None)).cast("string").alias(c) for c in RAW_COLUMNS
    ])


def read_raw_csv(spark: SparkSession, *editions: str, multi_line: bool = True) -> DataFrame:
    """Raw incident CSV with a header row: every column text, matched by header name.

    Each path is one edition, whose files share a header; editions may differ in the order
    and choice of columns. With ``multi_line`` fields may hold line breaks, and a file is read
    by one task; without it large files are split.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multi_line)
    return reduce(DataFrame.unionByName, [by_header_name(reader.csv(path)) for path in editions])


def read_counties(spark: SparkSession, base_dir: str) -> DataFrame:
    """County boundaries: ``STATEFP, COUNTYFP, NAME, wkt``."""
    return read_table(spark, base_dir, "county_shapes")


def read_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """State boundaries: ``STATEFP, STUSPS, NAME, wkt``."""
    return read_table(spark, base_dir, "state_shapes")
