"""Layer builders over a folder of input tables.

Each function reads the tables it needs from ``base_dir`` (``<base>/<table>.parquet``) and
returns a lazy DataFrame; downstream selections prune columns and push filters back to the
Parquet scan, so building the full chain costs nothing until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.operators.cleaning import clean
from crashgrid.operators.features import build_features
from crashgrid.operators.regions import bounded_broadcast, county_attributes, with_geoid
from crashgrid.operators.spatial import (
    DEFAULT_CELL_SIZE,
    RegionIndex,
    match_regions,
    pair_regions,
    region_index,
)
from crashgrid.operators.ingest import typed_records
from crashgrid.sources.reuse import reuse
from crashgrid.sources.tables import read_counties, read_raw_records, read_states


def layer_schema(spark: SparkSession, kind: str):
    """Schema of a written layer (``typed``, ``clean`` or ``features``), used when reading it
    back so the partition column stays text instead of being inferred from its values."""
    from crashgrid.sources.tables import RAW_SCHEMA

    empty = typed_records(spark.createDataFrame([], RAW_SCHEMA))
    if kind == "typed":
        return empty.schema
    if kind == "clean":
        return clean(empty).schema
    if kind == "features":
        return build_features(clean(empty)).schema
    raise ValueError(f"unknown layer {kind!r}")


def raw_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw_records(spark, base_dir)


def typed_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_records(read_raw_records(spark, base_dir))


def clean_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(typed_layer(spark, base_dir))


def feature_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_features(clean_layer(spark, base_dir))


def counties(spark: SparkSession, base_dir: str) -> DataFrame:
    """County boundaries with their ``geoid``."""
    return with_geoid(read_counties(spark, base_dir))


def county_attrs(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_attributes(read_counties(spark, base_dir), read_states(spark, base_dir))


def county_index(spark: SparkSession, base_dir: str, cell_size: float | str = DEFAULT_CELL_SIZE) -> RegionIndex:
    """Grid index of the county boundaries, keyed by ``geoid``."""
    return reuse(spark, base_dir, ["county_shapes"], ("county index", str(cell_size)),
                 lambda: region_index(counties(spark, base_dir), "geoid", "wkt", cell_size))


def state_index(spark: SparkSession, base_dir: str, cell_size: float | str = DEFAULT_CELL_SIZE) -> RegionIndex:
    """Grid index of the state boundaries, keyed by ``STUSPS``."""
    return reuse(spark, base_dir, ["state_shapes"], ("state index", str(cell_size)),
                 lambda: region_index(read_states(spark, base_dir), "STUSPS", "wkt", cell_size))


POINT_COLUMNS = ("ID", "Severity", "State", "Start_Time", "Start_Lat", "Start_Lng", "weather_group")


def clean_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows as points, projected to the columns the county reports use."""
    return clean_layer(spark, base_dir).select(*POINT_COLUMNS)


def county_matches(spark: SparkSession, base_dir: str, points: DataFrame | None = None,
                   index: RegionIndex | None = None) -> DataFrame:
    """One row per clean point with ``matches``: the geoids of all counties containing it."""
    pts = clean_points(spark, base_dir) if points is None else points
    idx = county_index(spark, base_dir) if index is None else index
    return match_regions(pts, idx)


def attach_county(pairs: DataFrame, attrs: DataFrame) -> DataFrame:
    """Add ``state_fp, county_name, poly_state`` and ``high_risk`` to (point, geoid) pairs."""
    return pairs.join(bounded_broadcast(attrs), "geoid").withColumn(
        "high_risk", F.coalesce((F.col("Severity") >= 3).cast("int"), F.lit(0))
    )


def county_pairs(spark: SparkSession, base_dir: str, points: DataFrame | None = None,
                 index: RegionIndex | None = None) -> DataFrame:
    """The point-in-polygon pairs with county attributes: one row per (point, county)."""
    pts = clean_points(spark, base_dir) if points is None else points
    idx = county_index(spark, base_dir) if index is None else index
    return attach_county(pair_regions(pts, idx, "geoid"), county_attrs(spark, base_dir))


def busiest_state(typed: DataFrame) -> str | None:
    """The State label with most typed rows (ties to the smaller label)."""
    row = (
        typed.groupBy("State").count().filter(F.col("State").isNotNull())
        .orderBy(F.col("count").desc(), F.col("State").asc()).first()
    )
    return None if row is None else row["State"]
