"""Region keys, attributes and the reports built on the point-in-polygon pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.functions.numeric import half_up_ratio

# Region attribute tables have one row per region, bounded by geography, so they are
# broadcast; the guard keeps that true if a caller passes something much larger.
MAX_BROADCAST_REGIONS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_REGIONS) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def select_state(df: DataFrame, state: str, label: str = "State",
                 lat: str = "Start_Lat", lng: str = "Start_Lng") -> DataFrame:
    """Rows labelled ``state`` that have both coordinates; on a layer partitioned by the
    label this filter prunes every other partition."""
    return df.filter((F.col(label) == F.lit(state)) & F.col(lat).isNotNull() & F.col(lng).isNotNull())


def with_geoid(counties: DataFrame, state_fp: str = "STATEFP", county_fp: str = "COUNTYFP") -> DataFrame:
    """``geoid``: state code followed by county code, kept as text."""
    return counties.withColumn("geoid", F.concat(F.col(state_fp), F.col(county_fp)))


def county_attributes(counties: DataFrame, states: DataFrame) -> DataFrame:
    """``geoid, state_fp, county_name, poly_state`` for every county (inner on state code)."""
    lookup = states.select(F.col("STATEFP").alias("state_fp"), F.col("STUSPS").alias("poly_state"))
    attrs = with_geoid(counties).select(
        "geoid", F.col("STATEFP").alias("state_fp"), F.col("NAME").alias("county_name")
    ).dropDuplicates(["geoid"])
    return attrs.join(bounded_broadcast(lookup), "state_fp")


def attach_state(df: DataFrame, states: DataFrame, on: str = "state_fp") -> DataFrame:
    """Inner equi-join on the state code to attach the polygon's state abbreviation."""
    lookup = states.select(F.col("STATEFP").alias(on), F.col("STUSPS").alias("poly_state"))
    return df.join(bounded_broadcast(lookup), on)


def is_mislabelled(label: str = "State", poly: str = "poly_state") -> Column:
    """A non-null label that differs from the polygon's state; a null label never is."""
    return F.col(label).isNotNull() & (F.col(label) != F.col(poly))


def risk_measures(sev: str = "Severity", hi: str = "high_risk") -> list[Column]:
    n = F.count(F.lit(1))
    return [
        n.cast("long").alias("n_accidents"),
        half_up_ratio(F.sum(hi), n, 4).alias("high_risk_rate"),
        half_up_ratio(F.sum(sev), n, 3).alias("avg_severity"),
    ]


def region_risk(pairs: DataFrame, by=("geoid", "poly_state", "county_name")) -> DataFrame:
    """Incident count, high-risk share (4 places) and mean severity (3 places) per region."""
    return pairs.groupBy(*by).agg(*risk_measures())


def label_mismatch(pairs: DataFrame) -> DataFrame:
    """Count of pairs by (label, polygon state) where the label names another state."""
    return (
        pairs.filter(is_mislabelled())
        .groupBy(F.col("State").alias("labeled_state"), "poly_state")
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
        .orderBy(F.col("count").desc(), "labeled_state", "poly_state")
    )


def join_coverage(matched: DataFrame, col: str = "matches") -> DataFrame:
    """Points, pairs, matched and unmatched points from the one-row-per-point match table."""
    k = F.size(col)
    return matched.agg(
        F.count(F.lit(1)).cast("long").alias("n_points"),
        F.coalesce(F.sum(k), F.lit(0)).cast("long").alias("n_pairs"),
        F.count_if(k > 0).cast("long").alias("n_matched"),
        F.count_if(k == 0).cast("long").alias("n_unmatched"),
    )


def mislabel_rates(pairs: DataFrame) -> DataFrame:
    """Per county: pairs, mislabelled pairs and their share (4 places)."""
    n = F.count(F.lit(1))
    bad = F.count_if(is_mislabelled())
    return pairs.groupBy("geoid", "poly_state").agg(
        n.cast("long").alias("n_accidents"),
        bad.cast("long").alias("n_mislabelled"),
        half_up_ratio(bad, n, 4).alias("mislabel_rate"),
    )


def state_risk(pairs: DataFrame) -> DataFrame:
    """Risk per containing state, with the number of counties that have pairs."""
    n = F.count(F.lit(1))
    return pairs.groupBy("poly_state").agg(
        n.cast("long").alias("n_accidents"),
        F.count_distinct("geoid").cast("long").alias("n_counties"),
        half_up_ratio(F.sum("high_risk"), n, 4).alias("high_risk_rate"),
        half_up_ratio(F.sum("Severity"), n, 3).alias("avg_severity"),
    )


def top_regions(report: DataFrame, k: int = 10, n: str = "n_accidents", key: str = "geoid") -> DataFrame:
    """The ``k`` regions with most incidents, ranked; ties go to the smaller key."""
    top = report.orderBy(F.col(n).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(n).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *report.columns)


def split_by_state(report: DataFrame, states: DataFrame, state: str,
                   on: str = "state_fp") -> tuple[DataFrame, DataFrame]:
    """Rows whose state code is ``state``'s (inside) and the rest (outside).

    An unknown ``state`` matches no lookup row, so inside is empty and so is outside.
    """
    code = states.filter(F.col("STUSPS") == F.lit(state)).select(F.col("STATEFP").alias(on))
    inside = report.join(F.broadcast(code), on, "left_semi")
    known = code.select((F.count(F.lit(1)) > 0).alias("known")).scalar()
    outside = report.join(F.broadcast(code), on, "left_anti").filter(known)
    return inside, outside
