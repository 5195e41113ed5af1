"""Queries over a folder of input tables: each takes ``(spark, base_dir, ...)`` and returns a
lazy DataFrame.

The folder holds ``accident_records``, ``county_shapes`` and ``state_shapes`` as Parquet.
Optional parameters keep their documented defaults; a state parameter left as ``None`` picks
the State label with most typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.functions.geometry import geometry_stats, geometry_type, parse_wkt
from crashgrid.functions.numeric import half_up_ratio
from crashgrid.operators import cleaning, ingest, regions
from crashgrid.operators.adjusted import odds_ratios, share_shifts, shrunk_rates
from crashgrid.operators.associations import factor_association
from crashgrid.operators.clusters import dense_clusters
from crashgrid.operators.followups import follow_on_pairs
from crashgrid.operators.gapfill import READINGS, fill_readings
from crashgrid.operators.hotspots import hot_spots, region_neighbours
from crashgrid.operators.nearest import nearest_regions
from crashgrid.operators.simplify import simplify
from crashgrid.operators.spatial import pair_regions
from crashgrid.plans import layers as L
from crashgrid.schema import MIN_RATED_COUNT, TIME_FLAGS
from crashgrid.sources.boundaries import read_boundaries
from crashgrid.sources.checkpoints import materialise
from crashgrid.sources.tables import read_states, read_table

# ---------------------------------------------------------------- typed layer and profile


def ingest_typed_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed layer: every raw row with 16 columns leniently typed."""
    return L.typed_layer(spark, base_dir)


def cast_failure_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per typed column: non-null raw values and how many failed to convert."""
    return ingest.cast_failure_counts(L.raw_layer(spark, base_dir))


# ---------------------------------------------------------------- cleaning


def clean_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean layer: valid rows plus duration, weather group and precipitation flag."""
    return L.clean_layer(spark, base_dir)


def cleaning_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the cleaning funnel and clean rows per weather group."""
    return cleaning.cleaning_summary(L.typed_layer(spark, base_dir))


def cleaning_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows left and dropped after each cumulative rule."""
    return cleaning.cleaning_funnel(L.typed_layer(spark, base_dir))


def rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows the cleaning drops, with the first rule each fails."""
    return cleaning.rejected_rows(L.typed_layer(spark, base_dir))


# ---------------------------------------------------------------- features and reports


def daily_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents, high-risk share and mean duration per day of the start time (batch)."""
    from crashgrid.streaming.pipelines import daily_report, daily_sums

    return daily_report(daily_sums(L.clean_layer(spark, base_dir)))


def feature_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 37-column feature table."""
    return L.feature_layer(spark, base_dir)


def severity_factor_association(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each time, weather, road and place factor is associated with severity."""
    return factor_association(L.feature_layer(spark, base_dir))


def secondary_incidents(spark: SparkSession, base_dir: str, radius_km: float = 5.0) -> DataFrame:
    """Each clean incident with later ones that began close by while it was still open."""
    return follow_on_pairs(L.clean_layer(spark, base_dir), radius_km)


def adjusted_factor_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each road or time factor changes the odds of a high-risk incident, with state, year and weather held equal."""
    return odds_ratios(L.feature_layer(spark, base_dir))


def severe_share_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months in which a state's share of high-risk incidents moves to a new level."""
    rows = L.feature_layer(spark, base_dir).select("State", "high_risk", F.make_date("year", "month", F.lit(1)).alias("month_start"))
    return share_shifts(rows)


def incident_clusters(spark: SparkSession, base_dir: str, radius_km: float = 5.0, min_rows: int = 10) -> DataFrame:
    """Dense clusters of clean incidents, whatever county or state they lie in."""
    return dense_clusters(L.clean_layer(spark, base_dir), radius_km, min_rows)


def weather_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean incidents with missing weather readings filled from the same station's nearest report."""
    return fill_readings(L.clean_layer(spark, base_dir).select("ID", "Airport_Code", "Weather_Timestamp", *READINGS)).select("ID", *READINGS, "n_filled")


# ---------------------------------------------------------------- county join and reports


def accident_county_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean incident paired with every county polygon strictly containing it."""
    return L.county_pairs(spark, base_dir).select(
        "ID", "Severity", "high_risk", "State", "geoid", "state_fp", "county_name", "poly_state"
    )


def county_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident count, high-risk share and mean severity per containing county."""
    return regions.region_risk(L.county_pairs(spark, base_dir))


def county_risk_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """County risk split by calendar year of the start time."""
    pairs = L.county_pairs(spark, base_dir).withColumn("year", F.year("Start_Time"))
    return regions.region_risk(pairs, by=("geoid", "year", "poly_state", "county_name"))


def state_label_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs whose State label differs from the containing county's state, by label pair."""
    return regions.label_mismatch(L.county_pairs(spark, base_dir))


def mislabelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine list of pairs whose State label names another state."""
    return (
        L.county_pairs(spark, base_dir)
        .filter(regions.is_mislabelled())
        .select("ID", F.col("State").alias("labeled_state"), "poly_state", "geoid", "Start_Lat", "Start_Lng")
    )


def join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points, pairs, matched and unmatched clean incidents of the county join."""
    return regions.join_coverage(L.county_matches(spark, base_dir))


def unmatched_accidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean incidents inside no county polygon."""
    return (
        L.county_matches(spark, base_dir)
        .filter(F.size("matches") == 0)
        .select("ID", "State", "Start_Lat", "Start_Lng")
    )


def nearest_county_for_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest county of every clean incident that lies in none, and how far away it is."""
    lost = materialise(unmatched_accidents(spark, base_dir).select("ID", "Start_Lat", "Start_Lng"))
    return nearest_regions(lost, L.counties(spark, base_dir)).select("ID", "Start_Lat", "Start_Lng", "geoid", "distance_km")


def county_rate_shrinkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-risk rate of every county, drawn towards the overall rate where incidents are few."""
    counts = L.county_pairs(spark, base_dir).groupBy("geoid").agg(F.count(F.lit(1)).alias("n_accidents"), F.sum("high_risk").alias("n_events"))
    every = L.counties(spark, base_dir).select("geoid").distinct().join(counts, "geoid", "left").fillna(0)
    return shrunk_rates(materialise(every)).select("geoid", "n_accidents", "raw_rate", "shrunk_rate")


def state_label_correction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean incident with the state of its single containing county, if any."""
    matched = L.county_matches(spark, base_dir)
    attrs = L.county_attrs(spark, base_dir).select(F.col("geoid").alias("_g"), F.col("poly_state").alias("_ps"))
    one = matched.withColumn("_g", F.when(F.size("matches") == 1, F.col("matches")[0]))
    with_state = one.join(regions.bounded_broadcast(attrs), "_g", "left")
    corrected = F.when(F.size("matches") == 1, F.col("_ps")).otherwise(F.col("State"))
    return with_state.select(
        "ID", "State",
        F.size("matches").cast("int").alias("n_polygons"),
        corrected.alias("corrected_state"),
        (~corrected.eqNullSafe(F.col("State"))).alias("changed"),
    )


def county_mislabel_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per county, the share of contained incidents labelled with another state."""
    return regions.mislabel_rates(L.county_pairs(spark, base_dir))


def state_risk_from_polygons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk per containing state, by polygon rather than by label."""
    return regions.state_risk(L.county_pairs(spark, base_dir))


def county_weather_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident count, high-risk share and mean severity per (county, weather group)."""
    return regions.region_risk(
        L.county_pairs(spark, base_dir), by=("geoid", "poly_state", "county_name", "weather_group")
    )


def grid_hotspots(spark: SparkSession, base_dir: str, cell_size: float = 0.1) -> DataFrame:
    """Clean incidents and high-risk share per grid cell of ``cell_size`` degrees.

    Cells are ``floor(coordinate / cell_size)``; only cells with incidents appear. A map can
    draw each cell from its south-west corner without any boundary table.
    """
    s = float(cell_size)
    pts = L.clean_points(spark, base_dir).withColumns(
        {
            "cell_x": F.floor(F.col("Start_Lng") / F.lit(s)),
            "cell_y": F.floor(F.col("Start_Lat") / F.lit(s)),
            "high_risk": (F.col("Severity") >= 3).cast("int"),
        }
    )
    n = F.count(F.lit(1))
    return pts.groupBy("cell_x", "cell_y").agg(
        n.cast("long").alias("n_accidents"),
        half_up_ratio(F.sum("high_risk"), n, 4).alias("high_risk_rate"),
    ).select(
        "cell_x", "cell_y",
        (F.col("cell_x") * F.lit(s)).alias("min_lng"),
        (F.col("cell_y") * F.lit(s)).alias("min_lat"),
        "n_accidents", "high_risk_rate",
    )


def state_year_county_risk(spark: SparkSession, base_dir: str, state: str | None = None,
                           year: int = 2021) -> DataFrame:
    """County risk for one State label and calendar year."""
    if state is None:
        state = L.busiest_state(L.typed_layer(spark, base_dir))
    pts = L.clean_points(spark, base_dir).filter(
        (F.col("State") == F.lit(state)) & (F.year("Start_Time") == F.lit(year))
    )
    return regions.region_risk(L.county_pairs(spark, base_dir, points=pts))


def accident_state_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean incident paired with every state polygon containing it."""
    pairs = pair_regions(L.clean_points(spark, base_dir), L.state_index(spark, base_dir), "poly_state")
    return pairs.select("ID", "State", "poly_state", (F.col("State") == F.col("poly_state")).alias("label_matches"))


def boundary_geometry_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape statistics of every county boundary and whether all its rings close."""
    c = L.counties(spark, base_dir)
    return c.select("geoid", geometry_type(F.col("wkt")).alias("geometry_type"),
                    parse_wkt(F.col("wkt")).alias("_parts")).select(
        "geoid", "geometry_type", *geometry_stats(F.col("_parts"))
    )


def boundary_shapefile_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """State and county boundaries with WKT from the shapefiles in the ``boundary_files`` table."""
    return read_boundaries(read_table(spark, base_dir, "boundary_files"))


# ---------------------------------------------------------------- one-state report


def one_state_counties(spark: SparkSession, base_dir: str, typed: DataFrame, state: str) -> DataFrame:
    """Incidents and high-risk share per county for the typed rows labelled ``state``."""
    pts = regions.select_state(typed, state).select("ID", "Severity", "State", "Start_Lat", "Start_Lng")
    return L.county_pairs(spark, base_dir, points=pts).groupBy("geoid", "state_fp", "county_name", "poly_state").agg(
        F.count(F.lit(1)).cast("long").alias("n_accidents"),
        half_up_ratio(F.sum("high_risk"), F.count(F.lit(1)), 4).alias("high_risk_rate"),
    )


def _one_state_split(spark: SparkSession, base_dir: str, state: str | None):
    typed = L.typed_layer(spark, base_dir)
    if state is None:
        state = L.busiest_state(typed)
    return regions.split_by_state(one_state_counties(spark, base_dir, typed, state), read_states(spark, base_dir), state)


def one_state_report(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Incidents and high-risk share per county inside ``state``, from the typed layer."""
    inside, _ = _one_state_split(spark, base_dir, state)
    return inside.select("geoid", F.col("county_name").alias("county"), "n_accidents", "high_risk_rate").orderBy(
        F.col("n_accidents").desc(), "geoid"
    )


def one_state_outside_counties(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Rows labelled ``state`` that fall in counties of other states, per county."""
    _, outside = _one_state_split(spark, base_dir, state)
    return outside.select("geoid", "county_name", "poly_state", "n_accidents")


def top_counties_in_state(spark: SparkSession, base_dir: str, state: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` busiest counties inside ``state``, ranked."""
    return regions.top_regions(one_state_report(spark, base_dir, state), k)


# ---------------------------------------------------------------- map layers


def simplify_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every county boundary simplified to 0.01 degree for display."""
    return simplify(L.counties(spark, base_dir).select("geoid", "wkt")).select("geoid", "wkt")

