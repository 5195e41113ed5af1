"""Reference SQL for DuckDB over the input tables, used to check the Spark queries.

Each constant is a complete query over the views ``accident_records``, ``county_shapes``
and ``state_shapes``. The SQL restates the rules independently of the DataFrame code: the
containment test is a brute-force ray cast over every edge of every candidate polygon,
rounding is half-up from integer sums, and DuckDB's Sunday-based weekday is shifted by one.
"""

from __future__ import annotations

_DECIMAL = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_INT = r"([+-]?[0-9]+)(\.[0-9]*)?"

_DOUBLES = (
    "Start_Lat", "Start_Lng", "End_Lat", "End_Lng", "Distance_mi", "Temperature_F",
    "Wind_Chill_F", "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Speed_mph",
    "Precipitation_in",
)
_TIMES = ("Start_Time", "End_Time", "Weather_Timestamp")
_ORDER = (
    "ID", "Source", "Severity", "Start_Time", "End_Time", "Start_Lat", "Start_Lng",
    "End_Lat", "End_Lng", "Distance_mi", "Description", "Street", "City", "County", "State",
    "Zipcode", "Country", "Timezone", "Airport_Code", "Weather_Timestamp", "Temperature_F",
    "Wind_Chill_F", "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Direction",
    "Wind_Speed_mph", "Precipitation_in", "Weather_Condition", "Amenity", "Bump", "Crossing",
    "Give_Way", "Junction", "No_Exit", "Railway", "Roundabout", "Station", "Stop",
    "Traffic_Calming", "Traffic_Signal", "Turning_Loop", "Sunrise_Sunset", "Civil_Twilight",
    "Nautical_Twilight", "Astronomical_Twilight",
)
_FLAGS = (
    "Amenity", "Bump", "Crossing", "Give_Way", "Junction", "No_Exit", "Railway",
    "Roundabout", "Station", "Stop", "Traffic_Calming", "Traffic_Signal", "Turning_Loop",
)


def _typed_expr(c: str) -> str:
    if c == "Severity":
        return (f"CASE WHEN regexp_full_match(Severity, '{_INT}') "
                f"THEN TRY_CAST(regexp_extract(Severity, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS Severity")
    if c in _TIMES:
        return (f"CASE WHEN regexp_full_match({c}, '{_TS}') "
                f"THEN TRY_CAST(substr({c}, 1, 26) AS TIMESTAMP) END AS {c}")
    if c in _DOUBLES:
        return f"CASE WHEN regexp_full_match({c}, '{_DECIMAL}') THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}"
    return c


def _half_up(num: str, den: str, places: int) -> str:
    s = 10 ** places
    return (f"CASE WHEN ({den}) > 0 THEN CAST((2 * CAST({num} AS BIGINT) * {s} + ({den})) "
            f"// (2 * ({den})) AS DOUBLE) / {s} END")


_WEATHER = """CASE WHEN Weather_Condition IS NULL THEN 'Unknown'
  WHEN contains(lower(Weather_Condition), 'thunder') OR contains(lower(Weather_Condition), 't-storm') THEN 'Thunderstorm'
  WHEN contains(lower(Weather_Condition), 'snow') OR contains(lower(Weather_Condition), 'sleet')
    OR contains(lower(Weather_Condition), 'wintry') OR contains(lower(Weather_Condition), 'ice')
    OR contains(lower(Weather_Condition), 'hail') OR contains(lower(Weather_Condition), 'freezing') THEN 'Snow_Ice'
  WHEN contains(lower(Weather_Condition), 'rain') OR contains(lower(Weather_Condition), 'drizzle')
    OR contains(lower(Weather_Condition), 'shower') OR contains(lower(Weather_Condition), 'precip') THEN 'Rain'
  WHEN contains(lower(Weather_Condition), 'fog') OR contains(lower(Weather_Condition), 'mist')
    OR contains(lower(Weather_Condition), 'haze') OR contains(lower(Weather_Condition), 'smoke') THEN 'Fog_Low_Vis'
  WHEN contains(lower(Weather_Condition), 'windy') OR contains(lower(Weather_Condition), 'dust')
    OR contains(lower(Weather_Condition), 'sand') OR contains(lower(Weather_Condition), 'squall')
    OR contains(lower(Weather_Condition), 'tornado') THEN 'Windy_Dust'
  WHEN contains(lower(Weather_Condition), 'fair') OR contains(lower(Weather_Condition), 'clear') THEN 'Clear'
  WHEN contains(lower(Weather_Condition), 'cloud') OR contains(lower(Weather_Condition), 'overcast') THEN 'Cloudy'
  ELSE 'Other' END"""

_DUR_SECS = "date_diff('second', date_trunc('second', Start_Time), date_trunc('second', End_Time))"
_REQUIRED = ("Severity IS NOT NULL AND Start_Time IS NOT NULL AND End_Time IS NOT NULL "
             "AND Start_Lat IS NOT NULL AND Start_Lng IS NOT NULL")
_BOX = "Start_Lat BETWEEN 17.5 AND 72 AND Start_Lng BETWEEN -180 AND -65"

TYPED_CTE = "typed AS (SELECT " + ", ".join(_typed_expr(c) for c in _ORDER) + " FROM accident_records)"
CLEAN_CTE = (
    TYPED_CTE + ",\nclean AS (SELECT * EXCLUDE (Precipitation_in, _secs), coalesce(Precipitation_in, 0.0) AS Precipitation_in_f, "
    "_secs / 60.0 AS duration_min, " + _WEATHER + " AS weather_group, "
    "CAST(Precipitation_in IS NULL AS INTEGER) AS precip_missing FROM "
    "(SELECT *, " + _DUR_SECS + " AS _secs FROM typed) WHERE " + _REQUIRED + " AND " + _BOX
    + " AND _secs BETWEEN 0 AND 86400)"
)
FEATURE_CTE = (
    CLEAN_CTE + ",\nfeatures AS (SELECT ID, Severity, CAST(Severity >= 3 AS INTEGER) AS high_risk, "
    "CAST(hour(Start_Time) AS INTEGER) AS hour, CAST(dayofweek(Start_Time) + 1 AS INTEGER) AS day_of_week, "
    "CAST(month(Start_Time) AS INTEGER) AS month, CAST(year(Start_Time) AS INTEGER) AS year, "
    "CAST(dayofweek(Start_Time) IN (0, 6) AS INTEGER) AS is_weekend, "
    "CAST(hour(Start_Time) IN (7, 8, 9, 16, 17, 18) AS INTEGER) AS is_rush_hour, "
    "CAST(Sunrise_Sunset = 'Night' AS INTEGER) AS is_night, duration_min, Distance_mi, Temperature_F, "
    "Humidity_pct, Pressure_in, Visibility_mi, Wind_Speed_mph, Precipitation_in_f AS Precipitation_in, "
    "weather_group, precip_missing, "
    + ", ".join(f"CAST(lower({f}) = 'true' AS INTEGER) AS {f}" for f in _FLAGS)
    + ", Start_Lat, Start_Lng, County, State, Start_Time FROM clean)"
)

_CLEAN_COLS = ", ".join(
    [c if c != "Precipitation_in" else "Precipitation_in_f AS Precipitation_in" for c in _ORDER]
    + ["duration_min", "weather_group", "precip_missing"]
)

TYPED_RECORDS_SQL = "WITH " + TYPED_CTE + " SELECT * FROM typed"
CLEAN_RECORDS_SQL = "WITH " + CLEAN_CTE + " SELECT " + _CLEAN_COLS + " FROM clean"
FEATURE_ROWS_SQL = "WITH " + FEATURE_CTE + " SELECT * EXCLUDE (Start_Time) FROM features"

CLEANING_FUNNEL_SQL = "WITH " + TYPED_CTE + """,
t AS (SELECT *, """ + _DUR_SECS + """ AS s FROM typed),
c AS (SELECT count(*) AS n0,
  count(*) FILTER (WHERE """ + _REQUIRED + """) AS n1,
  count(*) FILTER (WHERE """ + _REQUIRED + " AND " + _BOX + """) AS n2,
  count(*) FILTER (WHERE """ + _REQUIRED + " AND " + _BOX + """ AND s BETWEEN 0 AND 86400) AS n3 FROM t)
SELECT 0 AS step, 'input' AS rule, n0 AS rows_left, 0 AS dropped FROM c
UNION ALL SELECT 1, 'required_notnull', n1, n0 - n1 FROM c
UNION ALL SELECT 2, 'coord_bbox', n2, n1 - n2 FROM c
UNION ALL SELECT 3, 'duration', n3, n2 - n3 FROM c"""

REJECTED_ROWS_SQL = "WITH " + TYPED_CTE + """,
t AS (SELECT *, """ + _DUR_SECS + """ AS s FROM typed)
SELECT ID, State, Severity, Start_Time, End_Time, Start_Lat, Start_Lng, s / 60.0 AS duration_min,
  CASE WHEN NOT (""" + _REQUIRED + """) THEN 'required_notnull'
       WHEN NOT (""" + _BOX + """) THEN 'coord_bbox' ELSE 'duration' END AS failed_rule
FROM t WHERE NOT (""" + _REQUIRED + " AND " + _BOX + " AND s BETWEEN 0 AND 86400)"

_TYPED_COLS = ("Severity",) + _TIMES + _DOUBLES
CAST_FAILURE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(r) AS n_text, count(*) FILTER (WHERE r IS NOT NULL AND t IS NULL) AS n_failed, "
    + _half_up("count(*) FILTER (WHERE r IS NOT NULL AND t IS NULL)", "count(r)", 4)
    + f" AS failed_rate FROM (SELECT {c} AS r, {_typed_expr(c).rsplit(' AS ', 1)[0]} AS t FROM accident_records)"
    for c in _TYPED_COLS
)

_ALL = ", ".join(_ORDER)
DUPLICATE_IDS_SQL = f"""SELECT ID, sum(n) AS n_rows, count(*) AS n_versions FROM
  (SELECT {_ALL}, count(*) AS n FROM accident_records GROUP BY ALL) GROUP BY ID HAVING sum(n) > 1"""

_PROFILED = (
    "Severity", "Start_Time", "Start_Lat", "Start_Lng", "City", "County", "State",
    "Temperature_F", "Humidity_pct", "Visibility_mi", "Wind_Speed_mph", "Precipitation_in",
    "Weather_Condition", "Junction", "Traffic_Signal", "Crossing",
)
TYPED_NULL_RATES_SQL = "WITH " + TYPED_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + _half_up(f"count(*) FILTER (WHERE {c} IS NULL)", "count(*)", 4) + " AS null_rate FROM typed"
    for c in _PROFILED
)

SEVERITY_COUNTS_SQL = "WITH " + TYPED_CTE + " SELECT Severity, count(*) AS n FROM typed GROUP BY Severity"
TOP_STATES_SQL = """SELECT CAST(row_number() OVER (ORDER BY n DESC, State) AS INTEGER) AS rank, State, n FROM
  (SELECT State, count(*) AS n FROM accident_records GROUP BY State) ORDER BY n DESC, State LIMIT 10"""
DATE_RANGE_SQL = ("WITH " + TYPED_CTE + " SELECT count(*) AS n_rows, 46 AS n_cols, min(Start_Time) AS date_min, "
                  "max(Start_Time) AS date_max FROM typed")
STATE_ROW_SHARES_SQL = ("SELECT State, count(*) AS n_rows, "
                        + _half_up("count(*)", "(SELECT count(*) FROM accident_records)", 4)
                        + " AS share FROM accident_records GROUP BY State")
WEATHER_GROUP_COUNTS_SQL = ("WITH " + CLEAN_CTE + " SELECT weather_group, count(*) AS n FROM clean "
                            "GROUP BY weather_group ORDER BY n DESC, weather_group")
WEATHER_CONDITION_GROUPS_SQL = ("SELECT Weather_Condition, " + _WEATHER + " AS weather_group, count(*) AS n_rows "
                                "FROM accident_records GROUP BY Weather_Condition")
MEAN_SEVERITY_BY_STATE_SQL = ("WITH " + CLEAN_CTE + " SELECT State, count(*) AS n, avg(Severity) AS mean_severity "
                              "FROM clean GROUP BY State")
BASE_HIGH_RISK_RATE_SQL = ("WITH " + FEATURE_CTE + " SELECT count(*) AS n_accidents, sum(high_risk) AS n_high_risk, "
                           + _half_up("sum(high_risk)", "count(*)", 4) + " AS high_risk_rate FROM features")


def _risk_cols() -> str:
    return ("count(*) AS n_accidents, " + _half_up("sum(high_risk)", "count(*)", 4) + " AS high_risk_rate, "
            + _half_up("sum(CAST(round(duration_min * 60) AS BIGINT))", "60 * count(*)", 1) + " AS avg_duration_min")


def risk_by_sql(dim: str) -> str:
    """Risk report for one dimension of the feature rows."""
    order = "n_accidents DESC, weather_group" if dim == "weather_group" else dim
    return f"WITH {FEATURE_CTE} SELECT {dim}, {_risk_cols()} FROM features GROUP BY {dim} ORDER BY {order}"


RISK_REPORTS_SQL = "WITH " + FEATURE_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, {_risk_cols()} FROM features GROUP BY {d}"
    for d in ("hour", "day_of_week", "month", "year", "weather_group")
)


def _contrast_sql(flags) -> str:
    parts = []
    for f in flags:
        parts.append(
            f"SELECT '{f}' AS flag, count(*) FILTER (WHERE {f} = 1) AS n_with_flag, "
            + _half_up(f"count(*) FILTER (WHERE {f} = 1 AND high_risk = 1)", f"count(*) FILTER (WHERE {f} = 1)", 4)
            + " AS high_risk_with_flag, "
            + _half_up(f"count(*) FILTER (WHERE {f} = 0 AND high_risk = 1)", f"count(*) FILTER (WHERE {f} = 0)", 4)
            + " AS high_risk_without_flag FROM features"
        )
    return ("WITH " + FEATURE_CTE + " SELECT * FROM (" + "\nUNION ALL\n".join(parts)
            + ") WHERE n_with_flag > 0 ORDER BY n_with_flag DESC, flag")


ROAD_FLAG_CONTRAST_SQL = _contrast_sql(_FLAGS)
TIME_FLAG_CONTRAST_SQL = _contrast_sql(("is_weekend", "is_rush_hour", "is_night", "precip_missing"))

CLASS_WEIGHTS_SQL = "WITH " + FEATURE_CTE + """,
per AS (SELECT 'severity' AS task, Severity AS class, count(*) AS n FROM features GROUP BY Severity
        UNION ALL SELECT 'high_risk', high_risk, count(*) FROM features GROUP BY high_risk)
SELECT task, CAST(class AS INTEGER) AS class, n,
  sum(n) OVER (PARTITION BY task) / (count(*) OVER (PARTITION BY task) * n) AS weight FROM per"""

# ------------------------------------------------------------------ geometry

_RINGS_CTE = """rings AS (
  SELECT g.key, r.ring_no, r.ring FROM polys g,
    LATERAL (SELECT generate_subscripts(rs, 1) AS ring_no, unnest(rs) AS ring
             FROM (SELECT regexp_extract_all(g.wkt, '\\(([^()]+)\\)', 1) AS rs)) r),
verts AS (
  SELECT key, ring_no, v.i, CAST(split_part(trim(v.txt), ' ', 1) AS DOUBLE) AS x,
         CAST(split_part(trim(regexp_replace(trim(v.txt), '\\s+', ' ', 'g')), ' ', 2) AS DOUBLE) AS y
  FROM rings, LATERAL (SELECT generate_subscripts(p, 1) AS i, unnest(p) AS txt
                       FROM (SELECT string_split(ring, ',') AS p)) v),
edges AS (
  SELECT key, x AS x1, y AS y1, lead(x) OVER w AS x2, lead(y) OVER w AS y2
  FROM verts WINDOW w AS (PARTITION BY key, ring_no ORDER BY i)),
e AS (SELECT * FROM edges WHERE x2 IS NOT NULL AND NOT (x1 = x2 AND y1 = y2)),
bbox AS (SELECT key, min(least(x1, x2)) AS x0, max(greatest(x1, x2)) AS x1,
                min(least(y1, y2)) AS y0, max(greatest(y1, y2)) AS y1 FROM e GROUP BY key)"""

_POINTS_CTE = """pts AS (SELECT row_number() OVER () AS rid, ID, Severity, State, Start_Time, weather_group,
                         Start_Lat AS py, Start_Lng AS px FROM clean)"""

_CONTAIN_CTE = """cand AS (SELECT p.rid, b.key FROM pts p JOIN bbox b
                      ON p.px BETWEEN b.x0 AND b.x1 AND p.py BETWEEN b.y0 AND b.y1),
tested AS (
  SELECT c.rid, c.key,
    bool_or((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1) = 0
            AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
    count(*) FILTER (WHERE (e.y1 > p.py) <> (e.y2 > p.py)
            AND e.x1 + (p.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > p.px) AS crossings
  FROM cand c JOIN pts p USING (rid) JOIN e ON e.key = c.key GROUP BY c.rid, c.key),
inside AS (SELECT rid, key FROM tested WHERE NOT on_edge AND crossings % 2 = 1)"""

_COUNTY_POLYS = "polys AS (SELECT STATEFP || COUNTYFP AS key, wkt FROM county_shapes)"
_ATTRS = """attrs AS (SELECT c.STATEFP || c.COUNTYFP AS geoid, c.STATEFP AS state_fp, c.NAME AS county_name,
                     s.STUSPS AS poly_state FROM county_shapes c JOIN state_shapes s ON s.STATEFP = c.STATEFP)"""

PAIRS_CTE = (CLEAN_CTE + ",\n" + _COUNTY_POLYS + ",\n" + _RINGS_CTE + ",\n" + _POINTS_CTE + ",\n" + _CONTAIN_CTE
             + ",\n" + _ATTRS + """,
pairs AS (SELECT p.ID, p.Severity, CAST(p.Severity >= 3 AS INTEGER) AS high_risk, p.State, a.geoid, a.state_fp,
                 a.county_name, a.poly_state, p.Start_Time, p.weather_group, p.py AS Start_Lat, p.px AS Start_Lng
          FROM inside i JOIN pts p USING (rid) JOIN attrs a ON a.geoid = i.key)""")

COUNTY_PAIRS_SQL = ("WITH " + PAIRS_CTE + " SELECT ID, Severity, high_risk, State, geoid, state_fp, county_name, "
                    "poly_state FROM pairs")
_RISK = ("count(*) AS n_accidents, " + _half_up("sum(high_risk)", "count(*)", 4) + " AS high_risk_rate, "
         + _half_up("sum(Severity)", "count(*)", 3) + " AS avg_severity")
COUNTY_RISK_SQL = ("WITH " + PAIRS_CTE + " SELECT geoid, poly_state, county_name, " + _RISK
                   + " FROM pairs GROUP BY geoid, poly_state, county_name")
COUNTY_RISK_BY_YEAR_SQL = ("WITH " + PAIRS_CTE + " SELECT geoid, CAST(year(Start_Time) AS INTEGER) AS year, "
                           "poly_state, county_name, " + _RISK + " FROM pairs GROUP BY ALL")
STATE_LABEL_MISMATCH_SQL = ("WITH " + PAIRS_CTE + " SELECT State AS labeled_state, poly_state, count(*) AS count "
                            "FROM pairs WHERE State IS NOT NULL AND State <> poly_state GROUP BY ALL "
                            "ORDER BY count DESC, labeled_state, poly_state")
MISLABELLED_ROWS_SQL = ("WITH " + PAIRS_CTE + " SELECT ID, State AS labeled_state, poly_state, geoid, Start_Lat, "
                        "Start_Lng FROM pairs WHERE State IS NOT NULL AND State <> poly_state")
JOIN_COVERAGE_SQL = ("WITH " + PAIRS_CTE + " SELECT (SELECT count(*) FROM pts) AS n_points, "
                     "(SELECT count(*) FROM inside) AS n_pairs, (SELECT count(DISTINCT rid) FROM inside) AS n_matched, "
                     "(SELECT count(*) FROM pts WHERE rid NOT IN (SELECT rid FROM inside)) AS n_unmatched")
UNMATCHED_SQL = ("WITH " + PAIRS_CTE + " SELECT ID, State, py AS Start_Lat, px AS Start_Lng FROM pts "
                 "WHERE rid NOT IN (SELECT rid FROM inside)")
COUNTY_MISLABEL_RATES_SQL = (
    "WITH " + PAIRS_CTE + " SELECT geoid, poly_state, count(*) AS n_accidents, "
    "count(*) FILTER (WHERE State IS NOT NULL AND State <> poly_state) AS n_mislabelled, "
    + _half_up("count(*) FILTER (WHERE State IS NOT NULL AND State <> poly_state)", "count(*)", 4)
    + " AS mislabel_rate FROM pairs GROUP BY geoid, poly_state")
STATE_RISK_SQL = ("WITH " + PAIRS_CTE + " SELECT poly_state, count(*) AS n_accidents, count(DISTINCT geoid) AS n_counties, "
                  + _half_up("sum(high_risk)", "count(*)", 4) + " AS high_risk_rate, "
                  + _half_up("sum(Severity)", "count(*)", 3) + " AS avg_severity FROM pairs GROUP BY poly_state")
COMPLETE_COUNTY_METRICS_SQL = (
    "WITH " + PAIRS_CTE + ", risk AS (SELECT geoid, " + _RISK + " FROM pairs GROUP BY geoid) "
    "SELECT a.geoid, a.county_name, a.poly_state, coalesce(r.n_accidents, 0) AS n_accidents, "
    "CASE WHEN coalesce(r.n_accidents, 0) >= 50 THEN r.high_risk_rate END AS high_risk_rate, r.avg_severity "
    "FROM attrs a LEFT JOIN risk r USING (geoid)")

BOUNDARY_GEOMETRY_SQL = """WITH polys AS (SELECT STATEFP || COUNTYFP AS key, wkt FROM county_shapes),
""" + _RINGS_CTE.split(",\nedges AS")[0] + """,
ringstat AS (SELECT key, ring_no, count(*) AS nv,
  bool_and(TRUE) AS ok, first(x ORDER BY i) = last(x ORDER BY i) AND first(y ORDER BY i) = last(y ORDER BY i) AS closed
  FROM verts GROUP BY key, ring_no)
SELECT p.key AS geoid, upper(regexp_extract(p.wkt, '^\\s*([A-Za-z]+)', 1)) AS geometry_type,
  CAST(CASE WHEN upper(regexp_extract(p.wkt, '^\\s*([A-Za-z]+)', 1)) = 'MULTIPOLYGON'
       THEN len(regexp_extract_all(p.wkt, '\\(\\s*\\([^()]*\\)(?:\\s*,\\s*\\([^()]*\\))*\\s*\\)')) ELSE 1 END AS INTEGER) AS n_parts,
  CAST((SELECT count(*) FROM ringstat r WHERE r.key = p.key) AS INTEGER) AS n_rings,
  CAST((SELECT sum(nv) FROM ringstat r WHERE r.key = p.key) AS INTEGER) AS n_vertices,
  (SELECT min(x) FROM verts v WHERE v.key = p.key) AS min_x, (SELECT min(y) FROM verts v WHERE v.key = p.key) AS min_y,
  (SELECT max(x) FROM verts v WHERE v.key = p.key) AS max_x, (SELECT max(y) FROM verts v WHERE v.key = p.key) AS max_y,
  (SELECT bool_and(closed) FROM ringstat r WHERE r.key = p.key) AS rings_closed
FROM polys p"""

COUNTY_WEATHER_RISK_SQL = ("WITH " + PAIRS_CTE + " SELECT geoid, poly_state, county_name, weather_group, " + _RISK
                           + " FROM pairs GROUP BY ALL")
GRID_HOTSPOTS_SQL = ("WITH " + CLEAN_CTE + ", g AS (SELECT CAST(floor(Start_Lng / 0.1) AS BIGINT) AS cell_x, "
                     "CAST(floor(Start_Lat / 0.1) AS BIGINT) AS cell_y, CAST(Severity >= 3 AS INTEGER) AS high_risk FROM clean) "
                     "SELECT cell_x, cell_y, cell_x * 0.1 AS min_lng, cell_y * 0.1 AS min_lat, count(*) AS n_accidents, "
                     + _half_up("sum(high_risk)", "count(*)", 4) + " AS high_risk_rate FROM g GROUP BY cell_x, cell_y")

STATE_PAIRS_SQL = (
    "WITH " + CLEAN_CTE + ",\npolys AS (SELECT STUSPS AS key, wkt FROM state_shapes),\n" + _RINGS_CTE + ",\n"
    + _POINTS_CTE + ",\n" + _CONTAIN_CTE
    + "\nSELECT p.ID, p.State, i.key AS poly_state, p.State = i.key AS label_matches FROM inside i JOIN pts p USING (rid)"
)
STATE_LABEL_CORRECTION_SQL = (
    "WITH " + PAIRS_CTE + """,
per AS (SELECT rid, count(*) AS n, min(key) AS only_key FROM inside GROUP BY rid)
SELECT p.ID, p.State, CAST(coalesce(per.n, 0) AS INTEGER) AS n_polygons,
  CASE WHEN per.n = 1 THEN a.poly_state ELSE p.State END AS corrected_state,
  (CASE WHEN per.n = 1 THEN a.poly_state ELSE p.State END) IS DISTINCT FROM p.State AS changed
FROM pts p LEFT JOIN per USING (rid) LEFT JOIN attrs a ON a.geoid = per.only_key""")


BUSIEST_STATE_SQL = ("(SELECT State FROM accident_records WHERE State IS NOT NULL GROUP BY State "
                     "ORDER BY count(*) DESC, State LIMIT 1)")


def one_state_report_sql(state: str | None = None) -> str:
    """County report for rows labelled ``state`` (default: the busiest label) from the typed
    (uncleaned) rows."""
    label = BUSIEST_STATE_SQL if state is None else "'" + state.replace("'", "''") + "'"
    labelled = (
        TYPED_CTE + ",\nclean AS (SELECT *, NULL AS weather_group FROM typed WHERE State = " + label
        + " AND Start_Lat IS NOT NULL AND Start_Lng IS NOT NULL)"
    )
    return (
        "WITH " + labelled + ",\n" + _COUNTY_POLYS + ",\n" + _RINGS_CTE + ",\n" + _POINTS_CTE + ",\n"
        + _CONTAIN_CTE + ",\n" + _ATTRS
        + "\nSELECT a.geoid, a.county_name AS county, count(*) AS n_accidents, "
        + _half_up("count(*) FILTER (WHERE p.Severity >= 3)", "count(*)", 4) + " AS high_risk_rate"
        + "\nFROM inside i JOIN pts p USING (rid) JOIN attrs a ON a.geoid = i.key"
        + "\nWHERE a.state_fp IN (SELECT STATEFP FROM state_shapes WHERE STUSPS = " + label + ")"
        + "\nGROUP BY a.geoid, a.county_name ORDER BY n_accidents DESC, a.geoid"
    )


ONE_STATE_REPORT_SQL = one_state_report_sql()

DAILY_RISK_SQL = ("WITH " + CLEAN_CTE + " SELECT CAST(Start_Time AS DATE) AS day, count(*) AS n_accidents, "
                  + _half_up("count(*) FILTER (WHERE Severity >= 3)", "count(*)", 4) + " AS high_risk_rate, "
                  + _half_up("sum(CAST(round(duration_min * 60) AS BIGINT))", "60 * count(*)", 1)
                  + " AS avg_duration_min FROM clean GROUP BY ALL ORDER BY day")
