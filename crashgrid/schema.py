"""Column lists, thresholds and lookup values shared by the operators.

The raw incident table has 46 text columns. Ingestion types 16 of them: one integer, three
timestamps and twelve doubles; the rest pass through as text.
"""

from __future__ import annotations

# All raw columns, in delivery order.
RAW_COLUMNS = (
    "ID", "Source", "Severity", "Start_Time", "End_Time", "Start_Lat", "Start_Lng",
    "End_Lat", "End_Lng", "Distance_mi", "Description", "Street", "City", "County", "State",
    "Zipcode", "Country", "Timezone", "Airport_Code", "Weather_Timestamp", "Temperature_F",
    "Wind_Chill_F", "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Direction",
    "Wind_Speed_mph", "Precipitation_in", "Weather_Condition", "Amenity", "Bump", "Crossing",
    "Give_Way", "Junction", "No_Exit", "Railway", "Roundabout", "Station", "Stop",
    "Traffic_Calming", "Traffic_Signal", "Turning_Loop", "Sunrise_Sunset", "Civil_Twilight",
    "Nautical_Twilight", "Astronomical_Twilight",
)

INT_COLUMNS = ("Severity",)
TIMESTAMP_COLUMNS = ("Start_Time", "End_Time", "Weather_Timestamp")
DOUBLE_COLUMNS = (
    "Start_Lat", "Start_Lng", "End_Lat", "End_Lng", "Distance_mi", "Temperature_F",
    "Wind_Chill_F", "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Speed_mph",
    "Precipitation_in",
)
TYPED_COLUMNS = INT_COLUMNS + TIMESTAMP_COLUMNS + DOUBLE_COLUMNS

# Columns whose null rate the profile reports.
PROFILED_COLUMNS = (
    "Severity", "Start_Time", "Start_Lat", "Start_Lng", "City", "County", "State",
    "Temperature_F", "Humidity_pct", "Visibility_mi", "Wind_Speed_mph", "Precipitation_in",
    "Weather_Condition", "Junction", "Traffic_Signal", "Crossing",
)

# The 13 road-feature flags, delivered as True/False text.
ROAD_FLAGS = (
    "Amenity", "Bump", "Crossing", "Give_Way", "Junction", "No_Exit", "Railway",
    "Roundabout", "Station", "Stop", "Traffic_Calming", "Traffic_Signal", "Turning_Loop",
)

# Time and weather indicators that the flag contrast can also be applied to.
TIME_FLAGS = ("is_weekend", "is_rush_hour", "is_night", "precip_missing")

REQUIRED_COLUMNS = ("Severity", "Start_Time", "End_Time", "Start_Lat", "Start_Lng")

# Coordinate box of plausible incident locations, ends included.
LAT_RANGE = (17.5, 72.0)
LNG_RANGE = (-180.0, -65.0)

# Plausible incident duration in minutes, ends included.
DURATION_RANGE_MIN = (0.0, 1440.0)

# Weather categoriser: the first label whose pattern occurs in the lower-cased text wins;
# null text is Unknown and text matching nothing is Other.
WEATHER_RULES = (
    ("Thunderstorm", ("thunder", "t-storm")),
    ("Snow_Ice", ("snow", "sleet", "wintry", "ice", "hail", "freezing")),
    ("Rain", ("rain", "drizzle", "shower", "precip")),
    ("Fog_Low_Vis", ("fog", "mist", "haze", "smoke")),
    ("Windy_Dust", ("windy", "dust", "sand", "squall", "tornado")),
    ("Clear", ("fair", "clear")),
    ("Cloudy", ("cloud", "overcast")),
)
WEATHER_UNKNOWN = "Unknown"
WEATHER_OTHER = "Other"

WEEKEND_DAYS = (1, 7)  # Sunday = 1, Saturday = 7
RUSH_HOURS = (7, 8, 9, 16, 17, 18)
HIGH_RISK_SEVERITY = 3

# The 37 feature-layer columns, in order.
FEATURE_COLUMNS = (
    "ID", "Severity", "high_risk", "hour", "day_of_week", "month", "year", "is_weekend",
    "is_rush_hour", "is_night", "duration_min", "Distance_mi", "Temperature_F",
    "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Speed_mph", "Precipitation_in",
    "weather_group", "precip_missing",
) + ROAD_FLAGS + ("Start_Lat", "Start_Lng", "County", "State")

# Map colour ramp for classes 0..6, then the colour for regions without data.
MAP_PALETTE = ("#cde2fb", "#9ec5f4", "#6da7ec", "#3987e5", "#256abf", "#184f95", "#0d366b")
NO_DATA_COLOUR = "#e1e0d9"
MAP_CLASSES = 7
MIN_RATED_COUNT = 50
SIMPLIFY_TOLERANCE = 0.01
