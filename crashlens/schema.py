"""Column names, declared types and fixed parameters of the incident data.

Everything that is a property of the incident feed (column lists, valid
ranges, default request values) lives here, so operators stay column-generic
and take their column lists as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The raw incident feed: 46 columns, as stored. Times arrive as text.
RAW_FIELDS: list[tuple[str, str]] = [
    ("ID", "string"),
    ("Source", "string"),
    ("Severity", "int"),
    ("Start_Time", "string"),
    ("End_Time", "string"),
    ("Start_Lat", "double"),
    ("Start_Lng", "double"),
    ("End_Lat", "double"),
    ("End_Lng", "double"),
    ("Distance_mi", "double"),
    ("Description", "string"),
    ("Street", "string"),
    ("City", "string"),
    ("County", "string"),
    ("State", "string"),
    ("Zipcode", "string"),
    ("Country", "string"),
    ("Timezone", "string"),
    ("Airport_Code", "string"),
    ("Weather_Timestamp", "string"),
    ("Temperature_F", "double"),
    ("Wind_Chill_F", "double"),
    ("Humidity_pct", "double"),
    ("Pressure_in", "double"),
    ("Visibility_mi", "double"),
    ("Wind_Direction", "string"),
    ("Wind_Speed_mph", "double"),
    ("Precipitation_in", "double"),
    ("Weather_Condition", "string"),
    ("Amenity", "boolean"),
    ("Bump", "boolean"),
    ("Crossing", "boolean"),
    ("Give_Way", "boolean"),
    ("Junction", "boolean"),
    ("No_Exit", "boolean"),
    ("Railway", "boolean"),
    ("Roundabout", "boolean"),
    ("Station", "boolean"),
    ("Stop", "boolean"),
    ("Traffic_Calming", "boolean"),
    ("Traffic_Signal", "boolean"),
    ("Turning_Loop", "boolean"),
    ("Sunrise_Sunset", "string"),
    ("Civil_Twilight", "string"),
    ("Nautical_Twilight", "string"),
    ("Astronomical_Twilight", "string"),
]

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}

RAW_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

TIME_COLUMNS = ["Start_Time", "End_Time"]

# Road-feature flags of the feed, in feed order.
FLAG_COLUMNS = [
    "Amenity", "Bump", "Crossing", "Give_Way", "Junction", "No_Exit", "Railway",
    "Roundabout", "Station", "Stop", "Traffic_Calming", "Traffic_Signal", "Turning_Loop",
]

# Columns the cleaning step removes: constant, mostly missing, free text or never set.
CLEAN_DROP_COLUMNS = ["Country", "End_Lat", "End_Lng", "Wind_Chill_F", "Description", "Turning_Loop"]

# Physically impossible weather readings become missing: (column, lower, upper); bounds inclusive.
OUT_OF_RANGE_BOUNDS = [
    ("Temperature_F", -80.0, 140.0),
    ("Wind_Speed_mph", None, 200.0),
    ("Visibility_mi", None, 20.0),
    ("Pressure_in", 25.0, 35.0),
]

# Six weather measurements used by the correlation report.
WEATHER_MEASURES = [
    "Visibility_mi", "Pressure_in", "Wind_Chill_F", "Precipitation_in", "Humidity_pct", "Wind_Speed_mph",
]

# Weather fields whose absence marks a row as missing weather data on the dashboard.
WEATHER_PRESENCE_FIELDS = [
    "Wind_Chill_F", "Pressure_in", "Visibility_mi", "Precipitation_in", "Weather_Condition",
]

# Columns removed before modelling: identifiers, raw times, free location text and redundant calendar parts.

# Text model features that are label-encoded, in model order.
MODEL_TEXT_COLUMNS = ["Source", "State", "Timezone", "Wind_Direction", "Weather_Condition", "Sunrise_Sunset"]

# Texts that mean a missing value in CSV files of the feed.
MISSING_MARKS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
    "None", "n/a", "nan", "null",
]

# The 37 model features, in model order (the label Severity follows them).
MODEL_FEATURES = [
    "Source", "Start_Lat", "Start_Lng", "Distance_mi", "State", "Timezone",
    "Temperature_F", "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Direction",
    "Wind_Speed_mph", "Precipitation_in", "Weather_Condition",
    "Amenity", "Bump", "Crossing", "Give_Way", "Junction", "No_Exit", "Railway",
    "Roundabout", "Station", "Stop", "Traffic_Calming", "Traffic_Signal",
    "Sunrise_Sunset", "start_year", "is_weekend", "is_rush_hour", "duration_min",
    "hour_sin", "hour_cos", "dayofweek_sin", "dayofweek_cos", "month_sin", "month_cos",
]

# Default value of every request field, used when a field is absent or null, in model order.
REQUEST_DEFAULTS: list[tuple[str, str, object]] = [
    ("Source", "string", "Source2"),
    ("Start_Lat", "double", 39.86),
    ("Start_Lng", "double", -84.05),
    ("Distance_mi", "double", 0.5),
    ("State", "string", "OH"),
    ("Timezone", "string", "US/Eastern"),
    ("Temperature_F", "double", 60.0),
    ("Humidity_pct", "double", 70.0),
    ("Pressure_in", "double", 29.9),
    ("Visibility_mi", "double", 10.0),
    ("Wind_Direction", "string", "Calm"),
    ("Wind_Speed_mph", "double", 5.0),
    ("Precipitation_in", "double", 0.0),
    ("Weather_Condition", "string", "Clear"),
    ("Amenity", "int", 0),
    ("Bump", "int", 0),
    ("Crossing", "int", 1),
    ("Give_Way", "int", 0),
    ("Junction", "int", 0),
    ("No_Exit", "int", 0),
    ("Railway", "int", 0),
    ("Roundabout", "int", 0),
    ("Station", "int", 0),
    ("Stop", "int", 0),
    ("Traffic_Calming", "int", 0),
    ("Traffic_Signal", "int", 1),
    ("Sunrise_Sunset", "string", "Day"),
    ("start_year", "int", 2023),
    ("is_weekend", "int", 0),
    ("is_rush_hour", "int", 1),
    ("duration_min", "double", 30.0),
    ("hour_sin", "double", 0.5),
    ("hour_cos", "double", 0.5),
    ("dayofweek_sin", "double", 0.5),
    ("dayofweek_cos", "double", 0.5),
    ("month_sin", "double", 0.5),
    ("month_cos", "double", 0.5),
]

# Fields of the dashboard's base table, in catalogue order.
PROFILE_FIELDS = [
    "Source", "Severity", "Start_Time", "Street", "State", "Start_Lat", "Start_Lng",
    "Distance_mi", "Timezone", "Wind_Chill_F", "Pressure_in", "Visibility_mi",
    "Wind_Direction", "Precipitation_in", "Weather_Condition", "Amenity", "Crossing", "Junction",
]

# Fields the screening step never tests: the target itself and a post-event measure.
SCREEN_EXCLUDED = ["Severity", "Distance_mi"]

# Inputs of the leakage-free binary baseline model.
BASELINE_TEXT = ["Source", "Timezone", "Wind_Direction", "Weather_Condition", "Weekday"]
BASELINE_NUMERIC = [
    "Start_Lat", "Start_Lng", "Wind_Chill_F", "Pressure_in", "Visibility_mi", "Precipitation_in", "Hour", "Month",
]
BASELINE_FLAGS = ["Amenity", "Crossing", "Junction"]

# Road flags compared in the mean-severity-by-flag report.
REPORT_ROAD_FLAGS = ["Amenity", "Crossing", "Junction", "Railway", "Station", "Stop", "Traffic_Signal"]

SEVERE_MIN = 3
SEVERITY_CLASSES = [1, 2, 3, 4]
