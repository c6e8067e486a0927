"""Column names, types and cleaning constants of the incident tables.

The accident feeds deliver 49 columns per incident report. Names here are the
snake-case form used everywhere in the library; ``RAW_HEADERS`` holds the
header names of the raw CSV extracts, from which the snake-case names follow
by :func:`normalize_name`.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Raw CSV header names, in the order the accident table stores its columns.
RAW_HEADERS = [
    "ID", "Source", "TMC", "Severity", "Start_Time", "End_Time",
    "Start_Lat", "Start_Lng", "End_Lat", "End_Lng", "Distance(mi)",
    "Description", "Number", "Street", "Side", "City", "County", "State",
    "Zipcode", "Country", "Timezone", "Airport_Code", "Weather_Timestamp",
    "Temperature(F)", "Wind_Chill(F)", "Humidity(%)", "Pressure(in)",
    "Visibility(mi)", "Wind_Direction", "Wind_Speed(mph)", "Precipitation(in)",
    "Weather_Condition", "Amenity", "Bump", "Crossing", "Give_Way", "Junction",
    "No_Exit", "Railway", "Roundabout", "Station", "Stop", "Traffic_Calming",
    "Traffic_Signal", "Turning_Loop", "Sunrise_Sunset", "Civil_Twilight",
    "Nautical_Twilight", "Astronomical_Twilight",
]

# Unit suffixes of raw headers and their snake-case replacements.
UNIT_SUFFIXES = {"(mi)": "_mi", "(F)": "_f", "(%)": "_pct", "(in)": "_in", "(mph)": "_mph"}


def normalize_name(raw: str) -> str:
    """Snake-case name of a raw header: ``Distance(mi)`` becomes ``distance_mi``."""
    name = raw.strip()
    for suffix, replacement in UNIT_SUFFIXES.items():
        if name.endswith(suffix):
            name = name[: -len(suffix)] + replacement
    name = re.sub(r"[^0-9A-Za-z_]", "_", name)
    return name.lower()


RAW_COLUMNS = [normalize_name(h) for h in RAW_HEADERS]
HEADER_OF = dict(zip(RAW_COLUMNS, RAW_HEADERS))

TIME_COLUMNS = ["start_time", "end_time", "weather_timestamp"]
POSITION_COLUMNS = ["start_lat", "start_lng", "end_lat", "end_lng"]
WEATHER_NUMERIC = [
    "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in",
    "visibility_mi", "wind_speed_mph", "precipitation_in",
]
WEATHER_TEXT = ["wind_direction", "weather_condition"]
# The nine weather fields in table order.
WEATHER_FIELDS = [
    "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in", "visibility_mi",
    "wind_direction", "wind_speed_mph", "precipitation_in", "weather_condition",
]
ROAD_FLAGS = [
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal", "turning_loop",
]
LIGHT_COLUMNS = ["sunrise_sunset", "civil_twilight", "nautical_twilight", "astronomical_twilight"]
DOUBLE_COLUMNS = ["tmc", *POSITION_COLUMNS, "distance_mi", "number", *WEATHER_NUMERIC]


def _type_of(column: str) -> T.DataType:
    if column == "severity":
        return T.IntegerType()
    if column in TIME_COLUMNS:
        return T.TimestampNTZType()
    if column in DOUBLE_COLUMNS:
        return T.DoubleType()
    if column in ROAD_FLAGS:
        return T.BooleanType()
    return T.StringType()


ACCIDENT_SCHEMA = T.StructType([T.StructField(c, _type_of(c), True) for c in RAW_COLUMNS])

END_POSITION = ["end_lat", "end_lng"]
CLEAN_COLUMNS = [c for c in RAW_COLUMNS if c not in END_POSITION]
CLEAN_SCHEMA = T.StructType([f for f in ACCIDENT_SCHEMA.fields if f.name in CLEAN_COLUMNS])

WEATHER_OBS_SCHEMA = T.StructType(
    [T.StructField("airport_code", T.StringType()), T.StructField("obs_time", T.TimestampNTZType())]
    + [T.StructField(c, _type_of(c)) for c in WEATHER_FIELDS]
)

AIRPORT_SCHEMA = T.StructType([
    T.StructField("airport_code", T.StringType()),
    T.StructField("airport_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("elevation_ft", T.IntegerType()),
])

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "accidents": ACCIDENT_SCHEMA,
    "weather_obs": WEATHER_OBS_SCHEMA,
    "airports": AIRPORT_SCHEMA,
    "accident_csv_lines": CSV_LINE_SCHEMA,
}

# Fill values of the cleaning step. The two means and the category modes are
# the figures of the full national extract, kept fixed so that every run and
# every partial load fills the same way.
ZERO_FILLED = ["humidity_pct", "precipitation_in", "wind_chill_f", "wind_speed_mph", "visibility_mi"]
MEAN_FILLS = {"temperature_f": 62.35, "pressure_in": 29.83}
MODE_FILLS = {
    "sunrise_sunset": "Day",
    "civil_twilight": "Day",
    "astronomical_twilight": "Day",
    "wind_direction": "Calm",
    "weather_condition": "Cloudy",
}
DEFAULT_FILLS = {"tmc": 201.0, "description": "Accident"}

# Columns filled with the most frequent value of the same state.
STATE_MODE_COLUMNS = ["city", "timezone", "zipcode", "airport_code", "number"]
# Round street numbers that the feeds over-report; they are never used as a
# state's fill value.
EXCLUDED_STREET_NUMBERS = [7000.0, 4791.0, 700.0, 1325.0, 2301.0, 6102.0, 6402.0, 6600.0, 274.0, 1938.0]

# Start hours, inclusive, at which a missing nautical twilight is taken as day.
DAY_HOURS = (7, 17)

# Category inputs of the severity model, in feature order.
MODEL_CATEGORIES = ["source", "side", "wind_direction", "weather_condition", "sunrise_sunset", "state", "timezone"]
MODEL_FLOAT_MEASURES = ["distance_mi", "temperature_f", "humidity_pct", "pressure_in", "visibility_mi"]
MODEL_CALENDAR = ["hours", "month", "year", "day_of_week", "day_of_month"]
