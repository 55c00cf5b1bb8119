"""Schemas and key definitions of the weather tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The five columns that identify one hourly reading.
READING_KEY = ["wsid", "year", "month", "day", "hour"]
DAY_KEY = ["wsid", "year", "month", "day"]
MONTH_KEY = ["wsid", "year", "month"]
YEAR_KEY = ["wsid", "year"]

# Reading columns in table order, with their types.
READING_FIELDS = [
    ("wsid", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("hour", T.IntegerType()),
    ("temperature", T.DoubleType()),
    ("dewpoint", T.DoubleType()),
    ("pressure", T.DoubleType()),
    ("wind_direction", T.IntegerType()),
    ("wind_speed", T.DoubleType()),
    ("sky_condition", T.IntegerType()),
    ("sky_condition_text", T.StringType()),
    ("one_hour_precip", T.DoubleType()),
    ("six_hour_precip", T.DoubleType()),
]
READING_COLUMNS = [name for name, _ in READING_FIELDS]
READING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in READING_FIELDS])

# The stored hourly table adds the arrival position ``seq`` (larger = arrived later).
HOURLY_SCHEMA = T.StructType(READING_SCHEMA.fields + [T.StructField("seq", T.LongType())])

# Message field names (camelCase) for each reading column.
MESSAGE_NAMES = {
    "wsid": "wsid",
    "year": "year",
    "month": "month",
    "day": "day",
    "hour": "hour",
    "temperature": "temperature",
    "dewpoint": "dewpoint",
    "pressure": "pressure",
    "wind_direction": "windDirection",
    "wind_speed": "windSpeed",
    "sky_condition": "skyCondition",
    "sky_condition_text": "skyConditionText",
    "one_hour_precip": "oneHourPrecip",
    "six_hour_precip": "sixHourPrecip",
}

FEED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
# Order of arrival of feed messages.
FEED_ORDER = ["timestamp", "partition", "offset"]

ARCHIVE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

STATION_FIELDS = [
    ("id", T.StringType()),
    ("name", T.StringType()),
    ("country_code", T.StringType()),
    ("state_code", T.StringType()),
    ("call_sign", T.StringType()),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
    ("elevation", T.DoubleType()),
]
STATION_COLUMNS = [name for name, _ in STATION_FIELDS]
STATION_SCHEMA = T.StructType([T.StructField(n, t) for n, t in STATION_FIELDS])

SKY_CODE_SCHEMA = T.StructType(
    [T.StructField("code", T.IntegerType()), T.StructField("condition", T.StringType())]
)

DAILY_TEMPERATURE_COLUMNS = DAY_KEY + ["high", "low", "mean", "variance", "stdev"]
MONTHLY_TEMPERATURE_COLUMNS = MONTH_KEY + ["high", "low"]
ANNUAL_PRECIPITATION_COLUMNS = YEAR_KEY + ["precipitation"]

DAILY_TEMPERATURE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c == "wsid" else T.IntegerType()) for c in DAY_KEY]
    + [T.StructField(c, T.DoubleType()) for c in ["high", "low", "mean", "variance", "stdev"]]
)
MONTHLY_TEMPERATURE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c == "wsid" else T.IntegerType()) for c in MONTH_KEY]
    + [T.StructField(c, T.DoubleType()) for c in ["high", "low"]]
)
ANNUAL_PRECIPITATION_SCHEMA = T.StructType(
    [
        T.StructField("wsid", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("precipitation", T.DoubleType()),
    ]
)
DAILY_PRECIPITATION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c == "wsid" else T.IntegerType()) for c in DAY_KEY]
    + [T.StructField("precip_tenths", T.LongType()), T.StructField("precipitation", T.DoubleType())]
)
