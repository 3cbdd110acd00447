"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Aircraft state vectors, one row per airframe per received second, in stored order.
STATE_FIELDS = [
    ("time", T.LongType()),
    ("icao24", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("velocity", T.DoubleType()),
    ("heading", T.DoubleType()),
    ("vertrate", T.DoubleType()),
    ("callsign", T.StringType()),
    ("onground", T.BooleanType()),
    ("alert", T.BooleanType()),
    ("spi", T.BooleanType()),
    ("squawk", T.StringType()),
    ("baroaltitude", T.DoubleType()),
    ("geoaltitude", T.DoubleType()),
    ("lastposupdate", T.DoubleType()),
    ("lastcontact", T.DoubleType()),
    ("hour", T.LongType()),
]
STATE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STATE_FIELDS])
STATE_COLUMNS = [n for n, _ in STATE_FIELDS]

# Taxi trip records as declared for the catalog trip table.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.LongType(), True),
        T.StructField("trip_id", T.LongType(), True),
        T.StructField("trip_distance", T.FloatType(), True),
        T.StructField("fare_amount", T.DoubleType(), True),
        T.StructField("store_and_fwd_flag", T.StringType(), True),
    ]
)

# People as declared instead of inferred: 32-bit age, then name.
PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("age", T.IntegerType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)
