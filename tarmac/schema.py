"""Field lists and declared schemas of the landed flight tables."""

from pyspark.sql import types as T

# Landing columns carried by every line of both layouts.
LANDING_COLUMNS = ("delivery_id", "source_file", "line_number")

# The 29 on-time fields in the order of the current export layout.
FIELDS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay",
    "SecurityDelay", "LateAircraftDelay",
)

# The same fields in the order of the older export layout.
LEGACY_FIELDS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "UniqueCarrier", "FlightNum",
    "TailNum", "Origin", "Dest", "CRSDepTime", "DepTime", "DepDelay", "TaxiOut",
    "CRSArrTime", "ArrTime", "ArrDelay", "TaxiIn", "CRSElapsedTime",
    "ActualElapsedTime", "AirTime", "Distance", "Cancelled", "CancellationCode",
    "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay",
)

# Fields that stay text in the typed table; the other 24 become int.
TEXT_FIELDS = ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode")
INT_FIELDS = tuple(f for f in FIELDS if f not in TEXT_FIELDS)

# Fields the older export already stored as int.
LEGACY_INT_FIELDS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime",
    "FlightNum", "Cancelled", "Diverted",
)

# Fields unknown at take-off; they would leak the arrival delay into a model.
LEAKING_FIELDS = (
    "ArrTime", "ActualElapsedTime", "TaxiIn", "AirTime", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay",
)

# The sender's missing-value token, matched exactly.
MISSING_TOKEN = "NA"


def _landing_fields():
    return [
        T.StructField("delivery_id", T.LongType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_number", T.LongType(), False),
    ]


CURRENT_SCHEMA = T.StructType(
    _landing_fields() + [T.StructField(f, T.StringType(), True) for f in FIELDS]
)

LEGACY_SCHEMA = T.StructType(
    _landing_fields()
    + [
        T.StructField(f, T.IntegerType() if f in LEGACY_INT_FIELDS else T.StringType(), True)
        for f in LEGACY_FIELDS
    ]
)

LANDED_FILES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType(), False),
    T.StructField("source_file", T.StringType(), False),
    T.StructField("layout", T.StringType(), False),
    T.StructField("data_year", T.IntegerType(), False),
    T.StructField("delivered_at", T.TimestampNTZType(), False),
    T.StructField("declared_lines", T.LongType(), False),
])

CARRIERS_SCHEMA = T.StructType([
    T.StructField("code", T.StringType(), False),
    T.StructField("description", T.StringType(), True),
])

TYPED_SCHEMA = T.StructType(
    _landing_fields()
    + [
        T.StructField(f, T.StringType() if f in TEXT_FIELDS else T.IntegerType(), True)
        for f in FIELDS
    ]
)
