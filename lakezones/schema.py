"""Column layouts of the datasets the lake carries."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 fields of a delay report, in file order, with their types.
FLIGHT_FIELDS: list[tuple[str, str]] = [
    ("FL_DATE", "date"),
    ("OP_CARRIER", "string"),
    ("OP_CARRIER_FL_NUM", "int"),
    ("ORIGIN", "string"),
    ("DEST", "string"),
    ("CRS_DEP_TIME", "int"),
    ("DEP_TIME", "double"),
    ("DEP_DELAY", "double"),
    ("TAXI_OUT", "double"),
    ("WHEELS_OFF", "double"),
    ("WHEELS_ON", "double"),
    ("TAXI_IN", "double"),
    ("CRS_ARR_TIME", "int"),
    ("ARR_TIME", "double"),
    ("ARR_DELAY", "double"),
    ("CANCELLED", "double"),
    ("CANCELLATION_CODE", "string"),
    ("DIVERTED", "double"),
    ("CRS_ELAPSED_TIME", "double"),
    ("ACTUAL_ELAPSED_TIME", "double"),
    ("AIR_TIME", "double"),
    ("DISTANCE", "double"),
    ("CARRIER_DELAY", "double"),
    ("WEATHER_DELAY", "double"),
    ("NAS_DELAY", "double"),
    ("SECURITY_DELAY", "double"),
    ("LATE_AIRCRAFT_DELAY", "double"),
]

# The lake adds the landed file and the load time to every report.
FLIGHT_COLUMNS: list[tuple[str, str]] = FLIGHT_FIELDS + [
    ("BATCH", "string"),
    ("LOADED_AT", "timestamp_ntz"),
]

FLIGHT_NAMES: list[str] = [name for name, _ in FLIGHT_COLUMNS]
FIELD_NAMES: list[str] = [name for name, _ in FLIGHT_FIELDS]

# A flight is identified by its date, carrier, number and origin as stored.
NATURAL_KEY: list[str] = ["FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN"]

# The five minutes-of-delay-by-cause columns.
CAUSE_COLUMNS: list[str] = [
    "CARRIER_DELAY",
    "WEATHER_DELAY",
    "NAS_DELAY",
    "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
]

ENROLLMENT_NAMES: list[str] = [
    "student_code",
    "student_name",
    "birth_date",
    "school_code",
    "school_name",
    "city",
    "grade",
    "shift",
    "school_year",
    "enrolled_on",
    "status",
    "notes",
]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string such as ``"a int, b string"``."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """The StructType of a column list, every field nullable."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in columns])


FLIGHTS_SCHEMA: T.StructType = struct(FLIGHT_COLUMNS)
ENROLLMENTS_SCHEMA: T.StructType = struct([(n, "string") for n in ENROLLMENT_NAMES])
