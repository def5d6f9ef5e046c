"""Column names and Spark schemas of the ticket tables.

Only this module, the sources and the report plans know the ticket columns;
the generic operators take column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns of one ticket record, in export order.
TICKET_COLUMNS: tuple[str, ...] = (
    "summons_number",
    "plate_id",
    "registration_state",
    "issue_date",
    "violation_code",
    "vehicle_body_type",
    "vehicle_make",
    "violation_precinct",
    "issuer_precinct",
    "violation_time",
)

KEY = "summons_number"

# Every column except the key, in the order that breaks ties between copies.
PAYLOAD_COLUMNS: tuple[str, ...] = TICKET_COLUMNS[1:]

TEXT_COLUMNS: tuple[str, ...] = (
    "plate_id",
    "registration_state",
    "vehicle_body_type",
    "vehicle_make",
    "violation_time",
)

INT_COLUMNS: tuple[str, ...] = ("violation_code", "violation_precinct", "issuer_precinct")

TICKET_SCHEMA = T.StructType(
    [
        T.StructField("summons_number", T.LongType()),
        T.StructField("plate_id", T.StringType()),
        T.StructField("registration_state", T.StringType()),
        T.StructField("issue_date", T.DateType()),
        T.StructField("violation_code", T.IntegerType()),
        T.StructField("vehicle_body_type", T.StringType()),
        T.StructField("vehicle_make", T.StringType()),
        T.StructField("violation_precinct", T.IntegerType()),
        T.StructField("issuer_precinct", T.IntegerType()),
        T.StructField("violation_time", T.StringType()),
    ]
)

FILE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Lines of deliveries that arrive in several stored files.
LINE_ARRIVAL_SCHEMA = T.StructType(
    [*FILE_LINE_SCHEMA.fields, T.StructField("stored_file", T.StringType()), T.StructField("stored_at", T.TimestampType())]
)

FINE_SCHEDULE_SCHEMA = T.StructType(
    [
        T.StructField("violation_code", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("fine_central_zone", T.IntegerType()),
        T.StructField("fine_other_areas", T.IntegerType()),
    ]
)

# Where a parsed ticket line came from; together these identify a delivered line.
LINE_ORIGIN_COLUMNS: tuple[str, ...] = ("file_name", "line_number", "received_at")

# The year the reports study.
TARGET_YEAR = 2017

# Registration state the ticket system exports for "unknown".
STATE_SENTINEL = "99"

# Precinct code that is erroneous and left out of precinct rankings.
ERRONEOUS_PRECINCT = 0

# Plate text the ticket system exports when the plate is unknown.
PLACEHOLDER_PLATES: tuple[str, ...] = ("BLANKPLATE",)
