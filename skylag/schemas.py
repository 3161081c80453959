"""Schema definitions for all input and output tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
LOCAL_TIME = TimestampNTZType()


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the nullable `columns`."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` from `df`, or raise `SchemaMismatch` listing all errors."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return df.select(*schema.names)


FEEDS = build_schema(feed_id=LONG, hub=STRING, base_url=STRING)

BOARD = build_schema(feed_id=LONG, request_date=DATE, arrival=BOOLEAN, cargo=BOOLEAN)

BOARD_REPLIES = build_schema(
    reply_id=LONG,
    feed_id=LONG,
    hub=STRING,
    request_date=DATE,
    arrival=BOOLEAN,
    cargo=BOOLEAN,
    fetched_at=LOCAL_TIME,
    status_code=INT,
    body=STRING,
)

BOARD_ENTRY = build_schema(
    time=STRING,
    status=STRING,
    flight=ArrayType(build_schema(no=STRING, airline=STRING)),
    origin=ArrayType(STRING),
    destination=ArrayType(STRING),
)

# The flags are read as strings because feeds send both JSON booleans and "true" or "false".
BOARD_BODY = ArrayType(
    build_schema(date=STRING, arrival=STRING, cargo=STRING, list=ArrayType(BOARD_ENTRY))
)

_LEG = build_schema(
    flight_num=STRING,
    origin=STRING,
    destination=STRING,
    airline=STRING,
    arrival=BOOLEAN,
    cargo=BOOLEAN,
)
MOVEMENTS = build_schema(
    build_schema(scheduled_time=LOCAL_TIME, actual_time=LOCAL_TIME), _LEG
)
ARRIVALS = build_schema(
    build_schema(scheduled_arrival=LOCAL_TIME, actual_arrival=LOCAL_TIME), _LEG
)
DEPARTURES = build_schema(
    build_schema(scheduled_departure=LOCAL_TIME, actual_departure=LOCAL_TIME), _LEG
)

LINKED_DEPARTURES = build_schema(
    select_fields(
        DEPARTURES, *(name for name in DEPARTURES.names if name != "arrival")
    ),
    scheduled_arrival=LOCAL_TIME,
    actual_arrival=LOCAL_TIME,
    arrival_flight_num=STRING,
)

AIRLINES = build_schema(icao=STRING, iata=STRING, airline_name=STRING, aircrafts=INT)

EXTRACT_LINES = build_schema(line_id=LONG, line=STRING)

EXTRACT = build_schema(
    scheduled_date=LOCAL_TIME, arrival=BOOLEAN, cargo=BOOLEAN, delayed_minutes=DOUBLE
)

FEATURES = build_schema(
    prev_arr_hour=INT,
    prev_arr_weekday=INT,
    dep_hour=INT,
    dep_weekday=INT,
    scheduled_turnaround=DOUBLE,
    arrival_delay=DOUBLE,
    destination=STRING,
    iata=STRING,
    fleet_size=INT,
    cargo=INT,
    route_flight_options=LONG,
    route_airline_options=LONG,
)
CATEGORICAL_FEATURES = ("iata", "destination")
NUMERIC_FEATURES = tuple(
    name for name in FEATURES.names if name not in CATEGORICAL_FEATURES
)

TRAINING_ROWS = build_schema(build_schema(row_id=LONG), FEATURES, delayed=INT)

TRAINING_TABLE = build_schema(
    build_schema(flight_num=STRING, scheduled_departure=LOCAL_TIME, origin=STRING),
    FEATURES,
    delayed=INT,
)

SCENARIO_INFO = build_schema(
    flight_num=STRING,
    scheduled_departure=LOCAL_TIME,
    arrival_flight_num=STRING,
    scheduled_arrival=LOCAL_TIME,
    actual_arrival=LOCAL_TIME,
    arrival_delay=DOUBLE,
    origin=STRING,
    destination=STRING,
    iata=STRING,
    cargo=INT,
    prediction_type=STRING,
)

PREDICTIONS = build_schema(
    SCENARIO_INFO,
    prediction_prob=DOUBLE,
    prediction=INT,
    prediction_date=STRING,
    model_threshold=DOUBLE,
)

# Metric columns produced by `functions.flights.punctuality_aggregates`.
PUNCTUALITY = {"flights": LONG, "timed": LONG, "late": LONG, "mean_delay": DOUBLE}
