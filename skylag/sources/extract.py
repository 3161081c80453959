"""The CSV extract that analysts explore: `scheduled_date,arrival,cargo,delayed_minutes`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag import schemas

# Timestamps are local; the Z is a literal and does not mean UTC. A missing delay is empty or NA.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
LINE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
    r",(true|false),(true|false),(NA|-?[0-9]+(\.[0-9]+)?)?\z"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw extract lines, assigning each a `line_id` that is unique within this read."""
    lines = spark.read.text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"), lines.value.alias("line")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the four parsed columns. `scheduled_date` is null if and only if the line is invalid.

    Spark's CSV parser accepts quotes, padding and uppercase booleans, so lines are validated
    against `LINE_PATTERN` first. The parser then rejects invalid calendar dates.
    """
    options = {"timestampNTZFormat": TIME_FORMAT, "nullValue": "NA"}
    well_formed_line = F.when(F.col("line").rlike(LINE_PATTERN), F.col("line"))
    parsed = F.from_csv(well_formed_line, schemas.EXTRACT.toDDL(), options)
    return lines.select("*", F.inline(F.array(parsed)))


def valid_flights(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, without the raw line."""
    return parsed.filter(F.col("scheduled_date").isNotNull()).drop("line")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse."""
    return parsed.filter(F.col("scheduled_date").isNull()).select(
        *schemas.EXTRACT_LINES.names
    )


def write_extract(flights: DataFrame, path: str) -> None:
    """Write flights to a new directory as CSV with a header."""
    # Spark would write large doubles in scientific notation, which the format does not allow.
    delay_str = F.col("delayed_minutes").cast("decimal(38, 6)").cast("string")
    formatted = schemas.enforce_schema(flights, schemas.EXTRACT).withColumn(
        "delayed_minutes", F.regexp_replace(delay_str, r"\.?0+$", "")
    )
    formatted.write.options(header=True, timestampNTZFormat=TIME_FORMAT).csv(path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read flights from extract files, dropping invalid lines."""
    return valid_flights(parse_lines(read_lines(spark, path))).drop("line_id")
