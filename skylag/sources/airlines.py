"""Read and write the airline list as UTF-8 CSV with a header."""

from pyspark.sql import DataFrame, SparkSession

from skylag import schemas

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_airlines(airlines: DataFrame, path: str) -> None:
    """Write the airline list to a new directory."""
    schemas.enforce_schema(airlines, schemas.AIRLINES).write.options(
        **_CSV_OPTIONS
    ).csv(path)


def read_airlines(spark: SparkSession, path: str) -> DataFrame:
    """Read the airline list, failing on an invalid header or fleet size.

    Empty fields are read as null only when unquoted.
    """
    # With the default `nullValue`, a quoted empty string would also be read as null.
    options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": "\0",
    }
    return (
        spark.read.schema(schemas.AIRLINES).options(**_CSV_OPTIONS, **options).csv(path)
    )
