"""Read the input tables using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skylag import schemas

INPUT_SCHEMAS = {
    "airlines": schemas.AIRLINES,
    "arrivals": schemas.ARRIVALS,
    "board_replies": schemas.BOARD_REPLIES,
    "departures": schemas.DEPARTURES,
    "extract_lines": schemas.EXTRACT_LINES,
    "feeds": schemas.FEEDS,
    "predictions": schemas.PREDICTIONS,
    "training_rows": schemas.TRAINING_ROWS,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a single Parquet file, or all files under a directory recursively."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_checked_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_input`, but fail fast on a missing column instead of reading it as null."""
    return schemas.enforce_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), INPUT_SCHEMAS[name]
    )
