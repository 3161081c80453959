"""Read and write raw board reply bodies, exactly as received from the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag import schemas
from skylag.operators.boards import HTTP_OK, deduplicate_replies

_LANDED_BODY_SCHEMA = schemas.select_fields(
    schemas.BOARD_REPLIES, "reply_id", "status_code", "body"
)


def land_bodies(replies: DataFrame, path: str) -> None:
    """Deduplicate the HTTP 200 replies and write their bodies to a new directory.

    Bodies are stored as strings in JSON Lines, many per file. This avoids the small files
    problem and prevents a truncated body from corrupting the next record.
    """
    ok_replies = replies.filter(F.col("status_code") == HTTP_OK).select(
        *_LANDED_BODY_SCHEMA.names
    )
    deduplicate_replies(ok_replies).write.json(path)


def read_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Read the bodies written by `land_bodies`, as input for `boards.decode_replies`."""
    return spark.read.schema(_LANDED_BODY_SCHEMA).json(path)


def read_body_files(spark: SparkSession, path: str) -> DataFrame:
    """Read bodies stored one per file, using a hash of the file path as `reply_id`."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("reply_id"),
        F.lit(HTTP_OK).alias("status_code"),
        F.col("value").alias("body"),
    )
