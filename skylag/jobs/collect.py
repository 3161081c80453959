"""Jobs that fetch boards from the feeds and validate the replies."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag import schemas
from skylag.operators import boards
from skylag.operators.coverage import (
    FULL_FEED_WINDOW,
    BoardWindow,
    build_board_requests,
)
from skylag.runtime import create_local_df, materialize
from skylag.sources.commits import partition_of
from skylag.sources.feeds import BoardSource, fetch_replies
from skylag.sources.files import Folder
from skylag.sources.warehouse import Warehouse

LANDING_PATH = "landing/board_replies"

# The feeds are public services, so rate-limit each connection to two requests per second.
REQUEST_DELAY_SECONDS = 0.5


def fetch_boards(
    feeds: DataFrame,
    run_date: date,
    source: BoardSource,
    warehouse: Warehouse,
    window: BoardWindow = FULL_FEED_WINDOW,
    pause_seconds: float = REQUEST_DELAY_SECONDS,
    connections: int | None = None,
) -> DataFrame:
    """Fetch every board in the window into the landing zone. See `land_replies`."""
    requests = build_board_requests(feeds, run_date, window)
    return land_replies(requests, source, warehouse, pause_seconds, connections)


def land_replies(
    requests: DataFrame,
    source: BoardSource,
    warehouse: Warehouse,
    pause_seconds: float = REQUEST_DELAY_SECONDS,
    connections: int | None = None,
) -> DataFrame:
    """Fetch raw replies into the landing zone, report failed requests, and return all replies.

    Replies are partitioned by board date. Defaults to one connection per cluster core.
    """
    connections = connections or warehouse.spark.sparkContext.defaultParallelism
    replies = materialize(fetch_replies(requests, source, pause_seconds, connections))
    by_day = replies.withColumn("day", F.col("request_date")).hint("rebalance", "day")
    by_day.write.partitionBy("day").mode("append").parquet(
        warehouse.path_of(LANDING_PATH)
    )
    failed = replies.filter(~F.col("status_code").eqNullSafe(boards.HTTP_OK)).drop(
        "body"
    )
    warehouse.reports("fetch_boards").write_table("failed_requests", failed)
    return replies


def read_landed_replies(
    warehouse: Warehouse, days: Iterable[date] | None = None
) -> DataFrame:
    """Read landed replies for all board dates, or for `days` without listing other partitions."""
    spark = warehouse.spark
    landing_dir = Folder(warehouse.spark, warehouse.path_of(LANDING_PATH))
    partitions = (
        landing_dir.names()
        if days is None
        else filter(landing_dir.has, map(partition_of, set(days)))
    )
    if paths := [landing_dir.path_of(partition) for partition in partitions]:
        return spark.read.schema(schemas.BOARD_REPLIES).parquet(*paths)
    return create_local_df(spark, [], schemas.BOARD_REPLIES)


def validate_replies(replies: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine the replies that cannot be loaded, then save and return each reply's verdict."""
    reports = warehouse.reports("validate_replies")
    decoded = boards.decode_and_checkpoint(replies)
    reports.write_table("quarantine", boards.get_rejected_replies(decoded))
    return reports.write_table("verdicts", boards.classify_replies(decoded))
