"""Fetch flight boards from the feeds in parallel on the executors."""

import logging
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skylag import schemas
from skylag.runtime import ship_package

log = logging.getLogger(__name__)

# Takes a request row with all its columns and returns the HTTP status code and body.
BoardSource = Callable[[Mapping[str, Any]], tuple[int, str | None]]

_FETCH_RESULT_SCHEMA = schemas.select_fields(
    schemas.BOARD_REPLIES, *schemas.BOARD_REPLIES.names[1:]
)
_MAX_BUFFERED_REPLIES = 256


@dataclass(frozen=True)
class HttpSource:
    """A board source that sends an HTTP GET to each request's `url`."""

    timeout_seconds: float = 30.0

    def __call__(self, request: Mapping[str, Any]) -> tuple[int, str]:
        if not request["url"].startswith(("http://", "https://")):
            raise ValueError(f"not a web address: {request['url']}")
        try:
            response = urllib.request.urlopen(
                request["url"], timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")


def _fetch_reply(
    source: BoardSource, request: dict[str, Any], pause_seconds: float
) -> dict[str, Any]:
    try:
        status, body = source(request)
    except Exception as error:
        log.info("no reply from %s: %r", request["url"], error)
        status, body = None, None
    reply = request | {
        "fetched_at": datetime.now(),
        "status_code": status,
        "body": body,
    }
    if pause_seconds:
        time.sleep(pause_seconds)
    return reply


def fetch_replies(
    requests: DataFrame, source: BoardSource, pause_seconds: float, max_connections: int
) -> DataFrame:
    """Fetch one reply per request. If `source` raises, record a null status and continue.

    At most `max_connections` requests run concurrently, each followed by a `pause_seconds` sleep.
    Every action on the result repeats the requests, so write it to storage before using it.
    """
    arrow_schema = to_arrow_schema(_FETCH_RESULT_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = (request for batch in batches for request in batch.to_pylist())
        for chunk in batched(pending, _MAX_BUFFERED_REPLIES):
            replies = [
                _fetch_reply(source, request, pause_seconds) for request in chunk
            ]
            yield pa.RecordBatch.from_pylist(replies, arrow_schema)

    ship_package(requests.sparkSession)
    board_key = schemas.BOARD.names
    # Fetch the oldest boards first: they expire soonest, and sorting by date lets later reads
    # skip row groups.
    partitioned = requests.repartition(max_connections, *board_key)
    fetched = partitioned.sortWithinPartitions("request_date", "arrival").mapInArrow(
        fetch_partition, _FETCH_RESULT_SCHEMA
    )
    return fetched.select(F.xxhash64(*board_key, "fetched_at").alias("reply_id"), "*")
