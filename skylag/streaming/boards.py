"""Streaming jobs that consume board replies from a landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skylag import schemas
from skylag.operators import boards, revisions
from skylag.operators.movements import MOVEMENT_KEY
from skylag.sources.warehouse import SOURCE_BOARD, TableSpec, Warehouse
from skylag.streaming.landing import LandingZone, start_foreach_batch

_REPLY_ORDER_SCHEMA = schemas.select_fields(schemas.BOARD_REPLIES, *boards.REPLY_ORDER)
DECODED_REPLIES = schemas.build_schema(
    _REPLY_ORDER_SCHEMA, schemas.BOARD, hub=schemas.STRING, blocks=schemas.BOARD_BODY
)

BOARD_LOG = TableSpec("board_log", DECODED_REPLIES, "request_date")
BOARD_FLIGHTS = TableSpec(
    "board_flights",
    schemas.build_schema(SOURCE_BOARD, schemas.MOVEMENTS),
    "request_date",
)
FLIGHT_OBSERVATIONS = TableSpec(
    "sightings",
    schemas.build_schema(_REPLY_ORDER_SCHEMA, schemas.MOVEMENTS),
    "scheduled_time",
)
FLIGHT_REVISIONS = TableSpec(
    "flight_revisions",
    schemas.build_schema(
        schemas.select_fields(schemas.MOVEMENTS, *MOVEMENT_KEY),
        replies=schemas.LONG,
        first_seen=schemas.LOCAL_TIME,
        last_seen=schemas.LOCAL_TIME,
        reported_times=schemas.LONG,
        actual_time=schemas.LOCAL_TIME,
    ),
    "scheduled_time",
)


def mirror_boards(
    replies: LandingZone, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep `BOARD_FLIGHTS` in sync with the latest valid reply for each board."""
    log_table = warehouse.table(BOARD_LOG)
    flights_table = warehouse.table(BOARD_FLIGHTS)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        decoded_df = boards.decode_and_checkpoint(batch_df)
        warehouse.reports("mirror_boards").write_table(
            "rejected", boards.get_rejected_replies(decoded_df)
        )
        affected_days = log_table.append_once(
            boards.filter_valid_replies(decoded_df), batch_tag
        ).days
        latest_df = boards.deduplicate_replies(
            boards.drop_superseded(log_table.read(affected_days))
        )
        flights_table.replace(
            boards.extract_movements(latest_df, keep=SOURCE_BOARD.names), affected_days
        )

    stream_df = replies.stream(warehouse.spark, schemas.BOARD_REPLIES)
    return start_foreach_batch(
        stream_df, "mirror_boards", warehouse, process_batch, every
    )


def track_revisions(
    replies: LandingZone, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per flight in `FLIGHT_REVISIONS`, with its current time and history."""
    log_table = warehouse.table(FLIGHT_OBSERVATIONS)
    revisions_table = warehouse.table(FLIGHT_REVISIONS)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        # Deduplicate first so that a heavily duplicated reply cannot skew the tasks for its flights.
        valid_df = boards.filter_valid_replies(boards.deduplicate_replies(batch_df))
        affected_days = log_table.append_once(
            boards.extract_movements(valid_df, keep=boards.REPLY_ORDER), batch_tag
        ).days
        revisions_table.replace(
            revisions.revision_history(log_table.read(affected_days)), affected_days
        )

    stream_df = replies.stream(warehouse.spark, schemas.BOARD_REPLIES)
    return start_foreach_batch(
        stream_df, "track_revisions", warehouse, process_batch, every
    )
