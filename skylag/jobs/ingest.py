"""Idempotent jobs that load and maintain the arrivals and departures tables."""

from collections.abc import Collection
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.operators import boards, coverage, revisions
from skylag.operators.joins import skew_aware_lookup, force_shuffle_join
from skylag.operators.movements import select_direction, union_movements
from skylag.runtime import materialize
from skylag.sources.day_table import distinct_days
from skylag.sources.warehouse import ARRIVALS, DEPARTURES, SOURCE_BOARD, Warehouse

BACKFILL_DAYS_PER_STEP = 31


def import_history(movements: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite both flight tables with `movements`."""
    for table, df in warehouse.by_direction(movements):
        table.overwrite(df)


def ingest_replies(replies: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the flight tables from all valid replies, and report the rejected ones."""
    decoded = boards.decode_and_checkpoint(boards.deduplicate_replies(replies))
    warehouse.reports("ingest_replies").write_table(
        "rejected", boards.get_rejected_replies(decoded)
    )
    valid_replies = boards.filter_valid_replies(decoded)
    import_history(
        boards.extract_movements(valid_replies, keep=SOURCE_BOARD.names), warehouse
    )


def append_new_boards(
    replies: DataFrame, days: Collection[date], warehouse: Warehouse
) -> None:
    """Append the latest valid reply for each board in `days` that has not been loaded yet.

    Each load is tagged with its board dates, so only batches with matching tags are scanned for
    previously loaded boards. A rerun adds only boards whose reply has arrived since the last load.
    """
    tags = [f"boards:{day}" for day in days]
    pending = boards.get_current_boards(
        replies.filter(F.col("request_date").isin(*days))
    )
    for table in map(warehouse.table, (ARRIVALS, DEPARTURES)):
        if previous_batches := table.log.tagged(tags):
            loaded_keys = (
                table.read_batches(previous_batches)
                .select(*boards.BOARD_KEY)
                .distinct()
            )
            pending = pending.join(
                force_shuffle_join(loaded_keys), list(boards.BOARD_KEY), "anti"
            )
    for table, df in warehouse.by_direction(
        boards.extract_movements(pending, SOURCE_BOARD.names)
    ):
        table.append(df, tags)


def backfill(
    replies: DataFrame,
    run_date: date,
    warehouse: Warehouse,
    days_per_step: int = BACKFILL_DAYS_PER_STEP,
) -> None:
    """Backfill the dates still available from the feeds. Completed steps survive interruption."""
    decoded = boards.decode_and_checkpoint(
        replies.filter(coverage.BACKFILL_WINDOW.covers(run_date))
    )
    warehouse.reports("backfill").write_table(
        "rejected", boards.get_rejected_replies(decoded)
    )
    for days in batched(
        sorted(coverage.BACKFILL_WINDOW.days([run_date])), days_per_step
    ):
        append_new_boards(decoded, days, warehouse)


def load_day(
    replies: DataFrame,
    run_date: date,
    warehouse: Warehouse,
    feeds: DataFrame | None = None,
) -> None:
    """Append the boards for the day before `run_date`, and report those without a valid reply.

    If `feeds` is omitted, boards are expected from every feed that appears in `replies`.
    """
    available_replies = replies.filter(coverage.is_fetched_by(run_date))
    decoded = boards.decode_and_checkpoint(
        available_replies.filter(coverage.DAILY_LOAD_WINDOW.covers(run_date))
    )
    append_new_boards(decoded, coverage.DAILY_LOAD_WINDOW.days([run_date]), warehouse)
    expected_feeds = (
        available_replies.select("feed_id").distinct() if feeds is None else feeds
    )
    missing = coverage.missing_boards(
        expected_feeds, decoded, run_date, coverage.DAILY_LOAD_WINDOW
    )
    warehouse.reports("load_day").write_table("boards_not_loaded", missing)


def overwrite_covered_slices(
    feeds: DataFrame, replies: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the stored flights in each slice that the fetched boards fully cover.

    In each direction's table, only date partitions containing such a slice are read and rewritten.
    """
    current_boards = boards.get_current_boards(replies)
    slices = materialize(revisions.find_complete_slices(feeds, current_boards))
    fetched = boards.extract_movements(
        skew_aware_lookup(current_boards, slices, revisions.SLICE_KEY, "semi"),
        keep=SOURCE_BOARD.names,
    ).filter(F.col("scheduled_time").cast("date") == F.col("request_date"))
    for spec, is_arrival in ((ARRIVALS, True), (DEPARTURES, False)):
        days = distinct_days(
            slices.filter(F.col("arrival") == is_arrival), "request_date"
        )
        table = warehouse.table(spec)
        unaffected = revisions.exclude_slices(union_movements(table.read(days)), slices)
        table.replace(
            select_direction(unaffected.unionByName(fetched), is_arrival), days
        )
