"""Upsert jobs for a table that holds one row per flight with its most recently reported time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag import schemas
from skylag.days import Day
from skylag.operators import boards, revisions
from skylag.runtime import materialize
from skylag.sources.day_table import distinct_days
from skylag.sources.warehouse import TableSpec, Warehouse

# `change` holds the flight's change type from the last merge into its date partition.
CURRENT_FLIGHTS = TableSpec(
    "current_flights",
    schemas.build_schema(schemas.MOVEMENTS, change=schemas.STRING),
    "scheduled_time",
)


def _mark_unchanged(flights: DataFrame) -> DataFrame:
    return flights.withColumn("change", F.lit(revisions.UNCHANGED))


def initialize_current_flights(history: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the table from historical movements, quarantining those with an incomplete key."""
    reports = warehouse.reports("start_current_flights")
    reports.write_table("quarantine", revisions.filter_incomplete_keys(history))
    warehouse.table(CURRENT_FLIGHTS).overwrite(
        _mark_unchanged(revisions.deduplicate_flights(history))
    )


def merge_days(replies: DataFrame, warehouse: Warehouse) -> set[Day]:
    """Upsert the movements from all valid replies, and return the affected dates.

    Only those date partitions are read and rewritten, in a single atomic commit.
    """
    valid_replies = boards.filter_valid_replies(replies)
    movements = materialize(
        boards.extract_movements(valid_replies, keep=boards.REPLY_ORDER)
    )
    reports = warehouse.reports("merge_replies")
    reports.write_table(
        "quarantine", revisions.filter_incomplete_keys(movements).distinct()
    )

    table = warehouse.table(CURRENT_FLIGHTS)
    days = distinct_days(revisions.filter_complete_keys(movements), "scheduled_time")
    updates = revisions.deduplicate_flights(movements)
    table.replace(revisions.merge_flights(table.read(days), updates))
    return days


def merge_replies(replies: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run `merge_days` and return the full table, with `change` reflecting only this merge."""
    table = warehouse.table(CURRENT_FLIGHTS)
    days = merge_days(replies, warehouse)
    return table.read(days).unionByName(
        _mark_unchanged(table.read(table.days() - days))
    )
