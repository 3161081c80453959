"""Build the training table and refresh it incrementally from the flight tables."""

from datetime import date

from pyspark.sql import DataFrame

from skylag import schemas
from skylag.days import Day, expand_dates
from skylag.jobs.ingest import backfill
from skylag.operators.copies import with_row_ids
from skylag.operators.features import training_table
from skylag.operators.linking import STANDARD_LOOKBACK, LookbackWindow
from skylag.runtime import materialize
from skylag.sources.warehouse import ARRIVALS, DEPARTURES, TRAINING, Warehouse

TRAINING_VIEW = "delay_training"


def publish_view(warehouse: Warehouse, view: str = TRAINING_VIEW) -> DataFrame:
    """Publish the training table as a persistent view and return its current rows."""
    warehouse.publish(view, TRAINING)
    return warehouse.view(view)


def read_training_rows_with_ids(
    warehouse: Warehouse, view: str = TRAINING_VIEW
) -> DataFrame:
    """Read a published training view, enforce its schema and add the `row_id` used for splits."""
    return materialize(
        with_row_ids(
            schemas.enforce_schema(warehouse.view(view), schemas.TRAINING_TABLE)
        )
    )


def publish_from_boards(
    replies: DataFrame,
    airlines: DataFrame,
    run_date: date,
    warehouse: Warehouse,
    view: str = TRAINING_VIEW,
) -> None:
    """Bootstrap a warehouse: backfill flights, then build and publish the training table."""
    backfill(replies, run_date, warehouse)
    refresh(airlines, warehouse)
    warehouse.publish(view, TRAINING)


def build(
    departures: DataFrame,
    arrivals: DataFrame,
    airlines: DataFrame,
    warehouse: Warehouse,
    lookback: LookbackWindow = STANDARD_LOOKBACK,
) -> DataFrame:
    """Rebuild the full table. Required when the airline list or the lookback window changes."""
    warehouse.table(TRAINING).overwrite(
        training_table(departures, arrivals, airlines, lookback)
    )
    return publish_view(warehouse)


def read_affected_flights(
    warehouse: Warehouse,
    arrival_days: set[Day],
    departure_days: set[Day],
    lookback: LookbackWindow,
) -> tuple[set[Day], DataFrame, DataFrame]:
    """Return the days the changed days can affect, with their departures and candidate arrivals."""
    days = departure_days | expand_dates(arrival_days, 0, lookback.reach_days)
    candidates = warehouse.table(ARRIVALS).read(
        expand_dates(days, -lookback.reach_days, 0)
    )
    return days, warehouse.table(DEPARTURES).read(days), candidates


def refresh(
    airlines: DataFrame,
    warehouse: Warehouse,
    lookback: LookbackWindow = STANDARD_LOOKBACK,
) -> set[Day]:
    """Overwrite partitions affected by flights stored since the last refresh and return their days.

    The commit is tagged with the last processed batch of each flight table as a checkpoint. Rows
    and tags are committed atomically, so an interrupted refresh is safe to retry.
    """
    table = warehouse.table(TRAINING)
    latest = table.log.after(table.log.count() - 1)
    checkpoints = dict(tag.split(":") for batch in latest for tag in batch.tags)
    changed_days, tags = [], []
    for spec in (ARRIVALS, DEPARTURES):
        offset = int(checkpoints.get(spec.name, 0))
        new_batches = warehouse.table(spec).log.after(offset)
        changed_days.append({day for batch in new_batches for day in batch.days})
        tags.append(f"{spec.name}:{offset + len(new_batches)}")
    days, departures, arrivals = read_affected_flights(
        warehouse, *changed_days, lookback
    )
    if days:
        table.replace(
            training_table(departures, arrivals, airlines, lookback), days, tags
        )
    return days
