"""Reconcile stored flights with updates from later flight boards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag import schemas
from skylag.functions.flights import all_not_null, hub_airport
from skylag.operators.boards import REPLY_ORDER
from skylag.operators.joins import (
    latest_per_key,
    skew_aware_lookup,
    force_shuffle_join,
    dense_rank_values,
)
from skylag.operators.movements import MOVEMENT_KEY
from skylag.runtime import compute_task_count

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# A flight's updatable columns, in tie-break order for conflicting rows.
_DETAIL_COLUMNS = ("actual_time", "airline")

# A slice is the set of flights for one hub, date, direction and cargo class.
SLICE_KEY = ("hub", "request_date", "arrival", "cargo")


def filter_complete_keys(movements: DataFrame) -> DataFrame:
    """Keep the movements whose key columns are all non-null."""
    return movements.filter(all_not_null(*MOVEMENT_KEY))


def filter_incomplete_keys(movements: DataFrame) -> DataFrame:
    """Keep the movements that cannot be matched because a key column is null."""
    return movements.filter(~all_not_null(*MOVEMENT_KEY))


def deduplicate_flights(movements: DataFrame) -> DataFrame:
    """Keep one row per flight, preferring the latest response (if any), then latest actual time."""
    recency_cols = [name for name in REPLY_ORDER if name in movements.columns]
    latest = latest_per_key(
        filter_complete_keys(movements), MOVEMENT_KEY, [*recency_cols, *_DETAIL_COLUMNS]
    )
    return latest.select(*schemas.MOVEMENTS.names)


def merge_flights(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert `source` into `target`, recording each flight's change type in `change`.

    Both inputs must have one row per flight.
    """
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), INSERTED)
        .when(new.isNotNull() & (new != old), UPDATED)
        .otherwise(UNCHANGED)
    )
    existing = target.select(*MOVEMENT_KEY, F.struct(*_DETAIL_COLUMNS).alias("old"))
    incoming = source.select(*MOVEMENT_KEY, F.struct(*_DETAIL_COLUMNS).alias("new"))
    return (
        existing.join(incoming, list(MOVEMENT_KEY), "full")
        .withColumns({name: F.coalesce(new, old)[name] for name in _DETAIL_COLUMNS})
        .select(*schemas.MOVEMENTS.names, change_type.alias("change"))
    )


def find_complete_slices(feeds: DataFrame, current_boards: DataFrame) -> DataFrame:
    """Return the slices that have a current board from every one of the hub's feeds."""
    expected = feeds.groupBy("hub").agg(F.count("*").alias("feeds"))
    received = current_boards.groupBy(*SLICE_KEY).agg(F.count("*").alias("feeds"))
    return received.join(force_shuffle_join(expected), ["hub", "feeds"], "semi").select(
        *SLICE_KEY
    )


def exclude_slices(movements: DataFrame, slices: DataFrame) -> DataFrame:
    """Drop the movements that are scheduled in any of `slices`."""
    keyed_movements = movements.withColumns(
        {"hub": hub_airport(), "day": F.col("scheduled_time").cast("date")}
    )
    slice_keys = slices.withColumnRenamed("request_date", "day")
    return skew_aware_lookup(
        keyed_movements, slice_keys, slice_keys.columns, "anti"
    ).select(*movements.columns)


def revision_history(observations: DataFrame) -> DataFrame:
    """Count each flight's responses and distinct actual times, and return its current actual time.

    `observations` are stored movements with the `reply_id` and `fetched_at` of their response. They
    are range-partitioned by scheduled time in a single shuffle, so each task covers a few days.
    """
    latest = F.max(F.struct(*REPLY_ORDER, "actual_time"))
    partition_cols = dict.fromkeys(["scheduled_time", *MOVEMENT_KEY])
    return (
        filter_complete_keys(observations)
        .select(*MOVEMENT_KEY, *REPLY_ORDER, "actual_time")
        .repartitionByRange(compute_task_count(observations), *partition_cols)
        .withColumn("reply_number", dense_rank_values("reply_id", MOVEMENT_KEY))
        .withColumn("time_number", dense_rank_values("actual_time", MOVEMENT_KEY))
        .groupBy(*MOVEMENT_KEY)
        .agg(
            F.max("reply_number").alias("replies"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.max("time_number").alias("reported_times"),
            latest["actual_time"].alias("actual_time"),
        )
    )
