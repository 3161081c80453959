"""Ingestion queries for feeds, feed replies and the stored flight history."""

from pyspark.sql import DataFrame, SparkSession

from skylag import schemas
from skylag.jobs import collect, ingest, merge
from skylag.operators import boards, coverage
from skylag.plans.common import BACKFILL_DATE, NIGHTS, RUN_DATE, read_history
from skylag.runtime import new_workspace_path, ensure_parallelism
from skylag.sources import bodies
from skylag.sources.inputs import read_input
from skylag.sources.warehouse import Warehouse


def _read_repartitioned_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and repartition replies, which can compress into too few splits to use every core."""
    return ensure_parallelism(read_input(spark, data_dir, "board_replies"))


def plan_board_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed requests required by the backfill, daily load and scoring jobs."""
    return coverage.build_request_plan(read_input(spark, data_dir, "feeds"), RUN_DATE)


def flatten_landed_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reply bodies to a landing directory and flatten them to entries, keeping all legs."""
    landing_dir = new_workspace_path(spark, "bodies")
    bodies.land_bodies(read_input(spark, data_dir, "board_replies"), landing_dir)
    return boards.flatten_entries(
        boards.filter_valid_replies(bodies.read_bodies(spark, landing_dir))
    )


def validate_board_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reply's validation status and error counts, quarantining unloadable replies."""
    return collect.validate_replies(
        _read_repartitioned_responses(spark, data_dir), Warehouse.scratch(spark)
    )


def find_missing_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the boards to refetch before they leave the feeds' 91-day retention window."""
    feeds = read_input(spark, data_dir, "feeds")
    replies = _read_repartitioned_responses(spark, data_dir)
    return coverage.missing_boards(feeds, replies, RUN_DATE)


def distinct_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per cleaned status string to show the date and time formats the feeds use."""
    replies = boards.deduplicate_replies(_read_repartitioned_responses(spark, data_dir))
    return boards.count_status_texts(boards.filter_valid_replies(replies))


def ingest_flight_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid replies into typed arrivals and departures tables and return their rows."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_replies(_read_repartitioned_responses(spark, data_dir), warehouse)
    return warehouse.movements().select(*schemas.MOVEMENTS.names)


def backfill_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the flight tables with the 91 days of history that the feeds retain."""
    warehouse = Warehouse.scratch(spark)
    ingest.backfill(
        _read_repartitioned_responses(spark, data_dir), BACKFILL_DATE, warehouse
    )
    return warehouse.movements().select("request_date", *schemas.MOVEMENTS.names)


def load_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three nightly loads, retry the last one, and return the stored history."""
    warehouse = Warehouse.scratch(spark)
    ingest.import_history(read_history(spark, data_dir), warehouse)
    replies = read_input(spark, data_dir, "board_replies")
    for run_date in (*NIGHTS, NIGHTS[-1]):
        ingest.load_day(replies, run_date, warehouse)
    return warehouse.movements().select(*schemas.MOVEMENTS.names)


def replace_refetched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the days fully covered by refetched boards and return the stored history."""
    warehouse = Warehouse.scratch(spark)
    ingest.import_history(read_history(spark, data_dir), warehouse)
    feeds = read_input(spark, data_dir, "feeds")
    replies = _read_repartitioned_responses(spark, data_dir)
    ingest.overwrite_covered_slices(feeds, replies, warehouse)
    return warehouse.movements().select(*schemas.MOVEMENTS.names)


def upsert_revised_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reported times and return one row per flight with its change type."""
    warehouse = Warehouse.scratch(spark)
    merge.initialize_current_flights(read_history(spark, data_dir), warehouse)
    return merge.merge_replies(
        _read_repartitioned_responses(spark, data_dir), warehouse
    )
