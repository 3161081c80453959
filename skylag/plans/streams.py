"""Queries that replay the input tables through the streaming jobs and return the output tables."""

from pyspark.sql import DataFrame, SparkSession

from skylag.plans.common import NIGHTS, write_airlines_csv, create_warehouse_with_model
from skylag.sources.inputs import read_input
from skylag.sources.warehouse import PREDICTIONS, Warehouse
from skylag.streaming import boards, cycle, flights, quality, scoring
from skylag.streaming.landing import LandingZone, replay_table

_TIME_COLUMNS = {
    "arrivals": "scheduled_arrival",
    "board_replies": "fetched_at",
    "departures": "scheduled_departure",
    "predictions": "prediction_date",
}


def _replay_input(spark: SparkSession, data_dir: str, table: str) -> LandingZone:
    return replay_table(read_input(spark, data_dir, table), _TIME_COLUMNS[table])


def stream_board_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream replies into a flights table, overwriting each board when a newer reply arrives."""
    warehouse = Warehouse.scratch(spark)
    boards.mirror_boards(
        _replay_input(spark, data_dir, "board_replies"), warehouse
    ).awaitTermination()
    return warehouse.table(boards.BOARD_FLIGHTS).read()


def stream_flight_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each flight's latest time and number of distinct reported times across replies."""
    warehouse = Warehouse.scratch(spark)
    boards.track_revisions(
        _replay_input(spark, data_dir, "board_replies"), warehouse
    ).awaitTermination()
    return warehouse.table(boards.FLIGHT_REVISIONS).read()


def stream_daily_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions of three nightly runs, updated as their board replies arrive."""
    warehouse, bundle_name = create_warehouse_with_model(spark, data_dir)
    replies = _replay_input(spark, data_dir, "board_replies")
    airlines = write_airlines_csv(spark, data_dir)
    scoring.score_nightly(
        replies, airlines, bundle_name, warehouse, only=NIGHTS
    ).awaitTermination()
    return warehouse.table(PREDICTIONS).read()


def stream_nightly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the nightly pipeline's ingest, merge, scoring and evaluation by night and hub."""
    warehouse, bundle_name = create_warehouse_with_model(spark, data_dir)
    replies = _replay_input(spark, data_dir, "board_replies")
    airlines = write_airlines_csv(spark, data_dir)
    cycle.run_nightly_pipeline(
        replies, airlines, bundle_name, warehouse
    ).awaitTermination()
    return warehouse.table(cycle.NIGHTLY_SUMMARY).read()


def stream_daily_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily departures and delays per hub, handling late and duplicate data."""
    warehouse = Warehouse.scratch(spark)
    flights.track_punctuality(
        _replay_input(spark, data_dir, "departures"), warehouse
    ).awaitTermination()
    return warehouse.table(flights.DAILY_PUNCTUALITY).read()


def stream_inbound_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link departures to inbound flights, updating the links as both inputs arrive in any order."""
    warehouse = Warehouse.scratch(spark)
    departures, arrivals = (
        _replay_input(spark, data_dir, t) for t in ("departures", "arrivals")
    )
    flights.track_links(departures, arrivals, warehouse).awaitTermination()
    return warehouse.table(flights.INBOUND_LINKS).read()


def stream_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily confusion matrices, updated as predictions and actual departure times arrive."""
    warehouse = Warehouse.scratch(spark)
    predictions, departures = (
        _replay_input(spark, data_dir, t) for t in ("predictions", "departures")
    )
    quality.track_confusion(predictions, departures, warehouse).awaitTermination()
    return warehouse.table(quality.DAILY_CONFUSION).read()
