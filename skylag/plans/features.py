"""Queries that link departures to inbound flights and derive their features."""

from pyspark.sql import DataFrame, SparkSession

from skylag import schemas
from skylag.jobs import ingest, training_table
from skylag.operators import boards, coverage, features, propagation
from skylag.operators.linking import link_inbound
from skylag.plans import common
from skylag.runtime import materialize
from skylag.sources.inputs import read_input
from skylag.sources.warehouse import Warehouse


def link_previous_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each departure to its likely inbound flight by scheduled and actual arrival time."""
    linked = link_inbound(*common.read_departures_and_arrivals(spark, data_dir))
    return linked.select(*schemas.LINKED_DEPARTURES.names)


def inbound_delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate linked departures, inbound delay and delay rate per carrier and cargo class."""
    return propagation.carrier_inbound_summary(link_previous_arrival(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize departure punctuality by inbound delay to test the model's core assumption."""
    return propagation.punctuality_by_inbound_state(
        link_previous_arrival(spark, data_dir)
    )


def compare_link_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inbound matches per hub under the standard and narrow lookback windows."""
    return propagation.compare_lookback_windows(
        *common.read_departures_and_arrivals(spark, data_dir)
    )


def route_day_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct flight numbers and airlines per route and day."""
    return features.count_route_options(read_input(spark, data_dir, "departures"))


def attach_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join fleet size to departures, with a match count to expose missing or duplicate codes."""
    departures = read_input(spark, data_dir, "departures")
    flight_cols = ("flight_num", "scheduled_departure", "origin", "destination")
    enriched = features.with_fleet_size(
        departures, common.read_airline_list(spark, data_dir)
    )
    return enriched.select(*flight_cols, "iata", "fleet_size", "listings")


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and publish every historical departure with its twelve features and label."""
    departures, arrivals = common.read_departures_and_arrivals(spark, data_dir)
    airlines = common.read_airline_list(spark, data_dir)
    return training_table.build(
        departures, arrivals, airlines, Warehouse.scratch(spark)
    )


def refresh_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the training table after a bulk load and again after a one-day incremental load."""
    warehouse = Warehouse.scratch(spark)
    airlines = read_input(spark, data_dir, "airlines")
    replies = read_input(spark, data_dir, "board_replies")
    *bulk_days, last_day = sorted(coverage.BACKFILL_WINDOW.days([common.BACKFILL_DATE]))

    ingest.import_history(common.read_history(spark, data_dir), warehouse)
    training_table.refresh(airlines, warehouse)
    for days in (bulk_days, [last_day]):
        ingest.append_new_boards(replies, days, warehouse)
        training_table.refresh(airlines, warehouse)
    return training_table.publish_view(warehouse)


def _load_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_replies = boards.filter_valid_replies(
        read_input(spark, data_dir, "board_replies")
    )
    return coverage.get_horizon_movements(valid_replies, [common.RUN_DATE])


def scoring_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next week's departures, plus arrivals within a week either side of the scoring run."""
    return _load_horizon(spark, data_dir).drop("run_date")


def horizon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flight counts and time ranges per hub within the scoring horizon."""
    return coverage.summarize_hub_coverage(_load_horizon(spark, data_dir))


def scoring_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next week's model input, with four delay scenarios for each pending inbound flight."""
    horizon = materialize(_load_horizon(spark, data_dir))
    return features.build_scoring_input(
        horizon, read_input(spark, data_dir, "airlines")
    ).drop("run_date")
