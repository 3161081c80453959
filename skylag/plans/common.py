"""Run dates and input helpers shared by the named queries."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from skylag.jobs.train import bundle_store, fit_routine_bundle
from skylag.operators.movements import to_analysis_schema, union_movements
from skylag.runtime import new_workspace_path
from skylag.sources.airlines import read_airlines, write_airlines
from skylag.sources.inputs import read_input
from skylag.sources.warehouse import Warehouse

# The named queries describe one deployment: a backfill, followed by three nightly runs.
BACKFILL_DATE = date(2024, 4, 19)
NIGHTS = (date(2024, 4, 20), date(2024, 4, 21), date(2024, 4, 22))
RUN_DATE = NIGHTS[-1]


def scoring_run_time(run_date: date) -> datetime:
    """Return the timestamp of the nightly scoring run on `run_date`."""
    return datetime.combine(run_date, time(23, 59, 59))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all historical arrivals and departures as movements."""
    return union_movements(
        *(read_input(spark, data_dir, t) for t in ("arrivals", "departures"))
    )


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all historical movements with their hub and delay."""
    return to_analysis_schema(read_history(spark, data_dir))


def read_departures_and_arrivals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read departures and arrivals, in the argument order the linking operators expect."""
    return read_input(spark, data_dir, "departures"), read_input(
        spark, data_dir, "arrivals"
    )


def write_airlines_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the airline list as the CSV file that the jobs read, and return its path."""
    path = new_workspace_path(spark, "airlines")
    write_airlines(read_input(spark, data_dir, "airlines"), path)
    return path


def read_airline_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airline list to CSV and read it back."""
    return read_airlines(spark, write_airlines_csv(spark, data_dir))


def create_warehouse_with_model(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, str]:
    """Return a new warehouse with a model bundle fitted on the training rows, and the bundle name."""
    warehouse = Warehouse.scratch(spark)
    bundle = fit_routine_bundle(read_input(spark, data_dir, "training_rows"))
    return warehouse, bundle_store(warehouse).save(bundle, BACKFILL_DATE)
