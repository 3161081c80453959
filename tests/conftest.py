import os

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from skylag.runtime import build_session
from skylag.sources.inputs import INPUT_SCHEMAS
from skylag.sources.warehouse import Warehouse

# Nullable columns per table, and the tables that may contain duplicate rows.
NULLABLE_COLUMNS = {
    "airlines": ("icao", "iata", "airline_name", "aircrafts"),
    "arrivals": (
        "scheduled_arrival",
        "actual_arrival",
        "flight_num",
        "origin",
        "airline",
    ),
    "board_replies": ("status_code", "body"),
    "departures": (
        "scheduled_departure",
        "actual_departure",
        "flight_num",
        "destination",
        "airline",
    ),
    "predictions": (
        "scheduled_departure",
        "arrival_flight_num",
        "arrival_delay",
        "destination",
    ),
    "training_rows": (
        "dep_hour",
        "arrival_delay",
        "destination",
        "iata",
        "fleet_size",
        "delayed",
    ),
}
TABLES_ALLOWING_DUPLICATES = (
    "airlines",
    "arrivals",
    "board_replies",
    "departures",
    "predictions",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The tests run thousands of tiny jobs, which gain nothing from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a time zone with daylight saving time to expose time-zone-dependent expressions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(small_dir, tmp_path_factory):
    """The small dataset with extra nulls and skew: copies of one row make up a third of a table."""
    output_dir = tmp_path_factory.mktemp("untidy")
    rng = np.random.default_rng(7)
    for name in INPUT_SCHEMAS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        num_rows = len(table)
        # Duplicates of a reply are always identical, so null out their values together.
        ids = (
            table["reply_id"].to_numpy()
            if name == "board_replies"
            else np.arange(num_rows)
        )
        for column in NULLABLE_COLUMNS.get(name, ()):
            with_nulls = pc.if_else(
                np.isin(ids, rng.choice(ids, num_rows // 30)), None, table[column]
            )
            table = table.set_column(
                table.column_names.index(column), column, with_nulls
            )
        row_indices = np.arange(num_rows)
        if name in TABLES_ALLOWING_DUPLICATES:
            skew_indices = (
                [] if name == "airlines" else [num_rows // 2] * (num_rows // 2)
            )
            row_indices = np.concatenate(
                [row_indices, rng.choice(num_rows, num_rows // 20), skew_indices]
            ).astype(int)
        pq.write_table(
            table.take(rng.permutation(row_indices)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Simulate large-data query plans by disabling auto-broadcast and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
