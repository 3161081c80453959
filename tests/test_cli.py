import logging
import re
from datetime import datetime
from unittest.mock import patch

import pytest

from skylag import cli, schemas
from skylag.jobs import collect, ingest, monitor, predict
from skylag.jobs.explore import AIRLINE_PERFORMANCE
from skylag.jobs.merge import CURRENT_FLIGHTS
from skylag.sources.warehouse import DEPARTURES, PREDICTIONS
from skylag.streaming.boards import FLIGHT_REVISIONS
from tests.support import (
    DAY,
    make_board_entry,
    make_df,
    make_reply,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    yield
    logging.getLogger("skylag").setLevel(logging.NOTSET)


def get_input_partition_dates(df):
    return sorted({re.search(r"day=([\d-]+)", path)[1] for path in df.inputFiles()})


@pytest.fixture
def fetched(spark, warehouse):
    """Fetch boards for 106 dates into the warehouse and return the feeds table path."""
    feeds_df = make_df(
        spark, schemas.FEEDS, [{"feed_id": 1}], hub="HUB", base_url="https://a.example"
    )
    body = make_reply(1, [make_board_entry()])["body"]
    collect.fetch_boards(
        feeds_df, DAY, lambda request: (200, body), warehouse, pause_seconds=0
    )
    feeds_df.write.parquet(path := warehouse.path_of("feeds"))
    return path


def test_nightly_commands_read_only_required_partitions(spark, warehouse, fetched):
    for spec in (PREDICTIONS, DEPARTURES):
        dates = [datetime(2024, month, day) for month in (1, 2, 3) for day in (1, 20)]
        rows = [
            {"prediction_date": str(day), "scheduled_departure": day} for day in dates
        ]
        warehouse.table(spec).append(make_df(spark, spec.schema, rows))

    def capture_job_args(module, job_name, *command):
        with patch.object(module, job_name) as mock_job:
            cli.main([*command, f"--warehouse={warehouse.root}"])
        return mock_job.call_args.args

    replies_df, *_ = capture_job_args(
        ingest, "load_day", "load-day", f"--feeds={fetched}", f"--run-date={DAY}"
    )
    assert get_input_partition_dates(replies_df) == ["2024-01-07"]
    placeholder_args = ["--airlines=a", "--bundle=b"]
    replies_df, *_ = capture_job_args(
        predict, "predict", "predict", *placeholder_args, f"--run-time={DAY}"
    )
    assert get_input_partition_dates(replies_df) == [
        f"2024-01-{day:02}" for day in range(1, 16)
    ]
    predictions_df, departures_df, *_ = capture_job_args(
        monitor, "track_quality", "monitor", "--since=2024-03-05"
    )
    assert get_input_partition_dates(predictions_df) == [
        "2024-02-20",
        "2024-03-01",
        "2024-03-20",
    ]
    assert get_input_partition_dates(departures_df) == ["2024-03-01", "2024-03-20"]


def test_stream_command_processes_fetched_replies(warehouse, fetched):
    cli.main(["stream", "--job=revisions", f"--warehouse={warehouse.root}"])
    assert (
        collect_sorted_tuples(warehouse.table(FLIGHT_REVISIONS).read(), "replies")
        == [(106,)] * 4
    )
    with pytest.raises(SystemExit, match="needs --departures"):
        cli.main(["stream", "--job=links", f"--warehouse={warehouse.root}"])


def test_query_command_writes_parquet_output(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "query",
            "--name=null_profile",
            f"--data={small_dir}",
            f"--output={output_path}",
        ]
    )
    assert spark.read.parquet(output_path).count() == 13
