"""Test data builders and result comparison helpers. All flights and feeds are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame

from skylag import schemas
from skylag.runtime import create_local_df
from skylag.sources.day_table import DatePartitionedTable
from skylag.sources.inputs import INPUT_SCHEMAS

DAY = date(2024, 1, 8)
NOON = datetime(2024, 1, 8, 12)


def make_df(spark, schema, rows, **defaults):
    """Build a DataFrame from dicts. Missing columns fall back to `defaults`, then to null."""
    filled_rows = ({**defaults, **row} for row in rows)
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in filled_rows], schema
    )


def collect_sorted_tuples(rows, *columns):
    """Collect the rows of a DataFrame as tuples in a deterministic order."""
    return _sorted_rows((rows.select(*columns) if columns else rows).toArrow())


def _sorted_rows(table):
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def _sort_key(row):
    def normalize(value):
        if isinstance(value, float):
            return round(value, 9)
        return repr(value) if isinstance(value, list | dict) else value

    return [(value is None, 0 if value is None else normalize(value)) for value in row]


def after(minutes, start=NOON):
    return None if minutes is None else start + timedelta(minutes=int(minutes))


def departure(minutes=0, delay=0, **columns):
    """Build a departure record scheduled `minutes` after noon."""
    times = {
        "scheduled_departure": after(minutes),
        "actual_departure": (
            None if None in (minutes, delay) else after(minutes + delay)
        ),
    }
    flight = {
        "flight_num": "AA 2",
        "origin": "HUB",
        "destination": "FAR",
        "airline": "AAA",
    }
    return {**times, **flight, "arrival": False, "cargo": False, **columns}


def make_arrival(minutes=-60, delay=0, **columns):
    """Build an arrival record on the reverse route of `departure`, scheduled `minutes` after noon."""
    times = {
        "scheduled_arrival": after(minutes),
        "actual_arrival": None if None in (minutes, delay) else after(minutes + delay),
    }
    flight = {
        "flight_num": "AA 1",
        "origin": "FAR",
        "destination": "HUB",
        "airline": "AAA",
    }
    return {**times, **flight, "arrival": True, "cargo": False, **columns}


def make_board_entry(flight_num="AA 2", time="12:00", status="Dep 12:05", **fields):
    flight_fields = {
        "flight": [{"no": flight_num, "airline": "AAA"}],
        "origin": ["FAR"],
        "destination": ["FAR"],
    }
    return {"time": time, "status": status, **flight_fields, **fields}


def make_reply(reply_id, entries=(), day=DAY, **columns):
    """Build a departure board response fetched the next day. Higher IDs are fetched later."""
    return {
        "reply_id": reply_id,
        "feed_id": 1,
        "hub": "HUB",
        "request_date": day,
        "arrival": False,
        "cargo": False,
        "fetched_at": datetime(day.year, day.month, day.day)
        + timedelta(days=1, minutes=reply_id),
        "status_code": 200,
        "body": json.dumps([{"date": str(day), "list": list(entries)}]),
        **columns,
    }


def replies(spark, *rows):
    return make_df(spark, schemas.BOARD_REPLIES, rows)


def sql(data_dir, query):
    """Run a DuckDB query over the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_table(rows, expected):
    """Assert that a result equals an Arrow table, ignoring row order and floating-point error."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    assert table.column_names == expected.column_names
    actual_rows = _sorted_rows(table)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def pairwise_auc(scores, labels):
    """Compute the AUC by brute force over all positive-negative pairs."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def _report_paths(warehouse, job, name):
    paths = Path(warehouse.root, "reports", job).glob(f"*/{name}")
    return sorted(paths, key=lambda path: path.stat().st_mtime_ns)


def read_report_table(warehouse, job, name):
    """Read the named report table across all runs of a job."""
    return warehouse.spark.read.parquet(*map(str, _report_paths(warehouse, job, name)))


def read_report_metrics(warehouse, job, name):
    """Read the named metrics from a job's latest run."""
    return json.loads(_report_paths(warehouse, job, f"{name}.json")[-1].read_text())


class Stop(Exception):
    """Raised to simulate a job being killed."""


def inject_failure_before_commit(monkeypatch, commits_allowed):
    """Allow `commits_allowed` table writes, then fail once between writing and committing."""
    original_write = DatePartitionedTable._write
    written_dirs = []

    def write_with_failure(table, rows):
        output_dir = original_write(table, rows)
        written_dirs.append(output_dir)
        if len(written_dirs) == commits_allowed + 1:
            raise Stop
        return output_dir

    monkeypatch.setattr(DatePartitionedTable, "_write", write_with_failure)


def get_executed_plan(rows):
    """Execute a DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
