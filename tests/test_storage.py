"""Tests for warehouse tables, file formats and the shared checkpoint directory."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from skylag import runtime, schemas
from skylag.operators import boards
from skylag.sources import bodies, day_table, extract
from skylag.sources.airlines import read_airlines, write_airlines
from skylag.sources.day_table import ConflictingWrite, DatePartitionedTable
from skylag.sources.files import Folder
from skylag.sources.warehouse import TableSpec
from tests.support import (
    DAY,
    Stop,
    make_board_entry,
    make_df,
    make_reply,
    inject_failure_before_commit,
    collect_sorted_tuples,
)

NOTES = TableSpec(
    "notes", schemas.build_schema(note=schemas.STRING, on=schemas.DATE), "on"
)
NEXT_DAY = date(2024, 1, 9)


def make_notes_df(spark, **dates_by_note):
    return make_df(
        spark,
        NOTES.schema,
        [{"note": note, "on": day} for note, day in dates_by_note.items()],
    )


def collect_notes(df):
    return "".join(note for (note,) in collect_sorted_tuples(df, "note"))


def test_new_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.table(NOTES).read()
    assert (df.count(), df.schema) == (0, NOTES.schema)


def test_replace_preserves_other_partitions_and_reader_snapshots(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(make_notes_df(spark, a=DAY, b=NEXT_DAY, c=None, d=date(24, 1, 1)))
    table.append(make_notes_df(spark, e=DAY))
    snapshot_df = table.read()
    null_partition_files = table.read([None]).inputFiles()

    table.replace(make_notes_df(spark, f=DAY), days=[NEXT_DAY])
    assert (collect_notes(table.read()), collect_notes(snapshot_df)) == ("cdf", "abcde")
    assert table.days() == {DAY, None, date(24, 1, 1)}
    assert table.read([None, NEXT_DAY]).inputFiles() == null_partition_files
    assert len(table.superseded_folders()) == 3

    table.overwrite(make_notes_df(spark, g=NEXT_DAY))
    assert collect_notes(table.read()) == "g"


@pytest.mark.parametrize(("size", "shuffled"), [(200_000, False), (200, True)])
def test_append_shuffles_only_to_avoid_small_files(spark, warehouse, size, shuffled):
    date_expr = f"if(id % 2 = 0, DATE '{DAY}', NULL) AS `on`"
    df = spark.range(0, size, 1, 4).selectExpr("string(id) AS note", date_expr)
    table = warehouse.table(NOTES)
    with patch.object(
        day_table, "deal_by_day", side_effect=day_table.deal_by_day
    ) as repartition_spy:
        table.append(df)
    assert repartition_spy.called == shuffled
    assert [table.read([day]).distinct().count() for day in (DAY, None)] == [
        size // 2
    ] * 2


@pytest.mark.parametrize("counted", [0, 50_000, 100_000])
def test_write_layout_splits_skewed_partitions_and_preserves_all_rows(
    spark, warehouse, counted
):
    date_expr = f"if(id < 90000, DATE '{DAY}', NULL) AS `on`"
    df = spark.range(0, 100_000, 1, 8).selectExpr("'a' AS note", date_expr)
    layout = day_table.WriteLayout(
        day_table.day_counts(df.limit(counted), "on"), settled=False
    )
    table = warehouse.table(NOTES)
    table.replace(df, layout=layout)
    assert [table.read([day]).count() for day in (DAY, None)] == [90_000, 10_000]
    assert (len(table.read([DAY]).inputFiles()) > 1) == (counted > 0)


def test_append_once_is_idempotent_after_failed_commit(spark, warehouse, monkeypatch):
    table = warehouse.table(NOTES)
    inject_failure_before_commit(monkeypatch, 0)
    with pytest.raises(Stop):
        table.append_once(make_notes_df(spark, a=DAY), "load")
    assert collect_notes(table.read()) == ""
    assert table.append_once(make_notes_df(spark, a=DAY), "load").days == {DAY}
    assert table.append_once(make_notes_df(spark, a=DAY), "load").days == {DAY}
    with pytest.raises(ConflictingWrite):
        table.append_once(make_notes_df(spark, b=DAY), "load")
    assert collect_notes(table.read()) == "a"


def test_partition_reads_and_writes_skip_commits_for_other_months(spark, warehouse):
    table = warehouse.table(NOTES)
    root = Path(warehouse.path_of("notes"))
    for month in range(1, 8):
        table.append(
            make_notes_df(spark, a=date(2023, month, 1)), tags=[f"load:{month}"]
        )
    assert len({path.stat().st_size for path in root.glob("_commits/*.json")}) == 1

    with patch.object(
        Folder, "read_json", autospec=True, side_effect=Folder.read_json
    ) as read_json_spy:
        table = warehouse.table(NOTES)
        table.append_once(make_notes_df(spark, b=DAY), "load:8")
        assert collect_notes(table.read([DAY, date(2023, 7, 1)])) == "ab"
        assert table.days_from(date(2023, 7, 2)) == {DAY}
    assert read_json_spy.call_count == 2


def test_ignores_index_entries_from_failed_commit(spark, warehouse):
    table = warehouse.table(NOTES)
    with patch.object(Folder, "write_json", side_effect=Stop), pytest.raises(Stop):
        table.append(make_notes_df(spark, a=DAY), tags=["first"])
    for _ in range(2):
        assert (table.log.tagged(["first"]), table.days([DAY])) == ([], set())
        table.append(make_notes_df(spark, b=None))


def test_append_fails_when_concurrent_writer_commits_first(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(NOTES)
    original_write = DatePartitionedTable._write

    def write_after_concurrent_commit(self, df):
        monkeypatch.undo()
        table.append(make_notes_df(spark, b=DAY))
        return original_write(self, df)

    monkeypatch.setattr(DatePartitionedTable, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(make_notes_df(spark, a=DAY))
    assert collect_notes(table.read()) == "b"


def test_airline_file_round_trip_preserves_edge_case_strings(spark, tmp_path):
    names = [
        'Aérea "Sur", S.A.',
        " wide ",
        "back\\slash\\",
        "two\nlines",
        "#hash",
        "",
        "NA",
        None,
    ]
    rows = [
        {"icao": name, "iata": name, "airline_name": name, "aircrafts": 1}
        for name in names
    ]
    airlines_df = make_df(spark, schemas.AIRLINES, [*rows, {}])
    write_airlines(airlines_df, str(tmp_path / "airlines"))
    assert collect_sorted_tuples(
        read_airlines(spark, str(tmp_path / "airlines"))
    ) == collect_sorted_tuples(airlines_df)


def test_every_extract_line_is_parsed_or_quarantined(spark):
    timestamp = datetime(2024, 3, 10, 2, 30)
    valid_cases = {
        "2024-03-10T02:30:00Z,true,false,-8": (timestamp, True, False, -8.0),
        "2024-03-10T02:30:00Z,false,true,007.50": (timestamp, False, True, 7.5),
        "2024-03-10T02:30:00Z,true,true,NA": (timestamp, True, True, None),
        "2024-03-10T02:30:00Z,true,true,": (timestamp, True, True, None),
    }
    # These malformed lines are synthetic test data.
    invalid_suffixes = [
        "TRUE,true,1",
        "true,,1",
        "true,true",
        "true,true,1,",
        "true,true, 1",
        'true,true,"1"',
    ]
    invalid_suffixes += [
        f"true,true,{delay}" for delay in ("1e3", "+1", ".5", "1.", "NaN", "na", "٣")
    ]
    invalid_times = [
        "2023-02-29T10:00:00Z",
        "2024-03-10T24:00:00Z",
        "2024-03-10T10:00:60Z",
        "2024-03-10",
    ]
    invalid_lines = [
        "",
        "scheduled_date,arrival,cargo,delayed_minutes",
        *(f"2024-03-10T02:30:00Z,{suffix}" for suffix in invalid_suffixes),
        *(f"{time},true,true,1" for time in invalid_times),
    ]
    lines = [
        {"line_id": n, "line": line}
        for n, line in enumerate([*valid_cases, *invalid_lines])
    ]
    parsed_df = extract.parse_lines(make_df(spark, schemas.EXTRACT_LINES, lines))
    assert [
        row[1:] for row in collect_sorted_tuples(extract.valid_flights(parsed_df))
    ] == list(valid_cases.values())
    assert [
        line for _, line in collect_sorted_tuples(extract.invalid_lines(parsed_df))
    ] == invalid_lines


def test_extract_round_trips_through_csv(spark, tmp_path):
    rows = [{"delayed_minutes": delay} for delay in (-8.0, None, 0.5, 52_596_000.0)]
    timestamp = datetime(2024, 3, 10, 2, 30)
    flights_df = make_df(
        spark,
        schemas.EXTRACT,
        rows,
        scheduled_date=timestamp,
        arrival=True,
        cargo=False,
    )
    extract.write_extract(flights_df.coalesce(1), str(tmp_path / "extract"))
    (csv_path,) = (tmp_path / "extract").glob("*.csv")
    assert csv_path.read_text().splitlines()[:3] == [
        "scheduled_date,arrival,cargo,delayed_minutes",
        "2024-03-10T02:30:00Z,true,false,-8",
        "2024-03-10T02:30:00Z,true,false,",
    ]
    assert collect_sorted_tuples(
        extract.read_extract(spark, str(tmp_path / "extract"))
    ) == collect_sorted_tuples(flights_df)


def test_reads_one_reply_body_per_file(spark, tmp_path):
    (tmp_path / "whole.json").write_text(
        make_reply(1, [make_board_entry()])["body"].replace(", ", ",\n")
    )
    (tmp_path / "cut.json").write_text('[{"list": [')
    valid_replies_df = boards.filter_valid_replies(
        bodies.read_body_files(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(
        boards.flatten_entries(valid_replies_df), "entry_time"
    ) == [("12:00",)]


def test_workspaces_and_checkpoints_use_configured_shared_dir(spark):
    shared_dir = Path(spark.conf.get(runtime.CHECKPOINT_SETTING))
    assert Path(runtime.new_workspace_path(spark, "job")).parent == shared_dir
    assert str(shared_dir) in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(session)
