"""Tests for line deduplication against hand-computed results and a SQL reference."""

import re

import duckdb

from skylag.llm import queries
from skylag.llm.line_dedup import drop_common_lines
from skylag.llm.queries_sql import DOCUMENTS_WITHOUT_COMMON_LINES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_are_intact,
    make_documents_df,
)
from tests.support import assert_same_table, get_executed_plan, collect_sorted_tuples


def run_line_dedup(spark, texts, ids=None):
    result_df = drop_common_lines(
        make_documents_df(spark, texts, ids), min_documents=3, min_length=4
    )
    return collect_sorted_tuples(result_df, "doc_id", "text", "n_lines", "n_dropped")


def test_keeps_common_line_only_in_document_with_largest_id(spark):
    texts = ["Menu\nown\n\n menu\r", "\tMENU\x0b", "one\nmenu\nmenu\n", "other"]
    assert run_line_dedup(spark, texts) == [
        (0, "own\n", 4, 2),
        (1, "", 1, 1),
        (2, "one\nmenu\nmenu\n", 4, 0),
        (3, "other", 1, 0),
    ]


def test_keeps_short_lines_rare_lines_and_non_ascii_variants(spark):
    texts = [
        "ééé \nrare\nrare\nÉcole",
        " ééé\nrare\nécole\n\u00a0nbsp",
        "ééé\nécole\nnbsp",
        "nbsp",
    ]
    assert [row[1] for row in run_line_dedup(spark, texts)] == texts


def test_rows_with_same_or_null_id_count_as_one_document(spark):
    texts = [
        "menu\npair",
        "pair",
        "pair\nmenu",
        "pair\nmenu",
        "menu\nown",
        "menu",
        None,
        "",
    ]
    assert run_line_dedup(spark, texts, ids=[None, None, 1, 1, 1, 2, 3, 4]) == [
        (1, "own", 2, 1),
        (1, "pair", 2, 1),
        (1, "pair", 2, 1),
        (2, "menu", 1, 0),
        (3, None, 1, 0),
        (4, "", 1, 0),
        (None, "pair", 1, 0),
        (None, "pair", 2, 1),
    ]


def test_handles_document_with_many_common_lines(spark):
    rows = run_line_dedup(spark, ["menu\n" * 100_000 + "end", "menu", "menu"])
    assert rows[0] == (0, "end", 100_001, 100_000)


def test_handles_common_line_in_heavily_duplicated_row(spark):
    rows = run_line_dedup(
        spark, ["menu\nown"] * 1_000 + ["menu", "menu"], ids=[0] * 1_000 + [1, 2]
    )
    assert rows == [(0, "own", 2, 1)] * 1_000 + [(1, "", 1, 1), (2, "menu", 1, 0)]


def test_preserves_extra_columns_and_avoids_python_udfs(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS * 5)
    result_df = drop_common_lines(drop_common_lines(docs_df))
    assert result_df.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    assert_extra_columns_are_intact(result_df)
    assert not re.findall(
        "Python|InArrow|Pandas|SinglePartition", get_executed_plan(result_df)
    )


def test_query_matches_sql_reference(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(DOCUMENTS_WITHOUT_COMMON_LINES).to_arrow_table()
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_table(queries.common_line_removal(spark, medium_dir), expected)
