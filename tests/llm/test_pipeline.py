"""Tests for the pipeline on injected bad documents and dirty rows, and all queries on empty tables."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skylag.llm import queries
from skylag.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_bytes,
    assert_extra_columns_are_intact,
    make_documents_df,
    encode_with_library,
)
from tests.support import collect_sorted_tuples

QUERIES = [
    queries.similar_embeddings,
    queries.document_shards,
    queries.stored_tokens,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.quality_scores,
    queries.near_duplicate_documents,
    queries.toxicity_scores,
    queries.near_duplicate_embeddings,
    queries.common_line_removal,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "embeddings"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_removes_its_injected_defect_and_keeps_clean_documents(
    spark, medium_dir
):
    corpus_pdf, labels_pdf = (
        pd.read_parquet(f"{medium_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    high_quality_texts = corpus_pdf.merge(labels_pdf).query(
        "quality == 1 and toxic == 0"
    )["text"]
    words = " ".join(high_quality_texts).split()
    clean_texts = [
        " ".join(words[start : start + 1_000]) for start in range(0, 8_000, 1_000)
    ]
    # The toxic phrases, all-caps text and boilerplate footer are synthetic test data.
    footer = "\nThis notice stands at the end of quite a few documents."
    injected_texts = {
        10: clean_texts[6] + " idiot, worthless trash" * 8,
        11: "!! ".join(clean_texts[7].upper().split()),
        12: clean_texts[0] + " too",
        13: clean_texts[0],
    }
    texts = {
        n: text + footer * (n > 0) for n, text in enumerate(clean_texts[:6])
    } | injected_texts
    docs_df = make_documents_df(spark, list(texts.values()), list(texts))
    docs_df = docs_df.withColumn("n_chars", F.length("text"))

    remaining_injected_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs_df, medium_dir).checkpoint()
        assert filtered_df.dtypes == docs_df.dtypes
        remaining_injected_ids.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")][6:]
        )
        docs_df = filtered_df
    assert remaining_injected_ids == [[11, 12, 13], [12, 13], [12, 13], []]
    expected = [*clean_texts[:5], texts[5]]
    assert collect_sorted_tuples(docs_df, "doc_id", "text") == list(enumerate(expected))
    assert collect_sorted_tuples(docs_df, "doc_id", "n_chars") == list(
        enumerate(map(len, expected))
    )

    pieces = collect_sorted_tuples(
        corpus_pipeline.pack(spark, docs_df, medium_dir), "doc_id", "start", "ids"
    )
    tokens = (
        as_bytes([*encode_with_library(queries.BYTE_TOKENIZER, text), 1])
        for text in expected
    )
    assert b"".join(ids for *_, ids in pieces) == b"".join(tokens)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_dirty_rows_and_preserves_columns(spark, small_dir, stage):
    sample_texts = (
        read_table(spark, small_dir, "documents").limit(4).toPandas()["text"].tolist()
    )
    texts = (EDGE_CASE_TEXTS + sample_texts) * 3
    docs_df = make_documents_df(
        spark, texts, ids=[None if n % 7 == 0 else n % 20 for n in range(len(texts))]
    )
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in ("score", "n_dropped", "fingerprint")}
    )
    filtered_df = stage(spark, docs_df, small_dir).checkpoint()
    assert filtered_df.dtypes == docs_df.dtypes
    assert_extra_columns_are_intact(filtered_df)


def test_end_to_end_run_packs_most_clean_documents_and_few_others(spark, medium_dir):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            corpus_pipeline.run(spark, medium_dir), "doc_id"
        )
    }
    labels_pdf = pd.read_parquet(f"{medium_dir}/labels.parquet")
    retention_rates = (
        labels_pdf["doc_id"]
        .isin(packed_ids)
        .groupby(labels_pdf.eval("quality > toxic"))
        .mean()
    )
    assert retention_rates[False] < 0.1
    assert retention_rates[True] > 0.8


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    def filter_english(spark, docs_df, sf_dir):
        return docs_df.where("lang = 'en'")

    def fail(spark, docs_df, sf_dir):
        return docs_df.withColumn(
            "text", F.raise_error("stopped midway").cast("string")
        )

    workspace = str(tmp_path / "stages")
    output = str(tmp_path / "sequences")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("filter", filter_english), ("packing", fail)]
    )
    with pytest.raises(Exception, match="stopped midway"):
        corpus_pipeline.run(spark, small_dir, workspace)

    resumed_stages = [("filter", fail), ("packing", corpus_pipeline.pack)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", resumed_stages)
    with pytest.raises(ValueError, match="belongs to a run over"):
        corpus_pipeline.run(spark, medium_dir, workspace)
    corpus_pipeline.main(
        ["--data", small_dir, "--workspace", workspace, "--output", output]
    )
    texts = pd.read_parquet(f"{small_dir}/documents.parquet").query("lang == 'en'")[
        "text"
    ]
    n_tokens = sum(
        len(encode_with_library(queries.BYTE_TOKENIZER, text)) + 1 for text in texts
    )
    assert pd.read_parquet(output)["n_tokens"].sum() == n_tokens
