"""Tests that sequence packing places every token exactly once with little padding."""

import zlib
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from skylag.llm import queries
from skylag.llm.packing import (
    assemble_sequences,
    assign_lanes,
    tokenize_into_pieces,
    pack_pieces,
)
from skylag.llm.packing_plan import (
    iter_integer_partitions,
    plan_sequences,
    solve_repeats,
)
from skylag.llm.queries import BYTE_TOKENIZER
from skylag.llm.tables import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_bytes,
    make_documents_df,
    encode_with_library,
    stored,
    table,
)
from tests.support import collect_sorted_tuples


def assert_contiguous_packing(packed_pdf, window):
    sequences = packed_pdf.sort_values("offset").groupby("sequence_id")
    assert list(sequences.groups) == list(range(len(sequences)))
    assert (
        sequences["length"].cumsum() - packed_pdf["length"] - packed_pdf["offset"] == 0
    ).all()
    assert sequences["length"].sum().max() <= window


def test_integer_partitions_match_brute_force():
    expected = {
        c[::-1] for c in combinations_with_replacement(range(21), 4) if sum(c) == 20
    }
    assert sorted(iter_integer_partitions(20, 4, 20)) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_solve_repeats_satisfies_nnls_optimality_conditions(seed):
    combinations = np.array(list(iter_integer_partitions(40, 3, 40)))
    target_counts = np.append(
        0, np.random.default_rng(seed).exponential(300, 40).round()
    )
    repeats = solve_repeats(combinations, target_counts)
    usage = np.array([np.bincount(row, minlength=41) for row in combinations])[:, 1:]
    negative_gradient = usage @ (target_counts[1:] - repeats @ usage)
    assert repeats.min() >= 0
    assert negative_gradient.max() < 1e-3
    assert np.abs(negative_gradient[repeats > 0]).max() < 1e-6


def test_least_squares_finds_perfect_packing_missed_by_best_fit():
    plan = plan_sequences(
        {51: 600, 27: 600, 26: 600, 23: 1_200}, 100, depth=4, classes=100
    )
    assert {pattern.free for pattern in plan} == {0}


@pytest.mark.parametrize("window", [1, 7, 1_000, 2_048])
@pytest.mark.parametrize("mean_length", [3, 200, 900])
def test_plan_uses_each_piece_exactly_once_at_scale(window, mean_length):
    lengths = np.random.default_rng(1).geometric(1 / mean_length, 20_000) % window + 1
    histogram = {
        length: count * 10**7 + 1 for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_sequences(histogram, window, depth=3, classes=256)
    used_counts = Counter()
    for pattern in plan:
        assert pattern.free == window - sum(pattern.copies.elements()) >= 0
        used_counts.update(
            {
                length: copies * pattern.repeats
                for length, copies in pattern.copies.items()
            }
        )
    assert used_counts == histogram
    if window > 100:
        assert sum(p.free * p.repeats for p in plan) < 0.01 * window * sum(
            p.repeats for p in plan
        )


def test_packing_round_trips_edge_case_and_duplicate_documents(spark):
    texts = [*EDGE_CASE_TEXTS, "no id", *["the same row"] * 30]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, *[99] * 30]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, texts, ids),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        1,
        64,
    )
    packed_df = pack_pieces(pieces_df, window=64, lanes=5).checkpoint()
    assert_contiguous_packing(packed_df.toPandas(), 64)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 9, 64).collect()
    }
    actual = Counter()
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * sequence.n_tokens :] == as_bytes(
            [9] * (64 - sequence.n_tokens)
        )
        assert piece.offset in sequence.offsets
        content = sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
        actual[piece.doc_id, piece.start, piece.doc_tokens, bytes(content)] += 1
    tokens = ([*encode_with_library(BYTE_TOKENIZER, text), 1] for text in texts)
    assert actual == Counter(
        (doc_id, start, len(token_ids), as_bytes(token_ids[start : start + 64]))
        for doc_id, token_ids in zip(ids, tokens, strict=True)
        for start in range(0, len(token_ids), 64)
    )


def test_packing_is_independent_of_partitioning_and_extra_columns(spark):
    rows = [(n, 0, 5 if n % 3 else n % 16 + 1, "mine", "old") for n in range(300)]
    pieces_df = table(
        spark, "doc_id long, start long, length int, rank string, OFFSET string", rows
    )
    baseline_df, repartitioned_df = (
        pack_pieces(df, window=16) for df in (pieces_df, pieces_df.repartition(7))
    )
    assert baseline_df.columns == [
        "doc_id",
        "start",
        "length",
        "rank",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_tuples(baseline_df) == collect_sorted_tuples(repartitioned_df)
    assert set(collect_sorted_tuples(baseline_df, "rank")) == {("mine",)}


def test_pieces_with_skewed_id_are_spread_across_lanes_and_all_packed(spark):
    rows = [(n if n % 3 else None, 0, n % 16 + 1 if n % 3 else 5) for n in range(3_000)]
    pieces_df = table(spark, "doc_id long, start long, length long", rows)
    assigned_df, counts_df = assign_lanes(
        pieces_df.selectExpr("length", "xxhash64(doc_id) AS tie"), 64
    )
    assert collect_sorted_tuples(
        assigned_df.groupBy("length", "lane").count()
    ) == collect_sorted_tuples(counts_df)
    assert max(Counter(collect_sorted_tuples(assigned_df, "lane")).values()) < 100
    packed_df = pack_pieces(pieces_df, window=16, lanes=64)
    assert collect_sorted_tuples(
        packed_df, *pieces_df.columns
    ) == collect_sorted_tuples(pieces_df)
    assert_contiguous_packing(packed_df.toPandas(), 16)


def test_rejects_pieces_with_invalid_length(spark):
    rows = [(1, 0, 17), (2, 0, 0), (3, 0, None), (4, 0, 16)]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(spark, "doc_id long, start long, length long", rows), window=16
        )


def test_packed_pieces_query_covers_every_token_with_little_padding(spark, medium_dir):
    packed_pdf = queries.packed_pieces(spark, medium_dir).toPandas()
    assert_contiguous_packing(packed_pdf, 2_048)
    assert (
        packed_pdf["length"].sum() > 0.99 * 2_048 * packed_pdf["sequence_id"].nunique()
    )
    expected = {
        (doc_id, start, zlib.crc32(as_bytes(ids[start : start + 2_048])))
        for doc_id, text in stored(medium_dir, "documents", "doc_id", "text")
        for ids in [[*encode_with_library(BYTE_TOKENIZER, text), 1]]
        for start in range(0, len(ids), 2_048)
    }
    actual = packed_pdf[["doc_id", "start", "ids_crc32"]].itertuples(index=False)
    assert sorted(actual) == sorted(expected)
