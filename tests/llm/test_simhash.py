"""Tests for SimHash fingerprints, anchors and connected components against brute force."""

import re
import string

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from skylag.llm import queries, simhash
from skylag.llm.buckets import compare_in_buckets, iter_candidate_pairs
from skylag.llm.components import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_are_intact,
    make_documents_df,
    reference_component_ids,
    stored,
    table,
)
from tests.support import collect_sorted_tuples


def plain_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=4):
    values = np.array(fingerprints, np.uint64)
    return reference_component_ids(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )


def test_fingerprints_match_reference_implementation():
    for text in [*EDGE_CASE_TEXTS, "a B c", "a b c d e", "x " * 70_000]:
        assert simhash.compute_fingerprint(
            (text or "").encode(), 4
        ) % 2**64 == plain_fingerprint(text)


def test_every_word_has_exactly_one_anchor_within_covering_radius():
    words = np.random.default_rng(0).integers(0, 2**31, 2_000).astype(np.uint32)
    positions, anchors = simhash.find_nearby_anchors(words, simhash.COVERING_RADIUS)
    assert sorted(positions) == list(range(len(words)))
    assert np.bitwise_count(anchors ^ words[positions]).max() == simhash.COVERING_RADIUS


@pytest.mark.parametrize(
    ("max_distance", "tile_entries"), [(4, 16_384), (4, 300), (0, 50), (5, 900)]
)
def test_fingerprint_groups_match_brute_force(spark, max_distance, tile_entries):
    rng = np.random.default_rng(max_distance)

    def flip_random_bits(value, num_bits, bit_width=64):
        return value ^ sum(
            1 << int(bit) for bit in rng.choice(bit_width, num_bits, replace=False)
        )

    base_values = [int(value) for value in rng.integers(0, 2**64, 300, dtype=np.uint64)]
    values = [
        *base_values,
        *(flip_random_bits(base, 3 + n % 4) for n, base in enumerate(base_values)),
    ]
    values += [
        flip_random_bits(base_values[0], 6, bit_width=20) for _ in range(300)
    ] + [base_values[1]] * 450
    for _ in range(40):
        values.append(flip_random_bits(values[-1], 4))
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = table(
        spark, "doc_id long, fingerprint long", enumerate(signed_values)
    )
    groups = collect_sorted_tuples(
        simhash.group_fingerprints(fingerprints_df, max_distance, tile_entries)
    )
    assert [component for *_, component in groups] == brute_force_components(
        values, max_distance
    )


def test_hot_bucket_is_split_into_bounded_tiles_comparing_each_pair_once(spark):
    entry_dtype = np.dtype([("bucket", "<i8"), ("home", "?"), ("id", "<i8")])

    def replicate(batch):
        yield np.array(
            [(n * (n % 3 > 0), n % 2 == 0, n) for n in batch["id"].to_pylist()],
            entry_dtype,
        )

    def count_pairs(build_entries, probe_entries):
        num_pairs = sum(
            np.broadcast(*indices).size
            for indices in iter_candidate_pairs(build_entries, probe_entries)
        )
        return pa.table(
            {
                "pairs": [num_pairs],
                "size": [max(len(build_entries), len(probe_entries))],
            }
        )

    schema = "pairs long, size long"
    tiles_df = compare_in_buckets(
        spark.range(6_000), replicate, entry_dtype, 6_000, count_pairs, schema, 200
    )
    pair_counts, sizes = zip(*collect_sorted_tuples(tiles_df), strict=True)
    assert sum(pair_counts) == 1_000 * 2_000 + 2_000
    assert max(sizes) < 500


@pytest.mark.parametrize("at_once", [1, 1_000, 1 << 18])
def test_candidate_pairs_use_2d_indices_only_for_large_buckets(at_once):
    rng = np.random.default_rng(0)
    entry_dtype = np.dtype([("bucket", "<i8")])
    build_entries = rng.permutation([*range(60), *[10] * 90, *[59] * 80]).astype(
        entry_dtype
    )
    probe_entries = rng.permutation([*range(0, 58, 2)] * 2 + [10] * 200).astype(
        entry_dtype
    )
    pair_counts = np.zeros((len(build_entries), len(probe_entries)), int)
    large_buckets = set()
    for build_idx, probe_idx in iter_candidate_pairs(
        build_entries, probe_entries, at_once
    ):
        np.add.at(pair_counts, (build_idx, probe_idx), 1)
        if build_idx.ndim == 2:
            large_buckets.update(build_entries["bucket"][build_idx].ravel())
    np.testing.assert_array_equal(
        pair_counts, build_entries["bucket"][:, None] == probe_entries["bucket"]
    )
    assert large_buckets == {10}


def test_connected_components_handles_long_chain_and_large_star_across_tasks(spark):
    chain = [(n, n + 1) for n in range(-200, 400)]
    star = [(5_000, n) for n in range(1_000, 1_600)]
    edges_df = table(
        spark, "a long, b long", [*chain, *star, *star, (777, 777)]
    ).repartition(4)
    expected = [(n, -200) for n in range(-200, 401)] + [
        (n, 1_000) for n in range(1_000, 1_600)
    ]
    assert collect_sorted_tuples(
        connected_components(edges_df, links_per_task=150)
    ) == [*expected, (5_000, 1_000)]


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = " ".join(f"word{n}" for n in range(3_000))
    texts = [
        long_text,
        long_text + " more",
        long_text.upper(),
        None,
        "",
        "own",
        "own",
        "no id",
        "own",
    ]
    docs_df = make_documents_df(spark, texts, ids=[3, 1, 2, 5, 4, 6, 6, None, None])
    groups = collect_sorted_tuples(
        simhash.group_by_simhash(docs_df), "doc_id", "component_id"
    )
    assert groups[:7] == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (6, 6)]
    assert groups[7:] == [(None, 6), (None, None)]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    expected = [(1, long_text + " more"), (4, ""), (6, "own"), (None, "no id")]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == expected
    assert_extra_columns_are_intact(deduplicated_df)


def test_deduplication_keeps_one_row_per_group_with_non_unique_ids(spark):
    expected = [(1, "apples", "a"), (1, "pears", "a"), (5, "plums", "a")]
    duplicates = [(1, "pears", "b"), (2, "pears", "a"), (5, "apples", "a")]
    docs_df = table(
        spark,
        "doc_id long, text string, source string",
        duplicates + expected + expected,
    )
    assert collect_sorted_tuples(simhash.drop_near_duplicates(docs_df)) == expected


def test_near_duplicate_query_matches_brute_force(spark, small_dir):
    ids, texts = zip(*stored(small_dir, "documents", "doc_id", "text"), strict=True)
    fingerprints = list(map(plain_fingerprint, texts))
    components = [ids[root_idx] for root_idx in brute_force_components(fingerprints)]
    expected = zip(
        ids, (f"{value:016x}" for value in fingerprints), components, strict=True
    )
    assert collect_sorted_tuples(
        queries.near_duplicate_documents(spark, small_dir)
    ) == list(expected)
    assert len(set(components)) < len(ids)
