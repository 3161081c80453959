"""Near-duplicate detection with SimHash, bucketed by the anchor points of a covering code.

This follows Afrati et al. (2012), "Fuzzy joins using MapReduce". Every bit string is within the
covering radius of an anchor, called its home anchor. Replicating a string to all anchors within
that radius plus the distance threshold therefore includes the home anchor of each neighbour.

A code on all 64 bits would need many thousands of copies of each fingerprint. But if two
fingerprints differ in at most 4 bits, their low halves differ in at most 2 or their high halves in
at most 1. So each half is covered separately, using as anchors the 2**26 codewords of the Hamming
code of length 31 and radius 1. The replication factor is about 170, with no false negatives.
"""

from collections.abc import Iterator
from functools import cache
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skylag.llm.batches import map_texts
from skylag.llm.buckets import (
    TILE_ENTRIES,
    compare_in_buckets,
    iter_candidate_pairs,
    filter_pairs,
)
from skylag.llm.components import STARS_SCHEMA, UnionFind, connected_components
from skylag.llm.rows import ROW_COLUMN, nest, unnest
from skylag.operators.joins import first_per_key, skew_aware_lookup, force_shuffle_join
from skylag.runtime import materialize, ship_package, ensure_parallelism

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
CODE_LENGTH = 31
COVERING_RADIUS = 1

_ENTRY_DTYPE = np.dtype([("bucket", "<u4"), ("home", "?"), ("fingerprint", "<u8")])
_ENTRIES_PER_BATCH = 1 << 20
_SHINGLES_PER_BATCH = (1 << 16) - 1


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, full-text `fingerprint` (a long) and `component_id`.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Other
    columns are dropped. See `group_fingerprints` for grouping rules and null or duplicate ids.
    """
    fingerprints_df = _fingerprint_documents(
        docs, F.col(id_col).cast("long"), text_col, shingle_words
    )
    return group_fingerprints(fingerprints_df, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `group_by_simhash` group, with all its columns.

    The row with the smallest id is kept, with null ids ranked last. Rows sharing an id are grouped
    by their own text, so an id may be kept in several groups. Ties within a group are broken by row
    content, regardless of row order. Empty input returns no rows.
    """
    doc_id = F.col(id_col).cast("long")
    doc_key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_col).alias("version"),
    )
    members_df = _assign_components(
        _fingerprint_documents(docs, doc_key, text_col, shingle_words), max_distance
    )
    canonical_df = members_df.groupBy("component").agg(F.min("first_id").alias("doc"))
    tiebreaker = F.col(ROW_COLUMN).dropFields(text_col).cast("string")
    deduped_df = first_per_key(nest(docs, doc=doc_key), ["doc"], [tiebreaker])
    return unnest(deduped_df.join(force_shuffle_join(canonical_df), "doc", "left_semi"))


def _fingerprint_documents(
    docs: DataFrame, doc_id: Column, text_col: str, shingle_words: int
) -> DataFrame:
    ship_package(docs.sparkSession)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    fingerprint = map_texts(text_col, fingerprint_batch, "long")
    return docs.select(doc_id.alias("doc_id"), fingerprint.alias("fingerprint"))


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, counting duplicates. A text with fewer than
    `shingle_words` words is a single shingle.
    """
    words = text.lower().split()
    lagged = (islice(words, lag, None) for lag in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*lagged, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, its component's smallest id.

    Fingerprints within Hamming distance `max_distance` are connected. Ids only label components:
    duplicate ids do not connect rows, and `component_id` is null if all ids in a component are null.
    Empty input returns no rows.
    """
    fingerprints_df = materialize(fingerprints_df.select("doc_id", "fingerprint"))
    members_df = materialize(
        _assign_components(fingerprints_df, max_distance, tile_entries)
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = skew_aware_lookup(members_df, min_ids_df, ["component"]).select(
        "fingerprint", "component_id"
    )
    grouped_df = skew_aware_lookup(
        fingerprints_df, materialize(lookup_df), ["fingerprint"]
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def _assign_components(
    fingerprints_df: DataFrame, max_distance: int, tile_entries: int = TILE_ENTRIES
) -> DataFrame:
    """Return each distinct `fingerprint`, its smallest `doc_id` (`first_id`) and its `component`."""
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges_df = _link_fingerprints(
        distinct_df.select("fingerprint").dropna(), max_distance, tile_entries
    )
    # Without this checkpoint, each task would tie up two Python workers and their memory.
    components_df = connected_components(materialize(edges_df)).toDF(
        "fingerprint", "component"
    )
    members_df = distinct_df.join(
        force_shuffle_join(components_df), "fingerprint", "left"
    )
    return members_df.withColumn("component", F.coalesce("component", "fingerprint"))


def find_nearby_anchors(
    words: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word indices, anchors) for all anchors within `radius` bits of each 31-bit word."""
    syndromes = _compute_syndromes(words)
    word_indices, anchors = [], []
    for syndrome, masks in enumerate(_flips_by_syndrome(radius)):
        matches = np.flatnonzero(syndromes == syndrome)
        word_indices.append(np.repeat(matches, len(masks)))
        anchors.append((words[matches, None] ^ masks).ravel())
    return np.concatenate(word_indices), np.concatenate(anchors)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """XOR the 1-based positions of each word's set bits. The result is 0 exactly for anchors."""
    bits = np.arange(CODE_LENGTH, dtype=np.uint32)
    return np.bitwise_xor.reduce((words[:, None] >> bits & 1) * (bits + 1), axis=1)


@cache
def _flips_by_syndrome(radius: int) -> list[np.ndarray]:
    """Group masks of up to `radius` bits by syndrome. `word ^ mask` is an anchor if syndromes match."""
    bits = [1 << bit for bit in range(CODE_LENGTH)]
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    masks = np.fromiter(map(sum, subsets), np.uint32)
    syndromes = _compute_syndromes(masks)
    return [masks[syndromes == syndrome] for syndrome in range(CODE_LENGTH + 1)]


def _link_fingerprints(
    distinct_df: DataFrame, max_distance: int, tile_entries: int
) -> DataFrame:
    """Return a reduced edge list that connects all distinct fingerprints within `max_distance`."""
    # If both halves exceed their thresholds, the total distance exceeds `max_distance`.
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    radii = [COVERING_RADIUS + threshold for threshold in thresholds if threshold >= 0]
    num_copies = sum(len(_flips_by_syndrome(radius)[1]) for radius in radii)

    def replicate(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        values = batch["fingerprint"].to_numpy().view(np.uint64)
        for chunk in np.array_split(
            values, len(values) * num_copies // _ENTRIES_PER_BATCH + 1
        ):
            yield np.concatenate(
                [_build_bucket_entries(chunk, *half) for half in enumerate(radii)]
            )

    def find_edges(home_entries: np.ndarray, probe_entries: np.ndarray) -> pa.Table:
        probe_entries = probe_entries[
            np.isin(probe_entries["bucket"], home_entries["bucket"])
        ]
        values = np.concatenate(
            [home_entries["fingerprint"], probe_entries["fingerprint"]]
        )
        union_find = UnionFind(values.view(np.int64))
        for left, right in iter_candidate_pairs(home_entries, probe_entries):
            right = right + len(home_entries)
            roots = union_find.roots()
            is_match = np.bitwise_count(values[left] ^ values[right]) <= max_distance
            union_find.link(
                *filter_pairs(is_match & (roots[left] != roots[right]), left, right)
            )
        return union_find.stars()

    expected_entries = num_copies * distinct_df.count()
    return compare_in_buckets(
        ensure_parallelism(distinct_df),
        replicate,
        _ENTRY_DTYPE,
        expected_entries,
        find_edges,
        STARS_SCHEMA,
        tile_entries,
    )


def _build_bucket_entries(
    fingerprints: np.ndarray, half: int, radius: int
) -> np.ndarray:
    """Build one entry per fingerprint and anchor within `radius` of its low (0) or high (1) half."""
    words = (fingerprints >> np.uint64(32 * half)).astype(np.uint32) & (
        1 << CODE_LENGTH
    ) - 1
    word_indices, anchors = find_nearby_anchors(words, radius)
    entries = np.empty(len(anchors), _ENTRY_DTYPE)
    entries["bucket"] = anchors | np.uint32(half << CODE_LENGTH)
    entries["home"] = np.bitwise_count(anchors ^ words[word_indices]) <= COVERING_RADIUS
    entries["fingerprint"] = fingerprints[word_indices]
    return entries
