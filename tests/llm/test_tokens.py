"""Tests for fragment caching, trie BPE and token files against full-text `tokenizers` output."""

import hashlib
import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import BPE

from skylag.llm import bpe, queries, tokenizing
from skylag.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from skylag.llm.tables import resolve_tokenizer_path
from skylag.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_bytes,
    assert_extra_columns_are_intact,
    make_documents_df,
    encode_with_library,
    library_tokenizer,
    stored,
    table,
)
from tests.support import collect_sorted_tuples

SPECS = {
    name: library_tokenizer(name).to_str() for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
}
TEXT_FRAGMENTS = [
    *"aAsté1 \n\t'.,!<\u00a0\u0301\u0085\u2003日×Σ",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", SPECS)
@HYPOTHESIS_SETTINGS
@given(texts=TEXTS_STRATEGY)
def test_cached_fragment_encoding_matches_full_text_encoding(name, texts):
    encoder = tokenizing.library_encoder(SPECS[name])
    assert encode_texts(encoder, texts) == [
        encode_with_library(name, text) for text in texts
    ]


def test_fragment_is_encoded_once_until_evicted_from_cache():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return [[len(word)] for word in words]

    caching_encoder, evicting_encoder = (
        tokenizing.CachingEncoder(encode_as_lengths, True, size) for size in (1_000, 0)
    )
    for encoder in (
        caching_encoder,
        caching_encoder,
        evicting_encoder,
        evicting_encoder,
    ):
        assert encode_texts(encoder, ["a bb bb", "", "a"]) == [[1, 3, 3], [], [1]]
    assert cache_misses == [" bb", "a"] * 3


def test_fragment_encoding_is_enabled_only_for_known_tokenizers():
    assert all(tokenizing.allows_fragments(json.loads(spec)) for spec in SPECS.values())
    spec = json.loads(SPECS[BYTE_TOKENIZER])
    spec["pre_tokenizer"]["add_prefix_space"] = True
    assert not tokenizing.allows_fragments(spec)
    actual = encode_texts(
        tokenizing.library_encoder(json.dumps(spec)), ["one, two.\nThree"]
    )
    assert actual == [encode_with_library(BYTE_TOKENIZER, " one, two.\nThree")]


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS_STRATEGY)
def test_trie_encoder_matches_library(texts):
    encoder = bpe._build_trie_encoder(SPECS[BYTE_TOKENIZER])
    assert encode_texts(encoder, texts) == [
        encode_with_library(BYTE_TOKENIZER, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_trie_handles_random_merge_orders_and_unreachable_tokens(seed):
    rng = np.random.default_rng(seed)
    tokens = ["a", "b"]
    rules = []
    while len(rules) < 15:
        left, right = map(str, rng.choice(tokens, 2))
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            rules.append((left, right))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    words = {"".join(rng.choice(["a", "b"], rng.integers(1, 14))) for _ in range(300)}
    reference_bpe = BPE(vocabulary, rules)
    expected = {
        word: [token.id for token in reference_bpe.tokenize(word)] for word in words
    }
    assert bpe.MergeRules(vocabulary, rules).encode_words(words) == expected


def test_trie_stores_shared_prefix_once():
    root = bpe.TrieNode()
    for word in ("teams", "tea", "teapot", "teams"):
        root.insert(word)
    (prefix_node,) = root.children.values()
    assert (prefix_node.label, prefix_node.word) == ("tea", "tea")
    assert [child.label for child in prefix_node.children.values()] == ["ms", "pot"]


def test_bpe_round_trips_edge_case_and_duplicate_rows(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    texts = EDGE_CASE_TEXTS * 2
    docs_df = make_documents_df(spark, texts, ids=[None, 7] * len(EDGE_CASE_TEXTS))
    result_df = bpe.decode(bpe.encode(docs_df, path), path)
    actual = [(row.ids, row.decoded) for row in result_df.collect()]
    assert actual == [
        (encode_with_library(BYTE_TOKENIZER, text), text or "") for text in texts
    ]
    assert_extra_columns_are_intact(result_df)


def test_decode_tolerates_truncated_utf8_and_unknown_ids(spark):
    rng = np.random.default_rng(3)
    id_lists = [
        rng.integers(0, upper_bound, 40).tolist()
        for upper_bound in (256, 256, 2_000, 60_000)
    ]
    ids_df = table(
        spark, "ids array<int>", [(ids,) for ids in [*id_lists, None, [None, -4, 64]]]
    )
    decoded = [
        row.decoded
        for row in bpe.decode(ids_df, resolve_tokenizer_path(BYTE_TOKENIZER)).collect()
    ]
    assert decoded == [
        *library_tokenizer(BYTE_TOKENIZER).decode_batch(id_lists, False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.encode(make_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER))


def test_round_trip_query_matches_library(spark, small_dir):
    def build_expected_row(doc_id, text):
        ids = encode_with_library(BYTE_TOKENIZER, text)
        contents = (",".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(content.encode()).hexdigest() for content in contents),
        )

    docs = stored(small_dir, "documents", "doc_id", "text")
    assert collect_sorted_tuples(queries.token_round_trip(spark, small_dir)) == [
        build_expected_row(*doc) for doc in docs
    ]


@pytest.mark.parametrize(
    ("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4"), (None, "<u2")]
)
def test_token_files_store_all_tokens_in_doc_id_order(
    spark, tmp_path, as_if_large, end_id, dtype
):
    doc_ids = [None, -5, 3, 3, *range(2**40, 2**40 + len(EDGE_CASE_TEXTS) - 1)]
    texts = ["no id", EDGE_CASE_TEXTS[0], "twice", "twice", *EDGE_CASE_TEXTS[1:]]
    docs_df = make_documents_df(spark, texts[::-1], doc_ids[::-1])
    output_dir = tmp_path / "token files"
    write_token_files(
        docs_df, str(output_dir), resolve_tokenizer_path(WORD_TOKENIZER), end_id
    )

    tokens = [
        encode_with_library(WORD_TOKENIZER, text) + [end_id] * bool(end_id)
        for text in texts
    ]
    sizes = list(map(len, tokens))
    starts = accumulate([0, *sizes[:-1]])
    null_id_row, *other_rows = zip(
        doc_ids, starts, sizes, map(as_bytes, tokens), strict=True
    )
    assert collect_sorted_tuples(read_token_files(spark, str(output_dir))) == [
        *other_rows,
        null_id_row,
    ]
    parts = [np.fromfile(path, dtype) for path in sorted(output_dir.glob("*.tokens"))]
    assert len(parts) > 1
    assert np.concatenate(parts).tolist() == [
        token for token_ids in tokens for token in token_ids
    ]


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path, as_if_large):
    docs_df = spark.range(0, 600, 1, 6).selectExpr("7 AS doc_id", "'a b' AS text")
    write_token_files(docs_df, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 2)
    assert max(len(np.fromfile(path, "<i8")) for path in tmp_path.glob("*.docs")) <= 300
    actual = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "doc_id", "start"
    )
    assert actual == [(7, start) for start in range(0, 1_800, 3)]


def test_orphaned_task_files_are_ignored_and_corpus_is_not_overwritten(spark, tmp_path):
    docs_df = make_documents_df(spark, ["a b", "c"])
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    # Write arbitrary bytes to simulate partial output from a killed task.
    (tmp_path / "part-000000-999999999.tokens").write_bytes(b"\x01\x02\x03")
    write_token_files(docs_df, str(tmp_path), path, 2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), path, 2)
    assert collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "start", "n_tokens"
    ) == [(0, 3), (3, 2)]


def test_stored_tokens_query_matches_library(spark, small_dir):
    start, expected = 0, []
    for doc_id, text in stored(small_dir, "documents", "doc_id", "text"):
        ids = [*encode_with_library(WORD_TOKENIZER, text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(as_bytes(ids))))
        start += len(ids)
    assert collect_sorted_tuples(queries.stored_tokens(spark, small_dir)) == expected
