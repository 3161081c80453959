"""Byte-level BPE that encodes shared word prefixes only once.

Dropping the last token of a BPE encoding gives the encoding of the remaining text. A prefix is
therefore fully described by its last token: the only token ending there that would not merge with
the preceding token. Each task inserts its uncached words into a trie and propagates this state
from parent to child.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, lru_cache
from math import inf
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from skylag.llm.batches import (
    flatten_bytes,
    map_texts,
    sizes_to_offsets,
    iter_chunk_ranges,
)
from skylag.llm.tokenizing import CachingEncoder, allows_fragments, broadcast_tokenizer

_PAIR_CACHE_SIZE = 1 << 18
_IDS_PER_SLICE = 1 << 20

# The vocabulary maps printable bytes to themselves, and the rest to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add an `ids` column with the token ids of the full text, matching the `tokenizers` library.

    Null or empty text gives an empty array. No special tokens are added, but any that appear in the
    text are mapped to their ids. Rows are encoded independently, so duplicates are preserved and
    document ids are not used.
    """
    spec = _broadcast_byte_level_tokenizer(docs.sparkSession, tokenizer_path)
    ids = map_texts(
        text_col, lambda texts: _encode_batch(spec.value, texts), "array<int>"
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add a `decoded` column with the text of each token id array, including special tokens.

    Null arrays, null ids and unknown ids decode to empty strings. Invalid UTF-8 becomes U+FFFD.
    """
    spec = _broadcast_byte_level_tokenizer(df.sparkSession, tokenizer_path)

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start, end in iter_chunk_ranges(
                _list_offsets(id_lists), _IDS_PER_SLICE
            ):
                yield _decode_batch(spec.value, id_lists[start:end])

    return df.withColumn("decoded", F.arrow_udf(decode_ids, "string")(ids_col))


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add the `encode` and `decode` columns using one Python worker per task instead of two."""
    spec = _broadcast_byte_level_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode_batch(spec.value, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_batch(spec.value, ids)], ["ids", "decoded"]
        )

    result = map_texts(
        text_col, encode_and_decode, "struct<ids: array<int>, decoded: string>"
    )
    output_cols = {name: F.col("ids")[name] for name in ("ids", "decoded")}
    return docs.withColumn("ids", result).withColumns(output_cols)


def _encode_batch(tokenizer_json: str, texts: pa.Array) -> pa.Array:
    ids, offsets = _build_trie_encoder(tokenizer_json).encode(texts)
    return pa.ListArray.from_arrays(offsets, ids)


def _decode_batch(tokenizer_json: str, id_lists: pa.Array) -> pa.Array:
    vocab = _build_token_bytes(tokenizer_json)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    in_range = (ids >= 0) & (ids < len(vocab))
    data, offsets = flatten_bytes(vocab.take(np.where(in_range, ids, len(vocab) - 1)))
    texts = np.split(data, offsets[_list_offsets(id_lists)[1:-1]])
    return pa.array([str(text.data, "utf-8", "replace") for text in texts], pa.string())


def _list_offsets(id_lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())


@dataclass(slots=True)
class TrieNode:
    """A radix trie node. Non-branching paths are compressed into a single `label`."""

    label: str = ""
    word: str | None = None
    children: dict[str, "TrieNode"] = field(default_factory=dict)

    def insert(self, word: str) -> None:
        """Insert a word into the subtree rooted at this node."""
        node, depth = self, 0
        while depth < len(word):
            child = node.children.get(word[depth])
            if child is None:
                child = node.children[word[depth]] = TrieNode(word[depth:])
            elif not word.startswith(child.label, depth):
                prefix = commonprefix([child.label, word[depth:]])
                child.label = child.label[len(prefix) :]
                child = node.children[word[depth]] = TrieNode(
                    prefix, None, {child.label[0]: child}
                )
            node, depth = child, depth + len(child.label)
        node.word = word


class MergeRules:
    """A vocabulary's BPE merge rules, ordered by rank."""

    def __init__(
        self, vocabulary: dict[str, int], rules: Iterable[Sequence[str]]
    ) -> None:
        self._ids = vocabulary
        self._rank_of_pair = {tuple(pair): rank for rank, pair in enumerate(rules)}
        # Maps each reachable token to (merge rank, left part, right part).
        self._made = {symbol: (-1, "", "") for symbol in vocabulary if len(symbol) == 1}
        seen = set(self._made)
        for (left, right), rank in self._rank_of_pair.items():
            if left not in seen or right not in seen or left + right in seen:
                raise ValueError(
                    "each token must come from one merge of two earlier tokens"
                )
            seen.add(left + right)
            if (
                left in self._made
                and right in self._made
                and self._apart(left, right, rank)
            ):
                self._made[left + right] = (rank, left, right)
        self._beginnings = {
            token[:end] for token in self._made for end in range(len(token) + 1)
        }
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._apart)
        self._endings = cache(self._tokens_ending)

    def _apart(self, left: str, right: str, rank_limit: float = inf) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the two tokens' boundary.

        Undoing their merges in reverse order visits every pair that is adjacent at the boundary.
        """
        while self._rank_of_pair.get((left, right), inf) >= rank_limit:
            left_rank, _, inner_left = self._made[left]
            right_rank, inner_right, _ = self._made[right]
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so one at the boundary takes precedence.
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False

    def _tokens_ending(self, suffix: str) -> tuple[str, ...]:
        return tuple(
            suffix[start:]
            for start in range(len(suffix))
            if suffix[start:] in self._made
        )

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return each word's token ids, computed in a single depth-first trie traversal."""
        root = TrieNode()
        for word in words:
            root.insert(word)
        encodings = {}
        # For each prefix on the current path, track its last token and its longest suffix that
        # is also a token prefix.
        last_tokens, suffixes = [""], [""]
        stack = [(root, 1)]
        while stack:
            node, depth = stack.pop()
            del last_tokens[depth:], suffixes[depth:]
            for symbol in node.label:
                suffix = suffixes[-1] + symbol
                while suffix not in self._beginnings:
                    suffix = suffix[1:]
                for token in self._endings(suffix):
                    prev_token = last_tokens[-len(token)]
                    if not prev_token or self._may_follow(prev_token, token):
                        break
                else:
                    raise ValueError(f"the vocabulary lacks the symbol {symbol!r}")
                last_tokens.append(token)
                suffixes.append(suffix)
            if node.word is not None:
                encodings[node.word] = self._read_back(last_tokens)
            for child in node.children.values():
                stack.append((child, len(last_tokens)))
        return encodings

    def _read_back(self, last_tokens: list[str]) -> list[int]:
        ids, end = [], len(last_tokens) - 1
        while end:
            ids.append(self._ids[last_tokens[end]])
            end -= len(last_tokens[end])
        return ids[::-1]


def _broadcast_byte_level_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    broadcast = broadcast_tokenizer(spark, path)
    spec = json.loads(broadcast.value)
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        not allows_fragments(spec)
        or spec["normalizer"]
        or spec["pre_tokenizer"]["type"] != "ByteLevel"
        or spec["model"]["type"] != "BPE"
        or any(spec["model"].get(option) for option in unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return broadcast


@lru_cache(maxsize=1)
def _build_trie_encoder(tokenizer_json: str) -> CachingEncoder:
    spec = json.loads(tokenizer_json)
    rules = (
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in spec["model"]["merges"]
    )
    merges = MergeRules(spec["model"]["vocab"], rules)
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    split_on_special = re.compile(f"({special_pattern or '(?!)'})").split
    split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def pre_tokenize(text: str) -> Iterator[str | int]:
        """Yield the text's words and special token ids in order."""
        for part in split_on_special(text):
            if part in special_tokens:
                yield special_tokens[part]
            else:
                yield from (word for word, _ in split_words(part))

    def encode_uncached(texts: Sequence[str]) -> list[list[int]]:
        pre_tokenized = [list(pre_tokenize(text)) for text in texts]
        words = {
            piece for text in pre_tokenized for piece in text if isinstance(piece, str)
        }
        ids = merges.encode_words(words) | {
            token: [token] for token in special_tokens.values()
        }
        return [
            [token for piece in text for token in ids[piece]] for text in pre_tokenized
        ]

    return CachingEncoder(encode_uncached, cut=True)


@lru_cache(maxsize=1)
def _build_token_bytes(tokenizer_json: str) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    spec = json.loads(tokenizer_json)
    added = {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    by_id = added | {
        token_id: token.translate(_UNPRINTABLE_BYTES).encode("latin-1")
        for token, token_id in spec["model"]["vocab"].items()
        if token_id not in added
    }
    return pa.array(
        [by_id.get(n, b"") for n in range(max(by_id) + 2)], pa.large_binary()
    )
