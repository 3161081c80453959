"""Corpus tokenization with a cache that avoids re-encoding repeated words.

Texts are split into fragments at boundaries that no token can span. Each Python worker caches the
token ids of the fragments it has seen, so only cache misses reach the tokenizer.
"""

import json
import os
import string
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from skylag.llm.batches import to_binary_array, flatten_bytes, map_texts
from skylag.runtime import ship_package

# Element type of the concatenated token ids in a binary column.
PACKED_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 64 << 20

_ID_LIST_TYPE = pa.list_(pa.int32())
_FRAGMENTS_PER_CALL = 20_000

# Byte classes as bit flags. The UTF-8 lead bytes listed here never start a whitespace character.
_BLANK, _STOP, _LETTER, _VISIBLE, _LEAD_OF_TWO, _LEAD_OF_THREE = (
    1 << bit for bit in range(6)
)
_BYTES_BY_CLASS = {
    _BLANK: b" \n",
    _STOP: b'!"#$%&()*,-./:;?',
    _LETTER: string.ascii_letters.encode(),
    _VISIBLE: range(0x21, 0x7F),
    _LEAD_OF_TWO: range(0xC3, 0xE0),
    _LEAD_OF_THREE: (0xE0, *range(0xE4, 0xF0)),
}
_BYTE_CLASSES = bytes(
    sum(flag for flag, members in _BYTES_BY_CLASS.items() if byte in members)
    for byte in range(256)
)

# Tokenizer steps that are known to produce the same words for fragments as for the full text.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file so that executors do not need access to it."""
    ship_package(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all fragments in order, and the offsets that delimit each text's fragments.

    Splits fall between a visible character and a space or newline, and between a letter and
    punctuation.
    """
    data, offsets = flatten_bytes(texts)
    classes = np.frombuffer(
        bytes(3) + data.tobytes().translate(_BYTE_CLASSES) + bytes(1), np.uint8
    )

    def has_class(flag: int, lookback: int) -> np.ndarray:
        return classes[3 - lookback : len(classes) - lookback] & flag != 0

    after_visible = (
        has_class(_VISIBLE, 1)
        | has_class(_LEAD_OF_TWO, 2)
        | has_class(_LEAD_OF_THREE, 3)
    )
    is_boundary = after_visible & has_class(_BLANK, 0) | has_class(
        _LETTER, 1
    ) & has_class(_STOP, 0)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def allows_fragments(spec: dict) -> bool:
    """Return whether it is known to be safe to encode fragments separately with this tokenizer."""

    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            spec[section].get(steps_key, [spec[section]]) if spec.get(section) else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens = spec.get("added_tokens", [])
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(
            step == _WORD_SPLIT or step.get("use_regex") for step in pre_tokenizers[:1]
        )
        and all(
            step == _WORD_SPLIT
            or step["type"] == "ByteLevel"
            and not step["add_prefix_space"]
            for step in pre_tokenizers
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        and len(split_into_fragments(contents)[0]) == len(added_tokens)
    )


class CachingEncoder:
    """An encoder that caches token ids per fragment and calls `encode_new` only on cache misses.

    If `cut` is false, each text is a single fragment. When the cache exceeds `cache_bytes`, its
    newer half is evicted, since frequent fragments tend to appear early.
    """

    def __init__(
        self,
        encode_new: Callable[[Sequence[str]], list[list[int]]],
        cut: bool,
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_new = encode_new
        self._cut = cut
        self._cache_bytes = cache_bytes
        self._known = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets, appending `end_id` to each text if set."""
        if self._cut:
            fragments, bounds = split_into_fragments(texts)
        else:
            fragments = texts.cast(pa.large_binary())
            bounds = np.arange(len(texts) + 1)
        dict_encoded = fragments.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        id_lists = self._ids.take(cache_indices).take(dict_encoded.indices)
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()[bounds]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _learn(self, distinct_fragments: pa.Array) -> np.ndarray:
        """Encode and cache any missing fragments, and return each fragment's cache index."""
        cached, ids = self._known, self._ids
        while len(cached) and cached.nbytes + ids.nbytes > self._cache_bytes:
            cached = cached[: len(cached) // 2]
            ids = ids[: len(ids) // 2]
        # It is cheaper to build the hash table on the small batch and probe it with the cache.
        batch_indices = (
            pc.index_in(cached, value_set=distinct_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(distinct_fragments.take(misses)).to_numpy()]
        cache_indices[misses] = len(cached) + np.arange(len(misses))
        uncached = distinct_fragments.take(misses)
        texts = uncached.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        new_ids = [
            pa.array(self._encode_new(chunk), _ID_LIST_TYPE)
            for chunk in batched(texts, _FRAGMENTS_PER_CALL)
        ]
        self._known, self._ids = pa.concat_arrays([cached, uncached]), pa.concat_arrays(
            [ids, *new_ids]
        )
        return cache_indices


@lru_cache(maxsize=1)
def library_encoder(spec: str) -> CachingEncoder:
    """Return this worker's cached encoder for a tokenizer JSON spec, backed by `tokenizers`."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_new(texts: Sequence[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return CachingEncoder(encode_new, allows_fragments(json.loads(spec)))


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each `offsets`-delimited slice of `ids` into a binary value using `PACKED_ID_DTYPE`."""
    return to_binary_array(ids.astype(PACKED_ID_DTYPE), offsets).cast(pa.binary())


def with_packed_ids(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add `ids`: the full text's token ids, plus `end_id` if set, as little-endian uint32 values.

    Null texts are treated as empty. No special tokens are added, but any that appear literally in
    a text are encoded with their ids.
    """
    spec_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pack_token_ids(*library_encoder(spec_bc.value).encode(texts, end_id))

    return docs.withColumn("ids", map_texts(text_col, encode_batch, "binary"))
