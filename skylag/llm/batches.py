"""Process text columns as flat byte arrays in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


def to_valid_utf8(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `items` between consecutive `bounds`."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * items.itemsize)
    data = pa.py_buffer(items.view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_chunk_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield segment ranges of at most `limit` items. An oversized segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `limit` bytes without splitting any text."""
    for start, end in iter_chunk_ranges(flatten_bytes(texts)[1], limit):
        yield texts[start:end]


def map_texts(
    column: str, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `function`, which returns one value per text, to slices of `to_valid_utf8(column)`."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(function, iter_text_slices(texts))
        # The worker is reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(map_slices, result_type)(to_valid_utf8(column))
