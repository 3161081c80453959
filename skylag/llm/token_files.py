"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

A corpus directory contains parts, each made of three headerless little-endian files:

* `<part>.tokens`: concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise;
* `<part>.offsets`: uint64 document boundaries, with one more entry than the part has documents;
* `<part>.docs`: the int64 id of each document.

The Parquet table `manifest` lists the parts with their `base`, the number of tokens in all earlier
parts. It is written last and references only files from successful tasks, so a failed or retried
task at worst leaves orphan files that are never read.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skylag.llm.batches import iter_chunk_ranges, to_valid_utf8, iter_text_slices
from skylag.llm.tokenizing import (
    CachingEncoder,
    library_encoder,
    pack_token_ids,
    broadcast_tokenizer,
)
from skylag.runtime import ship_package, shuffle_partitions
from skylag.sources.files import Folder

MANIFEST = "manifest"
_OFFSET = np.dtype("<u8")
_DOC_ID = np.dtype("<i8")
_MANIFEST_SCHEMA = "position long, part string, dtype string, n_docs long, n_null_ids long, n_tokens long"
_DOCS_PER_READ = 1 << 16
_TOKENS_PER_READ = 1 << 21


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int | None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each full text, append `end_id` if set, and write the corpus in ascending id order.

    `path` must be accessible from all executors and must not already contain a corpus. Null texts
    are treated as empty, and null ids sort first. Rows with duplicate ids are all written, ordered
    by text hash. Empty input produces a corpus with no parts. Other columns are ignored.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.has(MANIFEST):
        raise FileExistsError(folder.path_of(MANIFEST))
    root = folder.path
    spec_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    max_token_id = max(
        end_id or 0, *Tokenizer.from_str(spec_bc.value).get_vocab().values()
    )
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encoder = library_encoder(spec_bc.value)
            yield _write_part(
                chain([first_batch], batches), root, encoder, end_id, dtype
            )

    texts_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        to_valid_utf8(text_col).alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    # Range partitioning cannot split equal keys, so add the input partition id to spread duplicates.
    sort_keys = ("doc_id", F.xxhash64("text"), "origin")
    manifest_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("position")) - F.col("n_tokens")
    manifest_df.withColumn("base", base_offset).write.parquet(folder.path_of(MANIFEST))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` offset in the corpus, `n_tokens` and `ids`.

    `ids` holds the tokens as little-endian uint32 values, regardless of the dtype on disk.
    """
    ship_package(spark)
    root = Folder(spark, path).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(root, part)

    manifest_df = spark.read.parquet(f"{root}/{MANIFEST}")
    num_partitions = min(max(manifest_df.count(), 1), shuffle_partitions(spark))
    return manifest_df.repartition(num_partitions).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_part(
    batches: Iterator[pa.RecordBatch],
    root: str,
    encoder: CachingEncoder,
    end_id: int | None,
    dtype: str,
) -> pa.RecordBatch:
    """Stream one task's documents into its own part files and return their manifest row."""
    context = TaskContext.get()
    part_name = f"part-{context.partitionId():06}-{context.taskAttemptId()}"
    counts = {"n_docs": 0, "n_null_ids": 0, "n_tokens": 0}
    fs, folder = _resolve_filesystem(root)
    fs.create_dir(folder)
    with (
        fs.open_output_stream(f"{folder}/{part_name}.tokens") as token_file,
        fs.open_output_stream(f"{folder}/{part_name}.offsets") as offset_file,
        fs.open_output_stream(f"{folder}/{part_name}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET))
        for batch in batches:
            doc_file.write(batch["doc_id"].fill_null(0).to_numpy().astype(_DOC_ID))
            counts["n_docs"] += len(batch)
            counts["n_null_ids"] += batch["doc_id"].null_count
            for texts in iter_text_slices(batch["text"]):
                ids, offsets = encoder.encode(texts, end_id)
                token_file.write(ids.astype(dtype))
                offset_file.write(offsets[1:].astype(_OFFSET) + counts["n_tokens"])
                counts["n_tokens"] += len(ids)
    manifest_row = {
        "position": context.partitionId(),
        "part": part_name,
        "dtype": dtype,
        **counts,
    }
    return pa.RecordBatch.from_pylist([manifest_row])


def _read_part(root: str, part: dict) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(root)
    # Only locally mounted files can be memory-mapped. Other file systems use range reads.
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with (
        open_file(f"{folder}/{part['part']}.tokens") as token_file,
        open_file(f"{folder}/{part['part']}.offsets") as offset_file,
        open_file(f"{folder}/{part['part']}.docs") as doc_file,
    ):
        for doc_start in range(0, part["n_docs"], _DOCS_PER_READ):
            doc_end = min(doc_start + _DOCS_PER_READ, part["n_docs"])
            offsets = _read_array_slice(
                offset_file, _OFFSET, doc_start, doc_end + 1
            ).astype(np.int64)
            is_null = np.arange(doc_start, doc_end) < part["n_null_ids"]
            doc_ids = pa.array(
                _read_array_slice(doc_file, _DOC_ID, doc_start, doc_end), mask=is_null
            )
            for start, end in iter_chunk_ranges(offsets, _TOKENS_PER_READ):
                bounds = offsets[start : end + 1]
                ids = _read_array_slice(
                    token_file, np.dtype(part["dtype"]), bounds[0], bounds[-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "start": part["base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": pack_token_ids(ids, bounds - bounds[0]),
                    }
                )


def _read_array_slice(
    file: pa.NativeFile, dtype: np.dtype, start: int, end: int
) -> np.ndarray:
    """Read elements `start:end` of a flat file, raising an error if the file is truncated."""
    file.seek(int(start) * dtype.itemsize)
    return np.frombuffer(
        file.read_buffer(int(end - start) * dtype.itemsize), dtype, end - start
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop URI to a PyArrow file system and path for use in a Python task."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
