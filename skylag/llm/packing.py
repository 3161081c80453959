"""Pack documents into fixed-length training sequences with little padding.

Spark builds a histogram of piece lengths, `packing_plan` converts it into packing patterns, and each
piece is assigned a slot based on its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skylag.llm.packing_plan import PackingPattern, plan_sequences
from skylag.llm.rows import ROW_COLUMN, nest, unnest
from skylag.llm.tokenizing import PACKED_ID_DTYPE, with_packed_ids
from skylag.operators.joins import (
    MAX_UNSKEWED_KEY_ROWS,
    broadcast_by_row_count,
    force_shuffle_join,
)
from skylag.operators.running import running_totals
from skylag.runtime import create_local_df, materialize

WINDOW = 2048

_SLOTS_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in (
            "length",
            "first_rank",
            "end_rank",
            "copies",
            "first_sequence",
            "first_offset",
        )
    ]
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split only documents longer than `window`.

    Returns `doc_id`, the piece's `start` in the document, its `length`, its `ids` as little-endian
    unsigned 32-bit integers, and `doc_tokens`. A null or empty text yields one piece containing
    `end_id`. Every row is treated as a document, even if its id is null or duplicated. Other
    columns are dropped.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    token_bytes = PACKED_ID_DTYPE.itemsize
    doc_tokens = (F.octet_length("ids") / token_bytes).cast("long")
    starts = F.explode(F.sequence(F.lit(0), doc_tokens - 1, F.lit(window)))
    exploded = with_packed_ids(texts, tokenizer_path, end_id).withColumn(
        "start", starts
    )
    return exploded.select(
        "doc_id",
        "start",
        F.least(doc_tokens - F.col("start"), F.lit(window)).alias("length"),
        F.substring(
            "ids", F.col("start").cast("int") * token_bytes + 1, window * token_bytes
        ).alias("ids"),
        doc_tokens.alias("doc_tokens"),
    )


def pack_pieces(
    pieces: DataFrame,
    window: int = WINDOW,
    depth: int = 3,
    classes: int = 256,
    lanes: int = 4096,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both contiguous from 0.

    `pieces` must have `doc_id`, `start` and a `length` from 1 to `window`; other columns are passed
    through. See `plan_sequences` for `depth` and `classes`. To handle skewed lengths, pieces of the
    same length are ranked in up to `lanes` salt buckets. Rows with null or duplicate ids each get
    their own slot. The result is independent of row order, unless an id is so frequent that its
    rows must be salted by position. Empty input returns no rows.
    """
    nested = nest(
        pieces, length=F.col("length").cast("long"), tie=F.xxhash64("doc_id", "start")
    )
    salted, counts = assign_lanes(nested, lanes)
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    histogram = dict(counts.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {window}"
        )
    slots = list(_iter_slots(plan_sequences(histogram, window, depth, classes)))
    slots_df = broadcast_by_row_count(
        create_local_df(pieces.sparkSession, slots, _SLOTS_SCHEMA), len(slots)
    )

    rank_offsets = running_totals(counts, ["length"], "lane", ["count"]).select(
        "length", "lane", (F.col("count_so_far") - F.col("count")).alias("base")
    )
    rank_in_lane = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("tie")) - 1
    )
    assigned = (
        salted.join(force_shuffle_join(rank_offsets), ["length", "lane"])
        .withColumn("rank", F.col("base") + rank_in_lane)
        .join(slots_df, "length")
        .filter(
            (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
        )
    )
    return unnest(
        assigned.select(
            ROW_COLUMN,
            *_SLOTS_SCHEMA.names,
            (F.col("rank") - F.col("first_rank")).alias("nth"),
        ),
        sequence_id=F.expr("first_sequence + nth div copies"),
        offset=F.expr("first_offset + nth % copies * length"),
    )


def assign_lanes(df: DataFrame, lanes: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a `lane` salt derived from `tie`, and their `count` per `length` and lane."""
    # Duplicates differ only by row position. Checkpointing keeps positions stable across retries.
    salt_sources = {
        "lane": F.col("tie"),
        "spare_lane": F.xxhash64(F.monotonically_increasing_id()),
    }
    df = materialize(
        df.withColumns(
            {name: F.pmod(col, F.lit(lanes)) for name, col in salt_sources.items()}
        )
    )
    counts = materialize(df.groupBy("length", "lane").count())
    lane_sizes = dict(counts.groupBy("lane").agg(F.sum("count")).collect())
    skew_threshold = 2 * sum(lane_sizes.values()) / lanes + MAX_UNSKEWED_KEY_ROWS
    if skewed_lanes := [
        lane for lane, size in lane_sizes.items() if size > skew_threshold
    ]:
        resalted_lane = F.when(F.col("lane").isin(skewed_lanes), F.col("spare_lane"))
        df = df.withColumn("lane", resalted_lane.otherwise(F.col("lane")))
        counts = materialize(df.groupBy("length", "lane").count())
    return df.drop("spare_lane"), counts


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, the pieces' `offsets` and the padded `ids`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, PACKED_ID_DTYPE).tobytes())
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces)
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
            F.rpad(token_ids, window * PACKED_ID_DTYPE.itemsize, padding).alias("ids"),
        )
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the assigned rank range and starting position for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.copies.items():
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.repeats
            yield length, first_rank, next_rank[length], copies, sequence_id, offset
            offset += copies * length
        sequence_id += pattern.repeats
