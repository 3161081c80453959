"""Parse raw feed replies into flight movements.

A board is one feed's flight listing for a date, direction and cargo class. It can be fetched many
times. A reply is valid if it has status 200 and its body is a JSON array of day blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag import schemas
from skylag.functions import boards as text
from skylag.functions.flights import all_not_null
from skylag.operators.joins import (
    broadcast_if_small,
    latest_per_key,
    force_shuffle_join,
)
from skylag.runtime import materialize

BOARD_KEY = tuple(schemas.BOARD.names)
REPLY_ORDER = ("fetched_at", "reply_id")
HTTP_OK = 200

# Broadcast threshold for duplicate or superseded reply ids, at roughly 16 bytes per id.
MAX_BROADCAST_IDS = 5_000_000


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate replies ingested more than once. Duplicates are identical in every column.

    Duplicates are detected from `reply_id` alone, and only the affected replies are shuffled.
    """
    counts = replies.groupBy("reply_id").count()
    dup_ids = broadcast_if_small(
        counts.filter(F.col("count") > 1).drop("count"), MAX_BROADCAST_IDS
    )
    unique, duplicates = (
        replies.join(dup_ids, "reply_id", how) for how in ("anti", "semi")
    )
    return unique.union(duplicates.distinct()).select(replies.columns)


def decode_replies(replies: DataFrame) -> DataFrame:
    """Parse the body into a `blocks` column, which is null for invalid replies.

    Input that already has the column, e.g. from `decode_and_checkpoint`, is not parsed again.
    """
    if "blocks" in replies.columns:
        return replies
    blocks = F.when(
        F.col("status_code") == HTTP_OK, text.parse_day_blocks(F.col("body"))
    )
    # With a plain column, predicate pushdown would duplicate the JSON parsing in the filter.
    # Wrapping it in a generator (explode) ensures it is evaluated exactly once.
    return replies.withColumn("blocks", F.explode(F.array(blocks)))


def decode_and_checkpoint(replies: DataFrame) -> DataFrame:
    """Decode replies and checkpoint them for reuse. Only rejected replies keep their raw body."""
    rejected_body = F.when(F.col("blocks").isNull(), F.col("body"))
    return materialize(decode_replies(replies).withColumn("body", rejected_body))


def filter_valid_replies(replies: DataFrame) -> DataFrame:
    """Return the valid replies, with decoded `blocks` in place of their status and body."""
    decoded = decode_replies(replies.filter(F.col("status_code") == HTTP_OK))
    return decoded.filter(F.col("blocks").isNotNull()).drop("status_code", "body")


def get_latest_replies(replies: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the most recently fetched reply per board and `within` group."""
    return latest_per_key(replies, [*within, *BOARD_KEY], REPLY_ORDER)


def drop_superseded(replies: DataFrame, id_col: str = "reply_id") -> DataFrame:
    """Keep each board's latest stored reply, including duplicates with the same `id_col`.

    Decoded bodies are many times larger than on disk, so sorting them is avoided. Superseded
    replies are identified from the key columns alone, then removed with an anti join on their ids.
    """
    keys = replies.select(*dict.fromkeys([*BOARD_KEY, *REPLY_ORDER, id_col]))
    latest_ids = force_shuffle_join(get_latest_replies(keys).select(id_col))
    superseded_ids = materialize(
        keys.select(id_col).distinct().join(latest_ids, id_col, "anti")
    )
    strategy = (
        "broadcast" if superseded_ids.count() <= MAX_BROADCAST_IDS else "shuffle_hash"
    )
    return replies.join(superseded_ids.hint(strategy), id_col, "anti").select(
        replies.columns
    )


def get_current_boards(replies: DataFrame) -> DataFrame:
    """Return each board's latest valid reply, decoded only once even if the result is reused."""
    indexed = filter_valid_replies(replies).withColumn(
        "position", F.monotonically_increasing_id()
    )
    return drop_superseded(materialize(indexed), "position").drop("position")


def rejection_reason() -> Column:
    """Return the reason a decoded reply cannot be loaded, or null if it is valid."""
    return (
        F.when(F.col("status_code").isNull(), "no_response")
        .when(F.col("status_code") != HTTP_OK, "http_error")
        .when(F.col("blocks").isNull(), "malformed")
    )


def get_rejected_replies(replies: DataFrame) -> DataFrame:
    """Return the distinct invalid replies, with the rejection reason added as `verdict`."""
    classified = (
        decode_replies(replies).withColumn("verdict", rejection_reason()).drop("blocks")
    )
    return classified.filter(F.col("verdict").isNotNull()).distinct()


def explode_board_entries(decoded: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode day blocks into one row per entry, keeping the reply's columns.

    `block` holds the block's date and flags, `entry` the entry, and `block_no` and `entry_no`
    their 1-based positions. With `keep_empty`, a reply or block without entries produces one row
    with a null `entry_no`.
    """
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    reply_cols = [name for name in decoded.columns if name != "blocks"]
    return (
        decoded.select(*reply_cols, explode_fn("blocks").alias("block_no", "block"))
        .select(
            *reply_cols,
            "block_no",
            F.col("block").dropFields("list").alias("block"),
            F.col("block.list").alias("entries"),
        )
        .select(
            *reply_cols,
            "block_no",
            "block",
            explode_fn("entries").alias("entry_no", "entry"),
        )
        .withColumns({name: F.col(name) + 1 for name in ("block_no", "entry_no")})
    )


def flatten_entries(decoded: DataFrame) -> DataFrame:
    """Return each entry's raw feed values, including all codeshare flight numbers and stops."""
    return explode_board_entries(decoded).select(
        "reply_id",
        "block_no",
        "entry_no",
        F.col("block.date").alias("board_date"),
        text.parse_board_flag(F.col("block.arrival")).alias("arrival"),
        text.parse_board_flag(F.col("block.cargo")).alias("cargo"),
        F.col("entry.time").alias("entry_time"),
        "entry.status",
        "entry.flight",
        "entry.origin",
        "entry.destination",
    )


def _parse_entry_fields(entries: DataFrame) -> DataFrame:
    """Add each entry's scheduled and actual times, and the flight and airports of its hub leg."""
    arrival = F.col("arrival")
    hub = F.col("hub")
    day = F.col("block_day")
    flight = text.get_hub_leg(F.col("entry.flight"), arrival)
    last_stop = text.get_hub_leg(F.col("entry.origin"), arrival)
    next_stop = text.get_hub_leg(F.col("entry.destination"), arrival)
    return entries.withColumns(
        {
            "block_day": text.block_date(F.col("block.date")),
            "cleaned_status": text.clean_status(F.col("entry.status")),
        }
    ).withColumns(
        {
            "scheduled_time": text.combine_date_and_time(day, F.col("entry.time")),
            "actual_time": text.parse_actual_time(day, F.col("cleaned_status")),
            "flight_num": flight["no"],
            "airline": flight["airline"],
            "origin": F.when(arrival, last_stop).otherwise(hub),
            "destination": F.when(arrival, hub).otherwise(next_stop),
        }
    )


def extract_movements(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one typed movement per decoded entry, preceded by the reply's `keep` columns."""
    return _parse_entry_fields(explode_board_entries(decoded)).select(
        *keep, *schemas.MOVEMENTS.names
    )


def classify_replies(replies: DataFrame) -> DataFrame:
    """Classify each reply and count its entries that are missing required movement fields.

    Counts are divided by the reply's number of copies, avoiding a shuffle to deduplicate bodies.
    """
    decoded = decode_replies(replies).withColumn("failure", rejection_reason())
    has_entry = F.col("entry_no").isNotNull()
    is_first_row = F.greatest("block_no", "entry_no", F.lit(1)) == 1
    conditions = {
        "entries": F.lit(True),
        "no_schedule": F.col("scheduled_time").isNull(),
        "no_flight": F.col("flight_num").isNull(),
        "no_airport": ~all_not_null("origin", "destination"),
        "unreadable_status": F.col("entry.status").rlike("[0-9]")
        & F.col("actual_time").isNull(),
    }

    def count_per_copy(condition: Column) -> Column:
        return F.call_function(
            "div", F.count_if(has_entry & condition), F.count_if(is_first_row)
        )

    verdict = F.coalesce(
        "failure", F.when(F.col("entries") == 0, "empty").otherwise("ok")
    )
    return (
        _parse_entry_fields(explode_board_entries(decoded, keep_empty=True))
        .groupBy("reply_id", "failure")
        .agg(
            *(
                count_per_copy(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .select("reply_id", verdict.alias("verdict"), *conditions)
    )


def count_status_texts(decoded: DataFrame) -> DataFrame:
    """Count entries by cleaned status text."""
    cleaned = text.clean_status(F.col("entry.status")).alias("cleaned_status")
    return (
        explode_board_entries(decoded)
        .groupBy(cleaned)
        .agg(F.count("*").alias("entries"))
    )


def extract_reply_payloads(replies: DataFrame) -> DataFrame:
    """Return each reply's board key, status and `payload`, which is `[]` for failed requests."""
    payload = F.when(F.col("status_code") == HTTP_OK, F.col("body")).otherwise("[]")
    return replies.select(*BOARD_KEY, "status_code", payload.alias("payload"))
