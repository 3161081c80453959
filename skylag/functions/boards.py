"""Parsers for flight board text. Missing or malformed values become null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skylag import schemas

# Feed formats for a time of day, a block's date, and the date inside a status.
CLOCK_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
BLOCK_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
STATUS_DATE_PATTERN = r"\A\(([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\)\z"

# The lookbehind keeps matching linear on the long runs of spaces left after stripping remarks.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"

_ENVELOPE_SCHEMA = schemas.build_schema(
    bodies=ArrayType(schemas.BOARD_BODY), unreadable=schemas.STRING
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_day_blocks(body: Column) -> Column:
    """Parse a reply's day blocks, returning null unless `body` is one valid JSON array of them.

    By itself, `from_json` accepts a single object as an array, ignores trailing text and fails
    on a null element. Wrapping the body as the middle of a three-element array avoids these issues.
    The outer elements are sentinels holding the body's hash, which the body itself cannot contain,
    so a body that closes the enclosing array early is detected.
    """

    def unwrap(envelope: Column, body_hash: Column) -> Column:
        header, payload, footer = (
            F.get(envelope["bodies"], position) for position in range(3)
        )
        hashes_match = (F.get(header, 0)["date"] == body_hash) & (
            F.get(footer, 0)["date"] == body_hash
        )
        return F.when(hashes_match & envelope["unreadable"].isNull(), payload)

    def parse(body_hash: Column) -> Column:
        parts = (
            '{"bodies":[[{"date":"',
            body_hash,
            '"}],',
            body,
            ',[{"date":"',
            body_hash,
            '"}]]}',
        )
        envelope = F.from_json(
            F.concat(*map(F.lit, parts)), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS
        )
        return _evaluate_once(envelope, lambda parsed: unwrap(parsed, body_hash))

    return _evaluate_once(F.sha2(body, 256), parse)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def parse_board_flag(text: Column) -> Column:
    """Parse a boolean, accepting only the exact strings `true` and `false`."""
    return F.when(text.isin("true", "false"), text == "true")


def block_date(text: Column) -> Column:
    """Parse the date of a day block."""
    return F.when(text.rlike(BLOCK_DATE_PATTERN), text.try_cast("date"))


def combine_date_and_time(day: Column, time_of_day: Column) -> Column:
    """Combine `day` and `time_of_day` into a local timestamp."""
    timestamp_text = F.concat(day.cast("string"), F.lit(" "), time_of_day)
    return F.when(
        time_of_day.rlike(CLOCK_PATTERN), timestamp_text.try_cast("timestamp_ntz")
    )


def clean_status(status: Column) -> Column:
    """Strip ASCII letters and surrounding whitespace from a status: `Dep 10:20` becomes `10:20`."""
    return F.regexp_replace(
        F.regexp_replace(status, "[A-Za-z]+", ""), _OUTER_WHITESPACE_PATTERN, ""
    )


def parse_actual_time(board_date: Column, cleaned_status: Column) -> Column:
    """Parse the actual time from a cleaned status.

    A time without a date uses `board_date`, even just after midnight. If anything follows the
    time, the status must end with an explicit date, as in `00:12 (9/2/2024)`.
    """
    last_token = F.substring_index(cleaned_status, " ", -1)
    status_date = F.when(
        last_token.rlike(STATUS_DATE_PATTERN),
        F.regexp_replace(last_token, STATUS_DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )
    return combine_date_and_time(
        F.when(cleaned_status.contains(" "), status_date).otherwise(board_date),
        F.substring_index(cleaned_status, " ", 1),
    )


def get_hub_leg(legs: Column, is_arrival: Column) -> Column:
    """Return the leg adjacent to the hub: the last for an arrival, the first for a departure."""
    return F.try_element_at(legs, F.when(is_arrival, -1).otherwise(1))
