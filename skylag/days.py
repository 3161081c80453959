"""Date helpers for job parameters. Library logic never depends on the system clock."""

from collections.abc import Iterable
from datetime import date

# Rows without a scheduled time belong to the `None` partition.
Day = date | None


def expand_dates(days: Iterable[Day], start_offset: int, end_offset: int) -> set[date]:
    """Return all dates `start_offset` to `end_offset` days (inclusive) after any of `days`."""
    ordinals = {
        day.toordinal() + offset
        for day in days
        if day is not None
        for offset in range(start_offset, end_offset + 1)
    }
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}
