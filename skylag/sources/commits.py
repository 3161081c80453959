"""Table commit log with one small file per write, indexed by month and by tag.

Each commit file describes a single write. Index entries are empty directories named by commit
number, so a job can look up commits by day or tag without scanning the whole log.
"""

import re
from bisect import bisect_left
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass
from datetime import date

from skylag.days import Day
from skylag.sources.files import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MONTHS, _TAGS = "_index/months", "_index/tags"


def partition_of(day: Day) -> str:
    """Return Spark's partition directory name for `day`."""
    return f"day={day or _NULL_PARTITION}"


def parse_partition_day(partition: str) -> Day:
    """Parse the day from a partition directory name."""
    value = partition.removeprefix("day=")
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


@dataclass(frozen=True)
class Batch:
    """A committed write, numbered from 1, with its added and superseded partitions and its tags."""

    number: int
    folder: str
    holds: list[str]
    supersedes: list[str]
    tags: list[str]

    @property
    def days(self) -> set[Day]:
        """The days that this write changed."""
        return {
            parse_partition_day(partition) for partition in self.holds + self.supersedes
        }


def _month_entry(day: Day) -> str:
    return f"{_MONTHS}/{day.isoformat()[:7] if day else 'undated'}"


def _tag_entry(tag: str) -> str:
    return f"{_TAGS}/{re.sub(r'\W', '-', tag)}"


def _commit_file(number: int) -> str:
    return f"_commits/{number:010d}.json"


class CommitLog:
    """Commit log for the table at `root`. Batches are always returned oldest first."""

    def __init__(self, root: Folder) -> None:
        self._root = root
        self._read: dict[int, Batch] = {}

    def count(self) -> int:
        """Count the commits, using exponential search to avoid a directory listing."""

        def is_missing(number: int) -> bool:
            return not self._root.has(_commit_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def after(self, number: int) -> list[Batch]:
        """Return the batches committed after batch `number`."""
        return self._batches(range(max(number, 0) + 1, self.count() + 1))

    def touching(self, days: Collection[Day]) -> list[Batch]:
        """Return the batches that changed any of `days`."""
        candidates = self._indexed(map(_month_entry, days))
        return [batch for batch in candidates if not batch.days.isdisjoint(days)]

    def from_month_of(self, day: date) -> list[Batch]:
        """Return a superset of the batches that changed `day` or any later day."""
        entries = (f"{_MONTHS}/{month}" for month in self._root.names(_MONTHS))
        return self._indexed(
            e for e in entries if _month_entry(day) <= e < _month_entry(None)
        )

    def tagged(self, tags: Collection[str]) -> list[Batch]:
        """Return the batches that have any of `tags`."""
        candidates = self._indexed(map(_tag_entry, tags))
        return [batch for batch in candidates if not set(batch.tags).isdisjoint(tags)]

    def publish(self, batch: Batch) -> None:
        """Commit `batch`, or raise `FileExistsError` if its number is already in use.

        A crash between writing the index and the commit file leaves stale index entries.
        These are harmless because readers verify every commit they look up.
        """
        for entry in {*map(_month_entry, batch.days), *map(_tag_entry, batch.tags)}:
            self._root.make_folder(f"{entry}/{batch.number}")
        self._root.write_json(_commit_file(batch.number), asdict(batch))

    def _indexed(self, entries: Iterable[str]) -> list[Batch]:
        commit_count = self.count()
        numbers = {
            int(name) for entry in set(entries) for name in self._root.names(entry)
        }
        return self._batches(
            sorted(number for number in numbers if number <= commit_count)
        )

    def _batches(self, numbers: Collection[int]) -> list[Batch]:
        for number in set(numbers) - self._read.keys():
            self._read[number] = Batch(**self._root.read_json(_commit_file(number)))
        return [self._read[number] for number in numbers]
