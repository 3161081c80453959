"""Date-partitioned Parquet tables with atomic appends and overwrites.

Spark's dynamic partition overwrite is not sufficient here: it cannot clear a partition, and a
crash between its delete and rename steps loses data. Instead, each write goes to a new directory,

    <table>/batch=<id>/day=<date>/part-*.parquet

and becomes visible only once it is recorded in the table's `CommitLog`. Files are never deleted,
so concurrent readers are unaffected. Each table supports only one writer at a time.
"""

import math
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skylag import schemas
from skylag.days import Day
from skylag.functions.rows import serialize_for_hash
from skylag.operators.joins import join_groups
from skylag.runtime import (
    default_settings,
    create_local_df,
    materialize,
    shuffle_partitions,
)
from skylag.sources.commits import Batch, CommitLog, parse_partition_day, partition_of
from skylag.sources.files import Folder

# A day partition with at most this many rows is written as a single file.
MIN_FILE_ROWS = 20_000
# Write tasks sort their rows by day. Above this many rows per task, the data is repartitioned.
MAX_SORTED_ROWS = 2_000_000

_DAY_BUCKETS_SCHEMA = schemas.build_schema(day=schemas.DATE, lanes=schemas.INT)


class ConflictingWrite(RuntimeError):
    """Raised when a write is retried with the same tag but different rows."""


def distinct_days(rows: DataFrame, column: str) -> set[Day]:
    """Collect the distinct dates in `column`. The size is bounded by date range, not row count."""
    return {
        day for (day,) in rows.select(rows[column].cast("date")).distinct().collect()
    }


def day_counts(rows: DataFrame, column: str, *by: str) -> list[Row]:
    """Collect the row count (`size`) and Spark partition IDs (`tasks`) per `day` and `by` group."""
    with_task_id = rows.select(
        *by,
        rows[column].cast("date").alias("day"),
        F.spark_partition_id().alias("task"),
    )
    aggregates = F.count("*").alias("size"), F.collect_set("task").alias("tasks")
    return with_task_id.groupBy(*by, "day").agg(*aggregates).collect()


def _can_skip_shuffle(days: Sequence[Row]) -> bool:
    """Return whether an unshuffled write stays within the file count and rows-per-task limits."""
    files_per_task = Counter(task for day in days for task in day["tasks"])
    max_files = sum(math.ceil(day["size"] / MIN_FILE_ROWS) for day in days)
    num_rows = sum(day["size"] for day in days)
    return files_per_task.total() <= max_files and num_rows <= MAX_SORTED_ROWS * len(
        files_per_task
    )


@dataclass(frozen=True)
class WriteLayout:
    """Statistics from `day_counts` used to plan output files. They never affect the stored data.

    `settled` means the rows are read directly from files or a checkpoint, so their partitioning
    matches the statistics. For derived rows, statistics from a table with similar daily row counts
    are sufficient.
    """

    days: Sequence[Row]
    settled: bool


def deal_by_day(rows: DataFrame, layout: WriteLayout) -> DataFrame:
    """Repartition `rows` by `day`, salting skewed days to spread them across tasks."""
    row_counts = {day["day"]: day["size"] for day in layout.days}
    rows_per_partition = sum(row_counts.values()) / shuffle_partitions(
        rows.sparkSession
    )
    rows_per_bucket = max(MIN_FILE_ROWS, rows_per_partition / 2)
    if max(row_counts.values(), default=0) <= rows_per_bucket:
        return rows.hint("rebalance", "day")
    bucket_counts = [
        (day, math.ceil(size / rows_per_bucket)) for day, size in row_counts.items()
    ]
    buckets_df = F.broadcast(
        create_local_df(rows.sparkSession, bucket_counts, _DAY_BUCKETS_SCHEMA)
    )
    joined = join_groups(rows, buckets_df, ["day"], "left")
    # Salting by row position separates exact duplicates. Positions are stable across retries only
    # if `layout.settled`; otherwise only the partition ID is stable.
    salt_key = (
        F.hash(F.monotonically_increasing_id())
        if layout.settled
        else F.spark_partition_id()
    )
    salt = F.pmod(salt_key, "lanes")
    return (
        joined.withColumn("lane", salt)
        .hint("rebalance", "day", "lane")
        .select(rows.columns)
    )


def _checksum(rows: DataFrame) -> Row:
    """Return an order-independent checksum (row count and hash sum) that counts duplicates."""
    hashes = F.xxhash64(serialize_for_hash(*rows.columns)).cast("decimal(20, 0)")
    return rows.agg(F.count("*"), F.sum(hashes)).first()


class DatePartitionedTable:
    """A Parquet table with a fixed `schema`, partitioned by the date of the `day` expression.

    Tags are committed atomically with the rows. A job tags each write with its source input, so
    after a restart it can check the `log` for inputs that were already processed.

    Unless a `layout` is provided, each write first checkpoints its rows and counts them by day.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day: Column
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._day = day.cast("date")
        self._root = Folder(spark, path)
        self.log = CommitLog(self._root)

    def days(self, among: Iterable[Day] | None = None) -> set[Day]:
        """Return the days that have data, optionally restricted to those in `among`."""
        return set(self._current_folders(among))

    def days_from(self, start_date: date) -> set[Day]:
        """Return the days on or after `start_date` that have data."""
        changed_days = {
            day for batch in self.log.from_month_of(start_date) for day in batch.days
        }
        return self.days(day for day in changed_days if day and day >= start_date)

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the current rows. If `days` is given, prune other partitions before file listing."""
        paths_by_day = self._current_folders(days)
        return self._scan([path for paths in paths_by_day.values() for path in paths])

    def read_batches(self, batches: Iterable[Batch]) -> DataFrame:
        """Read the rows written by `batches`, including any that have since been superseded."""
        return self._scan(
            [path for batch in batches for path in self._folders(batch).values()]
        )

    def append(
        self,
        rows: DataFrame,
        tags: Iterable[str] = (),
        layout: WriteLayout | None = None,
    ) -> Batch:
        """Append `rows` to the table."""
        return self._commit(rows, supersedes=(), tags=tags, layout=layout)

    def append_once(
        self, rows: DataFrame, tag: str, layout: WriteLayout | None = None
    ) -> Batch:
        """Append `rows` with `tag` as the idempotency key, and return the new or existing batch.

        Raises `ConflictingWrite` if different rows were already written with the same tag.
        """
        existing = self.log.tagged([tag])[-1:]
        if not existing:
            return self.append(rows, [tag], layout)
        if _checksum(schemas.enforce_schema(rows, self.schema)) != _checksum(
            self.read_batches(existing)
        ):
            raise ConflictingWrite(
                f"{self._root.path} already holds other rows for {tag}"
            )
        return existing[0]

    def replace(
        self,
        rows: DataFrame,
        days: Iterable[Day] = (),
        tags: Iterable[str] = (),
        layout: WriteLayout | None = None,
    ) -> Batch:
        """Overwrite the partitions present in `rows`, and clear any others listed in `days`."""
        return self._commit(
            rows, supersedes=days, tags=tags, layout=layout, replace_own_days=True
        )

    def overwrite(self, rows: DataFrame, tags: Iterable[str] = ()) -> Batch:
        """Overwrite the entire table with `rows`."""
        return self.replace(rows, self.days(), tags)

    def superseded_folders(self) -> list[str]:
        """Return the superseded partition directories, which a retention policy may delete."""
        all_paths = {
            path
            for batch in self.log.after(0)
            for path in self._folders(batch).values()
        }
        return sorted(all_paths.difference(*self._current_folders(None).values()))

    def _folders(self, batch: Batch) -> dict[Day, str]:
        return {
            parse_partition_day(name): self._root.path_of(f"{batch.folder}/{name}")
            for name in batch.holds
        }

    def _current_folders(self, days: Iterable[Day] | None) -> dict[Day, list[str]]:
        requested_days = None if days is None else set(days)
        paths_by_day: dict[Day, list[str]] = {}
        for batch in (
            self.log.after(0)
            if requested_days is None
            else self.log.touching(requested_days)
        ):
            for partition in batch.supersedes:
                paths_by_day.pop(parse_partition_day(partition), None)
            for day, path in self._folders(batch).items():
                if requested_days is None or day in requested_days:
                    paths_by_day.setdefault(day, []).append(path)
        return paths_by_day

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        # List files with one task per core rather than one per directory.
        cores = str(self.spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores
        }
        with default_settings(self.spark, listing_conf):
            return self.spark.read.schema(self.schema).parquet(*paths)

    def _arranged(self, rows: DataFrame, layout: WriteLayout | None) -> DataFrame:
        rows = schemas.enforce_schema(rows, self.schema).withColumn("day", self._day)
        if layout is None:
            rows = materialize(rows)
            layout = WriteLayout(day_counts(rows, "day"), settled=True)
        return (
            rows
            if layout.settled and _can_skip_shuffle(layout.days)
            else deal_by_day(rows, layout)
        )

    def _write(self, rows: DataFrame) -> str:
        batch_dir = f"batch={uuid.uuid4().hex}"
        # Prevent AQE from coalescing all small days into one task: each day needs its own file,
        # however few rows it has.
        coalesce_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        with default_settings(rows.sparkSession, coalesce_conf):
            rows.write.partitionBy("day").parquet(self._root.path_of(batch_dir))
        return batch_dir

    def _commit(
        self,
        rows: DataFrame,
        supersedes: Iterable[Day],
        tags: Iterable[str],
        layout: WriteLayout | None,
        replace_own_days: bool = False,
    ) -> Batch:
        number = self.log.count() + 1
        batch_dir = self._write(self._arranged(rows, layout))
        partitions = self._root.names(batch_dir)
        superseded = {
            *map(partition_of, supersedes),
            *(partitions if replace_own_days else ()),
        }
        batch = Batch(number, batch_dir, partitions, sorted(superseded), sorted(tags))
        self.log.publish(batch)
        return batch
