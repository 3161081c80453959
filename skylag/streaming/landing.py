"""Parquet landing zones as streaming sources, and shared micro-batch processing.

Data can arrive weeks late and boards are refetched, so late rows are never dropped. Without a
watermark, Spark's state store would have to hold the full history. The jobs keep their state in
date-partitioned tables instead, and process each micro-batch in two steps:

1. Append its records to a log, tagged with the batch ID so that replays are idempotent.
2. Recompute the affected date partitions from the log and overwrite them in the output table.

The output therefore depends only on which rows have arrived, not on their order or batching.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skylag.runtime import new_workspace_path
from skylag.sources.files import Folder
from skylag.sources.warehouse import Warehouse

REPLAY_BATCHES = 3


class ForeignCheckpoint(RuntimeError):
    """Raised when a job's checkpoint does not belong to the query that wrote its tables."""


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming files and the maximum number of files per micro-batch."""

    path: str
    files_per_batch: int = 1_000

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the directory recursively as a streaming DataFrame."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        return spark.readStream.schema(schema).options(**options).parquet(self.path)


def replay_table(
    df: DataFrame, time_column: str, num_batches: int = REPLAY_BATCHES
) -> LandingZone:
    """Write a table to a landing zone, range-partitioned by time, to backfill a new stream."""
    spark = df.sparkSession
    num_files = num_batches * max(
        spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    replay_dir = Folder(spark, new_workspace_path(spark, "replay"))
    tiebreaker = F.xxhash64(*df.columns)
    df.repartitionByRange(num_files, time_column, tiebreaker).write.parquet(
        replay_dir.path
    )
    return LandingZone(
        replay_dir.path, math.ceil(len(replay_dir.names()) / num_batches)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    job_name: str,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes `process_batch` each batch and a tag that is stable on replay.

    The query stops after processing the available files unless `every` sets a trigger interval,
    such as "1 hour". Its checkpoint is stored in the warehouse, alongside the tables it tracks.

    A new checkpoint would reprocess all files and restart batch IDs at 0. The query ID is therefore
    stored with the tables, and any other query fails with `ForeignCheckpoint` before writing.
    """
    root_dir = Folder(warehouse.spark, warehouse.root)
    checkpoint_path = f"checkpoints/{job_name}"

    def check_owner_and_process(batch_df: DataFrame, batch_id: int) -> None:
        query_id = root_dir.read_json(f"{checkpoint_path}/metadata")["id"]
        owner_path = f"streams/{job_name}.json"
        if not root_dir.has(owner_path):
            root_dir.write_json(owner_path, query_id)
        if root_dir.read_json(owner_path) != query_id:
            raise ForeignCheckpoint(
                f"{job_name} has filled {root_dir.path} under another checkpoint; restore that one, or "
                "replay the landed files into a new warehouse"
            )
        process_batch(batch_df, f"{job_name}:{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(check_owner_and_process)
        .option("checkpointLocation", warehouse.path_of(checkpoint_path))
        .trigger(**trigger)
        .start()
    )
