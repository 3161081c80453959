"""Helpers for the Spark session and the shared directory that stores intermediate results."""

import atexit
import io
import math
import os
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylag.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ARCHIVE = "skylag.zip"

# Target rows per task. A task can sort several times this many flights without spilling.
TASK_ROWS = 250_000

# Streams and concurrent jobs share one SparkContext, which must be set up only once.
_SETUP_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    # Unix domain sockets avoid TCP stalls in Python tasks, but their paths may be too long on a
    # cluster.
    use_unix_sockets = os.name == "posix" and _is_local(master or "")
    builder = SparkSession.builder.appName("skylag").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.python.unix.domain.socket.enabled": use_unix_sockets,
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SQL settings as `spark`, but without its temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not _is_local(sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            shared_dir = _get_temp_dir()
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="skylag-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(rows: DataFrame) -> int:
    """Count `rows` and return a task count that uses every core, with at most `TASK_ROWS` each."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(rows.count() / TASK_ROWS))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition `rows` if it has fewer partitions than there are cores.

    Use on scanned or materialized tables before expensive row-level work.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even on executors without it installed."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if not any(path.endswith(f"/{_ARCHIVE}") for path in sc.listFiles):
            folder = Folder(spark, new_workspace_path(spark, "package"))
            folder.write_bytes(_ARCHIVE, _zip_package())
            sc.addPyFile(folder.path_of(_ARCHIVE))


def _zip_package() -> bytes:
    package = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(
            set(package.rglob("*.py")) - set(package.rglob("*_sql.py"))
        ):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid running Python tasks."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that the user has not explicitly configured."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
