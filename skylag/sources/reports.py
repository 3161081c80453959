"""Side outputs of a job: quarantined rows, diagnostics and summary metrics."""

import logging
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skylag.sources.files import Folder

log = logging.getLogger(__name__)


class ReportWriter:
    """Writes the reports for one run to a new directory under `<root>/reports/<job>`."""

    def __init__(self, spark: SparkSession, root: str, job: str) -> None:
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.spark = spark
        self.job = job
        self.folder = Folder(spark, f"{root}/reports/{job}/{run_id}")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame that reads the written files."""
        path = self.folder.path_of(name)
        df.write.parquet(path)
        log.info("%s: %s written to %s", self.job, name, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_figures(self, name: str, /, **metrics: Any) -> None:
        """Log summary metrics and write them as JSON."""
        self.folder.write_json(f"{name}.json", metrics)
        log.info("%s: %s %s", self.job, name, metrics)
