"""Storage for the tables, models and reports that the jobs produce."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skylag import schemas
from skylag.days import Day
from skylag.operators.movements import split_directions, union_movements
from skylag.runtime import new_workspace_path
from skylag.sources.day_table import DatePartitionedTable
from skylag.sources.files import Folder
from skylag.sources.reports import ReportWriter


@dataclass(frozen=True)
class TableSpec:
    """A table definition: directory name, schema and the column used for date partitioning."""

    name: str
    schema: StructType
    day_column: str


# Lineage columns identifying the board a flight was loaded from; null for imported flights.
SOURCE_BOARD = schemas.select_fields(schemas.BOARD, "feed_id", "request_date")

ARRIVALS = TableSpec(
    "arrivals",
    schemas.build_schema(schemas.ARRIVALS, SOURCE_BOARD),
    "scheduled_arrival",
)
DEPARTURES = TableSpec(
    "departures",
    schemas.build_schema(schemas.DEPARTURES, SOURCE_BOARD),
    "scheduled_departure",
)
TRAINING = TableSpec("training", schemas.TRAINING_TABLE, "scheduled_departure")
PREDICTIONS = TableSpec("predictions", schemas.PREDICTIONS, "prediction_date")


class Warehouse:
    """A deployment's data, stored under `root` on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_workspace_path(spark, "warehouse"))

    def path_of(self, name: str) -> str:
        """Return the full path of `name` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(self, spec: TableSpec) -> DatePartitionedTable:
        """Open a table. A table that has never been written reads as empty."""
        return DatePartitionedTable(
            self.spark, self.path_of(spec.name), spec.schema, F.col(spec.day_column)
        )

    def publish(self, name: str, spec: TableSpec) -> None:
        """Persist a view definition so that later sessions can open the table with `view`."""
        views_dir = Folder(self.spark, self.path_of("views"))
        definition = {
            "table": spec.name,
            "schema": spec.schema.jsonValue(),
            "day": spec.day_column,
        }
        if (
            not views_dir.has(f"{name}.json")
            or views_dir.read_json(f"{name}.json") != definition
        ):
            views_dir.write_json(f"{name}.json", definition)

    def view(self, name: str) -> DataFrame:
        """Read the current rows published as `name` and register them as a temp view for SQL."""
        views_dir = Folder(self.spark, self.path_of("views"))
        if not views_dir.has(f"{name}.json"):
            raise LookupError(f"{self.root} has no view named {name}")
        definition = views_dir.read_json(f"{name}.json")
        spec = TableSpec(
            definition["table"],
            StructType.fromJson(definition["schema"]),
            definition["day"],
        )
        df = self.table(spec).read()
        df.createOrReplaceTempView(name)
        return df

    def reports(self, job_name: str) -> ReportWriter:
        """Create a report writer for a new run of the job."""
        return ReportWriter(self.spark, self.root, job_name)

    def movements(self, days: Collection[Day] | None = None) -> DataFrame:
        """Return the union of stored arrivals and departures, optionally limited to `days`."""
        return union_movements(
            self.table(ARRIVALS).read(days), self.table(DEPARTURES).read(days)
        )

    def by_direction(
        self, movements_df: DataFrame
    ) -> list[tuple[DatePartitionedTable, DataFrame]]:
        """Split movements by direction, pairing each flight table with rows in its schema."""
        missing_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in SOURCE_BOARD
            if field.name not in movements_df.columns
        }
        tables = (self.table(ARRIVALS), self.table(DEPARTURES))
        return list(
            zip(
                tables,
                split_directions(movements_df.withColumns(missing_columns)),
                strict=True,
            )
        )
