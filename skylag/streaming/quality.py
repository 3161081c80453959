"""A streaming job that evaluates predictions as actual departure times arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylag import schemas
from skylag.functions.flights import departure_delay, is_late
from skylag.operators.metrics import confusion_aggregates
from skylag.operators.outcomes import FLIGHT_KEY, departed_flights, filter_pre_departure
from skylag.sources.warehouse import TableSpec, Warehouse
from skylag.streaming.landing import LandingZone, start_foreach_batch

_PREDICTION_COLUMNS = ("prediction_type", "prediction")

# Each row holds either a flight's prediction count for one predicted label or its actual time.
EVALUATION_RECORDS = TableSpec(
    "quality_evidence",
    schemas.build_schema(
        schemas.select_fields(schemas.PREDICTIONS, *FLIGHT_KEY, *_PREDICTION_COLUMNS),
        cases=schemas.LONG,
        actual_departure=schemas.LOCAL_TIME,
    ),
    "scheduled_departure",
)
DAILY_CONFUSION = TableSpec(
    "daily_confusion",
    schemas.build_schema(
        flight_date=schemas.DATE,
        prediction_type=schemas.STRING,
        **dict.fromkeys(("tn", "fp", "fn", "tp"), schemas.LONG),
    ),
    "flight_date",
)


def _compact_evaluation_records(records_df: DataFrame) -> DataFrame:
    """Aggregate to at most five rows per flight: one per type and label, plus its latest time."""
    return records_df.groupBy(*FLIGHT_KEY, *_PREDICTION_COLUMNS).agg(
        F.sum("cases").alias("cases"),
        F.max("actual_departure").alias("actual_departure"),
    )


def _compute_daily_confusion(records_df: DataFrame) -> DataFrame:
    delay = F.max(departure_delay()).over(Window.partitionBy(*FLIGHT_KEY))
    return (
        _compact_evaluation_records(records_df)
        .withColumn("delayed", is_late(delay).cast("int"))
        .filter(F.col("delayed").isNotNull() & F.col("cases").isNotNull())
        .groupBy(
            F.col("scheduled_departure").cast("date").alias("flight_date"),
            "prediction_type",
        )
        .agg(*confusion_aggregates(weight=F.col("cases")))
    )


def track_confusion(
    predictions: LandingZone,
    departures: LandingZone,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `DAILY_CONFUSION`. Outcomes may arrive before predictions and be revised later."""
    log_table = warehouse.table(EVALUATION_RECORDS)
    confusion_table = warehouse.table(DAILY_CONFUSION)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        affected_days = log_table.append_once(
            _compact_evaluation_records(batch_df), batch_tag
        ).days
        confusion_table.replace(
            _compute_daily_confusion(log_table.read(affected_days)), affected_days
        )

    predictions_df = filter_pre_departure(
        predictions.stream(warehouse.spark, schemas.PREDICTIONS)
    ).select(*FLIGHT_KEY, *_PREDICTION_COLUMNS, F.lit(1).alias("cases"))
    outcomes_df = departed_flights(
        departures.stream(warehouse.spark, schemas.DEPARTURES)
    )
    records_df = predictions_df.unionByName(outcomes_df, allowMissingColumns=True)
    return start_foreach_batch(
        records_df, "track_confusion", warehouse, process_batch, every
    )
