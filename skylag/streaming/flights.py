"""Streaming jobs that consume arrivals and departures from landing zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylag import schemas
from skylag.functions.flights import departure_delay, punctuality_aggregates
from skylag.jobs.training_table import read_affected_flights
from skylag.operators.linking import STANDARD_LOOKBACK, LookbackWindow, link_inbound
from skylag.operators.movements import union_movements
from skylag.sources.day_table import WriteLayout, day_counts
from skylag.sources.warehouse import TableSpec, Warehouse
from skylag.streaming.landing import LandingZone, start_foreach_batch

DEPARTURE_LOG = TableSpec("departure_log", schemas.DEPARTURES, "scheduled_departure")
DAILY_PUNCTUALITY = TableSpec(
    "daily_punctuality",
    schemas.build_schema(
        origin=schemas.STRING, flight_date=schemas.DATE, **schemas.PUNCTUALITY
    ),
    "flight_date",
)
INBOUND_LINKS = TableSpec(
    "inbound_links", schemas.LINKED_DEPARTURES, "scheduled_departure"
)


def track_punctuality(
    departures: LandingZone, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `DAILY_PUNCTUALITY`, counting duplicate rows only once."""
    log_table = warehouse.table(DEPARTURE_LOG)
    punctuality_table = warehouse.table(DAILY_PUNCTUALITY)
    flight_date = F.col("scheduled_departure").cast("date").alias("flight_date")

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        flights_df = log_table.read(
            log_table.append_once(batch_df, batch_tag).days
        ).distinct()
        punctuality_table.replace(
            flights_df.groupBy("origin", flight_date).agg(
                *punctuality_aggregates(departure_delay())
            )
        )

    stream_df = departures.stream(warehouse.spark, schemas.DEPARTURES)
    scheduled_df = stream_df.filter(F.col("scheduled_departure").isNotNull())
    return start_foreach_batch(
        scheduled_df, "track_punctuality", warehouse, process_batch, every
    )


def track_links(
    departures: LandingZone,
    arrivals: LandingZone,
    warehouse: Warehouse,
    band: LookbackWindow = STANDARD_LOOKBACK,
    every: str | None = None,
) -> StreamingQuery:
    """Append both streams to the flight tables and keep `INBOUND_LINKS` in sync with them."""
    links_table = warehouse.table(INBOUND_LINKS)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        counts = day_counts(batch_df, "scheduled_time", "arrival")
        counts_by_direction = (
            [row for row in counts if row["arrival"] == is_arrival]
            for is_arrival in (True, False)
        )
        arrival_days, departure_days = (
            table.append_once(
                df, batch_tag, WriteLayout(direction_counts, settled=True)
            ).days
            for (table, df), direction_counts in zip(
                warehouse.by_direction(batch_df), counts_by_direction, strict=True
            )
        )
        affected_days, departures_df, arrivals_df = read_affected_flights(
            warehouse, arrival_days, departure_days, band
        )
        links_layout = WriteLayout(
            day_counts(departures_df, "scheduled_departure"), settled=False
        )
        links_table.replace(
            link_inbound(departures_df, arrivals_df, band),
            affected_days,
            layout=links_layout,
        )

    movements_df = union_movements(
        arrivals.stream(warehouse.spark, schemas.ARRIVALS),
        departures.stream(warehouse.spark, schemas.DEPARTURES),
    )
    return start_foreach_batch(
        movements_df, "track_links", warehouse, process_batch, every
    )
