"""Jobs for exploratory analysis of traffic and delays, and for updating dashboard tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skylag import schemas
from skylag.models import additive
from skylag.operators import delays, sketches, traffic
from skylag.operators.density import estimate_densities
from skylag.runtime import materialize
from skylag.sources import extract
from skylag.sources.reports import ReportWriter
from skylag.sources.warehouse import TableSpec, Warehouse

EXTRACT_FLIGHTS = TableSpec(
    "extract_flights",
    schemas.build_schema(schemas.build_schema(line_id=schemas.LONG), schemas.EXTRACT),
    "scheduled_date",
)
AIRLINE_PERFORMANCE = TableSpec(
    "airline_performance",
    schemas.build_schema(
        hub=schemas.STRING,
        flight_date=schemas.DATE,
        arrival=schemas.BOOLEAN,
        cargo=schemas.BOOLEAN,
        airline=schemas.STRING,
        **schemas.PUNCTUALITY,
    ),
    "flight_date",
)
ROUTE_SUMMARIES = TableSpec(
    "route_summaries", sketches.ROUTE_SUMMARIES, "departure_date"
)


def load_extract(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the valid lines as a typed table, quarantine the rest, and return the table."""
    parsed = materialize(extract.parse_lines(lines))
    warehouse.reports("load_extract").write_table(
        "quarantine", extract.invalid_lines(parsed)
    )
    table = warehouse.table(EXTRACT_FLIGHTS)
    table.overwrite(extract.valid_flights(parsed))
    return table.read()


def explain_delays(
    flights: DataFrame,
    reports: ReportWriter,
    families: Sequence[additive.Family] = (
        additive.ODDS_FAMILY,
        additive.MINUTES_FAMILY,
    ),
) -> list[additive.AdditiveFit]:
    """Fit additive models after trimming delay outliers, and report the model summaries."""
    fits = additive.fit_delay_models(delays.trim_delay_outliers(flights), families)
    for fit in fits:
        reports.write_figures(f"{fit.family.name}_model", **fit.summary())
    return fits


def analyze_extract(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Report traffic counts, delay densities and additive models; return the delay summary."""
    spark = warehouse.spark
    reports = warehouse.reports("study_extract")
    flights = materialize(
        extract.valid_flights(extract.parse_lines(lines)).drop("line_id")
    )
    reports.write_table("daily_counts", traffic.daily_counts(flights))
    reports.write_table("weekday_counts", traffic.weekday_counts(flights))
    reports.write_table("hour_counts", traffic.hour_counts(flights))

    delay_counts = delays.count_delays_by_stage(flights)
    densities = estimate_densities(
        delay_counts, delays.DIRECTION_STAGE_KEY, max_groups=delays.MAX_DIRECTION_STAGES
    )
    reports.write_table("delay_densities", densities)

    fits = explain_delays(flights, reports)
    reports.write_table("effects", additive.build_effects_table(spark, fits))
    reports.write_table("term_tests", additive.build_significance_table(spark, fits))
    return reports.write_table("delay_summary", delays.summarize_delays(delay_counts))


def update_airline_performance(flights: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Recompute the dashboard partitions for the dates in `flights`, which must hold full days."""
    table = warehouse.table(AIRLINE_PERFORMANCE)
    table.replace(traffic.airline_performance(flights))
    return table.read()


def update_route_summaries(departures: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the route sketches for the dates in `departures` and return all stored sketches."""
    table = warehouse.table(ROUTE_SUMMARIES)
    table.replace(sketches.daily_route_summaries(departures))
    return table.read()
