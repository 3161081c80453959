"""Exploratory queries on flight traffic and delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.jobs import explore
from skylag.models import additive
from skylag.operators import delays, density, traffic
from skylag.operators.quantiles import exact_quantiles
from skylag.operators.sketches import approx_quantiles, monthly_route_options
from skylag.plans.common import read_flights
from skylag.runtime import new_workspace_path
from skylag.sources import extract
from skylag.sources.inputs import read_input
from skylag.sources.warehouse import Warehouse

# Quartiles, plus the percentile cutoffs for the two outlier trimming methods.
DELAY_QUANTILE_LEVELS = {
    "q01": 0.01,
    "q05": 0.05,
    "q25": 0.25,
    "q50": 0.5,
    "q75": 0.75,
    "q95": 0.95,
    "q99": 0.99,
}


def export_latest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest 10,000 movements to a CSV extract and read it back."""
    path = new_workspace_path(spark, "extract")
    extract.write_extract(traffic.latest_flights(read_flights(spark, data_dir)), path)
    return extract.read_extract(spark, path)


def load_flight_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV extract into a typed table and quarantine malformed lines."""
    lines = read_input(spark, data_dir, "extract_lines")
    return explore.load_extract(lines, Warehouse.scratch(spark))


def explore_flight_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis on the CSV extract and return the delay summary."""
    lines = read_input(spark, data_dir, "extract_lines")
    return explore.analyze_extract(lines, Warehouse.scratch(spark))


def daily_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals and departures per hub and day to show trend and weekly seasonality."""
    return traffic.daily_counts(read_flights(spark, data_dir), ["hub"])


def weekday_cargo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passenger and cargo flights by hub, direction and weekday."""
    return traffic.weekday_counts(read_flights(spark, data_dir), ["hub"])


def hour_cargo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passenger and cargo flights by hub, direction and scheduled hour."""
    return traffic.hour_counts(read_flights(spark, data_dir), ["hub"])


def airline_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily traffic and punctuality mart used by dashboards."""
    return explore.update_airline_performance(
        read_flights(spark, data_dir), Warehouse.scratch(spark)
    )


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delay quantiles per hub and direction."""
    group_cols = ["hub", "arrival"]
    quantiles = exact_quantiles(
        read_flights(spark, data_dir),
        "delayed_minutes",
        DELAY_QUANTILE_LEVELS,
        group_cols,
    )
    return quantiles.withColumnRenamed("n", "flights")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay quantiles per airline and direction in a single pass."""
    group_cols = ["airline", "arrival"]
    probabilities = list(DELAY_QUANTILE_LEVELS.values())
    quantiles = approx_quantiles(
        read_flights(spark, data_dir), "delayed_minutes", probabilities, group_cols
    )
    return quantiles.select(
        *group_cols, "p", F.col("n").alias("flights"), F.col("value").alias("delay")
    )


def approx_route_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct flight numbers and airlines per destination from daily sketches."""
    departures = read_input(spark, data_dir, "departures")
    summaries = explore.update_route_summaries(departures, Warehouse.scratch(spark))
    return monthly_route_options(summaries)


def trim_extreme_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove delay outliers and prepare the remaining flights for the additive models."""
    return delays.trim_delay_outliers(read_flights(spark, data_dir))


def summarise_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay range, quartiles and mean per direction, before and after trimming."""
    return delays.summarize_delays(
        delays.count_delays_by_stage(read_flights(spark, data_dir))
    )


def density_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Sheather-Jones bandwidth for raw and trimmed delays per direction."""
    delay_counts = delays.count_delays_by_stage(read_flights(spark, data_dir))
    bandwidths = density.estimate_bandwidths(
        delay_counts, delays.DIRECTION_STAGE_KEY, delays.MAX_DIRECTION_STAGES
    )
    return bandwidths.select(*delays.DIRECTION_STAGE_KEY, "flights", "bandwidth")


def delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of delay minutes per direction, before and after trimming."""
    delay_counts = delays.count_delays_by_stage(read_flights(spark, data_dir))
    return density.estimate_densities(
        delay_counts, delays.DIRECTION_STAGE_KEY, max_groups=delays.MAX_DIRECTION_STAGES
    )


def _fit_additive_models(
    spark: SparkSession, data_dir: str, *families: additive.Family
) -> list[additive.AdditiveFit]:
    reports = Warehouse.scratch(spark).reports("explain_delays")
    return explore.explain_delays(read_flights(spark, data_dir), reports, families)


def additive_delay_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and fitted probability of any delay by direction, cargo, weekday and hour."""
    return additive.build_fitted_table(
        spark, _fit_additive_models(spark, data_dir, additive.ODDS_FAMILY)
    )


def additive_delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and fitted delay minutes by direction, cargo, weekday and hour."""
    return additive.build_fitted_table(
        spark, _fit_additive_models(spark, data_dir, additive.MINUTES_FAMILY)
    )


def additive_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's effect on delay odds and delay minutes, with standard errors."""
    return additive.build_effects_table(
        spark,
        _fit_additive_models(
            spark, data_dir, additive.ODDS_FAMILY, additive.MINUTES_FAMILY
        ),
    )


def additive_term_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degrees of freedom and p-value of each term in both additive models."""
    fits = _fit_additive_models(
        spark, data_dir, additive.ODDS_FAMILY, additive.MINUTES_FAMILY
    )
    return additive.build_significance_table(spark, fits)
