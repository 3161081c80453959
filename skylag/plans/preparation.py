"""Queries that profile and preprocess the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag import schemas
from skylag.functions.flights import carrier_code
from skylag.jobs import train
from skylag.operators import profiling, sampling
from skylag.operators.cleaning import InboundDelayBounds
from skylag.operators.encoding import Encoders, with_sparse_input
from skylag.operators.sketches import approx_profile
from skylag.runtime import new_workspace_path
from skylag.sources.inputs import read_input
from skylag.sources.warehouse import Warehouse

# Categorical columns are plotted as bar charts, continuous columns as histograms.
CATEGORICAL_COLUMNS = (
    "prev_arr_hour",
    "prev_arr_weekday",
    "dep_hour",
    "dep_weekday",
    "destination",
    "iata",
    "cargo",
    "delayed",
)
CONTINUOUS_COLUMNS = tuple(
    c for c in schemas.FEATURES.names if c not in CATEGORICAL_COLUMNS
)

SAMPLE_SIZE = 5


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "training_rows")


def sample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, reproducible random sample of the training table for inspection."""
    return sampling.sample_rows(_rows(spark, data_dir), SAMPLE_SIZE)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, range and quartiles per numeric training column."""
    return profiling.describe(
        _rows(spark, data_dir), [*schemas.NUMERIC_FEATURES, "delayed"]
    )


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles for each feature in a single pass."""
    return approx_profile(_rows(spark, data_dir), schemas.FEATURES.names)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column to show how many departures lack an inbound flight or a label."""
    return profiling.null_counts(
        _rows(spark, data_dir), [*schemas.FEATURES.names, "delayed"]
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for each categorical training column."""
    return profiling.frequencies(_rows(spark, data_dir), CATEGORICAL_COLUMNS)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the continuous features, plus a finer one of trimmed inbound delays."""
    training_rows = _rows(spark, data_dir)
    trimmed_delay = F.when(
        InboundDelayBounds.fit(training_rows).plausible(), F.col("arrival_delay")
    )
    bins = dict.fromkeys(CONTINUOUS_COLUMNS, 50) | {"arrival_delay_trimmed": 100}
    return profiling.histograms(
        training_rows.withColumn("arrival_delay_trimmed", trimmed_delay), bins
    )


def clean_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop training rows with an outlier inbound delay or a missing label."""
    return train.clean_rows(
        _rows(spark, data_dir), Warehouse.scratch(spark).reports("clean_rows")
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the carrier and destination encoders, and apply them to later departures."""
    path = new_workspace_path(spark, "encoders")
    Encoders.fit(_rows(spark, data_dir)).save(path)
    encoders = Encoders.load(spark, path)
    departures = read_input(spark, data_dir, "departures").select(
        "flight_num",
        "scheduled_departure",
        "origin",
        "destination",
        carrier_code(F.col("flight_num")).alias("iata"),
    )
    return encoders.encode(departures).withColumns(
        {
            "iata_width": F.lit(encoders.widths["iata"]),
            "dest_width": F.lit(encoders.widths["destination"]),
        }
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a sparse feature vector per training row, distinguishing nulls from zeros."""
    training_rows = _rows(spark, data_dir)
    assembled = with_sparse_input(training_rows, Encoders.fit(training_rows))
    return assembled.select(
        "row_id", "width", "positions", "amounts", "missing", "delayed"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labeled rows as a 70/15/15 train/validation/test split, stratified by label."""
    splits = train.write_splits(
        _rows(spark, data_dir), new_workspace_path(spark, "splits")
    )
    return splits.select("row_id", "delayed", "split")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and positive rate for each split of the cleaned training rows."""
    training_rows = _rows(spark, data_dir)
    return sampling.split_summary(
        sampling.with_split(InboundDelayBounds.fit(training_rows).clean(training_rows))
    )
