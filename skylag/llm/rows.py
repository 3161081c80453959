"""Helpers that prevent name collisions between input columns and an operator's working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COLUMN = "row"


def nest(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into the `row` struct and add `working_cols` computed from them."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return df.select(F.struct("*").alias(ROW_COLUMN), *aliased_cols)


def unnest(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Unpack the `row` struct and append `output_cols`, replacing columns with the same name."""
    output_names = {name.lower() for name in output_cols}
    retained_names = (
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in output_names
    )
    return df.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in retained_names),
        *(column.alias(name) for name, column in output_cols.items()),
    )
