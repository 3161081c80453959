"""Access to the corpus tables and tokenizer files used by the named queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`: `documents`, `labels` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], name)
