"""Helpers shared by both classifiers: bounded sampling of labelled documents and the sigmoid."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.batches import to_valid_utf8
from skylag.operators.joins import broadcast_by_row_count, force_shuffle_join
from skylag.runtime import materialize


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash, with their full `text` and boolean `label`.

    Rows with a null id or label are ignored. Rows are deduplicated by id, keeping the minimum text
    and the maximum label. Null text is treated as empty.
    """
    doc_id = F.col(id_col).alias("id")
    labels_by_id = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy(doc_id)
        .agg(F.max(F.col(label_col).cast("boolean")).alias("label"))
    )
    matched_labels = labels_by_id.join(
        force_shuffle_join(docs.select(doc_id).distinct()), "id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(doc_id, to_valid_utf8(text_col).alias("text"))
    sample = texts.join(broadcast_by_row_count(sampled_labels, max_rows), "id").groupBy(
        "id", "label"
    )
    return materialize(sample.agg(F.min("text").alias("text")))
