import pytest

from skylag import schemas
from skylag.plans import preparation
from skylag.sources.inputs import read_input
from tests.support import make_df, collect_sorted_tuples


def make_labelled_df(spark, negatives, positives):
    labels = [0] * negatives + [1] * positives + [None] * 3
    rows = [{"row_id": n - 5, "delayed": label} for n, label in enumerate(labels)]
    return make_df(spark, schemas.TRAINING_ROWS, rows)


def test_sample_training_rows_returns_complete_source_rows(spark, untidy_dir):
    sample = collect_sorted_tuples(preparation.sample_training_rows(spark, untidy_dir))
    source_rows = set(
        collect_sorted_tuples(read_input(spark, untidy_dir, "training_rows"))
    )
    assert [row[0] for row in sample] == [1, 2, 3, 4, 5]
    assert len({row[1:] for row in sample} & source_rows) == 5
