"""Exact classification metrics for groups of any size.

Inputs are labeled predictions: rows with a score `prediction_prob` and a 0/1 label `delayed`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.operators.running import running_totals


def with_prediction(
    scored_df: DataFrame, threshold: float | Column, strict: bool = False
) -> DataFrame:
    """Add `model_threshold` and `prediction`, which is 1 if score >= threshold (> if `strict`)."""
    score = F.col("prediction_prob")
    predicted_positive = score > threshold if strict else score >= threshold
    return scored_df.withColumns(
        {
            "prediction": predicted_positive.cast("int"),
            "model_threshold": F.lit(threshold),
        }
    )


def confusion_aggregates(weight: Column | int = 1) -> list[Column]:
    """Return the `tn`, `fp`, `fn` and `tp` aggregate expressions for the `prediction` column."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    label = F.col("delayed")
    prediction = F.col("prediction")
    return [
        F.coalesce(
            F.sum(F.when((label == actual) & (prediction == predicted), weight)),
            F.lit(0),
        ).alias(name)
        for name, (actual, predicted) in cells.items()
    ]


def confusion_counts(labeled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix for each group."""
    return labeled_df.groupBy(*by).agg(*confusion_aggregates())


def score_counts(
    labeled_df: DataFrame, by: Sequence[str] = (), verdicts: bool = False
) -> DataFrame:
    """Count `positives` and `negatives` at each distinct score, aliased as `threshold`.

    If `verdicts` is set, also count predicted positives (`flagged`) and true positives (`hits`).
    """
    is_positive = F.col("delayed") == 1
    conditions = {"positives": is_positive, "negatives": ~is_positive}
    if verdicts:
        predicted_positive = F.col("prediction") == 1
        conditions |= {
            "flagged": predicted_positive,
            "hits": predicted_positive & is_positive,
        }
    grouped = labeled_df.groupBy(*by, F.col("prediction_prob").alias("threshold"))
    return grouped.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def cumulative_score_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add class totals and the cumulative `tp` and `fp` at or above each threshold."""
    cumulative_df = running_totals(
        counts_df, by, "threshold", ["positives", "negatives"], descending=True
    )
    return cumulative_df.withColumnsRenamed(
        {"positives_so_far": "tp", "negatives_so_far": "fp"}
    )


def threshold_sweep(labeled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `tp` and `fp` with each distinct score as threshold. All curves derive from this."""
    return cumulative_score_counts(score_counts(labeled_df, by), by)


def roc_points(sweep_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return true and false positive counts and rates at every threshold."""
    return sweep_df.select(
        *by,
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "positives_total").alias("tpr"),
        F.try_divide("fp", "negatives_total").alias("fpr"),
    )


def area_under_roc() -> Column:
    """Aggregate a sweep to ROC AUC: the fraction of concordant pairs, with ties counting half."""
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("tp") - F.col("positives") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def auc_by_group(
    sweep_df: DataFrame, by: Sequence[str] = (), totals: Sequence[str] = ()
) -> DataFrame:
    """Compute both class counts, the sums of the `totals` columns and the `auc` for each group."""
    sum_exprs = (
        F.sum(name).alias(name) for name in ("positives", "negatives", *totals)
    )
    return sweep_df.groupBy(*by).agg(*sum_exprs, area_under_roc().alias("auc"))


def f_score(beta: float = 1.0) -> Column:
    """Return the F-beta score of a sweep row, weighting recall `beta` times as much as precision."""
    predicted_positives = F.col("tp") + F.col("fp")
    return (
        (1 + beta**2)
        * F.col("tp")
        / (beta**2 * F.col("positives_total") + predicted_positives)
    )


def precision_recall_points(sweep_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision, recall and F1 at every threshold."""
    predicted_positives = F.col("tp") + F.col("fp")
    return sweep_df.select(
        *by,
        "threshold",
        predicted_positives.alias("flagged"),
        (F.col("tp") / predicted_positives).alias("precision"),
        F.try_divide("tp", "positives_total").alias("recall"),
        f_score().alias("f1"),
    )


def best_threshold_agg(beta: float = 1.0) -> Column:
    """Aggregate a sweep to the lowest `threshold` that maximizes `f_score`, with its counts."""
    score = f_score(beta).alias("f_score")
    false_negatives = (F.col("positives_total") - F.col("tp")).alias("fn")
    operating_point = F.struct("threshold", score, "tp", "fp", false_negatives)
    return F.max_by(operating_point, F.struct(score, -F.col("threshold")))


def best_thresholds(
    sweep_df: DataFrame, by: Sequence[str] = (), beta: float = 1.0
) -> DataFrame:
    """Return the operating point with the highest F-score for each group."""
    return (
        sweep_df.groupBy(*by)
        .agg(best_threshold_agg(beta).alias("best"))
        .select(*by, "best.*")
    )
