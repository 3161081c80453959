"""Permutation feature importance: the drop in a model's AUC when a feature is permuted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag import schemas
from skylag.models.classifier import DelayModel
from skylag.operators.joins import force_shuffle_join
from skylag.operators.metrics import auc_by_group, threshold_sweep
from skylag.operators.running import running_totals
from skylag.operators.sampling import DEFAULT_SEED, TEST, TRAIN, lottery
from skylag.runtime import create_local_df

# Sentinel feature name for the unpermuted baseline rows.
UNSHUFFLED = ""

_IMPORTANCE_SCHEMA = schemas.build_schema(
    feature=schemas.STRING,
    test_rows=schemas.LONG,
    base_auc=schemas.DOUBLE,
    shuffled_auc=schemas.DOUBLE,
)


def permute_features(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return a copy of the rows per `feature` with that feature permuted, plus a baseline copy.

    Rows are ranked randomly once per feature and once for the baseline. Each baseline row takes
    its value from the row with the same rank in the feature's ordering. The permutations depend
    only on `seed` and `row_id`.
    """
    features = schemas.FEATURES.names
    exploded = df.withColumn(
        "feature", F.explode(F.lit([UNSHUFFLED, *features]))
    ).withColumns({"ticket": lottery(seed, "feature", "row_id"), "place": F.lit(1)})
    ranked = running_totals(exploded, ["feature"], "ticket", ["place"])
    baseline = ranked.filter(F.col("feature") == UNSHUFFLED).select(
        *df.columns, "place_so_far"
    )
    replacements = ranked.select(
        "feature", "place_so_far", F.struct(*features).alias("given")
    )

    def get_permuted_value(name: str) -> Column:
        return F.when(F.col("feature") == name, F.col("given")[name]).otherwise(
            F.col(name)
        )

    joined = baseline.join(force_shuffle_join(replacements), "place_so_far")
    permuted = joined.withColumns({name: get_permuted_value(name) for name in features})
    return permuted.select("feature", *df.columns)


def permutation_importance(
    model: DelayModel, split_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each feature's test AUC before and after permutation, `auc_drop` and rank (`place`).

    The AUCs are null if the train or test split is missing a class.
    """
    class_counts = split_df.groupBy("split", "delayed").count().collect()
    sizes = {(split, label): n for split, label, n in class_counts}
    aucs = {}
    if all((split, label) in sizes for split in (TRAIN, TEST) for label in (0, 1)):
        scored = model.score(
            permute_features(split_df.filter(F.col("split") == TEST), seed)
        )
        auc_df = auc_by_group(threshold_sweep(scored, ["feature"]), ["feature"])
        aucs = dict(auc_df.select("feature", "auc").collect())
    test_count = sum(n for (split, _), n in sizes.items() if split == TEST)
    rows = [
        (n, test_count, aucs.get(UNSHUFFLED), aucs.get(n))
        for n in schemas.FEATURES.names
    ]
    return (
        create_local_df(split_df.sparkSession, rows, _IMPORTANCE_SCHEMA)
        .withColumn("auc_drop", F.col("base_auc") - F.col("shuffled_auc"))
        .withColumn(
            "place", F.row_number().over(Window.orderBy(F.desc("auc_drop"), "feature"))
        )
    )
