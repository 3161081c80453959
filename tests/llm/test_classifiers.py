"""Tests for quality and toxicity scoring. The insults and their obfuscations are synthetic."""

import zlib
from collections import Counter
from math import exp, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skylag.llm import queries
from skylag.llm.examples import sample_labelled_documents
from skylag.llm.folding import folded_words
from skylag.llm.lexicon_learning import fit_lexicon
from skylag.llm.quality import (
    QualitySettings,
    fit_quality,
    train_ftrl,
    extract_ngram_features,
    score_quality,
)
from skylag.llm.tables import read_table
from skylag.llm.toxicity import PRIOR_WORDS, Lexicon, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_are_intact,
    make_documents_df,
    table,
)
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
LEXICON = Lexicon(
    {"idiot": 50, "trash": 30, "stupid*": 40, "stupidest": 45, "shut up": 20}
)


@pytest.mark.parametrize(
    ("plain", "disguises"),
    [
        ("idiot", ["IDIOT", "1d10t", "іdіоt", "ΙDΙΟΤ", "ｉｄｉｏｔ"]),
        ("idiot", ["𝐢𝐝𝐢𝐨𝐭", "ídíöt", "id\u200biot", "id!ot"]),
        ("loser", ["l0s3r", "1o5er", "lo$er", "LOSER!!", "(loser)", "loser$$$"]),
        ("trash", ["7r4sh", "tr@sh", "tr\u00adash"]),
    ],
)
def test_obfuscated_words_match_plain_words_after_normalisation(plain, disguises):
    assert [folded_words(text) for text in disguises] == [folded_words(plain)] * len(
        disguises
    )


@pytest.mark.parametrize(
    ("text", "weight", "words"),
    [
        ("you 1d10t, idiot", 100, 3),
        ("idiotic antitrash trashy", 0, 3),
        ("Stupidly the stupidest", 85, 3),
        ("shut\n  UP", 20, 2),
        ("an idiot-proof tr4sh can, and trash bags", 0, 8),
        ("trash trash can trash candle", 60, 5),
        ("fine " * 50_000 + "idiot", 50, 50_001),
    ],
    ids=lambda value: str(value)[:20],
)
def test_density_is_matched_weight_divided_by_sqrt_length(text, weight, words):
    assert LEXICON.density(text) == pytest.approx(weight / sqrt(words + PRIOR_WORDS))


def test_lexicon_learns_words_and_stems_without_overfitting_to_duplicates(spark):
    rng = np.random.default_rng(0)

    def generate_text():
        return " ".join(
            "".join(letters) for letters in rng.choice(list("abcdef"), (30, 2))
        )

    insults = ["zonk", "grobu", "grobv", "grobw"]
    toxic_texts = [f"{generate_text()} {insults[i % 4]}" for i in range(80)] + [
        "quaint zonk"
    ] * 100
    texts = toxic_texts + [generate_text() for _ in range(600)]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(i, 1, int(i < len(toxic_texts))) for i in range(len(texts))],
    )
    lexicon = fit_lexicon(make_documents_df(spark, texts), labels_df)
    test_df = make_documents_df(
        spark, [f"{generate_text()} {word}" for word in ("Z0NK", "grobx", "quaint", "")]
    )
    scores = collect_sorted_tuples(score_toxicity(test_df, lexicon), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [True, True, False, False]


def test_unigram_and_bigram_features_are_normalised_per_document():
    texts = pa.array(["a b!! a b", "", "a", "é é"])
    offsets, indices, values = extract_ngram_features(texts, QualitySettings())
    assert offsets.tolist() == [0, 7, 8, 10, 13]
    assert sorted(values[1:7] ** 2 * 9) == pytest.approx([1, 1, 1, 2, 2, 2])
    assert indices[offsets[:-1]].tolist() == [0] * 4
    assert indices[9] in indices[1:7]


def test_training_matches_reference_ftrl_update_rule():
    settings = QualitySettings(feature_bits=8, epochs=3)
    texts = ["good plain prose", "BUY !! NOW !!", "plain words", "a | b | c"]
    labels = [1, 0, 1, 0]
    offsets, indices, values = extract_ngram_features(pa.array(texts), settings)
    z, n = Counter(), Counter()

    def compute_weight(i):
        denominator = (settings.beta + sqrt(n[i])) / settings.alpha + settings.l2
        return (
            0
            if abs(z[i]) <= settings.l1
            else -(z[i] - np.sign(z[i]) * settings.l1) / denominator
        )

    rng = np.random.default_rng(0)
    for row in np.concatenate([rng.permutation(4) for _ in range(settings.epochs)]):
        features = [
            (indices[pos], values[pos]) for pos in range(offsets[row], offsets[row + 1])
        ]
        probability = 1 / (1 + exp(-sum(compute_weight(i) * x for i, x in features)))
        for i, x in features:
            gradient = (probability - labels[row]) * x
            z[i] += gradient - (
                sqrt(n[i] + gradient**2) - sqrt(n[i])
            ) / settings.alpha * compute_weight(i)
            n[i] += gradient**2
    learned_weights = train_ftrl(pa.table({"text": texts, "label": labels}), settings)
    assert learned_weights == pytest.approx([compute_weight(i) for i in range(256)])


def test_sharded_training_is_accurate_and_independent_of_partitioning(
    spark, medium_dir
):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    settings = QualitySettings(shard_bytes=200_000)
    train_labels_df = labels_df.where("doc_id % 4 > 0")
    model, repartitioned_model = (
        fit_quality(df, train_labels_df, settings)
        for df in (docs_df, docs_df.repartition(5))
    )
    np.testing.assert_array_equal(model.weights, repartitioned_model.weights)
    held_out_pdf = (
        score_quality(docs_df, model)
        .join(labels_df, "doc_id")
        .where("doc_id % 4 = 0")
        .toPandas()
    )
    assert ((held_out_pdf["score"] >= 0.5) == held_out_pdf["quality"]).mean() >= 0.97


def test_sample_respects_limit_and_deduplicates_labelled_ids(spark):
    docs_df = make_documents_df(
        spark, ["b", "a", None, "c", "d", "e"], ids=[1, 1, 2, 3, None, 4]
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(1, 0, 0), (1, 1, 0), (2, 0, 0), (3, None, 0), (None, 1, 0)],
    )
    full_df, limited_df = (
        sample_labelled_documents(
            docs_df, labels_df, "quality", limit, "doc_id", "text"
        )
        for limit in (9, 1)
    )
    assert collect_sorted_tuples(full_df) == [(1, True, "a"), (2, False, "")]
    assert limited_df.count() == 1


@pytest.mark.parametrize(
    "labelled", [[], [(0, 1, 1)], [(0, 1, 1), (1, 0, 0), (None, 0, None)]]
)
@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_lexicon, score_toxicity)]
)
def test_scores_edge_case_rows_with_sparse_or_missing_labels(
    spark, fit, score, labelled
):
    docs_df = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, ids=[None, 0, 1] * (len(EDGE_CASE_TEXTS) * 2 // 3)
    )
    model = fit(docs_df, table(spark, LABELS_SCHEMA, labelled))
    scored_df = score(docs_df.withColumn("score", F.lit("old")), model)
    scores = [row.score for row in scored_df.collect()]
    assert scores == scores[: len(EDGE_CASE_TEXTS)] * 2
    assert 0 < min(scores) <= scores[0] == scores[1] <= max(scores) < 1
    assert_extra_columns_are_intact(scored_df)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path, query, label, folds, fold
):
    labels_pdf = pd.read_parquet(f"{medium_dir}/labels.parquet")
    scored_pdf = query(spark, medium_dir).toPandas()
    held_out_ids = {
        doc_id
        for doc_id in scored_pdf["doc_id"]
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    assert set(scored_pdf["doc_id"][scored_pdf["held_out"]]) == held_out_ids
    held_out_pdf = scored_pdf[scored_pdf["held_out"]].merge(labels_pdf)
    assert (held_out_pdf["predicted"] == held_out_pdf[label]).groupby(
        held_out_pdf[label]
    ).mean().min() >= 0.8

    flipped_labels = labels_pdf[label] ^ labels_pdf["doc_id"].isin(held_out_ids).astype(
        int
    )
    labels_pdf.assign(**{label: flipped_labels}).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    pd.testing.assert_frame_equal(query(spark, str(tmp_path)).toPandas(), scored_pdf)
