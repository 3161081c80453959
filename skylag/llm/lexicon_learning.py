"""Learn a toxicity lexicon from labelled documents.

Spark counts normalized words and their stems by class. Those with a high, statistically significant
lift in toxic texts become terms, weighted by log lift. A logistic regression on the examples'
weight densities (Platt scaling) then fits the bias and a shared scale factor for the weights.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.batches import iter_text_slices
from skylag.llm.examples import sample_labelled_documents, sigmoid
from skylag.llm.folding import folded_words
from skylag.llm.toxicity import ALLOWED_PHRASES, Lexicon, weight_density
from skylag.runtime import ship_package

_WORD_OCCURRENCES_SCHEMA = pa.schema(
    {"word": pa.string(), "after": pa.string(), "clean": pa.int64()}
)
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class LexiconSettings:
    """Term selection settings. At most `max_rows` labelled documents are used.

    A word, or a stem with a length in `stem_lengths`, must be at least `min_lift` times as frequent
    in toxic texts as in clean ones, with a log-likelihood ratio of at least `min_evidence`. The top
    `max_terms` by that ratio are kept. `miss_cost` is the cost of a false negative relative to a
    false positive.
    """

    max_rows: int = 30_000
    max_terms: int = 20_000
    stem_lengths: range = range(4, 13)
    min_lift: float = 10.0
    min_evidence: float = 8.0
    miss_cost: float = 3.0


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    settings: LexiconSettings = LexiconSettings(),
    exceptions: Sequence[str] = ALLOWED_PHRASES,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Lexicon:
    """Fit a lexicon of normalized terms to the texts from `sample_labelled_documents`.

    If either class has no text, or no term qualifies, the lexicon flags nothing as toxic.
    """
    ship_package(docs.sparkSession)
    sample = sample_labelled_documents(
        docs, labels, label_col, settings.max_rows, id_col, text_col
    )
    bytes_by_label = dict(
        sample.groupBy("label").agg(F.sum(F.octet_length("text"))).collect()
    )
    weights = {}
    if bytes_by_label.get(True) and bytes_by_label.get(False):
        weights = _select_terms_by_lift(
            sample, bytes_by_label[True] / sum(bytes_by_label.values()), settings
        )
    unscaled = Lexicon(weights, exceptions=exceptions)
    if not weights:
        return unscaled
    density = F.round(weight_density(docs.sparkSession, unscaled, "text"), 3)
    counts = sample.withColumn("density", density).groupBy("density", "label").count()
    bias, scale = _fit_platt_scaling(
        *np.array(sorted(counts.collect())).T, settings.miss_cost
    )
    return Lexicon(
        {term: scale * weight for term, weight in weights.items()}, bias, exceptions
    )


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield word counts for clean texts and bigrams for toxic texts (`after` is the previous word)."""
    for batch in batches:
        for texts in iter_text_slices(batch["text"].filter(pc.invert(batch["label"]))):
            counts = Counter()
            for words in map(folded_words, texts.to_pylist()):
                counts.update(words)
            columns = [list(counts), [None] * len(counts), list(counts.values())]
            yield pa.record_batch(columns, schema=_WORD_OCCURRENCES_SCHEMA)
        for texts in iter_text_slices(batch["text"].filter(batch["label"])):
            bigrams = set()
            for words in map(folded_words, texts.to_pylist()):
                bigrams.update(pairwise(["", *words]))
            columns = [
                [word for _, word in bigrams],
                [prev for prev, _ in bigrams],
                [0] * len(bigrams),
            ]
            yield pa.record_batch(columns, schema=_WORD_OCCURRENCES_SCHEMA)


def _count_terms(sample: DataFrame, stem_lengths: range) -> DataFrame:
    """Count the occurrences of each `term` (word or stem) in `toxic` and `clean` texts.

    Toxic occurrences count once per distinct preceding word, so duplicate texts do not inflate them.
    """
    word_counts = (
        sample.mapInArrow(
            _extract_word_occurrences, "word string, after string, clean long"
        )
        .groupBy("word")
        .agg(F.count_distinct("after").alias("toxic"), F.sum("clean").alias("clean"))
    )
    word, stem_length = F.col("word"), F.col("cut")
    term = F.when(stem_length.isNull(), word).otherwise(
        F.concat(F.left(word, stem_length), F.lit("*"))
    )
    next_letter = F.when(
        F.col("toxic") > 0, F.ascii(F.substring(word, stem_length + 1, 1))
    )
    term_counts = (
        word_counts.withColumn("cut", F.explode(F.lit([None, *stem_lengths])))
        .filter(stem_length.isNull() | (stem_length <= F.char_length(word)))
        .groupBy(term.alias("term"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            (F.min(next_letter) == F.max(next_letter)).alias("unbranched"),
        )
    )
    # If all of a stem's toxic words share the next letter, a longer stem makes it redundant.
    return term_counts.filter(~F.col("unbranched").eqNullSafe(True))


def _select_terms_by_lift(
    sample: DataFrame, toxic_fraction: float, settings: LexiconSettings
) -> dict[str, float]:
    """Return the log lift of each selected term. `toxic_fraction` is the toxic share of all text."""
    toxic, clean = F.col("toxic"), F.col("clean")

    def llr_contribution(count: Column, fraction: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (toxic + clean) / fraction)
        ).otherwise(0)

    lift = toxic / toxic_fraction / ((clean + 0.5) / (1 - toxic_fraction))
    log_likelihood_ratio = llr_contribution(toxic, toxic_fraction) + llr_contribution(
        clean, 1 - toxic_fraction
    )
    significant_terms = _count_terms(sample, settings.stem_lengths).filter(
        (lift >= settings.min_lift) & (log_likelihood_ratio >= settings.min_evidence)
    )
    top_terms = significant_terms.orderBy(log_likelihood_ratio.desc(), "term").limit(
        settings.max_terms
    )
    return dict(top_terms.select("term", F.log(lift)).collect())


def _fit_platt_scaling(
    densities: np.ndarray, labels: np.ndarray, counts: np.ndarray, miss_cost: float
) -> list[float]:
    """Fit a logistic regression of label on density and return its intercept and slope.

    Labels are smoothed as in Platt (1999), so both coefficients stay finite even when the classes
    are perfectly separable by density.
    """
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    weights = counts * np.where(labels, miss_cost, 1)
    design, coefs = np.stack([np.ones(len(densities)), densities]), np.zeros(2)

    def loss(params: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, params @ design) - targets * (params @ design)
        )

    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(coefs @ design)
        hessian = design * (weights * probs * (1 - probs)) @ design.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design @ (weights * (probs - targets)))
        coefs = min((coefs - step / 2**halvings for halvings in range(10)), key=loss)
    return coefs.tolist()
