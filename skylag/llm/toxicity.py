"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

Each text is scanned once regardless of lexicon size, and no shuffle is required. A lexicon can be
written by hand or learned with `lexicon_learning`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import sqrt

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.batches import map_texts
from skylag.llm.folding import folded_words
from skylag.runtime import ship_package

# Allowlist of harmless phrases containing a word that can be an insult in other contexts.
ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage collect*",
    "guinea pig*",
    "idiot proof",
    "jerk chicken",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
# Smoothing term added to every word count to limit the impact of one word on a very short text.
PRIOR_WORDS = 25
MAX_TERMS = 1_000_000


@dataclass(frozen=True)
class Lexicon:
    """Term `weights`, plus allowlisted phrases within which matches are ignored.

    Both match whole words after normalization; a trailing `*` matches any suffix. A text's toxicity
    log-odds are `bias` plus its `density`. With the default bias, a 75-word text containing one
    term of weight 40 scores 0.5.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = ALLOWED_PHRASES

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, weight in [
            *self.weights.items(),
            *dict.fromkeys(self.exceptions).items(),
        ]:
            if normalized := " ".join(folded_words(phrase)):
                key = f" {normalized}" if phrase.endswith("*") else f" {normalized} "
                automaton.add_word(key, (weight, len(key) - 2, len(normalized)))
        automaton.make_automaton()
        return automaton

    def density(self, text: str) -> float:
        """Return the total match weight divided by the square root of the smoothed word count.

        The square root keeps abuse in a long text from being diluted. If several terms start at
        the same word, only the highest weight counts.
        """
        if not len(self._automaton):
            return 0.0
        words = folded_words(text)
        matches = []
        allowed = set()
        for end, (weight, offset, length) in self._automaton.iter(
            f" {' '.join(words)} "
        ):
            span = range(end - offset, end - offset + length)
            if weight is None:
                allowed.update(span)
            else:
                matches.append((span, weight))
        hits = sorted(
            (span.start, w) for span, w in matches if not allowed.issuperset(span)
        )
        return sum(dict(hits).values()) / sqrt(len(words) + PRIOR_WORDS)


def weight_density(spark: SparkSession, lexicon: Lexicon, text_col: str) -> Column:
    """Return a column with the `Lexicon.density` of each full text."""
    if len(lexicon.weights) + len(lexicon.exceptions) > MAX_TERMS:
        raise ValueError(
            f"a lexicon is broadcast, so it may have at most {MAX_TERMS} entries"
        )
    ship_package(spark)
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    def compute_densities(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_lexicon.value.density, texts.to_pylist()), pa.float64()
        )

    return map_texts(text_col, compute_densities, "double")


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, score_col: str = "score", text_col: str = "text"
) -> DataFrame:
    """Add `score_col`, the probability (0 to 1) that each full text is toxic.

    The score depends only on the text, so identical texts tie and null or duplicate ids have no
    effect. Null and empty texts score the same as texts with no match. Empty input returns no rows.
    """
    log_odds = lexicon.bias + weight_density(docs.sparkSession, lexicon, text_col)
    return docs.withColumn(score_col, 1 / (1 + F.exp(-log_odds)))
