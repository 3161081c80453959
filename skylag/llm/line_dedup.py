"""Deduplicate lines shared by many documents, using only DataFrame functions.

Finding them shuffles only line hashes and positions; each text is shuffled at most once. Counts are
aggregated map-side, and rows with a hot line or document key are not shuffled.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.rows import ROW_COLUMN, nest, unnest
from skylag.operators.joins import skew_aware_lookup
from skylag.runtime import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalize_line(line: Column) -> Column:
    """Trim leading and trailing ASCII whitespace and lowercase ASCII letters."""
    return _lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove common lines from each text, and add `n_lines` (before removal) and `n_dropped`.

    Lines are compared after `normalize_line`. A line of at least `min_length` code points that
    occurs in at least `min_documents` documents is removed from all of them except the one with
    the largest id.

    Every input row is returned. A null or empty text counts as one empty line and is unchanged; a
    text with all its lines removed becomes empty. Rows that share an id count as one document, as
    do all rows with a null id, which sorts below every other id. Empty input returns no rows.
    """
    # Include the text hash: rows that share an id may differ in text, and so in line positions.
    doc_key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
    rows = nest(docs, doc=doc_key)
    text = F.col(ROW_COLUMN)[text_col]
    lines = F.split(F.coalesce(text, F.lit("")), "\n")

    line_hashes = materialize(
        _hash_lines(rows.select("doc", F.posexplode(lines)), min_length)
    )
    common = skew_aware_lookup(
        line_hashes,
        _find_common_line_owners(line_hashes, min_documents),
        ["key"],
        "inner",
    )
    lines_to_drop = common.filter(~F.col("doc.id").eqNullSafe(F.col("keeper")))
    dropped_by_doc = lines_to_drop.groupBy("doc").agg(
        F.collect_set("pos").alias("dropped")
    )

    joined = skew_aware_lookup(rows, dropped_by_doc, ["doc"]).withColumn("lines", lines)
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(kept_positions, lambda pos: F.col("lines")[pos]), "\n"
    )
    new_text = F.when(F.col("dropped").isNull(), text).otherwise(deduped_text)
    return unnest(
        joined.withColumn(ROW_COLUMN, F.col(ROW_COLUMN).withField(text_col, new_text)),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    )


def _lower_ascii(text: Column) -> Column:
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = F.octet_length(text) == F.char_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def _hash_lines(lines: DataFrame, min_length: int) -> DataFrame:
    """Return the document, position and 128-bit hash of each normalized line meeting `min_length`."""
    meets_min_length = F.char_length(F.btrim("col", F.lit(WHITE_SPACE))) >= min_length
    key = F.unhex(F.md5(normalize_line(F.col("col"))))
    return lines.filter(meets_min_length).select("doc", "pos", key.alias("key"))


def _find_common_line_owners(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return each common line's hash with the id of the document that retains the line."""
    doc_counts = line_hashes.groupBy("key").agg(
        F.count_distinct(F.struct("doc.id")).alias("documents"),
        F.max("doc.id").alias("keeper"),
    )
    return doc_counts.filter(F.col("documents") >= min_documents).drop("documents")
