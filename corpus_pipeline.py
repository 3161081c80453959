"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic and low-quality documents, removes lines shared by many documents, and drops
near duplicates. The remaining text is tokenized and packed. Each stage is checkpointed to Parquet
and read back, so losing an executor never recomputes an earlier stage.

Each stage takes a session, the previous stage's output, and the directory of input tables, whose
labelled documents are used to train the two filters.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.line_dedup import drop_common_lines
from skylag.llm.packing import assemble_sequences, pack_pieces
from skylag.llm.quality import score_quality
from skylag.llm.queries import (
    DECISION_SCORE,
    PACKING_END_ID,
    build_checksummed_pieces,
    train_quality_model,
    learn_toxicity_lexicon,
)
from skylag.llm.rows import ROW_COLUMN, nest, unnest
from skylag.llm.simhash import drop_near_duplicates
from skylag.llm.tables import read_table
from skylag.llm.toxicity import score_toxicity
from skylag.runtime import build_session, new_workspace_path
from skylag.sources.files import Folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the lexicon scores as toxic. Null and empty texts are kept."""
    scored = score_toxicity(
        nest(docs, text=F.col("text")), learn_toxicity_lexicon(spark, sf_dir)
    )
    return unnest(scored.filter(F.col("score") < DECISION_SCORE))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier scores as low quality. Null text is treated as empty."""
    scored = score_quality(
        nest(docs, text=F.col("text")), train_quality_model(spark, sf_dir)
    )
    return unnest(scored.filter(F.col("score") >= DECISION_SCORE))


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines, keeping every document and updating `n_chars` where the text changes."""
    cleaned = drop_common_lines(nest(docs, doc_id=F.col("doc_id"), text=F.col("text")))
    updated_row = F.col(ROW_COLUMN).withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col(ROW_COLUMN))
    return unnest(cleaned.select(row.alias(ROW_COLUMN)))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash group, keeping the row with the smallest id (nulls last)."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids, assigned sequence and offset within it."""
    return pack_pieces(build_checksummed_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("line_dedup", strip_common_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each one to `workspace`.

    The workspace defaults to a new directory under the shared root. Pass the workspace of an
    interrupted run to resume after its last completed stage; the input tables must be unchanged.
    """
    folder = Folder(spark, workspace or new_workspace_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        # The manifest commits the table, so partial output from an interrupted run is never read.
        if not folder.has(f"{name}.json"):
            table = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(folder.path_of(table))
            folder.write_json(f"{name}.json", {"input": sf_dir, "table": table})
        manifest = folder.read_json(f"{name}.json")
        if manifest["input"] != sf_dir:
            raise ValueError(f"{folder.path} belongs to a run over {manifest['input']}")
        docs = spark.read.parquet(folder.path_of(manifest["table"]))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Clean a corpus and write its padded training sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of `documents` and `labels`"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--workspace", help="where stages are stored; name it again to resume"
    )
    args = parser.parse_args(argv)
    pieces = run(build_session(), args.data, args.workspace)
    assemble_sequences(pieces, pad_id=PACKING_END_ID).write.parquet(args.output)


if __name__ == "__main__":
    main()
