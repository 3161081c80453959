"""Named queries that apply each operator to a whole table, with the settings used in production.

Each takes a SparkSession and a directory of tables. Large outputs, such as token ids and rewritten
texts, are returned as checksums; call the operators directly to get the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import bpe
from skylag.llm.embedding_dedup import group_similar_embeddings
from skylag.llm.lexicon_learning import fit_lexicon
from skylag.llm.line_dedup import drop_common_lines
from skylag.llm.neighbours import find_nearest_neighbours
from skylag.llm.packing import tokenize_into_pieces, pack_pieces
from skylag.llm.quality import QualityModel, fit_quality, score_quality
from skylag.llm.sharding import shuffle_into_shards
from skylag.llm.simhash import group_by_simhash
from skylag.llm.tables import read_table, resolve_tokenizer_path
from skylag.llm.token_files import read_token_files, write_token_files
from skylag.llm.toxicity import Lexicon, score_toxicity
from skylag.runtime import new_workspace_path, ensure_parallelism

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
FILE_END_ID = 2
DECISION_SCORE = 0.5
# (num_folds, fold): a label is excluded from training when crc32(doc_id) % num_folds == fold.
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (5, 0)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one with an id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in 16 shuffled shards whose row counts differ by at most one."""
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(_text_or_empty()) + 1).cast("long").alias("size"),
        F.crc32(_text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return shuffle_into_shards(metadata_df, 16).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    path = new_workspace_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, resolve_tokenizer_path(WORD_TOKENIZER), FILE_END_ID)
    stored_df = read_token_files(spark, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    docs = _read_documents(spark, data_dir)
    return bpe.round_trip(docs, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return pack_pieces(
        build_checksummed_pieces(_read_documents(spark, data_dir)).drop("ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using a classifier trained with a third of the labels held out."""
    docs = _read_documents(spark, data_dir)
    return _select_predictions(
        score_quality(docs, train_quality_model(spark, data_dir)), QUALITY_HOLDOUT
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 4."""
    groups_df = group_by_simhash(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity using a lexicon learned with a fifth of the labels held out."""
    docs = _read_documents(spark, data_dir)
    return _select_predictions(
        score_toxicity(docs, learn_toxicity_lexicon(spark, data_dir)), TOXICITY_HOLDOUT
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and group at cosine similarity >= 0.95."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a digest of its cleaned text."""
    cleaned_df = drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(_text_or_empty(), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the classifier on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(QUALITY_HOLDOUT)
    )
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def learn_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn the lexicon from the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(TOXICITY_HOLDOUT)
    )
    return fit_lexicon(read_table(spark, data_dir, "documents"), labels)


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces for packing, each with its `ids` and their CRC-32."""
    pieces_df = tokenize_into_pieces(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are fewer input splits than cores."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _is_held_out(holdout: tuple[int, int]) -> Column:
    num_folds, fold = holdout
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(scored_df: DataFrame, holdout: tuple[int, int]) -> DataFrame:
    predicted = (F.col("score") >= DECISION_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out(holdout).alias("held_out"), "score", predicted
    )
