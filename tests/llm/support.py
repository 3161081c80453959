"""Small test corpora and reference implementations. All texts and vectors are synthetic."""

from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from skylag.llm.tables import resolve_tokenizer_path
from skylag.runtime import create_local_df

# Texts that tend to break splitting, encoding and hashing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "It's they'll  we'VE 'd, don't.  Done!!\n\nNext 1234,5",
    "café cafe\u0301 İstanbul ΟΔΥΣΣΕΥΣ straße ×. ÷!",
    "no\u00a0 break\u2003 em\u3000 wide\u0085 next\x1c sep\u2028\n",
    "日本語 のテキスト。 🙂🙃 \x00 \ufffd\ufeff ok",
    "a <|endoftext|> b<|endoftext|><|startoftext|>. <|endoftext",
    "a" * 5_001,
    "word another, " * 20_000,
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row doc key lane pos col lines dropped source ticket rank target ends id vector v digest "
    "first_id component tie base count place width block label"
).split()


def table(spark, schema, rows):
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def make_documents_df(spark, texts, ids=None):
    """Build a documents DataFrame with a column per conflicting name. Default IDs start at 0."""
    extra_columns_ddl = ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return table(
        spark,
        f"doc_id long, text string, {extra_columns_ddl}",
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows],
    )


def make_embeddings_df(spark, vectors, ids=None, element_type="float"):
    """Build an embeddings DataFrame with a column per conflicting name. Default IDs start at 0."""
    extra_columns_ddl = ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    embeddings = [
        vector.tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    ]
    rows = zip(range(len(embeddings)) if ids is None else ids, embeddings, strict=True)
    schema = f"vec_id long, embedding array<{element_type}>, {extra_columns_ddl}"
    return table(spark, schema, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows])


def assert_extra_columns_are_intact(df):
    assert {tuple(row) for row in df.select(CONFLICTING_COLUMN_NAMES).collect()} == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }


def stored(data_dir, table_name, *columns):
    """Read a Parquet table as tuples, sorted by the first requested column (the ID)."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).sort_by(columns[0])
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_with_library(tokenizer_name, text):
    return (
        library_tokenizer(tokenizer_name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def cosine_matrix(vectors):
    unit_vectors = np.array(vectors, np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def reference_component_ids(adjacency):
    """Label each node of an adjacency matrix with the smallest node in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels.tolist()
