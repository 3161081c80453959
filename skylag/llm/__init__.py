"""Operators that prepare a text corpus for training language models.

| Module            | What it does                                                      |
| ----------------- | ----------------------------------------------------------------- |
| `toxicity`        | Scores texts against a weighted lexicon, handling obfuscation     |
| `quality`         | Trains and applies a hashed n-gram quality classifier             |
| `line_dedup`      | Removes lines duplicated across many documents                    |
| `simhash`         | Clusters near-duplicate documents by SimHash fingerprint          |
| `embedding_dedup` | Clusters near-duplicate embeddings by cosine similarity           |
| `neighbours`      | Finds each query vector's nearest neighbours                      |
| `bpe`             | Encodes and decodes byte-pair tokens                              |
| `token_files`     | Writes and reads flat, memory-mapped token files                  |
| `packing`         | Packs documents into fixed-length training sequences              |
| `sharding`        | Shuffles rows uniformly into shards of exact sizes                |

Operators that add columns overwrite existing columns of the same name and preserve all others.
`queries` applies each operator to a directory of tables. The rest of the library does not depend on
this subpackage.
"""
