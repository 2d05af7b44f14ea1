"""Readers for the corpus tables (``<name>.parquet`` in one folder) and the default tokenizer."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hexdemand.llm.vocabulary import Vocabulary

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns, including any not listed in `SCHEMAS`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load `TOKENIZER_FILE` from a local folder, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
