"""Helpers for reading the corpus tables and locating vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lendlake.files import SharedPath
from lendlake.llm.batches import MEGABYTE

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
}

# Tokenizer used for sequence packing, and its end-of-document token id.
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# Below this many bytes per core, a table has too few row groups to use all cores.
REPARTITION_THRESHOLD_BYTES = 4 * MEGABYTE


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a table in `SCHEMAS` from `<corpus_dir>/<table_name>.parquet`, ignoring columns not in its schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{corpus_dir}/{table_name}.parquet"
    )


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for the scan to use all cores."""
    docs_df = read_table(spark, corpus_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        SharedPath(spark, f"{corpus_dir}/documents.parquet").size()
        < num_cores * REPARTITION_THRESHOLD_BYTES
    )
    return docs_df.repartition(num_cores) if is_small else docs_df


def vocabulary_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir) / filename)
