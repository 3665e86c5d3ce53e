"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the directory of the corpus tables.
Every stage except the last preserves the schema of the documents table.
"""

import argparse
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake import build_session
from lendlake.llm import packing, quality_classifier, secrets
from lendlake.llm.corpus import (
    END_ID,
    PACKING_TOKENIZER,
    read_documents,
    read_table,
    vocabulary_file,
)
from lendlake.llm.near_duplicates import drop_near_duplicates
from lendlake.llm.repeated_spans import remove_repeats
from lendlake.llm.secret_examples import generate_synthetic_findings
from lendlake.scratch import materialize_and_clean_up

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
NON_TEXT_COLUMNS = [name for name in COLUMNS if name != "text"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled ones. Keep all if there are no labels."""
    model = quality_classifier.train(docs, read_table(spark, sf_dir, "labels"))
    scored_df = quality_classifier.score(docs, model, carry=COLUMNS)
    return scored_df.filter(F.col("score") >= quality_classifier.THRESHOLD).select(
        COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id per group and all texts without words."""
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated 200-byte span. Drop a document only if all its text is removed."""
    flagged_df = docs.withColumn("is_null", F.isnull("text"))
    deduped_df = remove_repeats(
        flagged_df, whole_characters=True, carry=[*NON_TEXT_COLUMNS, "is_null"]
    )
    is_changed = F.size("spans") > 0
    text = F.when(~F.col("is_null"), F.col("remaining").cast("string"))
    return _with_text(
        deduped_df.filter(~is_changed | (F.length("remaining") > 0)), text, is_changed
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a marker. No document is dropped, and those without credentials are unchanged."""
    scanned_df = secrets.scan(
        docs,
        secrets.train(generate_synthetic_findings(spark)),
        path="source",
        carry=NON_TEXT_COLUMNS,
    )
    return _with_text(scanned_df, F.col("redacted"), F.size("secrets") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 4096-token sequence.

    A null or empty text yields a one-token piece. `packing.assemble_sequences` merges pieces into one row per sequence.
    """
    return packing.pack(
        packing.split_into_pieces(docs, vocabulary_file(PACKING_TOKENIZER), END_ID)
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _with_text(df: DataFrame, text: Column, is_changed: Column) -> DataFrame:
    n_chars = F.when(is_changed, F.length(text).cast("long")).otherwise(
        F.col("n_chars")
    )
    return df.withColumns({"text": text, "n_chars": n_chars}).select(COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of corpus tables into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for one Parquet row per sequence")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.data_dir)).write.parquet(
        arguments.out
    )
