"""Queries that run each corpus operator on a full table with production settings and return compact results."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import (
    byte_bpe,
    language_model,
    packing,
    quality_classifier,
    secrets,
    top_k,
)
from lendlake.llm.corpus import (
    END_ID,
    PACKING_TOKENIZER,
    read_documents,
    read_table,
    vocabulary_file,
)
from lendlake.llm.near_duplicates import Similarity, find_near_duplicates
from lendlake.llm.quality_rules import BASE_RULES, apply_rules
from lendlake.llm.repeated_spans import remove_repeats
from lendlake.llm.secret_examples import generate_synthetic_findings
from lendlake.llm.token_counts import count_tokens, read_scored_pieces


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact top 20 matches of every 20th embedding, excluding itself, with components quantized to 1/64."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k.search(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return find_near_duplicates(
        read_documents(spark, sf_dir), Similarity(3, Fraction(85, 100))
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the corpus, with one seventh held out."""
    docs = read_documents(spark, sf_dir).withColumn("held_out", _is_held_out(folds=7))
    model = language_model.train(docs.filter(~F.col("held_out")))
    return model.score(docs, carry=["doc_id", "held_out"]).select(
        *[
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        ],
        *["base_score", "score", "perplexity"],
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and return per-document counts and a hash of the remaining bytes."""
    return remove_repeats(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out a quarter of the labels from training."""
    docs = read_documents(spark, sf_dir)
    model = quality_classifier.train(
        docs, read_table(spark, sf_dir, "labels").filter(~_is_held_out(folds=4))
    )
    predicted = (F.col("score") >= quality_classifier.THRESHOLD).cast("int")
    scored = quality_classifier.score(docs, model)
    return scored.select(
        "doc_id",
        _is_held_out(folds=4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the quality rules to each document. `base_failed` flags those that are too short or too repetitive."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.measure for rule in BASE_RULES])
    )
    return apply_rules(read_documents(spark, sf_dir)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *[
            base_failed.alias("base_failed"),
            "kept",
            F.array_join("failed_rules", ",").alias("failed_rules"),
        ],
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's unigram tokens using the pieces and scores of the 32k vocabulary."""
    pieces = read_scored_pieces(vocabulary_file("piece_bpe_32k.model", tokenizer_dir))
    return count_tokens(read_documents(spark, sf_dir), pieces)


def byte_bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the 50k byte-level BPE vocabulary.

    Returns the token count and hashes of the token ids and the decoded output.
    """
    ranks = byte_bpe.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    encoded = byte_bpe.encode(read_documents(spark, sf_dir), ranks)
    summary_cols = {
        "n_tokens": (F.length("token_ids") / byte_bpe.TOKEN_ID.itemsize).cast("long"),
        "ids_sha256": F.sha2("token_ids", 256),
    }
    decoded = byte_bpe.decode(
        encoded.withColumns(summary_cols), ranks, carry=["doc_id", *summary_cols]
    )
    return decoded.select(
        "doc_id", *summary_cols, F.sha2("decoded", 256).alias("decoded_sha256")
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's position and token id checksum."""
    tokenizer = vocabulary_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.split_into_pieces(read_documents(spark, sf_dir), tokenizer, END_ID)
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def secret_findings(
    spark: SparkSession, sf_dir: str, findings_file: str | None = None
) -> DataFrame:
    """Return each document's candidate count, detected secret locations and redacted text.

    The random forest is trained on the reviewed findings in `findings_file` if given, otherwise on synthetic ones.
    """
    findings = (
        secrets.read_findings(spark, findings_file)
        if findings_file
        else generate_synthetic_findings(spark)
    )
    scanned = secrets.scan(
        read_documents(spark, sf_dir), secrets.train(findings), path="source"
    )
    count = F.size("secrets").cast("long")
    spans_json = F.to_json("secrets")
    return scanned.select(
        "doc_id",
        "n_candidates",
        count.alias("n_secrets"),
        spans_json.alias("secrets"),
        "redacted",
    )


def _is_held_out(folds: int) -> Column:
    """Hash documents into `folds` folds and return whether each is in the fold excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2
