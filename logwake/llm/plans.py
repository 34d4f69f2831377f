"""Entry points that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwake.llm.bpe import encode_and_decode
from logwake.llm.licences import scan_licences
from logwake.llm.mixing import cyclic_weights, plan_source_mix
from logwake.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from logwake.llm.quality import evaluate_quality
from logwake.llm.repeated_text import remove_repeats
from logwake.llm.tables import documents, labels
from logwake.llm.token_files import read_token_files, write_token_files
from logwake.llm.tokenizing import BYTE_BPE, WORD_BPE, tokenizer_file
from logwake.sources.folders import create_unique_folder

EOS_TOKEN_ID = 1
NEAR_DUPLICATE_CONFIG = SimilarityConfig(threshold=0.85)
MIX_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's location, length and checksum."""
    output_dir = create_unique_folder(spark, "tokens")
    write_token_files(
        documents(spark, data_dir), output_dir, tokenizer_file(WORD_BPE), EOS_TOKEN_ID
    )
    return read_token_files(spark, output_dir).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    round_trip_df = encode_and_decode(
        documents(spark, data_dir), tokenizer_file(BYTE_BPE)
    )
    return round_trip_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return near_duplicate_groups(documents(spark, data_dir), NEAR_DUPLICATE_CONFIG)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, using per-language cutoffs calibrated on the labels."""
    quality_df = evaluate_quality(documents(spark, data_dir), labels(spark, data_dir))
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id", *signal_columns, "base_failed", "kept", "failed_rules"
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document and report the removed spans."""
    return remove_repeats(documents(spark, data_dir).select("doc_id", "text"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(documents(spark, data_dir)).select(
        "doc_id", "licence", "family", "licences", "sentence_ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    corpus = documents(spark, data_dir)
    return plan_source_mix(corpus, cyclic_weights(corpus, MIX_WEIGHTS), MIX_VOLUME)
