"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All stages except the last
preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwake.llm.bpe import encode_and_decode
from logwake.llm.expressions import sanitise_text
from logwake.llm.mixing import cyclic_weights, mix_sources
from logwake.llm.near_duplicates import drop_near_duplicates
from logwake.llm.plans import MIX_VOLUME, MIX_WEIGHTS
from logwake.llm.quality import drop_low_quality
from logwake.llm.repeated_text import drop_repeats
from logwake.llm.tables import documents, labels
from logwake.llm.tokenizing import BYTE_BPE, tokenizer_file
from logwake.sources.folders import materialised, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds tuned on the labels in ``sf_dir``."""
    return drop_low_quality(docs, labels(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence, and drop documents left empty."""
    return drop_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ``doc_id``."""
    return mix_sources(docs, cyclic_weights(docs, MIX_WEIGHTS), MIX_VOLUME)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and flag whether they decode back to its sanitised text."""
    encoded_df = encode_and_decode(docs, tokenizer_file(BYTE_BPE))
    round_trips = (F.col("decoded") == sanitise_text()).alias("round_trips")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "ids", "ids_sha256", round_trips
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_text", cut_repeated_text),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in upstream_stages:
            docs = materialised(stage(spark, docs, sf_dir), scratch_dir)
        return materialised(final_stage(spark, docs, sf_dir))
