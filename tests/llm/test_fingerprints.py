"""Tests that fingerprints estimate the Jaccard similarity of the full LZ78 phrase sets."""

import pytest
from pyspark.sql import functions as F

from logwake.llm.fingerprints import (
    SIGNATURE_SIZE,
    as_hex,
    fingerprint,
    estimate_jaccard,
    lz78_phrases,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    return [
        row[0] for row in fingerprints_df.select(estimate_jaccard("a", "b")).collect()
    ]


def jaccard(a: str, b: str) -> float:
    return len(lz78_phrases(a) & lz78_phrases(b)) / len(
        lz78_phrases(a) | lz78_phrases(b)
    )


def test_phrases_match_standard_lz78_parsing():
    assert lz78_phrases("aababbabbaab") == {"a", "ab", "abb", "abba"}
    assert lz78_phrases("é😀é😀") == {"é", "😀", "é😀"}


def test_similarity_is_exact_for_short_texts(spark):
    pairs = [("aababb", "aab"), ("abc", "xyz"), ("same", "same"), (None, ""), ("", "x")]
    assert compute_similarities(spark, pairs) == pytest.approx([2 / 3, 0, 1, 1, 0])


def test_similarity_estimate_is_unbiased_for_long_texts(spark):
    pairs = [
        (
            random_text(seed, 800),
            random_text(seed, 20 * seed) + random_text(seed + 99, 800 - 20 * seed),
        )
        for seed in range(41)
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(
            compute_similarities(spark, pairs), pairs, strict=True
        )
    ]
    assert max(map(abs, errors)) < 0.15 and abs(sum(errors)) / len(errors) < 0.04


def test_very_long_text_is_not_truncated(spark):
    (similarity,) = compute_similarities(
        spark,
        [
            (
                random_text(1, 100_000),
                random_text(1, 100_000) + random_text(2, 100_000).upper(),
            )
        ],
    )
    assert similarity == pytest.approx(0.5, abs=0.15)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    documents_df = table(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"doc_id": F.lit(None), "fingerprint": F.lit(0)}
    )
    fingerprints_df = documents_df.withColumn("fingerprint", fingerprint("text"))
    hex_strings = [
        row[0] for row in fingerprints_df.select(as_hex("fingerprint")).collect()
    ]
    assert (
        hex_strings[:2] == ["", ""]
        and hex_strings[: len(EDGE_CASE_TEXTS)] == hex_strings[len(EDGE_CASE_TEXTS) :]
    )
    for hex_string, text in zip(hex_strings, EDGE_CASE_TEXTS):
        assert len(hex_string) == 8 * min(SIGNATURE_SIZE, len(lz78_phrases(text or "")))
    assert documents_df.limit(0).select(fingerprint("text")).collect() == []
    assert (
        documents_df.select(
            estimate_jaccard(F.lit(None).cast("array<int>"), F.array(F.lit(1)))
        ).first()[0]
        is None
    )
