"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logwake.llm import plans
from logwake.llm.minhash import shingle_sets, signature
from logwake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    random_text,
    table,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_groups(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    doc_shingles, group_ids = list(map(shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(doc_shingles), 2):
        if (
            left
            and group_ids[i] != group_ids[j]
            and 100 * min(len(left), len(right)) >= threshold_pct * len(left)
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                len(left) + len(right) - intersection_size
            ):
                min_id, max_id = sorted((group_ids[i], group_ids[j]))
                group_ids = [
                    min_id if group_id == max_id else group_id for group_id in group_ids
                ]
    return [
        (index, len(doc_shingles[index]), group_id, index == group_id)
        for index, group_id in enumerate(group_ids)
    ]


def mutate_text(text: str, seed: int, edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), edits):
        words[index] = f"edit{seed % 3}"
    return " ".join(words)


@pytest.mark.parametrize("n_words", [12, 60, 2000])
def test_signature_match_rate_approximates_jaccard_even_with_empty_bins(n_words):
    texts = [
        text
        for seed in range(60)
        for text in (random_text(seed, n_words), random_text(seed, n_words * 3 // 2))
    ]
    signatures = np.array(list(map(signature, shingle_sets(pa.array(texts), 5))))
    similarity = (n_words - 4) / (n_words * 3 // 2 - 4)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        similarity, abs=0.02
    )


def test_threshold_is_exact_and_short_texts_form_one_shingle(spark):
    # The first pair shares 85 of 100 shingles (at the threshold); the second shares 84 of 100 (just below).
    boundary_texts = [
        random_text(1, 104),
        random_text(1, 89),
        random_text(2, 104),
        random_text(2, 88),
    ]
    texts = [
        *boundary_texts,
        "A b",
        "a\n B ",
        "b a",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
        random_text(3, 50_000),
        random_text(3, 49_000),
    ]
    rows = collect_sorted_by_id(
        near_duplicate_groups(table(spark, texts), SimilarityConfig(threshold=0.85))
    )
    assert [row.component_id for row in rows[:9]] == [0, 0, 2, 3, 4, 4, 6, 7, 8]
    assert rows == brute_force_groups(texts, 85)


@pytest.mark.parametrize("block_shingles", [2**20, 2500])
def test_finds_all_matches_in_transitive_chains_and_large_clusters(
    spark, block_shingles
):
    words = random_text(5, 400).split()
    chained_texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 7)]
    near_threshold_texts = [
        mutate_text(random_text(6, 80), seed, edits=2) for seed in range(90)
    ]
    shared_prefix_texts = [
        f"{random_text(7, 150)} {random_text(100 + seed % 57, 45)} {seed}"
        for seed in range(60)
    ]
    texts = [
        *chained_texts,
        *near_threshold_texts,
        *shared_prefix_texts,
        *[random_text(8, 40)] * 100,
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_groups(texts, 80)
    assert (
        collect_sorted_by_id(
            near_duplicate_groups(
                table(spark, texts), SimilarityConfig(block_shingles=block_shingles)
            )
        )
        == expected
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    a = random_text(1, 60)
    b = random_text(2, 60)
    c = random_text(3, 60)
    pairs = [
        (5, a),
        (5, a),
        (5, b),
        (None, a + " more"),
        (9, b),
        (None, c),
        (None, None),
        (7, None),
    ]
    documents_df = spark.createDataFrame(
        [(*pair, None, None) for pair in pairs], DOCUMENTS_SCHEMA
    )
    documents_df = documents_df.withColumns(
        {name: F.lit(0) for name in ("key", "kept", "node", "count", "digest")}
    )
    assignments = (
        near_duplicate_groups(documents_df)
        .select("doc_id", "component_id", "kept")
        .collect()
    )
    expected_assignments = [
        *[(5, 5, True)] * 3,
        (None, 5, False),
        (9, 5, False),
        *[(None, None, True)] * 2,
        (7, 7, True),
    ]
    assert sorted(map(tuple, assignments), key=str) == sorted(
        expected_assignments, key=str
    )

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected_rows = [(5, a), (5, b), (None, c), (None, None), (7, None)]
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    ) == sorted(expected_rows, key=str)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_near_duplicates_plan_matches_brute_force(spark, data_dir, sample):
    assert [document["doc_id"] for document in sample] == list(range(len(sample)))
    assert collect_sorted_by_id(
        plans.near_duplicates(spark, data_dir)
    ) == brute_force_groups([row["text"] for row in sample], 85)


def test_scans_corpus_only_twice_with_large_candidate_groups(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # Near-duplicate pairs that all share a long prefix.
    texts = [
        f"{random_text(0, 200)} {random_text(1 + index // 2, 35)} {index}"
        for index in range(24)
    ]
    documents_df = table(spark, texts).coalesce(1)
    rows = collect_sorted_by_id(
        near_duplicate_groups(
            documents_df.mapInArrow(count_rows, documents_df.schema),
            SimilarityConfig(block_shingles=900),
        )
    )
    assert [row.component_id for row in rows] == [
        index - index % 2 for index in range(24)
    ]
    assert rows_read.value == 2 * len(texts)
