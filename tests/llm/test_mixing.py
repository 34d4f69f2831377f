"""Tests that source mixing is deterministic and meets its targets with capped, exponentially tilted sampling rates."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logwake.llm import plans
from logwake.llm.mixing import cyclic_weights, mix_sources, plan_source_mix
from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_sorted_by_id, split_words

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(
    sizes: dict, weights: dict, volume: float, cap: int
) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped_targets
        }
        scale = (volume * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: cap * sizes[source]
            for source in uncapped_weights
            if scale * uncapped_weights[source] > cap * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_balanced(rows, targets: dict, cap: int):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    assert {
        source: source_rows[0].target for source, source_rows in rows_by_source.items()
    } == pytest.approx(targets)
    for source, source_rows in rows_by_source.items():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            targets[source], abs=0.5, rel=1e-5
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= cap
            for row in source_rows
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < cap
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), rel=1e-6)


@pytest.mark.parametrize(("volume", "cap"), [(0.02, 1), (1.0, 4), (1.99, 2)])
def test_meets_targets_with_skewed_sizes(spark, volume, cap):
    rng = random.Random(2)
    weights = {"hot": 1.0, "small": 5.0, "giant": 2.0, None: 1.0}
    sources = ["hot"] * 600 + ["small"] * 20 + ["giant"] * 100 + [None] * 200
    document_sizes = [
        (source, int(rng.lognormvariate(3, 1.3))) for source in sources
    ] + [("giant", 100_000)]
    rows = [
        (index, "w " * n_words, "en", source)
        for index, (source, n_words) in enumerate(document_sizes)
    ]
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    source_sizes = {
        name: sum(n_words for source, n_words in document_sizes if source == name)
        for name in weights
    }
    plan_df = plan_source_mix(
        documents_df,
        spark.createDataFrame(weights.items(), WEIGHTS_SCHEMA),
        volume,
        cap,
    )
    assert_balanced(
        plan_df.collect(),
        compute_expected_targets(source_sizes, weights, volume, cap),
        cap,
    )


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    documents_df = spark.createDataFrame(
        [(source,) for source in (None, "é", "a", "Z", "a", "")], "source string"
    )
    assert dict(cyclic_weights(documents_df, (3, 1, 2)).collect()) == {
        "": 3,
        "Z": 1,
        "a": 2,
        "é": 3,
        None: 1,
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *[(1, "a b", None)] * 2,
        (None, "c", None),
        (2, None, None),
        (3, " ", "blank"),
        (4, "d", "unlisted"),
    ]
    documents_df = spark.createDataFrame(
        [(doc_id, text, None, source) for doc_id, text, source in rows],
        DOCUMENTS_SCHEMA,
    )
    documents_df = documents_df.withColumns(
        {name: F.lit(9) for name in ("key", "size", "copies", "weight", "origin")}
    )
    weight_rows = [
        (None, 1.0),
        (None, 1.0),
        ("blank", 1.0),
        ("absent", 5.0),
        ("unlisted", None),
    ]
    weights_df = spark.createDataFrame(weight_rows, WEIGHTS_SCHEMA)
    plan_rows = collect_sorted_by_id(
        plan_source_mix(documents_df, weights_df, volume=10).select(
            "doc_id", "target", "taken", "n_rows"
        )
    )
    assert plan_rows == [
        (1, 10, 8, 2),
        (2, 10, 0, 1),
        (3, 0, 0, 1),
        (4, 0, 0, 1),
        (None, 10, 2, 1),
    ]
    mixed_df = mix_sources(documents_df, weights_df, volume=10)
    assert mixed_df.columns == documents_df.columns
    assert Counter((row.doc_id, row.copies) for row in mixed_df.collect()) == {
        (1, 9): 4,
        (None, 9): 2,
    }
    assert plan_source_mix(documents_df.limit(0), weights_df).collect() == []


def test_source_mix_plan_meets_targets_and_matches_output_after_repartitioning(
    spark, data_dir, sample
):
    source_sizes = Counter()
    for document in sample:
        source_sizes[document["source"]] += len(split_words(document["text"]))
    weights = {
        source: (3, 1, 2)[index % 3]
        for index, source in enumerate(sorted(source_sizes))
    }
    rows = collect_sorted_by_id(plans.source_mix(spark, data_dir))
    assert [row.size for row in rows] == [
        len(split_words(document["text"])) for document in sample
    ]
    assert_balanced(rows, compute_expected_targets(source_sizes, weights, 1.5, 2), 2)

    repartitioned_df = spark.read.parquet(f"{data_dir}/documents.parquet").repartition(
        7, "text"
    )
    mixed_df = mix_sources(
        repartitioned_df, cyclic_weights(repartitioned_df, (3, 1, 2)), volume=1.5
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        row.doc_id: row.copies for row in rows if row.copies
    }
