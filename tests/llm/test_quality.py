"""Quality signals match a Python reference, and calibrated cutoffs bound the false rejection rate on unseen data."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from logwake.llm import plans
from logwake.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from logwake.llm.quality import (
    CalibrationConfig,
    QualityRule,
    calibrate_cutoffs,
    drop_low_quality,
    apply_quality_rules,
    evaluate_quality,
)
from logwake.llm.quality_signals import compute_quality_signals
from logwake.llm.tables import labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    random_text,
    uses_python_udf,
    table,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ONE_RULE = (QualityRule("noise", "noise", 1.0),)


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def exact_cdf(k: int, n: int, p: float) -> float:
    prob = Fraction(p).limit_denominator(10**9)
    return float(
        sum(math.comb(n, j) * prob**j * (1 - prob) ** (n - j) for j in range(k + 1))
    )


def make_labelled_signals(spark, rows: list[tuple]):
    """Build the signals and labels DataFrames from (stratum, noise, quality) tuples."""
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    signals_df = spark.createDataFrame(
        indexed_rows, "doc_id bigint, stratum string, noise double, quality int"
    )
    passing_base_signals = {"n_words": F.lit(100), "n_repeat_words": F.lit(0)}
    return signals_df.withColumns(passing_base_signals), signals_df.select(
        "doc_id", "quality"
    )


def test_signal_counts_match_python_reference(spark):
    # The long text has enough trigrams to cause 32-bit hash collisions.
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\n \n \nx\nx \n#|",
    ]
    texts.append(random_text(1, 200_000))
    signals_df = compute_quality_signals(table(spark, texts), doc_id=F.col("doc_id"))
    assert [
        row[1:]
        for row in collect_sorted_by_id(signals_df.select("doc_id", *COUNT_COLUMNS))
    ] == list(map(plain_counts, texts))
    assert not uses_python_udf(signals_df)


def test_binomial_cdf_and_upper_bound_match_exact_values(spark):
    cases = [
        (0, 1, 0.5),
        (0, 59, 0.05),
        (3, 20, 0.2),
        (1, 21, 0.05),
        (22, 400, 0.1),
        (150, 900, 0.2),
    ]
    k, n, p = map(F.col, "knp")
    cases_df = spark.createDataFrame(cases, "k bigint, n bigint, p double")
    result_df = cases_df.select(
        binomial_cdf(k, n, p), clopper_pearson_upper_bound(k, n, 0.01)
    )
    for case, (cdf, upper_bound) in zip(cases, result_df.collect(), strict=True):
        assert cdf == pytest.approx(exact_cdf(*case), rel=1e-10)
        assert exact_cdf(*case[:2], upper_bound) == pytest.approx(0.01, rel=1e-6)


def test_false_rejection_rate_is_bounded_in_all_strata_simultaneously(spark):
    # Noise in good documents is uniform up to the stratum's scale. Bad documents outnumber and overlap
    # the good ones, which favours overly strict cutoffs.
    rng = random.Random(3)
    scales = {f"s{index}": 1 + index / 7 for index in range(30)}
    rows = [
        (stratum, scale * rng.random(), 1)
        for stratum, scale in scales.items()
        for _ in range(300)
    ]
    rows += [
        (stratum, scale * rng.uniform(0.5, 1.1), 0)
        for stratum, scale in scales.items()
        for _ in range(600)
    ]
    config = CalibrationConfig(max_false_rejection=0.2, rules=ONE_RULE)
    cutoffs = calibrate_cutoffs(*make_labelled_signals(spark, rows), config).collect()
    true_risks = [1 - row.cutoffs.noise / scales[row.stratum] for row in cutoffs]
    assert (
        len(true_risks) == 30 and max(true_risks) <= 0.2 and sum(true_risks) / 30 > 0.05
    )
    assert all(
        row.risk_bound <= 0.2 and exact_cdf(row.n_good_rejected, 300, 0.2) <= 0.05 / 30
        for row in cutoffs
    )


@pytest.mark.parametrize(
    ("merge_thin", "rejecting"),
    [(True, {"large", "a", "b", "unseen", None}), (False, {"large"})],
)
def test_small_strata_are_merged_or_left_unfiltered(spark, merge_thin, rejecting):
    good_rows = [
        (stratum, 0.5, 1)
        for stratum, size in (("large", 80), ("a", 40), ("b", 40))
        for _ in range(size)
    ]
    noisy_rows = [
        ("large", 9.0, 0),
        ("a", 9.0, 0),
        ("b", 9.0, 0),
        ("unseen", 9.0, None),
        (None, 9.0, None),
    ]
    signals_df, labels_df = make_labelled_signals(spark, good_rows + noisy_rows)
    config = CalibrationConfig(merge_thin=merge_thin, rules=ONE_RULE)
    rejected = (
        apply_quality_rules(
            signals_df, calibrate_cutoffs(signals_df, labels_df, config), config
        )
        .where("NOT kept")
        .collect()
    )
    assert {row.stratum for row in rejected} == rejecting
    assert {(row.noise, row.failed_rules) for row in rejected} == {(9.0, "noise")}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    # Synthetic low-quality text: prose with a run of symbols after every word.
    noisy_text = random_text(0, 60).replace(" ", "### ")
    good_rows = [(index, random_text(index, 50), None, None) for index in range(80)]
    edge_case_rows = [
        (100, noisy_text, None, None),
        (1, noisy_text, "xx", None),
        (None, noisy_text, None, None),
        (101, None, "en", "web"),
    ]
    edge_case_rows += [
        good_rows[0],
        (None, random_text(99, 50), "xx", None),
        (102, random_text(1, 49), None, None),
    ]
    documents_df = spark.createDataFrame(good_rows + edge_case_rows, DOCUMENTS_SCHEMA)
    documents_df = documents_df.withColumns(
        {name: F.lit(7) for name in ("key", "kept", "n_words", "stratum")}
    )
    edge_case_labels = [(2, 0), (100, 0), (None, 1), (3, None)]
    labels_df = spark.createDataFrame(
        [(index, 1) for index in range(2, 80)] + edge_case_labels, LABELS_SCHEMA
    )
    filtered_df = drop_low_quality(documents_df, labels_df)
    assert filtered_df.columns == documents_df.columns
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [
        0,
        *range(80),
        None,
    ]
    assert (
        evaluate_quality(documents_df, labels_df.limit(0))
        .where("kept = base_failed")
        .isEmpty()
    )
    assert evaluate_quality(documents_df.limit(0), labels_df).collect() == []


def test_plan_matches_reference_counts_and_holdout_labels(spark, data_dir, sample):
    rows = collect_sorted_by_id(plans.quality_rules(spark, data_dir))
    assert [row[1:6] for row in rows] == [
        plain_counts(document["text"]) for document in sample
    ]
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )

    calibration_df, holdout_df = labels(spark, data_dir).randomSplit(
        [0.75, 0.25], seed=1
    )
    predictions_df = evaluate_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet"), calibration_df
    ).where("NOT base_failed")
    assert (
        predictions_df.join(holdout_df, "doc_id")
        .agg(F.avg(F.expr("int(kept = (quality = 1))")))
        .first()[0]
        > 0.97
    )
