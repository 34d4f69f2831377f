"""Tests for each corpus pipeline stage, plus end-to-end runs on edge-case and empty inputs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logwake.session import session_settings
from logwake.sources.folders import materialised
from tests.llm.corpus import EDGE_CASE_TEXTS, DOCUMENTS_SCHEMA, random_text


def write_corpus_folder(spark, corpus_dir, rows, labels) -> str:
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    documents_df.withColumns({"key": F.lit(1), "ids": F.lit(2)}).coalesce(
        2
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with broadcast joins, then with the shuffle joins used when decisions are too large to broadcast."""
    settings = {}
    if request.param == "shuffled":
        monkeypatch.setattr("logwake.llm.decisions.BROADCAST_ROWS", -1)
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    with session_settings(spark, settings):
        yield


@pytest.mark.usefixtures("either_join")
def test_each_stage_handles_injected_documents(spark, byte_bpe, tmp_path):
    clean_texts = {index: random_text(index, 200) for index in range(100)}
    # Inject a low-quality text, an exact duplicate, a near-duplicate, and a text that quotes 70 words of another.
    overlapping_text = f"{random_text(201, 150)}\n{random_text(3, 70)}"
    injected_texts = {
        100: random_text(200, 90).upper(),
        101: clean_texts[1],
        102: clean_texts[2] + " end",
        103: overlapping_text,
    }
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2])
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    corpus_dir = write_corpus_folder(
        spark, tmp_path, rows, [*((doc_id, 1) for doc_id in clean_texts), (100, 0)]
    )

    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = []
    input_dtypes = documents_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialised(stage(spark, documents_df, corpus_dir))
        stage_outputs.append(documents_df.collect())
    filtered, deduplicated, span_deduplicated, mixed, tokenized = stage_outputs

    assert {row.doc_id for row in filtered} == {*clean_texts, 101, 102, 103}
    assert {row.doc_id for row in deduplicated} == {*clean_texts, 103}
    texts_by_id = {row.doc_id: row.text for row in span_deduplicated}
    assert (
        texts_by_id.items() >= clean_texts.items()
        and 150 <= len(texts_by_id[103].split()) <= 178
    )
    assert all(row.n_chars == len(row.text) for row in span_deduplicated)
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"a": 100, "b": 51}, abs=1
    )
    tokenizer = Tokenizer.from_file(byte_bpe)
    expected = sorted((row.doc_id, tokenizer.encode(row.text).ids) for row in mixed)
    assert sorted((row.doc_id, row.ids) for row in tokenized) == expected


@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_case_and_empty_inputs(spark, tmp_path, is_empty):
    texts = [random_text(1, 60), *EDGE_CASE_TEXTS, random_text(2, 60)]
    rows = [(index // 2 or None, text, None, None) for index, text in enumerate(texts)]
    result = corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, [] if is_empty else rows * 2, [])
    ).collect()
    assert [row.round_trips for row in result] == ([] if is_empty else [True] * 3)
