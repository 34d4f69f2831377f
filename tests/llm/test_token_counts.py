"""Incrementally maintained token totals match a full recount, even after retries and failures."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logwake.llm.token_counts import (
    InconsistentChangesError,
    TokenTotals,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
    tokenizer_version,
    with_subtotals,
)
from logwake.options import OptionError
from tests.llm.corpus import EDGE_CASE_TEXTS, DOCUMENTS_SCHEMA

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_tokens bigint, n_bytes bigint"
)


def compute_expected_counts(
    documents: list[tuple], tokenizer_paths: list[str]
) -> set[tuple]:
    totals = {}
    for path in tokenizer_paths:
        tokenizer = Tokenizer.from_file(path)
        version = tokenizer_version(path)
        for _, text, lang, source in documents:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            total = totals.setdefault((source, lang, version), Counter())
            total.update(rows=1, ids=len(ids), size=len((text or "").encode()))
    return {
        (*key, total["rows"], total["ids"], total["size"])
        for key, total in totals.items()
    }


def test_inserts_updates_and_deletes_match_full_recount(
    spark, byte_bpe, word_bpe, tmp_path
):
    def count_document_tokens(documents):
        documents_df = spark.createDataFrame(documents, DOCUMENTS_SCHEMA).coalesce(1)
        return count_tokens(
            documents_df.withColumns({"n_tokens": F.lit(-1), "counts": F.lit("x")}),
            [byte_bpe, word_bpe],
        )

    unchanged = [
        (index, text, "en", "web") for index, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "a b", None, None)] * 2
    original = (50, "draft", "en", "web")
    updated = (50, "final text", "de", "books")
    deleted = (51, "gone", "fr", "news")
    totals = TokenTotals(str(tmp_path))
    totals.commit(
        insert_deltas(count_document_tokens([*unchanged, original, deleted])), 0
    )
    totals.commit(
        update_deltas(
            count_document_tokens([original]), count_document_tokens([updated])
        ).union(delete_deltas(count_document_tokens([deleted]))),
        5,
    )
    assert set(totals.read(spark).collect()) == compute_expected_counts(
        [*unchanged, updated], [byte_bpe, word_bpe]
    )
    assert set(totals.read(spark, as_of=4).collect()) == compute_expected_counts(
        [*unchanged, original, deleted], [byte_bpe, word_bpe]
    )


def test_commit_is_idempotent_and_requires_increasing_batch_ids(spark, tmp_path):
    totals = TokenTotals(str(tmp_path))
    counts_df = spark.createDataFrame([("web", "en", "v1", 7, 20)], COUNTS_SCHEMA)
    assert totals.read(spark).collect() == []
    assert [
        totals.commit(insert_deltas(counts_df), batch_id) for batch_id in (1, 1, 3, 1)
    ] == [True, False, True, False]
    assert totals.commit(insert_deltas(counts_df.limit(0)), 4)
    with pytest.raises(OptionError):
        totals.commit(insert_deltas(counts_df), 2)
    assert totals.read(spark).collect() == [("web", "en", "v1", 2, 14, 40)]


def test_failed_or_inconsistent_batch_leaves_totals_unchanged(spark, tmp_path):
    totals = TokenTotals(str(tmp_path))
    counts_df = spark.createDataFrame([("web", "en", "v1", 7, None)], COUNTS_SCHEMA)
    totals.commit(insert_deltas(counts_df), 0)
    with pytest.raises(PySparkException):
        totals.commit(
            insert_deltas(
                counts_df.where(F.isnull(F.assert_true(F.col("n_tokens") < 0)))
            ),
            1,
        )
    with pytest.raises(InconsistentChangesError):
        totals.commit(delete_deltas(counts_df.union(counts_df)), 1)
    assert totals.read(spark).collect() == [("web", "en", "v1", 1, 7, 0)]
    assert totals.commit(delete_deltas(counts_df), 1)
    assert totals.read(spark).collect() == []


def test_commit_works_as_foreach_batch_sink(spark, tmp_path):
    totals = TokenTotals(f"{tmp_path}/totals")
    counts_df = spark.createDataFrame([("web", "en", "v1", 7, 20)], COUNTS_SCHEMA)
    for _ in range(2):
        counts_df.write.mode("append").parquet(f"{tmp_path}/feed")
        deltas_df = insert_deltas(
            spark.readStream.schema(COUNTS_SCHEMA).parquet(f"{tmp_path}/feed")
        )
        writer = deltas_df.writeStream.foreachBatch(totals.commit).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=f"{tmp_path}/state").awaitTermination()
    assert totals.read(spark).collect() == [("web", "en", "v1", 2, 14, 40)]


def test_subtotals_are_distinguishable_from_null_keys(spark):
    counts_df = spark.createDataFrame(
        [("web", "en", "v1", 7, 0), ("web", None, "v1", 1, 0)], COUNTS_SCHEMA
    )
    assert set(
        with_subtotals(insert_deltas(counts_df))
        .select("level", "source", "lang", "n_tokens")
        .collect()
    ) == {
        ("source_and_lang", "web", "en", 7),
        ("source_and_lang", "web", None, 1),
        ("source", "web", None, 8),
        ("lang", None, "en", 7),
        ("lang", None, None, 1),
        ("all", None, None, 8),
    }
