"""Tests that the backtracking encoder and the word cache exactly match the tokenizers library."""

import hashlib
import json
import struct
import time
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logwake.llm import plans
from logwake.llm.bpe import Backtracker, BytePairCodec, decode, encode
from logwake.llm.tokenizing import HuggingFaceEncoder
from logwake.options import OptionError
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    table,
)

FRAGMENTS = [*"  \n\t\u00a0\u2028'aé7.,<\u0301\x00", "'s", "The", "<|endoftext|>"]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=3)), max_size=14
).map("".join)


def encode_with_library(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders(byte_bpe, word_bpe):
    encoder_specs = [
        (BytePairCodec, byte_bpe),
        (HuggingFaceEncoder, byte_bpe),
        (HuggingFaceEncoder, word_bpe),
    ]
    return [
        (encoder_cls(path), Tokenizer.from_file(path))
        for encoder_cls, path in encoder_specs
    ]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_batch_encoding_matches_library(encoders, texts):
    for encoder, tokenizer in encoders:
        expected = [encode_with_library(tokenizer, text) for text in texts]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


@settings(max_examples=500, deadline=None)
@given(
    picks=st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=12),
    word=st.text("ab", max_size=24),
)
def test_backtracking_matches_reference_bpe_for_arbitrary_merges(picks, word):
    tokens, merges = ["a", "b"], []
    for index_pair in picks:
        merge = tuple(tokens[index % len(tokens)] for index in index_pair)
        if "".join(merge) not in tokens:
            merges.append(merge)
            tokens.append("".join(merge))
    subwords = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(subwords, subwords[1:]))
        if pair in merges
    ]:
        _, pos = min(candidates)
        subwords[pos : pos + 2] = [subwords[pos] + subwords[pos + 1]]
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    assert Backtracker(vocabulary, merges).encode(word) == [
        vocabulary[subword] for subword in subwords
    ]


def test_encodes_very_long_word_in_linear_time(encoders):
    codec, tokenizer = encoders[0]
    word = "abab" * 50_000 + "a" * 100_000
    start_time = time.process_time()
    ids = codec.encode(pa.array([word])).values.tolist()
    assert time.process_time() - start_time < 15
    assert ids == encode_with_library(tokenizer, word)


def test_edge_case_texts_round_trip(spark, byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    rows = collect_sorted_by_id(
        decode(encode(table(spark, EDGE_CASE_TEXTS), byte_bpe), byte_bpe)
    )
    assert [row.ids for row in rows] == [
        encode_with_library(tokenizer, text) for text in EDGE_CASE_TEXTS
    ]
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]


def test_decoding_invalid_ids_matches_library(spark, byte_bpe):
    partial_utf8_ids = [127, 64, 50256, 99_999, 172, 253]
    ids_df = spark.createDataFrame(
        [(0, partial_utf8_ids), (1, None), (2, [None, -1, 64])],
        "doc_id int, ids array<int>",
    )
    expected = Tokenizer.from_file(byte_bpe).decode(
        partial_utf8_ids, skip_special_tokens=False
    )
    assert [row.decoded for row in collect_sorted_by_id(decode(ids_df, byte_bpe))] == [
        expected,
        "",
        "a",
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark, byte_bpe):
    documents_df = spark.createDataFrame(
        [(None, "a b", None, None)] * 2, DOCUMENTS_SCHEMA
    )
    colliding_df = documents_df.withColumns(
        {"ids": F.lit("old"), "N_TOKENS": F.lit(-1), "input_0": F.lit(5)}
    )
    assert (
        encode(colliding_df, byte_bpe).select("ids", "n_tokens", "input_0").collect()
        == [([64, 275], 2, 5)] * 2
    )
    assert encode(documents_df.limit(0), byte_bpe).collect() == []
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61ff")).cast("string").alias("text")
    )
    assert (
        decode(encode(invalid_utf8_df, byte_bpe), byte_bpe)
        .select("decoded")
        .first()
        .decoded
        == "a�"
    )


def test_unsupported_tokenizers_raise_or_fall_back_to_whole_text_encoding(
    byte_bpe, word_bpe, tmp_path
):
    with pytest.raises(OptionError):
        BytePairCodec(word_bpe)
    tokenizer_config = json.loads(Path(byte_bpe).read_text()) | {
        "normalizer": {"type": "Prepend", "prepend": "x"}
    }
    path = tmp_path / "prepending.json"
    path.write_text(json.dumps(tokenizer_config))
    ids = HuggingFaceEncoder(str(path)).encode(pa.array(["a b c"]))
    assert ids.values.tolist() == encode_with_library(
        Tokenizer.from_file(str(path)), "a b c"
    )


def test_bpe_round_trip_plan_matches_library(spark, data_dir, sample, byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    expected = []
    for document in sample:
        ids = encode_with_library(tokenizer, document["text"])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                document["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_by_id(plans.bpe_round_trip(spark, data_dir)) == expected
