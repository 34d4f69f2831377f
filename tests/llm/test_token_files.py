"""Token files round-trip token ids in order and detect corruption."""

import struct
import zlib
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logwake.llm import plans
from logwake.llm.rans import (
    PRECISION,
    RansCodec,
    CorruptBlockError,
    normalise_frequencies,
)
from logwake.llm.token_files import read_token_files, write_token_files
from logwake.options import OptionError
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    random_text,
    table,
)


def build_token_stream(tokenizer_path: str, documents: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = []
    offset = 0
    for doc_id, text in documents:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        rows.append(
            (
                doc_id,
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        offset += len(ids)
    return rows


@pytest.fixture(scope="module")
def long_block():
    ids = np.random.default_rng(1).zipf(1.2, 400_001) % 70_000
    codec = RansCodec(normalise_frequencies(np.bincount(ids)))
    return ids, codec, codec.encode(ids)


@settings(max_examples=60, deadline=None)
@given(
    pattern=st.lists(st.integers(0, 300), min_size=1, max_size=40),
    repeats=st.integers(1, 40),
)
def test_codec_round_trips_any_block(pattern, repeats):
    ids = np.array(pattern * repeats)
    codec = RansCodec(normalise_frequencies(np.bincount(ids)))
    assert codec.decode(codec.encode(ids), 0, len(ids)).tolist() == ids.tolist()


def test_rare_ids_keep_nonzero_frequency():
    frequencies = normalise_frequencies(np.array([10**14, 0, 1, 3]))
    assert frequencies.tolist() == [2**PRECISION - 2, 0, 1, 1]


def test_payload_size_is_close_to_entropy(long_block):
    ids, _, block = long_block
    entropy_bits = -np.log2(np.bincount(ids)[ids] / len(ids)).sum()
    assert 8 * len(block.payload) == pytest.approx(entropy_bits, rel=0.01)


def test_checkpoints_limit_corruption_to_one_segment(long_block):
    ids, codec, block = long_block
    # Flip one bit to simulate corruption.
    corrupt_block = replace(
        block, payload=bytes([block.payload[0] ^ 1]) + block.payload[1:]
    )
    with pytest.raises(CorruptBlockError):
        codec.decode(corrupt_block, 0, 10)
    assert np.array_equal(codec.decode(corrupt_block, 140_000, len(ids)), ids[140_000:])
    with pytest.raises(CorruptBlockError):
        codec.decode(
            replace(block, payload=block.payload[:-400]), len(ids) - 1, len(ids)
        )


def test_multi_block_round_trip_and_range_read(spark, word_bpe, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 30) for seed in range(200)),
        random_text(1, 60_000),
    ]
    write_token_files(
        table(spark, texts).repartition(5),
        str(tmp_path),
        word_bpe,
        end_id=1,
        block_tokens=500,
    )
    expected = build_token_stream(word_bpe, list(enumerate(texts)))
    assert collect_sorted_by_id(read_token_files(spark, str(tmp_path))) == expected
    assert (
        collect_sorted_by_id(read_token_files(spark, str(tmp_path), between=(57, 90)))
        == expected[57:91]
    )
    with pytest.raises(OptionError):
        write_token_files(table(spark, texts), str(tmp_path), word_bpe, end_id=1)


def test_handles_edge_case_rows_and_column_name_collisions(spark, word_bpe, tmp_path):
    documents = [(-4, None), (2, "twice"), (2, "twice"), (None, "no id")]
    documents_df = spark.createDataFrame(
        [(*document, None, None) for document in reversed(documents)], DOCUMENTS_SCHEMA
    )
    write_token_files(
        documents_df.withColumns({"tie": F.lit(1), "start": F.lit(9)}),
        str(tmp_path),
        word_bpe,
        end_id=1,
    )
    assert read_token_files(spark, str(tmp_path)).orderBy(
        "start"
    ).collect() == build_token_stream(word_bpe, documents)


def test_missing_files_raise_and_empty_table_round_trips(spark, word_bpe, tmp_path):
    with pytest.raises(OptionError):
        read_token_files(spark, str(tmp_path))
    write_token_files(table(spark, []), str(tmp_path), word_bpe, end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_plan_matches_tokenizers_library(spark, data_dir, sample, word_bpe):
    expected = build_token_stream(
        word_bpe, [(document["doc_id"], document["text"]) for document in sample]
    )
    assert collect_sorted_by_id(plans.token_files(spark, data_dir)) == [
        row[:-1] for row in expected
    ]
