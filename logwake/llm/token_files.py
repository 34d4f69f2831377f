"""Store a corpus as a single stream of token ids, ordered by ``doc_id``, in entropy-coded blocks.

A token folder holds two Parquet tables, which serve only as containers that Spark can commit and split:

``frequencies``
    ``id`` and ``frequency``: the frequency table shared by all blocks, built from exact corpus-wide counts.
``blocks``
    One row per chunk of whole documents: ``start``, the chunk's offset in the stream; ``first_doc_id`` and
    ``last_doc_id``; the lists ``doc_ids`` and ``lengths``; and the fields of ``rans.EncodedBlock``.

Each block can be decoded independently from its own row and the frequency table.
"""

from collections.abc import Iterator
from dataclasses import fields
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logwake.llm.batches import slice_batches, ship_library
from logwake.llm.expressions import sanitise_text
from logwake.llm.ragged import RaggedArray, lengths_to_offsets
from logwake.llm.rans import (
    PRECISION,
    EncodedBlock,
    RansCodec,
    checksum,
    normalise_frequencies,
)
from logwake.llm.tokenizing import HuggingFaceEncoder, CachingEncoder
from logwake.options import OptionError, require_at_least
from logwake.sources.folders import exists, list_folder, scratch_folder

BLOCK_TOKENS = 2**19

_LONG, _LONGS = pa.int64(), pa.list_(pa.int64())
_INDEX_FIELDS = {
    "start": _LONG,
    "first_doc_id": _LONG,
    "last_doc_id": _LONG,
    "doc_ids": _LONGS,
    "lengths": _LONGS,
}
_ENCODING_FIELDS = {
    "lanes": pa.int32(),
    "states": pa.binary(),
    "positions": _LONGS,
    "checksums": _LONGS,
    "payload": pa.binary(),
}
_BLOCKS_SCHEMA = pa.schema(_INDEX_FIELDS | {"n_tokens": _LONG} | _ENCODING_FIELDS)
_RAW_BLOCKS_SCHEMA = pa.schema(
    _INDEX_FIELDS
    | {
        "n_tokens": _LONG,
        "shard": pa.int32(),
        "distinct_ids": _LONGS,
        "counts": _LONGS,
        "ids": pa.binary(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "start": _LONG,
        "n_tokens": _LONG,
        "ids_crc32": _LONG,
        "ids": pa.list_(pa.int32()),
    }
)

# Rows are about 1 MB each. By default, Parquet only checks the row group size every 100 rows.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 32 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the token ids to a new or empty folder.

    Null or empty text yields only ``end_id``. Rows with a null ``doc_id`` sort last; rows with duplicate ids are all
    written, ordered by text hash. Empty input produces a folder that reads back empty. Texts are shuffled once and
    tokenized once, and each task holds one block of about ``block_tokens`` tokens in memory at a time.
    """
    require_at_least(1, block_tokens=block_tokens)
    if not 0 <= end_id < 2**PRECISION:
        raise OptionError(
            f"end_id must lie between 0 and {2**PRECISION - 1}, got {end_id}"
        )
    spark = documents.sparkSession
    if list_folder(spark, folder):
        raise OptionError(f"{folder} is not empty")
    ship_library(spark)
    encoder = spark.sparkContext.broadcast(HuggingFaceEncoder(tokenizer_path))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _build_raw_blocks(
            _tokenize_in_chunks(batches, encoder.value, end_id, block_tokens)
        )

    sort_keys = (F.asc_nulls_last("doc_id"), F.col("tie"))
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitise_text().alias("text")
    )
    sorted_texts = (
        texts.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with scratch_folder(spark) as scratch_dir:
        # The frequency table depends on the whole corpus, so stage the raw blocks between the two passes.
        raw_blocks = sorted_texts.mapInArrow(
            tokenize_partition, from_arrow_schema(_RAW_BLOCKS_SCHEMA)
        )
        raw_blocks.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
            f"{scratch_dir}/plain", compression="zstd"
        )
        _write_encoded_blocks(
            spark.read.schema(raw_blocks.schema).parquet(f"{scratch_dir}/plain"), folder
        )


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Decode a token folder into one row per document.

    The columns are ``doc_id``, ``start`` (the stream offset), ``n_tokens``, ``ids_crc32`` and ``ids``, which
    includes the end id. ``between`` filters to an inclusive ``doc_id`` range: blocks outside it are skipped, and
    checkpoints avoid decoding most of the unneeded data within a block. A corrupt block fails the read with
    ``CorruptBlockError``.
    """
    if not exists(spark, f"{folder}/blocks/_SUCCESS"):
        raise OptionError(f"{folder} holds no complete token files")
    ship_library(spark)
    codec = spark.sparkContext.broadcast(
        RansCodec(_collect_lookup_array(spark.read.parquet(f"{folder}/frequencies")))
    )
    blocks = spark.read.schema(from_arrow_schema(_BLOCKS_SCHEMA)).parquet(
        f"{folder}/blocks"
    )
    if between:
        blocks = blocks.where(
            (F.col("last_doc_id") >= between[0]) & (F.col("first_doc_id") <= between[1])
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield from _decode_block(row, codec.value, between)

    return blocks.mapInArrow(decode_partition, from_arrow_schema(_DOCUMENTS_SCHEMA))


def _tokenize_in_chunks(
    batches: Iterator[pa.RecordBatch],
    encoder: CachingEncoder,
    end_id: int,
    block_tokens: int,
) -> Iterator[tuple[list[int | None], RaggedArray]]:
    """Yield ``(doc_ids, token_ids)`` chunks of whole documents, flushing whenever one reaches ``block_tokens``."""
    doc_ids, rows, n_tokens = [], [], 0
    for batch in slice_batches(batches):
        ids = encoder.encode(batch["text"])
        terminated_ids = RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )
        for doc_id, row in zip(batch["doc_id"].to_pylist(), terminated_ids):
            doc_ids.append(doc_id)
            rows.append(row)
            n_tokens += len(row)
            if n_tokens >= block_tokens:
                yield doc_ids, RaggedArray.of_rows(rows)
                doc_ids, rows, n_tokens = [], [], 0
    if rows:
        yield doc_ids, RaggedArray.of_rows(rows)


def _build_raw_blocks(
    chunks: Iterator[tuple[list[int | None], RaggedArray]],
) -> Iterator[pa.RecordBatch]:
    """Yield raw blocks in the smallest dtype that fits, with per-id counts. ``start`` is relative to the shard."""
    start = 0
    for doc_ids, ids in chunks:
        counts = np.bincount(ids.values)
        non_null_doc_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
        row = {
            "shard": TaskContext.get().partitionId(),
            "start": start,
            "first_doc_id": min(non_null_doc_ids, default=None),
            "last_doc_id": max(non_null_doc_ids, default=None),
            "doc_ids": doc_ids,
            "lengths": ids.lengths,
            "n_tokens": len(ids.values),
            "distinct_ids": np.flatnonzero(counts),
            "counts": counts[counts > 0],
            "ids": ids.values.astype(np.min_scalar_type(len(counts) - 1)).tobytes(),
        }
        yield pa.RecordBatch.from_pylist([row], _RAW_BLOCKS_SCHEMA)
        start += len(ids.values)


def _write_encoded_blocks(raw_blocks: DataFrame, folder: str) -> None:
    spark = raw_blocks.sparkSession
    token_counts = raw_blocks.select(F.inline(F.arrays_zip("distinct_ids", "counts")))
    frequencies = normalise_frequencies(
        _collect_lookup_array(token_counts.groupBy("distinct_ids").agg(F.sum("counts")))
    )
    frequency_table = pa.table(
        {"id": np.flatnonzero(frequencies), "frequency": frequencies[frequencies > 0]}
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{folder}/frequencies"
    )

    # Collects only one row per first-pass task.
    shard_sizes = sorted(raw_blocks.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_offsets = dict(
        zip(
            (shard for shard, _ in shard_sizes),
            accumulate((size for _, size in shard_sizes), initial=0),
        )
    )
    codec = spark.sparkContext.broadcast(RansCodec(frequencies))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            block = codec.value.encode(
                np.frombuffer(row["ids"], f"u{len(row['ids']) // row['n_tokens']}")
            )
            encoded_row = (
                row
                | vars(block)
                | {"start": shard_offsets[row["shard"]] + row["start"]}
            )
            yield pa.RecordBatch.from_pylist([encoded_row], _BLOCKS_SCHEMA)

    encoded_blocks = raw_blocks.drop("distinct_ids", "counts").mapInArrow(
        encode_partition, from_arrow_schema(_BLOCKS_SCHEMA)
    )
    encoded_blocks.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
        f"{folder}/blocks", compression="none"
    )


def _decode_block(
    row: dict, codec: RansCodec, between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    selected_indices = [
        index
        for index, doc_id in enumerate(row["doc_ids"])
        if not between or (doc_id is not None and between[0] <= doc_id <= between[1])
    ]
    if selected_indices:
        offsets = lengths_to_offsets(row["lengths"])[
            selected_indices[0] : selected_indices[-1] + 2
        ]
        block = EncodedBlock(
            **{field.name: row[field.name] for field in fields(EncodedBlock)}
        )
        ids = RaggedArray(
            codec.decode(block, int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
        )
        doc_ids = [row["doc_ids"][index] for index in selected_indices]
        columns = [
            doc_ids,
            row["start"] + offsets[:-1],
            ids.lengths,
            list(map(checksum, ids)),
            ids.to_lists(),
        ]
        yield pa.record_batch(columns, schema=_DOCUMENTS_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in slice_batches(batches) for row in batch.to_pylist())


def _collect_lookup_array(df: DataFrame) -> np.ndarray:
    """Collect (id, value) rows into an array indexed by id. Its size is bounded by the vocabulary size."""
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    lookup = np.zeros(ids.max(initial=0) + 1, np.int64)
    lookup[ids] = values
    return lookup
