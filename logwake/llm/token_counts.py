"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so a change never requires rescanning the corpus: an insert adds its counts, a delete subtracts
them, and an update does both. A commit reads only its own deltas and makes one pass over the totals.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwake.llm.batches import with_batch_columns
from logwake.llm.expressions import sanitise_text
from logwake.llm.ragged import RaggedArray
from logwake.llm.tokenizing import HuggingFaceEncoder
from logwake.options import OptionError, require_at_least
from logwake.sources.folders import move, partition_values

KEY_COLUMNS = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in KEY_COLUMNS),
        *(f"{metric} bigint" for metric in METRIC_COLUMNS),
    ]
)


class InconsistentChangesError(ValueError):
    """Raised when a batch subtracts documents or tokens that are not in the totals."""


def tokenizer_version(path: str) -> str:
    """Return the file stem plus a content hash, so counts from different tokenizer revisions are never mixed."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )


def count_tokens(documents: DataFrame, tokenizer_paths: Sequence[str]) -> DataFrame:
    """Count tokens for each input row and tokenizer.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_tokens`` and ``n_bytes``. Null or empty text has zero
    tokens, and duplicate rows are each counted. Storing the result allows later deletes and updates without the
    original text.
    """
    paths_by_version = {tokenizer_version(path): path for path in tokenizer_paths}
    if not paths_by_version:
        raise OptionError("at least one tokenizer is required")
    encoders = [
        documents.sparkSession.sparkContext.broadcast(HuggingFaceEncoder(path))
        for path in paths_by_version.values()
    ]

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        counts = np.column_stack(
            [encoder.value.encode(texts).lengths for encoder in encoders]
        )
        return [
            RaggedArray.of_rows(counts).to_lists(),
            pa.array(RaggedArray.of_bytes(texts).lengths),
        ]

    counts_df = with_batch_columns(
        documents, count_batch, "counts array<bigint>, n_bytes bigint", sanitise_text()
    )
    per_tokenizer = F.explode(
        F.map_from_arrays(F.lit(list(paths_by_version)), "counts")
    ).alias("tokenizer", "n_tokens")
    return counts_df.select("doc_id", "source", "lang", per_tokenizer, "n_bytes")


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the positive deltas for inserting documents with these counts."""
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the negative deltas for deleting documents with these counts."""
    return _signed_deltas(counts, -1)


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the deltas that replace ``old_counts`` with ``new_counts`` after a text, source or language change."""
    return delete_deltas(old_counts).unionByName(insert_deltas(new_counts))


def with_subtotals(totals: DataFrame) -> DataFrame:
    """Roll up the totals within each tokenizer. ``level`` distinguishes subtotal rows from rows with a null key."""
    levels = F.lit(["source_and_lang", "source", "lang", "all"])
    grouping_sets = [
        KEY_COLUMNS,
        ("source", "tokenizer"),
        ("lang", "tokenizer"),
        ("tokenizer",),
    ]
    level = levels[2 * F.grouping("source") + F.grouping("lang")].alias("level")
    return totals.groupingSets(grouping_sets, *KEY_COLUMNS).agg(
        level, *(F.sum(metric).alias(metric) for metric in METRIC_COLUMNS)
    )


@dataclass(frozen=True)
class TokenTotals:
    """Versioned token totals stored in a directory. Concurrent writers are not supported.

    Each commit writes the new totals to a hidden staging directory and publishes it as ``batch=N`` with one rename,
    which must be atomic on the file system. Commits are therefore all-or-nothing, and the batch directory serves as
    the commit marker.
    """

    folder: str

    def batches(self, spark: SparkSession) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return sorted(map(int, partition_values(spark, self.folder, "batch")))

    def read(self, spark: SparkSession, as_of: int | None = None) -> DataFrame:
        """Read the latest totals, or the totals as of batch ``as_of``.

        Returns one row per source, language and tokenizer that has documents.
        """
        batch_ids = [
            batch_id
            for batch_id in self.batches(spark)
            if as_of is None or batch_id <= as_of
        ]
        return spark.read.schema(_SCHEMA).parquet(
            *(f"{self.folder}/batch={batch_id}" for batch_id in batch_ids[-1:])
        )

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply ``deltas`` idempotently. Returns ``False`` without reading them if the batch is already committed.

        Batch ids must increase, so this can be used as a ``foreachBatch`` callback. A null source or language forms
        its own group, and an empty batch is committed like any other. A batch that would leave a negative total, or
        tokens without documents, raises ``InconsistentChangesError`` and leaves the totals unchanged.
        """
        require_at_least(0, batch=batch_id)
        spark = deltas.sparkSession
        committed_ids = self.batches(spark)
        if batch_id in committed_ids:
            return False
        if committed_ids and batch_id < committed_ids[-1]:
            raise OptionError(
                f"batch {batch_id} comes after batch {committed_ids[-1]} was committed"
            )

        metrics = F.array(*METRIC_COLUMNS)
        totals = (
            self.read(spark)
            .unionByName(deltas.select(*KEY_COLUMNS, *METRIC_COLUMNS))
            .groupBy(*KEY_COLUMNS)
            .agg(*(F.sum(metric).alias(metric) for metric in METRIC_COLUMNS))
            .where(F.exists(metrics, lambda metric: metric != 0))
        )
        staging_dir = f"{self.folder}/_staged/{uuid.uuid4().hex}"
        totals.write.parquet(staging_dir)
        is_invalid = (F.col("n_documents") <= 0) | (F.array_min(metrics) < 0)
        if (
            invalid_row := spark.read.schema(_SCHEMA)
            .parquet(staging_dir)
            .where(is_invalid)
            .first()
        ):
            raise InconsistentChangesError(
                f"batch {batch_id} would leave {invalid_row.asDict()}"
            )
        move(spark, staging_dir, f"{self.folder}/batch={batch_id}")
        return True


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    metrics = [
        (sign * F.coalesce(name, F.lit(0))).cast("bigint").alias(name)
        for name in ("n_tokens", "n_bytes")
    ]
    keys = [F.col(key).cast("string") for key in KEY_COLUMNS]
    return counts.select(
        *keys, F.lit(sign).cast("bigint").alias("n_documents"), *metrics
    )
