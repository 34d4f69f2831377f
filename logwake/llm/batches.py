"""Helpers for running Python functions on size-bounded Arrow batches inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import logwake
from logwake.llm.decisions import temp_column_name
from logwake.sources.folders import create_unique_folder, write_bytes

# Approximate input size per call. Vectorised code needs several times its input size in working memory.
SLICE_BYTES = 4 * 2**20

Batch = pa.Array | pa.RecordBatch

_LIBRARY_ARCHIVE = "logwake-library.zip"
_SHIPPING_LOCK = threading.Lock()


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[..., Sequence[pa.Array]],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema``. ``batch_fn`` takes one array per input and returns one per new column.

    Only the input columns are serialised to Python; all others stay in the JVM.
    """
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    names = result_type.names

    @F.arrow_udf(result_type)
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            yield pa.StructArray.from_arrays(batch_fn(*batch.flatten()), names)
        # Release unused memory, as this worker may now stay idle while others run.
        pa.default_memory_pool().release_unused()

    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    result_col = temp_column_name()
    # Wrapping the UDF in a generator (explode) stops Catalyst from duplicating the call in downstream filters.
    with_result = df.withColumn(result_col, F.explode(F.array(batch_udf(input_struct))))
    return with_result.withColumns(
        {name: F.col(result_col)[name] for name in names}
    ).drop(result_col)


def slice_batches(
    batches: Iterable[Batch], max_bytes: int = SLICE_BYTES
) -> Iterator[Batch]:
    """Recursively halve batches until each slice is a single row or at most ``max_bytes``. Skip empty batches."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            midpoint = len(batch) // 2
            yield from slice_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif len(batch):
            yield batch


def ship_library(spark: SparkSession) -> None:
    """Make logwake importable on the executors, once per application, through the shared folder.

    This is a no-op if logwake itself was loaded from an archive, for example with ``--py-files``.
    """
    package = Path(logwake.__file__).parent
    with _SHIPPING_LOCK:
        if not package.is_dir() or any(
            name.endswith(_LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{create_unique_folder(spark, 'library')}/{_LIBRARY_ARCHIVE}"
        spark.sparkContext.addPyFile(write_bytes(spark, path, buffer.getvalue()))
