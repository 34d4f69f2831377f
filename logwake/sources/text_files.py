"""Read and write raw log files and the raw line archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwake.functions.times import utc_day
from logwake.sources.folders import READ_ALL_FILES_OPTIONS
from logwake.sources.tables import read_day_partitions, replace_day_partitions

# A log file written by multiple tasks is stored as a folder named ``log_file=<URL-encoded name>.parts``.
_PARTS_COLUMN = "log_file"
_PARTS_SUFFIX = ".parts"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_BOM_LINES_PER_FILE = 10_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files at a path or glob as ``source_file``, ``file_time`` and ``value``."""
    return _with_file_metadata(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines with the same schema as ``read_lines``, reading each file once."""
    return _with_file_metadata(
        spark.readStream.options(**READ_ALL_FILES_OPTIONS).text(path)
    )


def has_byte_order_mark() -> Column:
    """Return a predicate for lines that start with a byte order mark (BOM)."""
    return F.col("value").startswith(_BYTE_ORDER_MARK)


def write_lines(
    lines: DataFrame,
    folder: str,
    *partitions: str,
    mode: str = "error",
    may_be_marked: bool = True,
) -> None:
    """Write lines as text files that round-trip exactly, without a shuffle.

    Readers strip one byte order mark (BOM) from the start of a file. A second scan finds lines that start with a BOM
    and writes them to separate files prefixed with an extra one. Pass ``may_be_marked=False`` to skip that scan when
    the input is known to have no such lines.
    """
    has_bom = has_byte_order_mark() if may_be_marked else F.lit(False)
    lines = lines.select(*partitions, "value")
    lines.where(~has_bom).write.save(
        folder, "text", mode, list(partitions), partitionOverwriteMode="static"
    )
    # An ``Observation`` would avoid the second scan, but in Spark 4.1 it leaves the session unusable for MLlib models.
    if may_be_marked and lines.where(has_bom).count():
        file_number = F.floor(F.monotonically_increasing_id() / _BOM_LINES_PER_FILE)
        content = F.concat(
            F.lit(_BYTE_ORDER_MARK), F.concat_ws("\n", F.collect_list("value"))
        ).alias("value")
        bom_files = (
            lines.where(has_bom)
            .withColumn("file", file_number)
            .groupBy(*partitions, "file")
            .agg(content)
        )
        bom_files.drop("file").write.partitionBy(*partitions).mode("append").option(
            "maxRecordsPerFile", 1
        ).text(folder)


def write_named_lines(lines: DataFrame, folder: str, *partitions: str) -> None:
    """Write lines like ``write_lines``, encoding ``source_file`` in the path so ``read_lines`` can recover it."""
    encoded_name = F.concat(F.url_encode("source_file"), F.lit(_PARTS_SUFFIX))
    named_lines = lines.withColumns(
        {_PARTS_COLUMN: encoded_name, "_line": F.monotonically_increasing_id()}
    )
    # Range partitioning keeps a small file in one task and splits a large one evenly.
    write_lines(
        named_lines.repartitionByRange(_PARTS_COLUMN, "_line"),
        folder,
        *partitions,
        _PARTS_COLUMN,
    )


def write_archive(lines: DataFrame, folder: str) -> None:
    """Overwrite the archive with unparsed lines, partitioned by the day their source files landed."""
    write_lines(
        lines.withColumn("day", utc_day("file_time")), folder, "day", mode="overwrite"
    )


def replace_archive_days(
    lines: DataFrame, folder: str, may_be_marked: bool = True
) -> None:
    """Overwrite only the day partitions present in ``lines``, which may be read from the archive itself."""

    def append_to(target_dir: str) -> None:
        write_lines(
            lines, target_dir, "day", mode="append", may_be_marked=may_be_marked
        )

    replace_day_partitions(lines.sparkSession, folder, "text", append_to)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived lines as ``value`` and ``day``."""
    return read_day_partitions(spark, folder, "text", "value string, day string")


def _with_file_metadata(df: DataFrame) -> DataFrame:
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    is_part_file = parent_dir.startswith(f"{_PARTS_COLUMN}=") & parent_dir.endswith(
        _PARTS_SUFFIX
    )
    encoded = F.substring(
        F.left(parent_dir, F.length(parent_dir) - len(_PARTS_SUFFIX)),
        len(_PARTS_COLUMN) + 2,
        2**31 - 1,
    )
    # The name is encoded three times: by ``write_named_lines``, in the partition folder name and in the file URI.
    name = F.when(
        is_part_file, F.url_decode(F.url_decode(F.url_decode(encoded)))
    ).otherwise(F.col("_metadata.file_name"))
    return df.select(
        name.alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        "value",
    )
