"""Read and write Parquet tables. A table is identified by its path or, if the name has no slash, its catalog name."""

from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logwake.functions.times import event_time, utc_day
from logwake.options import OptionError
from logwake.schemas import RECORD_SCHEMA
from logwake.sources.folders import (
    exists,
    list_folder,
    make_folder,
    move,
    partition_values,
    write_bytes,
)

# The log table is partitioned by the UTC day of the event time.
LOG_TABLE_SCHEMA = StructType([*RECORD_SCHEMA, StructField("day", StringType())])
UNKNOWN_DAY = "unknown"

# Hidden staging folders inside a table, which hold new partitions and appended files until they are fully written.
_STAGED_DAYS_DIR = "_new_days"
_STAGED_FILES_DIR = "_new_files"


def is_catalog_table(table: str) -> bool:
    """Return whether ``table`` is a catalog name such as ``logs.user_traffic`` rather than a path."""
    return "/" not in table


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table, including any rows that a stream has appended since the last read."""
    if not is_catalog_table(table):
        return spark.read.parquet(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def read_or_create_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the rows that previous runs appended to a folder, creating the folder on the first run."""
    return spark.read.schema(schema).parquet(make_folder(spark, folder))


def replace_table(rows: DataFrame, table: str) -> None:
    """Overwrite a table, creating it if it does not exist."""
    writer = rows.write.format("parquet").mode("overwrite")
    if is_catalog_table(table):
        writer.saveAsTable(table)
    else:
        writer.save(table)


def truncate_table(spark: SparkSession, folder: str) -> None:
    """Delete all rows in a folder. The write is partitioned, so it does not leave an empty data file."""
    empty_df = spark.range(0).withColumn("part", F.lit(0))
    empty_df.write.save(
        folder, "parquet", "overwrite", "part", partitionOverwriteMode="static"
    )


def append_once(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    batch_id: int,
    file_format: str = "parquet",
) -> None:
    """Idempotently append a micro-batch to a table, creating the table if it does not exist.

    All files are staged and a batch ID marker is written before any file is moved, so a retry after a crash either
    rewrites the batch or moves the remaining files. ``spark`` is the session that should see the new rows.
    """
    folder = (
        _get_catalog_table_location(spark, table, rows.schema, file_format)
        if is_catalog_table(table)
        else table
    )
    staging_dir = f"{folder}/{_STAGED_FILES_DIR}"
    if not exists(spark, f"{staging_dir}/_batch_{batch_id}"):
        rows.write.format(file_format).mode("overwrite").save(staging_dir)
        write_bytes(spark, f"{staging_dir}/_batch_{batch_id}", b"")
    for name in list_folder(spark, staging_dir):
        move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    if is_catalog_table(table):
        spark.catalog.refreshTable(table)


def with_log_day(records: DataFrame) -> DataFrame:
    """Add ``day``, the log table's partition column."""
    day = utc_day(event_time(F.col("timestamp"))).cast("string")
    return records.withColumn("day", F.coalesce(day, F.lit(UNKNOWN_DAY)))


def read_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log table, including its ``day`` partition column."""
    return read_day_partitions(spark, folder, "parquet", LOG_TABLE_SCHEMA)


def read_day_partitions(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Read a table partitioned by day. Other layouts are rejected because jobs would miss their rows.

    Partitions whose overwrite was interrupted are read from their complete staged copy. ``only`` prunes the read to
    the given days, without listing the files of other partitions.
    """
    if not exists(spark, folder):
        raise OptionError(f"{folder} does not exist")

    def load_partitions(base_path: str, days: Iterable[str]) -> DataFrame:
        paths = [
            f"{base_path}/day={day}" for day in days if only is None or day in only
        ]
        # With no partition path to infer ``day`` from, the text reader would reject that column.
        return spark.read.load(
            paths, file_format if paths else "parquet", schema, basePath=base_path
        )

    staged_days = _list_staged_days(spark, folder)
    committed_df = load_partitions(
        folder,
        (
            day
            for day in partition_values(spark, folder, "day")
            if day not in staged_days
        ),
    )
    return (
        committed_df.union(load_partitions(f"{folder}/{_STAGED_DAYS_DIR}", staged_days))
        if staged_days
        else committed_df
    )


def replace_days(rows: DataFrame, folder: str) -> None:
    """Overwrite the day partitions present in ``rows``, leaving other partitions unchanged."""
    replace_day_partitions(
        rows.sparkSession,
        folder,
        "parquet",
        _day_partitioned_writer(rows).mode("append").parquet,
    )


def replace_day_partitions(
    spark: SparkSession, folder: str, file_format: str, append_to: Callable[[str], None]
) -> None:
    """Overwrite the day partitions that ``append_to`` writes to an empty folder. They may derive from the table itself.

    Spark overwrites a partition by deleting it and then moving the new one in, so a crash in between would lose data.
    The new partitions are therefore fully staged first, and the staged copy is kept until all are committed.
    """
    finish_replacing(spark, folder, file_format)
    if not partition_values(spark, folder, "day"):
        append_to(folder)
        return
    truncate_table(spark, f"{folder}/{_STAGED_DAYS_DIR}")
    append_to(f"{folder}/{_STAGED_DAYS_DIR}")
    write_bytes(spark, f"{folder}/{_STAGED_DAYS_DIR}/_COMPLETE", b"")
    finish_replacing(spark, folder, file_format)


def finish_replacing(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> None:
    """Commit any staged day partitions. Call this before reading a table in order to modify it."""
    staging_dir = f"{folder}/{_STAGED_DAYS_DIR}"
    if days := _list_staged_days(spark, folder):
        rows = spark.read.load(
            [f"{staging_dir}/day={day}" for day in days],
            file_format,
            basePath=staging_dir,
        )
        rows.write.save(
            folder, file_format, "overwrite", "day", partitionOverwriteMode="dynamic"
        )
        move(spark, f"{staging_dir}/_COMPLETE", f"{staging_dir}/_IN_PLACE")
        # No staged copy of a record may remain after the commit.
        truncate_table(spark, staging_dir)


def append_to_day_partitions(
    rows: DataFrame, folder: str, order: Sequence[str] = ()
) -> None:
    """Append rows to their day partitions, sorting each new file by ``order`` to improve compression."""
    finish_replacing(rows.sparkSession, folder)
    _day_partitioned_writer(rows, order).mode("append").parquet(folder)


def list_partition_files(
    spark: SparkSession, folder: str, days: Iterable[str]
) -> set[str]:
    """Return the paths of the data files in the given day partitions."""
    return {
        f"{folder}/day={day}/{name}"
        for day in days
        for name in list_folder(spark, f"{folder}/day={day}")
    }


def empty_days(
    spark: SparkSession, folder: str, days: Iterable[str], file_format: str = "parquet"
) -> None:
    """Truncate the given day partitions if they exist. ``replace_days`` cannot write an empty partition."""
    paths = [
        f"{folder}/day={day}"
        for day in sorted(set(days) & set(partition_values(spark, folder, "day")))
    ]
    if paths:
        empty_df = spark.read.format(file_format).load(paths).limit(0)
        for path in paths:
            empty_df.write.format(file_format).mode("overwrite").save(path)


def collect_distinct_days(rows: DataFrame) -> list[str]:
    """Collect the sorted distinct ``day`` values. The result size is bounded by the date range, not the row count."""
    return sorted(
        row.day for row in rows.select(F.col("day").cast("string")).distinct().collect()
    )


def _list_staged_days(spark: SparkSession, folder: str) -> list[str]:
    staging_dir = f"{folder}/{_STAGED_DAYS_DIR}"
    return (
        partition_values(spark, staging_dir, "day")
        if exists(spark, f"{staging_dir}/_COMPLETE")
        else []
    )


def _get_catalog_table_location(
    spark: SparkSession, table: str, schema: StructType, file_format: str
) -> str:
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, source=file_format, schema=schema)
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table}
    ).collect()
    return [row.data_type for row in details if row.col_name == "Location"][-1]


def _day_partitioned_writer(
    rows: DataFrame, order: Sequence[str] = ()
) -> DataFrameWriter:
    # Rebalancing coalesces a small day partition into one file and splits a skewed one across tasks as needed.
    rebalanced_df = rows.hint("rebalance", "day")
    return (
        rebalanced_df.sortWithinPartitions("day", *order) if order else rebalanced_df
    ).write.partitionBy("day")
