"""Privacy jobs: pseudonymised export, user sampling and erasure of closed accounts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logwake.functions.geo import grid_cell
from logwake.functions.pseudonyms import hmac_sha256
from logwake.functions.requests import is_placeholder, request_path
from logwake.operators.parsing import parse_records
from logwake.options import OptionError, validate_locations
from logwake.sources.folders import materialised, scratch_folder
from logwake.sources.tables import (
    empty_days,
    finish_replacing,
    read_log_table,
    read_or_create_folder,
    read_table,
    replace_days,
    replace_table,
)
from logwake.sources.text_files import (
    has_byte_order_mark,
    read_archive,
    replace_archive_days,
)


class ErasureError(RuntimeError):
    """Raised when records of a closed account remain after erasure."""


def export_for_analysts(
    spark: SparkSession, *, source: str, table: str, secret: str
) -> None:
    """Export typed records with a pseudonymised user id and a coarse location, dropping address and user agent.

    The pseudonym depends only on the user id and the secret, so exports that share a secret can be joined.
    Query strings are stripped from the requests.
    """
    validate_locations(source=source, table=table)
    if not secret:
        raise OptionError("secret is required")
    user_key = hmac_sha256(spark, secret, F.col("user_id")).alias("user_key")
    columns = [
        user_key,
        *grid_cell(),
        "timestamp",
        request_path().alias("path"),
        "http_response",
        "num_bytes",
    ]
    replace_table(read_table(spark, source).select(*columns), table)


def sample_users(
    spark: SparkSession,
    *,
    source: str,
    table: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> None:
    """Write all records for a random fraction of users to a sample table.

    Sampling is based on a hash of the user id and the seed, so reruns and later logs select the same users.
    """
    validate_locations(source=source, table=table)
    if not 0 <= fraction <= 1:
        raise OptionError(f"fraction must be between 0 and 1, got {fraction}")
    # Map the top 53 bits of the hash to a double in [0, 1).
    normalised_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "user_id"), 11) / 2**53
    )
    replace_table(read_table(spark, source).where(normalised_hash < fraction), table)


def erase_closed_accounts(
    spark: SparkSession, *, table: str, archive: str, closed_accounts: str
) -> DataFrame:
    """Delete all records of users who closed their account from the log table and the raw archive.

    Only affected day partitions are rewritten, and they are read back to verify the erasure. Invalid lines are
    not attributed to any user and are retained. Returns ``records_removed`` and ``lines_removed`` per user.

    The ids are first appended to the ``closed_accounts`` folder. Erasure deletes the closure requests themselves,
    so that list is needed to resume an interrupted run and to clean late-arriving logs. The returned
    counts are stored in that folder too, and no user id is left anywhere else.
    """
    validate_locations(table=table, archive=archive, closed_accounts=closed_accounts)
    finish_replacing(spark, table)
    finish_replacing(spark, archive, "text")

    records = read_log_table(spark, table).withColumn("archived", F.lit(False))
    lines = _read_archived_records(spark, archive).withColumns(
        {"archived": F.lit(True), "marked": has_byte_order_mark()}
    )

    with scratch_folder(spark) as scratch:
        daily_counts = materialised(
            _count_by_user_day(records.unionByName(lines, allowMissingColumns=True)),
            scratch,
        )
        closures = daily_counts.where("closes").select("user_id").distinct()
        new_closures = closures.join(
            read_or_create_folder(spark, closed_accounts, "user_id string"),
            "user_id",
            "left_anti",
        )
        new_closures.hint("rebalance").write.mode("append").parquet(closed_accounts)
        closed_ids = read_or_create_folder(spark, closed_accounts, "user_id string")

        summary = materialised(
            _summarise_closed_accounts(daily_counts, closed_ids), scratch
        )
        days = _find_affected_days(summary)
        table_days = [day for day in days if not day.archived]
        archive_days = [day for day in days if day.archived]
        replace_lines = partial(
            replace_archive_days, may_be_marked=any(day.marked for day in archive_days)
        )
        _erase_closed_accounts(
            table_days, closed_ids, table, read_log_table, replace_days, "parquet"
        )
        _erase_closed_accounts(
            archive_days,
            closed_ids,
            archive,
            _read_archived_records,
            replace_lines,
            "text",
        )

        conditions = {
            "records_removed": ~F.col("archived"),
            "lines_removed": F.col("archived"),
        }
        totals = [
            F.zeroifnull(F.sum(F.when(cond, F.col("rows")))).alias(name)
            for name, cond in conditions.items()
        ]
        report = summary.where(F.isnotnull("user_id")).groupBy("user_id").agg(*totals)
        return materialised(report, f"{closed_accounts}/_reports")


def _read_archived_records(spark: SparkSession, archive: str) -> DataFrame:
    """Read and parse the archived lines, setting ``user_id`` to null on invalid ones."""
    parsed = parse_records(read_archive(spark, archive))
    return parsed.withColumn("user_id", F.when(F.isnull("problem"), F.col("user_id")))


def _count_by_user_day(records: DataFrame) -> DataFrame:
    """Count ``rows`` per user and day, separately for the table and the archive.

    ``closes`` flags groups with an account closure; ``marked`` flags those with a BOM-prefixed archived line.
    """
    is_account_closure = (
        F.col("http_request").startswith("DELETE ")
        & (request_path() == "/account")
        & F.col("http_response").between(200, 299)
        & ~is_placeholder("user_id")
    )
    return records.groupBy("archived", "user_id", "day").agg(
        F.count("*").alias("rows"),
        F.bool_or(is_account_closure).alias("closes"),
        F.bool_or("marked").alias("marked"),
    )


def _summarise_closed_accounts(
    daily_counts: DataFrame, closed_ids: DataFrame
) -> DataFrame:
    """Return daily counts per closed account, aggregating each day's other rows under a null ``user_id``."""
    masked_counts = daily_counts.withColumn(
        "user_id", F.when(F.col("user_id").isin(closed_ids), F.col("user_id"))
    )
    aggregates = F.sum("rows").alias("rows"), F.bool_or("marked").alias("marked")
    return masked_counts.groupBy("archived", "user_id", "day").agg(*aggregates)


def _find_affected_days(summary: DataFrame) -> list[Row]:
    """Return the table and archive days that contain a closed account, and whether each will be ``emptied``."""
    is_closed = F.isnotnull("user_id")
    days = summary.groupBy("archived", "day").agg(
        F.bool_or(is_closed).alias("affected"),
        F.bool_and(is_closed).alias("emptied"),
        F.bool_or("marked").alias("marked"),
    )
    return days.where("affected").collect()


def _erase_closed_accounts(
    affected_days: list[Row],
    closed_ids: DataFrame,
    path: str,
    read_fn: Callable[[SparkSession, str], DataFrame],
    replace_fn: Callable[[DataFrame, str], None],
    file_format: str,
) -> None:
    """Rewrite the affected day partitions without the closed accounts, and verify that none remain."""
    spark = closed_ids.sparkSession
    if not affected_days:
        return

    def read_affected_rows() -> DataFrame:
        return read_fn(spark, path).where(
            F.col("day").isin([row.day for row in affected_days])
        )

    replace_fn(read_affected_rows().join(closed_ids, "user_id", "left_anti"), path)
    empty_days(
        spark, path, [row.day for row in affected_days if row.emptied], file_format
    )
    if read_affected_rows().join(closed_ids, "user_id", "left_semi").count():
        raise ErasureError(
            f"{path} still holds records of closed accounts; was it written to meanwhile?"
        )
