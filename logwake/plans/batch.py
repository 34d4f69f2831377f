"""Plans that run the core batch jobs on the log files in the data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwake.jobs import batch as jobs
from logwake.operators.traffic import flatten_user_stats
from logwake.plans.staging import log_files
from logwake.sources.dataset import log_lines
from logwake.sources.folders import create_unique_folder
from logwake.sources.tables import read_table
from logwake.sources.text_files import read_archive


def job_archive_and_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every line and return the records filtered by byte range and event time."""
    output_dir = create_unique_folder(spark, "archive_and_filter")
    with log_files(spark, data_dir) as input_path:
        jobs.archive_and_filter(
            spark,
            input_path=input_path,
            archive=f"{output_dir}/archive",
            table=f"{output_dir}/filtered",
        )
    return read_table(spark, f"{output_dir}/filtered")


def job_user_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write request counts and byte statistics per user, and return them flattened."""
    return flatten_user_stats(_run_and_read_table(spark, data_dir, jobs.user_traffic))


def job_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the page views per minute of event time."""
    return _run_and_read_table(spark, data_dir, jobs.minute_traffic)


def job_minute_traffic_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the page views per minute, computed with Spark SQL."""
    return _run_and_read_table(spark, data_dir, jobs.minute_traffic_sql)


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines into a typed table and return it."""
    return _run_and_read_table(spark, data_dir, jobs.load_logs)


def archive_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every line and return each distinct archived line with its occurrence count."""
    archive_path = f"{create_unique_folder(spark, 'archive_lines')}/archive"
    with log_files(spark, data_dir) as input_path:
        jobs.archive_lines(spark, input_path=input_path, archive=archive_path)
    return (
        read_archive(spark, archive_path)
        .groupBy("value")
        .agg(F.count("*").alias("copies"))
    )


def fan_out_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive and all three batch tables in one run, and return their control totals."""
    output_dir = create_unique_folder(spark, "all_batch_outputs")
    outputs = {
        name: f"{output_dir}/{name}"
        for name in (
            "archive",
            "filtered_table",
            "user_table",
            "minute_table",
            "rejects",
        )
    }
    with log_files(spark, data_dir) as input_path:
        return jobs.all_batch_outputs(spark, input_path=input_path, **outputs)


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return their counts by file and failure reason."""
    return jobs.quarantine_lines(
        log_lines(spark, data_dir), f"{create_unique_folder(spark, 'quarantine')}/table"
    )


def _run_and_read_table(
    spark: SparkSession, data_dir: str, job: Callable[..., None]
) -> DataFrame:
    table_path = f"{create_unique_folder(spark, job.__name__)}/table"
    with log_files(spark, data_dir) as input_path:
        job(spark, input_path=input_path, table=table_path)
    return read_table(spark, table_path)
