"""Spark session creation and temporary configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These make displayed and stored timestamps easy for people and other tools to read. They do not affect results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_SETTINGS_LOCK = threading.RLock()


def create_spark_session(app_name: str) -> SparkSession:
    """Get or create a session for a command-line run. Master and resources are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings and restore them on exit. A lock limits the block to one thread at a time."""
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
