"""Shared input handling for batch jobs: read log lines and reject the invalid ones."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwake.operators.caching import cached
from logwake.operators.parsing import filter_valid, filter_invalid
from logwake.options import OptionError
from logwake.sources.folders import has_data_files
from logwake.sources.tables import replace_table
from logwake.sources.text_files import read_lines


class InvalidInputError(ValueError):
    """Raised when a job in strict mode encounters an invalid line."""


def read_input_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Read a job's input lines. Fail if the path has no files, since the job would otherwise empty its outputs."""
    if not has_data_files(spark, input_path):
        raise OptionError(f"there is no file at {input_path}")
    return read_lines(spark, input_path)


def write_rejects(validated_df: DataFrame, rejects: str, strict: bool = False) -> None:
    """Overwrite ``rejects`` with the invalid lines or, if ``strict``, raise ``InvalidInputError`` if any exist."""
    invalid_df = filter_invalid(validated_df).select("source_file", "problem", "value")
    if not strict:
        replace_table(invalid_df.hint("rebalance"), rejects)
    elif invalid_row := invalid_df.first():
        raise InvalidInputError(
            f"{invalid_row.source_file} holds an unusable line ({invalid_row.problem})"
        )


@contextmanager
def usable_records(
    parsed: DataFrame,
    columns: Sequence[str],
    rejects: str,
    strict: bool = False,
    wanted: Column | None = None,
) -> Iterator[DataFrame]:
    """Reject invalid lines before any other output is written, then yield ``columns`` of the valid records.

    Lines are parsed once, however many outputs the ``with`` block writes. Only the rejected lines and the selected
    columns of records matching ``wanted`` are cached, until the block exits.
    """
    is_rejected = F.isnotnull("problem")
    filtered_df = parsed if wanted is None else parsed.where(is_rejected | wanted)
    reject_columns = [
        F.when(is_rejected, F.col(name)).alias(name)
        for name in ("source_file", "value")
    ]
    with cached(
        filtered_df.select(*columns, "problem", *reject_columns)
    ) as validated_df:
        write_rejects(validated_df, rejects, strict)
        yield filter_valid(validated_df).select(*columns)
