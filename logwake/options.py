"""Validate job options before any data is read or written."""

import os
import posixpath
import re
from fnmatch import fnmatchcase
from itertools import combinations

from pyspark.sql import SparkSession

_URI = re.compile(r"([A-Za-z][\w+.-]*):(?://([^/]*)|(?=/))(.*)", re.DOTALL)


class OptionError(ValueError):
    """Raised when a job option is invalid."""


def validate_locations(**locations: str) -> None:
    """Raise ``OptionError`` if any location is missing, equal to another, or nested inside another.

    Jobs overwrite their outputs, so an output that overlaps the input or another output would destroy it.
    Locations are fully resolved first, so relative paths, ``..`` and local symlinks cannot hide an overlap.
    """
    for name, location in locations.items():
        if not isinstance(location, str) or not location.strip():
            raise OptionError(f"{name} is required, got {location!r}")
    for (name, location), (other_name, other_location) in combinations(
        locations.items(), 2
    ):
        if _locations_overlap(location, other_location):
            raise OptionError(
                f"{name} ({location}) and {other_name} ({other_location}) must not overlap"
            )


def require_at_least(minimum: int, **options: int) -> None:
    """Raise ``OptionError`` unless every option is an integer greater than or equal to ``minimum``."""
    for name, value in options.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
            raise OptionError(
                f"{name} must be an integer of at least {minimum}, got {value!r}"
            )


def side_output_path(table_path: str, suffix: str) -> str:
    """Return the default path for a job's side output: ``<table_path>_<suffix>``, next to its table."""
    validate_locations(table=table_path)
    return f"{table_path.rstrip('/')}_{suffix}"


def _locations_overlap(location: str, other_location: str) -> bool:
    component_pairs = zip(_split_location(location), _split_location(other_location))
    return all(
        a == b or fnmatchcase(a, b) or fnmatchcase(b, a) for a, b in component_pairs
    )


def _split_location(location: str) -> list[str]:
    """Resolve a location and split it into scheme, host and path segments."""
    if uri_match := _URI.match(location):
        scheme, host, path = uri_match.groups("")
    else:
        scheme, host, working_dir = _URI.match(_get_working_directory()).groups("")
        path = posixpath.join(working_dir, location)
    path = (
        os.path.realpath(path)
        if scheme.lower() == "file"
        else posixpath.normpath(f"/{path}")
    )
    # A missing host means the default host, which could be any host, so treat it as a wildcard.
    return [scheme.lower(), host.lower() or "*", *filter(None, path.split("/"))]


def _get_working_directory() -> str:
    """Return the URI that Spark resolves paths without a scheme against. PySpark has no public API for this."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return f"file:{os.getcwd()}"
    file_system = spark._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark._jsc.hadoopConfiguration()
    )
    return file_system.getWorkingDirectory().toString()
