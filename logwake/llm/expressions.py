"""Column expressions for documents, built from native Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitise_text(column: str | Column = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_key(*columns: str) -> Column:
    """Build a compact row key that also distinguishes rows with a null or duplicate ``doc_id``.

    Rows with the same id and the same values in ``columns`` get the same key. Keys sort by ``doc_id``, nulls last.
    """
    content_hash = F.xxhash64(
        *(
            part
            for name in columns
            for part in (F.isnull(name), F.col(name).cast("string"))
        )
    )
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id").alias("doc_id"),
        content_hash.alias("content"),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. In an array lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), func)[0]
