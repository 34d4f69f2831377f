"""Small synthetic corpora, pure-Python reference implementations and shared test helpers."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Synthetic edge cases for word splitting, Unicode handling and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces  ",
    "It's we'll I'M they've 'quoted' 12345 3.14",
    "line\n\nbreaks \n and\r\nmore\n",
    "no\u00a0break \u2003 em \u3000wide \x85next \x1c\x1f \u200b",
    "e\u0301 \u0301 ΟΔΟΣ İstanbul ß ﬁ 中文没有空格 😀👩‍👩‍👧",
    "a <|endoftext|> b  <|endoftext|>\n <|startoftext|><|endoftext|",
    "nul\x00byte \\ \\\\ back",
    "a" * 5000,
    "ab " * 3000,
]


def random_text(seed: int, n_words: int) -> str:
    """Generate random lowercase words. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubcdfglmnprst", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with ``doc_id`` starting at 0."""
    return spark.createDataFrame(
        [(index, text, "en", "web") for index, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by ``doc_id``, nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
