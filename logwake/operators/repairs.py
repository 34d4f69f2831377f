"""Recover records from malformed messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwake.functions.json_values import decode_json_string
from logwake.operators.parsing import parse_records, filter_invalid, validate
from logwake.schemas import MESSAGE_SCHEMA


def repair_messages(messages_df: DataFrame) -> DataFrame:
    """Attempt one repair per distinct invalid message, adding the ``repair`` method and ``parse_records`` output.

    A payload that is a JSON string was double-encoded and is 'decoded'. For any other payload, the text from
    the last opening brace to the last closing brace is 'extracted', which handles prefixes, wrappers and
    concatenated records. Field values are never imputed.
    """
    invalid_df = (
        filter_invalid(validate(messages_df.select(*MESSAGE_SCHEMA.names)))
        .drop("problem")
        .distinct()
    )
    after_brace = F.substring_index("value", "{", -1)
    extracted = F.concat(F.lit("{"), F.regexp_extract(after_brace, r"(?s)\A.*\}", 0))
    candidate = F.coalesce(
        "_decoded", F.when(F.col("value").contains("{"), extracted), F.lit("")
    )
    candidates_df = invalid_df.withColumn(
        "_decoded", decode_json_string(F.col("value"))
    ).select(
        *MESSAGE_SCHEMA.names,
        F.when(F.isnotnull("_decoded"), "decoded")
        .otherwise("extracted")
        .alias("repair"),
        candidate.alias("candidate"),
    )
    return parse_records(candidates_df, "candidate").drop("candidate")
