"""Parse JSON text into typed log records, in batch or streaming queries, entirely in the JVM.

A value is *valid* if it is exactly one JSON object whose top-level fields match ``schemas.RECORD_SCHEMA``:

* every field except ``lat`` and ``lng`` is present and not null; extra fields are ignored;
* a string field holds a string, or a number or boolean, which is kept as written;
* a numeric field holds a finite JSON number, quoted or not; a bigint must be an integer that fits in 64 bits.

Regular expressions select the cheapest safe parser for each line. All three produce the same record.

1. Almost every line is *canonical*: the nine fields in order, with no escapes. It is parsed with a split.
2. A *flat* line has the same simple values, but reordered, extra or missing fields. It is parsed with ``from_json``.
3. Anything else falls back to ``functions.json_values``, which is exact on any text but several times slower.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from logwake.functions.json_values import (
    finite_number,
    let,
    parse_json_object,
    scalar_text,
    whole_number,
)
from logwake.functions.times import message_time
from logwake.operators.columns import with_computed_columns
from logwake.operators.records import with_event_time
from logwake.schemas import RECORD_SCHEMA, RECORD_FIELDS, REQUIRED_FIELDS

# Error codes for the ``problem`` column. A row gets the first one that applies, or null if it is valid.
BLANK = "blank"
BAD_SYNTAX = "bad_syntax"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
BAD_TIME = "bad_time"
NO_MESSAGE_TIME = "no_message_time"
LINE_PROBLEMS = (BLANK, BAD_SYNTAX, MISSING_FIELD, WRONG_TYPE, BAD_TIME)

# Values that need no decoding or further validation: 18 digits always fit in a bigint.
_CANONICAL_VALUE_PATTERNS = {
    StringType(): r'"[^"\\\x00-\x1f]*"',
    LongType(): r"-?(?:0|[1-9]\d{0,17})",
    DoubleType(): r"(?:null|-?(?:0|[1-9]\d{0,17})(?:\.\d+)?)",
}
_MEMBERS = [
    f'"{field.name}": ?{_CANONICAL_VALUE_PATTERNS[field.dataType]}'
    for field in RECORD_SCHEMA
]
_CANONICAL_LINE = r"\A\{" + ", ?".join(_MEMBERS) + r"\}\z"

_OTHER_NAME = r'"(?!(?:{})")\w+"'.format("|".join(RECORD_FIELDS))
_EXTRA_MEMBER = f"{_OTHER_NAME}: ?(?:{_CANONICAL_VALUE_PATTERNS[StringType()]}|{_CANONICAL_VALUE_PATTERNS[DoubleType()]})"
_ANY_MEMBER = "|".join([*_MEMBERS, _EXTRA_MEMBER])
_FLAT_LINE = rf"\A\{{(?:{_ANY_MEMBER})(?:, ?(?:{_ANY_MEMBER}))*+\}}\n?\z"


def is_canonical_record(text: Column) -> Column:
    """Check that the text has exactly the nine fields, in order and correctly typed. Coordinates may be null."""
    return text.rlike(_CANONICAL_LINE)


def validate(df: DataFrame) -> DataFrame:
    """Add ``problem``: the error code for the text in ``value``, or null if it is valid."""
    return with_computed_columns(df, problem=_parse_non_canonical("value")["problem"])


def parse_records(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``problem`` and the nine record fields. The fields are only meaningful where ``problem`` is null."""
    parsed_df = with_computed_columns(df, _general=_parse_non_canonical(column))
    # Use a separate step so that the split is compiled together with the expressions that consume the fields.
    split_df = with_computed_columns(parsed_df, _pieces=F.split(column, '"'))
    return split_df.select(*df.columns, "_general.problem", *_record_fields())


def parse_timed_records(lines_df: DataFrame) -> DataFrame:
    """Apply ``parse_records`` and add ``event_ts``, flagging unparseable timestamps as ``BAD_TIME``."""
    return _flag_if_null(with_event_time(parse_records(lines_df)), "event_ts", BAD_TIME)


def with_message_time(messages_df: DataFrame) -> DataFrame:
    """Add ``message_ts``: the sender's time attribute parsed as a timestamp, or null."""
    return with_computed_columns(
        messages_df, message_ts=message_time(F.col("timestamp_attr"))
    )


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Apply ``validate`` and add ``message_ts``, flagging rows without one as ``NO_MESSAGE_TIME``."""
    return _flag_if_null(
        with_message_time(validate(messages_df)), "message_ts", NO_MESSAGE_TIME
    )


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Apply ``parse_records`` and add ``message_ts``, flagging rows without one as ``NO_MESSAGE_TIME``."""
    return _flag_if_null(
        with_message_time(parse_records(messages_df)), "message_ts", NO_MESSAGE_TIME
    )


def filter_valid(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid rows. If ``strict``, an invalid row fails the query instead of being dropped."""
    condition = F.col("problem").isNull()
    if strict:
        # Including the partition ID also makes Catalyst treat the assertion as non-deterministic, so a later
        # filter cannot be pushed below it and silently drop the invalid row.
        error_message = F.format_string(
            "unusable input (%s) in partition %d", "problem", F.spark_partition_id()
        )
        condition = F.assert_true(condition, error_message).isNull()
    return validated_df.where(condition).drop("problem")


def filter_invalid(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows: exactly those that ``filter_valid`` drops."""
    return validated_df.where(F.col("problem").isNotNull())


def _flag_if_null(validated_df: DataFrame, column: str, error_code: str) -> DataFrame:
    return validated_df.withColumn(
        "problem", F.coalesce("problem", F.when(F.isnull(column), error_code))
    )


# The two large expressions are cached per process because building them takes many JVM calls.
@cache
def _parse_non_canonical(column: str) -> Column:
    """Parse a non-canonical line into a struct of ``problem`` and ``record``. Return null for canonical lines."""
    text = F.col(column)
    return (
        F.when(is_canonical_record(text), None)
        .when(
            text.rlike(_FLAT_LINE),
            let(
                F.from_json(text, RECORD_SCHEMA),
                lambda record: _build_parse_result(record, record),
            ),
        )
        .when(
            F.btrim(text, F.lit(" \t")) == "",
            F.struct(F.lit(BLANK).alias("problem"), F.lit(None).alias("record")),
        )
        .otherwise(let(parse_json_object(text, RECORD_FIELDS), _convert_members))
    )


def _convert_members(members: Column) -> Column:
    record = F.struct(
        *(_cast_member(members[field.name], field) for field in RECORD_SCHEMA)
    )
    return let(record, lambda typed_record: _build_parse_result(members, typed_record))


def _build_parse_result(members: Column, record: Column) -> Column:
    """Build a struct of ``problem`` and ``record`` by comparing the raw JSON members with the typed record."""
    error_code = (
        F.when(members.isNull(), BAD_SYNTAX)
        .when(
            _count_non_null(members, REQUIRED_FIELDS) < len(REQUIRED_FIELDS),
            MISSING_FIELD,
        )
        .when(
            _count_non_null(record, RECORD_FIELDS)
            < _count_non_null(members, RECORD_FIELDS),
            WRONG_TYPE,
        )
    )
    return F.struct(error_code.alias("problem"), record.alias("record"))


def _cast_member(member: Column, field: StructField) -> Column:
    """Cast a JSON member to the field's data type, returning null if it is incompatible."""
    value = scalar_text(member)
    if field.dataType == LongType():
        value = let(value, whole_number)
    elif field.dataType == DoubleType():
        value = let(value, finite_number)
    return value.alias(field.name)


def _count_non_null(struct: Column, field_names: tuple[str, ...]) -> Column:
    """Count the named struct fields that are not null."""
    return sum(struct[name].isNotNull().cast("int") for name in field_names)


@cache
def _record_fields() -> tuple[Column, ...]:
    """Extract the nine fields from ``_general`` or, for a canonical line, from the tokens in ``_pieces``.

    Splitting on quotes yields four tokens per string member (name, colon, content, comma) and two per numeric
    member (name, remainder).
    """
    fields, name_index = [], 1
    for field in RECORD_SCHEMA:
        if field.dataType == StringType():
            canonical_value = F.get("_pieces", name_index + 2)
            name_index += 4
        else:
            number_text = F.btrim(F.get("_pieces", name_index + 1), F.lit(": ,}"))
            canonical_value = F.when(
                number_text != "null", number_text.cast(field.dataType)
            )
            name_index += 2
        fallback_value = F.col(f"_general.record.{field.name}")
        fields.append(
            F.when(F.isnull("_general"), canonical_value)
            .otherwise(fallback_value)
            .alias(field.name)
        )
    return tuple(fields)
