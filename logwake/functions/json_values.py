"""Lenient but lossless parsing of JSON objects.

Spark's JSON reader is not sufficient on its own. It stops at the end of the first object, so it accepts a
line of concatenated objects. When reading values as strings, it normalises numbers (``1.50`` becomes ``1.5``)
and cannot distinguish a nested object from a string that looks like one.

``parse_json_object`` preprocesses the text to preserve this information. Each member is returned as a
*tagged value*: a string whose first character identifies its JSON type. The other functions decode
tagged values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = " \t\r\n"

# Possessive quantifiers keep Java's regex engine from backtracking or recursing on long values.
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_IN_DOUBLE_QUOTES = r'(?:[^"\\]++|\\.)*+'
_IN_SINGLE_QUOTES = r"(?:[^'\\]++|\\.)*+"
_QUOTE = "[\"']"
_STRING = f"""(?:"{_IN_DOUBLE_QUOTES}"|'{_IN_SINGLE_QUOTES}')"""
_STRING_AFTER_QUOTE = f"""(?<="){_IN_DOUBLE_QUOTES}"|(?<='){_IN_SINGLE_QUOTES}'"""

_STRING_TAG = "s"

_READER_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def parse_json_object(text: Column, field_names: Sequence[str] | None = None) -> Column:
    """Parse top-level members into tagged values; null unless the text is exactly one JSON object.

    Single quotes, unquoted keys and surrounding whitespace are allowed. With ``field_names``, return a
    struct of those members, keeping the last value of a duplicate key. Otherwise, return a map of all members
    in source order, including duplicate keys.

    The text is parsed as the middle element of an array, between two sentinels containing its hash. Anything
    other than a single object causes a syntax error, changes the array length or displaces a sentinel.
    """
    if field_names is None:
        item_schema = "map<string, string>"
    else:
        item_schema = "struct<{}>".format(
            ", ".join(f"`{name}`: string" for name in (*field_names, "_fence"))
        )
    text_hash = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":[{"_fence":"'),
        text_hash,
        F.lit('"},'),
        _tag_values(text),
        F.lit(',{"_fence":"'),
        text_hash,
        F.lit('"}]}'),
    )

    def extract_members(parsed: Column) -> Column:
        before, members, after = (F.get(parsed["items"], index) for index in range(3))
        sentinels_match = (before["_fence"] == text_hash) & (
            after["_fence"] == text_hash
        )
        return F.when(
            parsed["error"].isNull() & (F.size(parsed["items"]) == 3) & sentinels_match,
            members,
        )

    trimmed = F.btrim(text, F.lit(_WHITESPACE))
    return F.when(
        trimmed.startswith("{") & trimmed.endswith("}"),
        let(
            F.from_json(
                wrapped_json,
                f"items array<{item_schema}>, error string",
                _READER_OPTIONS,
            ),
            extract_members,
        ),
    )


def json_type(tagged_value: Column) -> Column:
    """Return the JSON type of a tagged value: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    return (
        F.when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith(_STRING_TAG), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def scalar_text(tagged_value: Column) -> Column:
    """Return the content of a string or the source text of a number or boolean; null for other types."""
    first_char = F.substring(tagged_value, 1, 1)
    return F.when(first_char == _STRING_TAG, F.substr(tagged_value, F.lit(2))).when(
        ~first_char.isin("{", "["), tagged_value
    )


def finite_number(text: Column) -> Column:
    """Parse a JSON number as a double; null if the text is not a JSON number or overflows."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{_NUMBER}\z") & (F.abs(number) < float("inf")), number
    )


def whole_number(text: Column) -> Column:
    """Parse a JSON number as a bigint if the conversion is exact (``200``, ``200.0``, ``2e2``), else null."""
    digits = _significant_digits(text)
    magnitude = F.abs(text.try_cast("double"))
    # Check the range first, since the decimal cast would expand huge exponents in full.
    truncated = F.when(
        magnitude.between(1, 1e19), text.try_cast("decimal(38,19)").try_cast("bigint")
    )
    exact_value = F.when(digits == "", 0).when(
        _significant_digits(truncated.cast("string")) == digits, truncated
    )
    return F.when(
        text.rlike(rf"\A{_NUMBER}\z"), F.coalesce(text.try_cast("bigint"), exact_value)
    )


def decode_json_string(text: Column) -> Column:
    """Decode untagged text that is exactly one double-quoted JSON string; null otherwise."""
    is_string = text.rlike(
        rf'\A[{_WHITESPACE}]*+"{_IN_DOUBLE_QUOTES}"[{_WHITESPACE}]*+\z'
    )
    return F.when(
        is_string,
        F.get(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>"), 0),
    )


def _tag_values(text: Column) -> Column:
    """Tag strings and quote numbers: ``{"a":"x","b":1.50}`` becomes ``{"a":"sx","b":"1.50"}``.

    Keys are unchanged, and malformed text stays malformed.
    """
    string_pattern = (
        f"{_member_prefix_pattern(_QUOTE)}({_QUOTE})({_STRING_AFTER_QUOTE})"
    )
    number_pattern = f"{_member_prefix_pattern(_NUMBER)}({_NUMBER})"
    return F.regexp_replace(
        F.regexp_replace(text, string_pattern, f"$1$2{_STRING_TAG}$3"),
        number_pattern,
        '$1"$2"',
    )


def _member_prefix_pattern(value_start: str) -> str:
    """Build a regex group from the previous match to the next member value matching ``value_start``, skipping strings."""
    return rf"""\G((?:[^"':]++|{_STRING}|:(?!\s*+{value_start}))*+:\s*+)"""


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, r"[eE].*|\D", ""), F.lit("0"))
