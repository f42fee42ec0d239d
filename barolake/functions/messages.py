"""Expressions for parsing device messages. Unparseable values become null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from barolake.functions.columns import ColumnOrName, column
from barolake.functions.measures import is_finite
from barolake.schemas import BOOLEAN, STRING, schema

_STRING_MAP_TYPE = MapType(STRING, STRING)

# Maps a value's first character after ``mark_strings`` to its JSON type. The default is number.
_JSON_TYPE_BY_MARKER = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def decode_payload(value: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(column(value).cast("string"))


def parse_json(text: ColumnOrName, data_type: DataType = _STRING_MAP_TYPE) -> Column:
    """Parse JSON text into a wrapper struct for ``extract_json_object``.

    Parsing is the expensive step, so store the result in a column before extracting the object.
    If ``data_type`` is a struct, unknown keys are ignored and only mistyped fields become null.
    Spark's parser stops at the end of the first object and returns a struct of nulls for malformed
    input, so the text is wrapped in an array, followed by a sentinel field that confirms it was
    fully parsed.
    """
    wrapped = F.concat(F.lit('{"body":['), text, F.lit('],"whole":true}'))
    wrapper_schema = schema(body=ArrayType(data_type), whole=BOOLEAN)
    return F.from_json(wrapped, wrapper_schema, {"allowSingleQuotes": "false"})


def extract_json_object(parsed_col: str) -> Column:
    """Extract the object from ``parse_json`` output; null unless the input was a single object."""
    body = F.col(f"{parsed_col}.body")
    return F.when(
        F.col(f"{parsed_col}.whole") & (F.array_size(body) == 1), F.get(body, 0)
    )


def mark_strings(text: ColumnOrName) -> Column:
    """Prefix every JSON string with a space so a value's first character identifies its type.

    The string "1" and the number 1 are otherwise indistinguishable when parsed as text. Adding a
    space after every quote has no effect outside strings.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def unquoted_number(
    value: Column, payload: ColumnOrName, path: Sequence[str], index: int | None = None
) -> Column:
    """Return ``value``, or null if it is quoted in ``payload`` at ``path`` and optional ``index``.

    Spark rejects all quoted numbers except "NaN" and "Infinity", so the payload is reparsed to
    check the token's type only when the value is not finite.
    """
    token = mark_strings(payload)
    for key in path:
        token = F.from_json(token, schema(**{f" {key}": STRING}))[f" {key}"]
    if index is not None:
        token = F.get(F.from_json(token, ArrayType(STRING)), index)
    unquoted_value = F.when(token.startswith(" "), None).otherwise(value)
    return F.when(value.isNull() | is_finite(value), value).otherwise(unquoted_value)


def json_type(marker: Column) -> Column:
    """Infer a value's JSON type from its first character in ``mark_strings`` output."""
    type_expr = F.when(marker.isNull(), "null")
    for character, type_name in _JSON_TYPE_BY_MARKER.items():
        type_expr = type_expr.when(marker == character, type_name)
    return type_expr.otherwise("number")


def parse_epoch_nanos(text: ColumnOrName) -> Column:
    """Parse integer epoch nanoseconds into a timestamp, truncated to microseconds.

    Uses integer division because a double cannot represent current epoch nanoseconds exactly.
    """
    nanos = column(text).try_cast("bigint")
    return F.timestamp_micros(F.call_function("div", nanos, F.lit(1000)))


def temperature_pair(values: ColumnOrName, payload: ColumnOrName) -> Column:
    """Normalize an array to [Celsius, Fahrenheit], padding with nulls and dropping extras."""
    path = "reading", "temperature"
    return F.array(
        *[unquoted_number(F.get(values, i), payload, path, i) for i in (0, 1)]
    )
