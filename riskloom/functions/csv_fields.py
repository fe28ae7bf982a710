"""Split CSV lines into fields and cast them to typed values.

Spark's CSV reader applies one column order to all files and silently repairs malformed quoting.
Exports differ in layout and malformed lines must be quarantined, so lines are parsed here instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numbers import is_finite

# Strings that represent a missing value in an export.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "#N/A",
    "<NA>",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_INTEGER = r"\A *+[+-]?\d++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def _transform_fields_if_valid(
    line: Column, transform_fn: Callable[[Column], Column]
) -> Column:
    """Extract the still-quoted fields in one pass and apply ``transform_fn``; return null for malformed quoting.

    Each match must start where the previous one ended, so the newline sentinel is reached only on a valid line.
    """
    matches = F.regexp_extract_all(
        F.concat(line, F.lit(",\n,")), F.lit(rf"\G({_FIELD}),"), 1
    )

    def apply_if_valid(tokens: Column) -> Column:
        return F.when(
            F.try_element_at(tokens, F.lit(-1)) == "\n",
            transform_fn(F.slice(tokens, 1, F.size(tokens) - 1)),
        )

    return F.transform(F.array(matches), apply_if_valid)[0]


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def fields(line: Column) -> Column:
    """Split a line into unquoted fields; return null if a quote is unclosed or followed by text."""
    unquoted = _transform_fields_if_valid(
        line, lambda quoted: F.transform(quoted, _unquote)
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def field_count(line: Column) -> Column:
    """Return the number of fields: 0 for a blank line, null if a quote is unclosed or followed by text."""
    n_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return (
        F.when(F.trim(line) == "", 0)
        .when(~line.contains('"'), n_commas + 1)
        .otherwise(_transform_fields_if_valid(line, F.size))
    )


def present_text(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def integer_value(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer, ignoring surrounding spaces; return null if invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def decimal_value(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, ignoring surrounding spaces; return null if invalid."""
    number = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(is_finite(number), number)


def cast_field(text: Column, data_type: str) -> Column:
    """Cast an unquoted field to its declared type: bigint, double or string."""
    return {"bigint": integer_value, "double": decimal_value, "string": present_text}[
        data_type
    ](text)
