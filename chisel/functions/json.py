"""Strict JSON parsing of raw text lines, as column expressions.

Spark's JSON reader is lenient on its own: it ignores text after the first value.
A line is therefore parsed as an array together with an end mark that it cannot
contain. Trailing text, a second value or a missing value leave the mark out of
its place, while JSON white space around the object stays allowed. Fields are parsed as VARIANT so
their JSON type can be checked: a label must be a JSON string, not a number or
a boolean that a STRING field would silently turn into text.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parser options: no single quotes; NaN, Infinity and -Infinity are numbers.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# No text written before this process started can hold it.
END_MARK = f"end-{uuid4().hex}"

NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def parse_object(line: Column, fields: list[str]) -> Column:
    """The line parsed as exactly one JSON object, as a struct of VARIANT fields.

    Null when the line is not one object: empty or blank, cut off, single-quoted,
    followed by other text, a top-level array, ``null`` or a bare scalar.
    A key given twice takes its last value; key names are case-sensitive.
    """
    schema = "array<struct<" + ", ".join(f"`{f}`: variant" for f in [*fields, END_MARK]) + ">>"
    parsed = F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"{END_MARK}":1}}]')), schema, JSON_OPTIONS)
    ended = F.get(parsed, 1)[END_MARK].isNotNull()
    return F.when((F.size(parsed) == 2) & ended, F.get(parsed, 0))


def variant_type(value: Column) -> Column:
    """The JSON type of a parsed field: STRING, BIGINT, DECIMAL(p,s), BOOLEAN, ..."""
    return F.schema_of_variant(value)


def is_json_string(value: Column) -> Column:
    return variant_type(value) == "STRING"


def is_json_number(value: Column) -> Column:
    kind = variant_type(value)
    return kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")


def string_value(value: Column) -> Column:
    """The decoded string when the field is a JSON string, else null."""
    return F.when(is_json_string(value), F.variant_get(value, "$", "string"))


def number_value(value: Column) -> Column:
    """The field as a double when it is a JSON number (NaN and infinities included), else null."""
    return F.when(is_json_number(value), F.variant_get(value, "$", "double"))


def string_or_number_text(value: Column, line: Column, field: str) -> Column:
    """A JSON string's value, or a JSON number's text as written; null otherwise.

    The parser rewrites numbers, so their text is taken from the line: ``1.50`` and ``1e2``
    stay as the writer gave them. Fields of nested objects do not count, however alike.
    """
    key = f'"{field}"'
    number = r"-?[0-9][0-9.eE+-]*|NaN|[+-]?Infinity|[+-]?INF"
    # Without the contents of strings, every bracket opens or closes an object or array.
    bare = F.regexp_replace(F.regexp_replace(line, r"\\.", "?"), f'({key})|"[^"]*"', "$1")
    marks = F.regexp_extract_all(bare, F.lit(rf"([\[{{]|[\]}}]|{key}[ \t\r\n]*:[ \t\r\n]*(?:{number}))"), F.lit(1))

    def step(seen: Column, mark: Column) -> Column:
        depth = (seen["depth"] + F.when(mark.isin("{", "["), 1).when(mark.isin("}", "]"), -1).otherwise(0))
        written = F.when(mark.startswith(key) & (seen["depth"] == 1), mark).otherwise(seen["written"])
        return F.struct(depth.alias("depth"), written.alias("written"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("written"))
    last = F.aggregate(marks, start, step, lambda seen: F.regexp_extract(seen["written"], f"({number})$", 1))
    as_text = F.coalesce(last, F.variant_get(value, "$", "string"))
    return (F.when(is_json_string(value), F.variant_get(value, "$", "string"))
            .when(is_json_number(value), as_text))


def strict_json_integer(text: Column) -> Column:
    """A JSON integer with optional surrounding JSON white space, as BIGINT; else null."""
    digits = F.regexp_extract(text, r"^[ \t\r\n]*(-?(?:0|[1-9][0-9]*))[ \t\r\n]*\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def string_array(text: Column) -> Column:
    """Text that is exactly one JSON array of strings, as ARRAY<STRING>; else null."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')), "array<variant>", JSON_OPTIONS)
    ended = (F.size(parsed) == 2) & (F.variant_get(F.get(parsed, 1), "$", "string") == END_MARK)
    value = F.when(ended & (variant_type(F.get(parsed, 0)) == "ARRAY<STRING>"),
                   F.variant_get(F.get(parsed, 0), "$", "array<string>"))
    return F.when(~F.exists(value, lambda item: item.isNull()), value)
