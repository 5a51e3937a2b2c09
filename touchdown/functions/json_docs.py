"""Checks on raw JSON documents held in string columns."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# White space that JSON allows around a value.
_JSON_SPACE = " \t\r\n"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the parser take a JSON object that repeats a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(body) -> tuple[Column, Column]:
    """Parse a JSON text into a VARIANT.

    Returns (value, complete): ``value`` is the parsed document or null, and
    ``complete`` is true only when the text is exactly one JSON object, with
    nothing but white space after it.  The parser stops at the end of the first
    value, so the check re-parses the text without its last character: a
    complete object then fails, trailing text does not.
    """
    body = F.col(body) if isinstance(body, str) else body
    text = F.btrim(body, F.lit(_JSON_SPACE))
    value = F.try_parse_json(text)
    # A value that spans the whole text and ends in '}' can only be an object.
    complete = F.coalesce(
        value.isNotNull()
        & text.endswith(F.lit("}"))
        & F.try_parse_json(text.substr(F.lit(1), F.length(text) - 1)).isNull(),
        F.lit(False),
    )
    return value, complete


def variant_kind(v) -> Column:
    """The JSON kind of a VARIANT value: OBJECT, ARRAY, STRING, BIGINT, ...; VOID
    for JSON null; null when the value is missing."""
    v = F.col(v) if isinstance(v, str) else v
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z_]+)", 1)


def is_json_integer(v) -> Column:
    return variant_kind(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def is_json_object(v) -> Column:
    """True for a JSON object; reads only the top level of the value."""
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, "$", "map<string, variant>").isNotNull()
