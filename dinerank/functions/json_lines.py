"""Decoding and checking one-JSON-object-per-line text.

Two JVM-side parsers cooperate:

* ``try_parse_json`` gives a variant, or null when the text is not JSON
  (cut off, empty, unquoted keys). Its ``schema_of_variant`` tells whether
  the value is an object and the JSON type of any field, so a quoted "4" is
  told apart from the number 4.
* ``from_json`` under a declared schema gives typed columns with Spark's
  JSON conversions: JSON integers become doubles, escapes are decoded,
  absent fields are null and a field of the wrong type alone becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Lets variants take objects that repeat a key; the last value wins, as in typed columns.
ALLOW_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
# Variant type names of JSON numbers.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_variant(line: Column | str) -> Column:
    """The line as a variant; null unless it is exactly one JSON value.

    The parser stops after a first value, so the line must also be valid as an
    element of an array and as the value of a field: no text that follows a
    complete value passes both.
    """
    line = F.col(line) if isinstance(line, str) else line
    element = F.call_function("try_parse_json", F.concat(F.lit("["), line, F.lit("]")))
    value = F.call_function("try_parse_json", F.concat(F.lit('{"r":'), line, F.lit("}")))
    return F.when(element.isNotNull() & value.isNotNull(), F.call_function("try_parse_json", line))


def is_json_object(variant: Column) -> Column:
    """True when the parsed value is a JSON object."""
    return F.coalesce(F.startswith(F.call_function("schema_of_variant", variant), F.lit("OBJECT")), F.lit(False))


def field_type(variant: Column, field: str) -> Column:
    """JSON type name of a top-level field ('STRING', 'BIGINT', 'VOID' for null), null when absent."""
    return F.call_function("schema_of_variant", F.call_function("variant_get", variant, F.lit(f"$.{field}")))


def is_json_string(variant: Column, field: str) -> Column:
    """True when the field is present and a JSON string."""
    return F.coalesce(field_type(variant, field) == F.lit("STRING"), F.lit(False))


def is_json_number(variant: Column, field: str) -> Column:
    """True when the field is present and a JSON number."""
    t = field_type(variant, field)
    return F.coalesce(t.isin(*_NUMBER_TYPES) | F.startswith(t, F.lit("DECIMAL")), F.lit(False))


def decode(line: Column | str, schema: StructType) -> Column:
    """Typed struct of the line under ``schema`` (partial results on type errors)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.from_json(line, schema)


def with_record(lines: DataFrame, schema: StructType) -> DataFrame:
    """Adds ``record`` and ``variant``: the line parsed once each way.

    A generator makes them, since the optimizer would copy plain expressions
    into every field that reads them. Of a repeated key the last value counts,
    which needs a setting that this turns on for the session of ``lines``.
    """
    lines.sparkSession.conf.set(ALLOW_REPEATED_KEYS, "true")
    parsed = F.struct(decode("line", schema).alias("record"), parse_variant("line").alias("variant"))
    return lines.select("*", F.inline(F.array(parsed)))


def typed_fields(schema: StructType, numbers_as_text: bool = False) -> list[Column]:
    """Of the columns of :func:`with_record`, one column per schema field, null where the JSON value has the wrong type.

    Spark's reader already nulls a mistyped number, array or bool (a quoted
    "4" in a double column); a string column would instead receive the text
    of any value, so string columns also require a JSON string or, with
    ``numbers_as_text``, a number.
    """
    rec, v = F.col("record"), F.col("variant")
    cols = []
    for field in schema.fields:
        value = rec[field.name]
        if isinstance(field.dataType, StringType):
            fits = is_json_string(v, field.name)
            if numbers_as_text:
                fits = fits | is_json_number(v, field.name)
            value = F.when(fits, value)
        cols.append(value.alias(field.name))
    return cols
