"""JSON checks and extraction over text columns, all on the JVM.

Objects may repeat a key, as RFC 8259 allows; the last value counts.  Texts
beyond the variant parser's limits (nesting deeper than 1,000 levels, values
too large for a variant) are not recognised as JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _parsed(c: Column) -> Column:
    """A text's first JSON value.  The parser refuses numbers of over 1,000
    digits; where it fails, their digits from the 31st on are left out, which
    no integer column could hold anyway."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.coalesce(F.try_parse_json(c), F.try_parse_json(F.regexp_replace(c, "(?<=[0-9]{30})[0-9]{300,}", "")))


def is_json_text(c) -> Column:
    """True when the text is exactly one RFC 8259 JSON text; False for NULL,
    empty, truncated or trailing-garbage text, and for NaN or Infinity.

    The parser stops after the first value, so the text is wrapped in an array
    together with its own hash: only a single whole value leaves the hash as
    the second of two elements."""
    c = F.col(c) if isinstance(c, str) else c
    seal = F.sha2(c, 256)
    pair = F.try_variant_get(_parsed(F.concat(F.lit("["), c, F.lit(',"'), seal, F.lit('"]'))), "$", "array<variant>")
    return F.coalesce((F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "string") == seal),
                      F.lit(False))


def json_value(c) -> Column:
    """A JSON text as a variant."""
    return _parsed(F.col(c) if isinstance(c, str) else c)


def object_fields(v: Column) -> Column:
    """The fields of a JSON object as a map from name to variant."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def json_type(v: Column) -> Column:
    """'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    schema = F.schema_of_variant(v)
    return (F.when(schema.isin("STRING", "BOOLEAN"), F.lower(schema)).when(schema == "VOID", "null")
            .when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array").otherwise("number"))


def json_array_elements(c) -> Column:
    """The elements of a JSON array text as ``array<variant>``; NULL when the
    text is not a JSON array."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_variant_get(_parsed(c), "$", "array<variant>")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def integer_field(v: Column, path: str) -> Column:
    """A field's value when it is a JSON integer that fits BIGINT, else NULL
    (missing, null, a string, a fraction or an exponent form)."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == F.lit("BIGINT"),
                  F.try_variant_get(field, "$", "bigint"))


def string_field(v: Column, path: str) -> Column:
    """A field's value when it is a JSON string, else NULL."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == F.lit("STRING"),
                  F.try_variant_get(field, "$", "string"))


def to_json_keep_nulls(*cols) -> Column:
    """A row serialised as a JSON object, NULL fields written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
