"""Strict reading of JSON text.

Spark's JSON functions stop after the first value of a text, so ``{} x``
passes as ``{}``. Here a text is read as the first element of an array that
ends in the text's own hash: only a text that is one whole JSON value leaves
the hash in second place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: JSON as its standard has it: no single quotes, no NaN or infinity
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value; false for null."""
    mark = F.xxhash64(text).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", STRICT)
    return F.coalesce(F.get(parsed, F.lit(1)) == mark, F.lit(False))


def json_object(text: Column, members: T.StructType) -> Column:
    """``members`` of the object in ``text``; null unless it is exactly one JSON object."""
    mark = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"__end":'), mark.cast("string"), F.lit("}]"))
    element = T.StructType([*members.fields, T.StructField("__end", T.LongType())])
    # the lambda names the parsed array, so that it is parsed once
    checked = F.transform(F.array(F.from_json(wrapped, T.ArrayType(element), STRICT)),
                          lambda p: F.when(F.get(p, F.lit(1))["__end"] == mark, F.get(p, F.lit(0))))
    return F.get(checked, F.lit(0))


def string_value(value: Column) -> Column:
    """Text of a variant that holds a JSON string; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
