"""JSON payload parsing against declared schemas.

Message payloads may be null, empty, truncated or not JSON objects. ``parse_object`` tells a bad
payload apart from an object whose fields are all missing, so callers skip it instead of
applying defaults to it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import col_of, strict_int, strict_long

STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(c, schema: T.StructType) -> Column:
    """Parse a JSON object; the struct is null unless the payload is a whole JSON object, with
    nothing but white space around it. A field of another type than declared is null.

    The payload is read once, as the only item of a list with a hash of the payload behind it. Text
    after the object breaks the list, or leaves the hash out of place.
    """
    c = col_of(c)
    mark = F.xxhash64(c)
    around = T.StructType([T.StructField("_items", T.ArrayType(schema)), T.StructField("_end", T.LongType())])
    parsed = F.from_json(F.concat(F.lit('{"_items":['), c, F.lit('],"_end":'), mark.cast("string"), F.lit("}")), around, STRICT)
    return F.transform(F.array(parsed), lambda p: F.when((p["_end"] == mark) & (F.size(p["_items"]) == 1), p["_items"][0]))[0]


def json_int(c) -> Column:
    """An integer field read as text: a JSON integer or an integer inside a JSON string."""
    return strict_int(col_of(c))


def json_long(c) -> Column:
    return strict_long(col_of(c))


def json_fields(c, schema: T.StructType, defaults: dict | None = None) -> list[Column]:
    """Typed fields of a JSON object with defaults for missing or null fields; the
    fields are null when the payload is not a whole JSON object."""
    parsed = parse_object(c, schema)
    out = []
    for f in schema.fields:
        v = parsed[f.name]
        if defaults and f.name in defaults:
            v = F.when(parsed.isNotNull(), F.coalesce(v, F.lit(defaults[f.name])))
        out.append(v.alias(f.name))
    return out
