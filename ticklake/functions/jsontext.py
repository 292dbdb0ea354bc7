"""What counts as a JSON object, for raw messages and landed lines alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stands_alone(text: Column) -> Column:
    """True when nothing but white space follows the first JSON value of ``text``.

    Spark's JSON functions stop behind the first value. In brackets, text behind it breaks the array or adds to it.
    Only text that closes the bracket itself would pass, so such text must also fit between braces.
    """
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    braced = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(listed & (~text.contains("]") | braced), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True for exactly one well-formed JSON object. One that repeats a key is ambiguous and doesn't count."""
    kind = F.schema_of_variant(F.try_parse_json(text))
    return F.coalesce(kind.startswith("OBJECT"), F.lit(False)) & stands_alone(text)
