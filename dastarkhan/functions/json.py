"""Typed reads of raw JSON request and message bodies.

Bodies arrive as text.  They are parsed once into Spark's VARIANT type, which
keeps the JSON type of every value, so rules such as "an integer dish_id" or
"a non-empty string reason" are checked JVM-side without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(body: Column | str = "body") -> Column:
    """Variant of ``body``; NULL when the text is not JSON."""
    col = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(col)


def _path(field: str) -> str:
    return "$." + field


def at(v: Column, field: str) -> Column:
    """Variant value at ``field``; NULL when absent, a variant null for an explicit null."""
    return F.call_function("variant_get", v, F.lit(_path(field)))


def kind(v: Column, field: str | None = None) -> Column:
    """JSON type name of the value at ``field`` (or of ``v``): BIGINT, STRING, OBJECT<...>, VOID, ...

    NULL when the field is absent.
    """
    target = v if field is None else at(v, field)
    return F.schema_of_variant(target)


def is_object(v: Column) -> Column:
    """The value is a JSON object (false for NULL, arrays, scalars and unparsed text)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def present(v: Column, field: str) -> Column:
    """The key exists, whatever its value (explicit null included)."""
    return F.coalesce(at(v, field).isNotNull(), F.lit(False))


def is_null(v: Column, field: str) -> Column:
    """The key exists and holds an explicit JSON null."""
    return F.coalesce(F.is_variant_null(at(v, field)), F.lit(False))


def is_int(v: Column, field: str) -> Column:
    """The field holds a JSON integer (no fraction, no exponent)."""
    return F.coalesce(kind(v, field).isin(*INTEGER_TYPES), F.lit(False))


def is_number(v: Column, field: str) -> Column:
    """The field holds any JSON number."""
    k = kind(v, field)
    return F.coalesce(k.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | k.startswith("DECIMAL"), F.lit(False))


def is_string(v: Column, field: str) -> Column:
    """The field holds a JSON string."""
    return F.coalesce(kind(v, field) == "STRING", F.lit(False))


def is_bool(v: Column, field: str) -> Column:
    """The field holds a JSON true or false."""
    return F.coalesce(kind(v, field) == "BOOLEAN", F.lit(False))


def is_array(v: Column, field: str) -> Column:
    """The field holds a JSON array."""
    return F.coalesce(kind(v, field).startswith("ARRAY"), F.lit(False))


def get(v: Column, field: str, type_: str) -> Column:
    """Value at ``field`` cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(v, _path(field), type_)


def text(v: Column, field: str) -> Column:
    """String value of a JSON string field; NULL for other JSON types."""
    return F.when(is_string(v, field), get(v, field, "string"))


def nonempty_string(v: Column, field: str) -> Column:
    """The field holds a JSON string of at least one character."""
    return is_string(v, field) & (F.length(get(v, field, "string")) > 0)


def nonblank_string(v: Column, field: str) -> Column:
    """The field holds a JSON string with something besides spaces."""
    return is_string(v, field) & (F.length(F.trim(get(v, field, "string"))) > 0)
