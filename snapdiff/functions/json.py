"""Typed reads from JSON text columns.

API listings arrive as JSON text. A field counts only when it has the JSON
type the monitor expects: a quoted "5120" is not the number 5120, a numeric
login is not a login, and truncated or malformed text yields nothing. The
text is parsed once into a VARIANT (``try_parse_json`` gives NULL for invalid
text) and each field is read with its type checked via ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_NUMERIC_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_doc(text: ColumnOrName) -> Column:
    """Parse JSON text into a VARIANT; NULL for NULL or invalid text.

    The parser stops after the first document, so text after it would pass
    unseen. Wrapped as the only element of an array and as a field of an object,
    only a single whole document parses both times.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), _col(text), F.lit("}")))
    single = named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(single, F.try_variant_get(listed, "$[0]", "variant"))


def _field(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def json_type(doc: Column, path: str = "$") -> Column:
    """Type name of the value at ``path`` (STRING, BIGINT, BOOLEAN, ...), NULL if absent."""
    return F.schema_of_variant(_field(doc, path))


def json_string(doc: Column, path: str = "$") -> Column:
    """The value at ``path`` if it is a JSON string, else NULL."""
    value = _field(doc, path)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_integer(doc: Column, path: str = "$") -> Column:
    """The value at ``path`` if it is a JSON integer that fits a BIGINT, else NULL."""
    value = _field(doc, path)
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def json_number(doc: Column, path: str = "$") -> Column:
    """The value at ``path`` as a DOUBLE if it is any JSON number, else NULL."""
    value = _field(doc, path)
    kind = F.schema_of_variant(value)
    is_number = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def json_boolean(doc: Column, path: str = "$") -> Column:
    """The value at ``path`` if it is a JSON boolean, else NULL."""
    value = _field(doc, path)
    return F.when(F.schema_of_variant(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def json_array(doc: Column, path: str = "$") -> Column:
    """The elements of the JSON array at ``path`` as ARRAY<VARIANT>; NULL if it is not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def json_object(doc: Column, path: str = "$") -> Column:
    """The JSON object at ``path`` as MAP<STRING, VARIANT>; NULL if it is not an object.

    A map lets a key that comes from data (such as a formula name holding dots
    or ``@``) be looked up whole, which a JSON path cannot do.
    """
    return F.try_variant_get(doc, path, "map<string,variant>")


def json_matches(doc: Column, expected: dict) -> Column:
    """True when every JSON path in ``expected`` holds the given value with the same JSON type.

    Values may be text, integers, floats or booleans; all conditions are
    joined by AND and a missing or differently typed field gives false.
    """
    condition = F.lit(True)
    for path, value in expected.items():
        if isinstance(value, bool):
            field = json_boolean(doc, path)
        elif isinstance(value, (int, float)):
            field = json_number(doc, path)
        else:
            field = json_string(doc, path)
        condition = condition & F.coalesce(field == F.lit(value), F.lit(False))
    return condition


def first_array_value(doc: Column, field: str = "value") -> Column:
    """The string ``field`` of the first element of a JSON array, e.g. an account's first key."""
    return json_string(doc, f"$[0].{field}")
