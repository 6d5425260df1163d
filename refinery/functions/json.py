"""JSON inspection with built-in parsers (``from_json`` and the VARIANT type)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

CORRUPT = "_corrupt_record"

# Tracker events: every key is read as raw text first, so a bare JSON number keeps
# its digits and one odd field cannot spoil the whole record; typing happens after.
EVENT_TEXT_SCHEMA = (
    "time STRING, name STRING, device_id STRING, steps STRING, "
    "day STRING, month STRING, hour STRING, _corrupt_record STRING"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event(value: Column | str) -> Column:
    """Parse an event text into a struct of raw field texts plus ``_corrupt_record``.

    A text that is not one JSON object yields NULL fields and a non-null
    ``_corrupt_record`` (or a NULL struct for an empty text). The parser stops after the
    first object; :func:`has_more_text` tells whether more text follows.
    """
    return F.from_json(_col(value), EVENT_TEXT_SCHEMA,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def single_variant(text: Column | str) -> Column:
    """The VARIANT of a text that is exactly one JSON value; NULL for any other text.

    Parsers stop after the first value, so the text is read as the only element of an array.
    """
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("]"))),
                               "$", "array<variant>")
    return F.when(F.size(values) == 1, F.get(values, 0))


#: Options that hold a parser to the JSON standard.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of the text"


def is_single_object(text: Column | str) -> Column:
    """Whether a text of any size is exactly one JSON object; false for NULL.

    The text is read as the first of two elements of an array. If it closes the array, holds
    further values or breaks off, these two elements are not what comes out.
    """
    wrapped = F.concat(F.lit("["), _col(text), F.lit(f',{{"{_END}":true}}]'))
    # Other keys are skipped, but they are parsed.
    parsed = F.from_json(wrapped, f"array<struct<`{_END}`: boolean>>", STRICT)
    return F.coalesce(F.to_json(parsed) == f'[{{}},{{"{_END}":true}}]', F.lit(False))


def array_texts(document: Column | str, key: str) -> Column:
    """The elements of the array under ``key`` as texts; NULL unless the document is one object with it.

    Objects and arrays become their JSON text, strings their value, and null becomes NULL.
    """
    found = F.from_json(_col(document), f"`{key}` array<string>", STRICT)[key]
    return F.when(is_single_object(document), found)


def parse_object(text: Column | str, schema: DataType | str) -> Column:
    """The struct of one JSON object's text; NULL for a text that is no object."""
    return F.when(F.startswith(_col(text), F.lit("{")), F.from_json(_col(text), schema, STRICT))


def has_more_text(text: Column | str) -> Column:
    """True when non-blank text could follow a first JSON object in ``text``.

    Cheap for the usual flat object, whose only closing brace is its last character.
    """
    text = _col(text)
    return F.when(F.regexp_like(text, F.lit(r"^[^}]*\}\s*$")), F.lit(False)).otherwise(
        single_variant(text).isNull())


def is_json_object(parsed: Column) -> Column:
    """True when ``parsed`` (from :func:`parse_event`) came from a valid JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def device_text(parsed: Column) -> Column:
    """The device field as text: a JSON string as is, a bare number as its digits."""
    return parsed["device_id"]


def json_kind(value: Column, text: Column) -> Column:
    """Kind of a VARIANT value: array, boolean, fraction, integer, object or string.

    JSON null gives NULL. VARIANT drops trailing zeros, so a number's kind is read from its
    ``text``: any number written with a fraction part or an exponent is a fraction.
    """
    type_name = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value) | value.isNull(), F.lit(None))
        .when(type_name.startswith("OBJECT"), F.lit("object"))
        .when(type_name.startswith("ARRAY"), F.lit("array"))
        .when(type_name == "BOOLEAN", F.lit("boolean"))
        .when(type_name == "STRING", F.lit("string"))
        .when(type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT")
              | type_name.startswith("DECIMAL"),
              F.when(text.rlike("[.eE]"), F.lit("fraction")).otherwise(F.lit("integer")))
        .otherwise(F.lower(type_name))
    )
