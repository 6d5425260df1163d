"""Column expressions: typing, JSON inspection and time handling.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so
it runs inside whole-stage code generation on the JVM.
"""

from refinery.functions.json import (
    device_text,
    is_json_object,
    json_kind,
    parse_event,
)
from refinery.functions.numbers import (
    int32_or_null,
    is_int32_text,
    truncate_to_long,
)
from refinery.functions.time import parse_utc_timestamp, utc_date

__all__ = [
    "device_text",
    "int32_or_null",
    "is_int32_text",
    "is_json_object",
    "json_kind",
    "parse_event",
    "parse_utc_timestamp",
    "truncate_to_long",
    "utc_date",
]
