"""Scalar column functions of the document jobs.

Each returns a Column built from pyspark.sql.functions, so it stays inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text form of a stored cursor: whole seconds, no zone (always UTC).
CURSOR_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pack_pair(key: Column | str, label: Column | str, sep: str = ",") -> Column:
    """`key<sep>label`, a NULL part counting as ''. Never NULL."""
    return F.concat(F.coalesce(_col(key), F.lit("")), F.lit(sep), F.coalesce(_col(label), F.lit("")))


def unpack_pairs(packed: Column | str, key_field: str = "id", label_field: str = "name",
                 truncate: bool = False, sep: str = ",") -> Column:
    """Record of (key, label) from a packed text, split at the first separator.

    By default the label is everything after the first separator, separators
    included. With `truncate=True` the label stops at the second separator,
    which is how labels were cut when records were packed as plain text.
    """
    parts = F.split(_col(packed), sep, -1 if truncate else 2)
    label = F.coalesce(F.get(parts, 1), F.lit(""))
    return F.struct(F.get(parts, 0).alias(key_field), label.alias(label_field))


def unpack_pair_array(packed: Column | str, key_field: str = "id", label_field: str = "name",
                      truncate: bool = False, sep: str = ",") -> Column:
    """`unpack_pairs` applied to every element of an array of packed texts."""
    return F.transform(_col(packed), lambda s: unpack_pairs(s, key_field, label_field, truncate, sep))


def greatest_element(arr: Column | str) -> Column:
    """Greatest non-NULL element of an array, NULL for an empty or NULL array."""
    return F.array_max(_col(arr))


def or_empty(arr: Column | str, element_type: T.DataType) -> Column:
    """The array, or an empty array of the same type where it is NULL."""
    return F.coalesce(_col(arr), F.array().cast(T.ArrayType(element_type)))


def to_document_json(*fields: Column | str) -> Column:
    """JSON object of the given fields in order, NULL fields written as null."""
    return F.to_json(F.struct(*[_col(f) for f in fields]), {"ignoreNullFields": "false"})


def format_cursor(ts: Column | str) -> Column:
    """Cursor as text in whole seconds, fractions dropped (session zone must be UTC)."""
    return F.date_format(_col(ts), CURSOR_TEXT_FORMAT)


def parse_cursor(text: Column | str) -> Column:
    """Read cursor text back as a timestamp."""
    return F.to_timestamp(_col(text), CURSOR_TEXT_FORMAT)


def coerce(value: Column | str, dtype: T.DataType) -> tuple[Column, Column]:
    """(value cast to dtype or NULL, flag that a non-NULL value could not be cast)."""
    source = _col(value)
    cast = source.try_cast(dtype)
    return cast, source.isNotNull() & cast.isNull()


_LONGER = " " * 17  # before an id that is no UUID, so that it never takes 16 bytes


def _uuid(data: Column) -> Column:
    """16 bytes as the text of a UUID."""
    digits = F.lower(F.hex(data))
    return F.concat_ws("-", *(F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))


def short_id(name: str) -> Column:
    """An id as bytes, a UUID in 16 instead of 36, so that joins and groups by id move less. `long_id` gives it back."""
    text = F.col(name)
    data = F.unhex(F.when(F.length(text) == 36, F.replace(text, F.lit("-"), F.lit(""))))
    return F.when((F.length(data) == 16) & (_uuid(data) == text), data).otherwise(F.concat(F.lit(_LONGER), text).cast("binary")).alias(name)


def long_id(data: Column) -> Column:
    """The id that `short_id` has made bytes of."""
    return F.when(F.length(data) == 16, _uuid(data)).otherwise(F.substring(data.cast("string"), len(_LONGER) + 1, 2**31 - 1))
