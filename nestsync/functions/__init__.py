"""Column expressions used by the document jobs; all are built-in Spark functions."""

from nestsync.functions.columns import (
    coerce,
    format_cursor,
    greatest_element,
    or_empty,
    pack_pair,
    parse_cursor,
    to_document_json,
    unpack_pairs,
)

__all__ = [
    "coerce", "format_cursor", "greatest_element", "or_empty", "pack_pair",
    "parse_cursor", "to_document_json", "unpack_pairs",
]
