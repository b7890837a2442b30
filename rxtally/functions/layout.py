"""Expressions for safe file names and spreadsheet column widths."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    when,
)

# Padding, in characters, added to the longest value in a spreadsheet column.
WIDTH_MARGIN = 5

# Characters that are illegal on at least one file system.
_FORBIDDEN_CHARS = '\\/:*?"<>|'

# Characters that need escaping only in certain positions: a `%` that looks like an escape sequence,
# a `~` that looks like a continuation-file suffix, and a leading `.` or `_` (hidden from Spark).
_AMBIGUOUS_CHAR_PATTERNS = {
    "%": r"%(?=\p{XDigit}{2})",
    "~": r"~(?=\p{XDigit}+\z)",
    ".": r"^\.",
    "_": "^_",
}

# File systems allow 255 bytes per name; the remainder is reserved for the report title.
_MAX_NAME_BYTES = 150
_TRUNCATED_LENGTH = 32

# Fast path: most names are short and have no ambiguous characters, which one cheap regex detects.
_SAFE_NAME_PATTERN = r"^[^%~._\p{Cntrl}]{1,37}\z"


def autofit_column_width(values: Column, header: str) -> Column:
    """Aggregate function: return the column width that fits the header and the longest value."""
    max_length = F.max(length(values.cast("string")))
    return greatest(max_length, lit(len(header))) + WIDTH_MARGIN


def file_safe(name: Column) -> Column:
    """Percent-encode `name` for use as a file or folder name, avoiding collisions.

    Names that are empty, too long or contain control characters are truncated and given a hash
    suffix.
    """
    encoded = name
    for char, pattern in _AMBIGUOUS_CHAR_PATTERNS.items():
        encoded = regexp_replace(encoded, pattern, _escape(char))
    encoded = _replace_forbidden_chars(encoded)
    is_valid = octet_length(encoded).between(1, _MAX_NAME_BYTES) & ~name.rlike(
        r"\p{Cntrl}"
    )
    prefix = regexp_replace(name, r"[^\p{L}\p{N} ]", "-").substr(1, _TRUNCATED_LENGTH)
    return (
        when(name.rlike(_SAFE_NAME_PATTERN), _replace_forbidden_chars(name))
        .when(is_valid, encoded)
        .otherwise(concat(prefix, lit("~"), sha2(name, 256).substr(1, 16)))
    )


def _replace_forbidden_chars(name: Column) -> Column:
    for char in _FORBIDDEN_CHARS:
        name = replace(name, lit(char), lit(_escape(char)))
    return name


def _escape(char: str) -> str:
    return f"%{ord(char):02X}"
