"""White space, file paths and CSV records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Possessive quantifiers keep matching linear and off the stack, however long a field is.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'


def strip(text: Column) -> Column:
    """The text without surrounding Unicode white space; a plain `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def _substring_before_last(text: Column, separator: str) -> Column:
    return F.left(
        text, F.length(text) - F.length(F.substring_index(text, separator, -1)) - 1
    )


def file_name(path: Column) -> Column:
    """What follows the last slash of a path."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """What precedes the last slash of a path; empty without one."""
    return _substring_before_last(path, "/")


def file_extension(name: Column) -> Column:
    """What follows the last dot of a file name; empty without one."""
    return F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise("")


def file_stem(name: Column) -> Column:
    """What precedes the last dot of a file name; the whole name without one."""
    return F.when(name.contains("."), _substring_before_last(name, ".")).otherwise(name)


def split_csv_lines(text: Column) -> Column:
    """The lines of a CSV file with LF or CRLF line ends, without its byte order mark."""
    return F.split(F.regexp_replace(text, "^\N{BYTE ORDER MARK}", ""), r"\r?\n")


def split_csv_fields(line: Column) -> Column:
    """The fields of a CSV record as written, quotes included. An unclosed quote runs to the end.

    `from_csv` cannot do this: it needs one fixed list of columns, and every file has its own.
    """
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )


def csv_value(field: Column) -> Column:
    """The content of one of the `csv_fields`: unquoted and stripped."""
    inside = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(inside, F.regexp_extract(field, _QUOTED_FIELD, 2))
    return strip(F.when(field.startswith('"'), unquoted).otherwise(field))
