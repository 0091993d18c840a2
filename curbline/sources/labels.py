"""A text format that labels each archived line with its original id and file name.

For replay, an archive is split into evenly sized files regardless of the original file boundaries. The label lets a
reader restore each line's file name and id. The format also preserves content that plain text would lose: embedded
line breaks, and a byte order mark that would be mistaken for the file's encoding signature.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only files in a directory with this suffix are parsed as labelled lines.
FOLDER_SUFFIX = ".labelled-lines"

_ESCAPE = "\x1e"
_SEPARATOR = _ESCAPE + ","
_ESCAPED = {_ESCAPE: _ESCAPE + "e", "\n": _ESCAPE + "n", "\r": _ESCAPE + "r"}


def _escape(text: Column) -> Column:
    for char, escape_sequence in _ESCAPED.items():
        text = F.replace(text, F.lit(char), F.lit(escape_sequence))
    return text


def _unescape(text: Column) -> Column:
    for char, escape_sequence in reversed(_ESCAPED.items()):
        text = F.replace(text, F.lit(escape_sequence), F.lit(char))
    return text


def format_labelled_line() -> Column:
    """Serialise the ``line_id``, ``file_name`` and ``line`` columns as one line of text."""
    return F.concat_ws(
        _SEPARATOR, "line_id", _escape(F.col("file_name")), _escape(F.col("line"))
    )


def parse_labelled_line(text: Column) -> tuple[Column, Column, Column]:
    """Parse a labelled line into its id, file name and original line."""
    file_name = F.substring_index(
        F.substring_index(text, _SEPARATOR, 2), _SEPARATOR, -1
    )
    line = F.substring_index(text, _SEPARATOR, -1)
    return (
        F.substring_index(text, _SEPARATOR, 1).cast("long"),
        _unescape(file_name),
        _unescape(line),
    )
