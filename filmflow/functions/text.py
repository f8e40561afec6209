"""Text expressions: trimming, splitting, padding and key/value lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space removed by ``strip``: space, tab, carriage return, newline.
OUTER_WHITESPACE = " \t\r\n"


def strip(s: Column) -> Column:
    """Remove spaces, tabs, ``\\r`` and ``\\n`` from both ends (``trim`` removes spaces only)."""
    return F.btrim(s, F.lit(OUTER_WHITESPACE))


def split_on(s: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty fields (``-1`` limit)."""
    return F.split(s, re.escape(sep), -1)


def split_whitespace(s: Column) -> Column:
    """Fields separated by any run of white space, ignoring outer white space."""
    return F.regexp_extract_all(s, F.lit(r"\S+"), 0)


def zero_pad(n: Column, width: int = 5) -> Column:
    """Left-pad a count with zeros to ``width`` digits, never truncating."""
    return F.format_string(f"%0{width}d", n)


def json_quoted(s: Column) -> Column:
    """A JSON string literal of the value, or ``null``."""
    return F.regexp_extract(F.to_json(F.array(s)), r"^\[(.*)\]$", 1)


def key_value_line(key: Column, value: Column) -> Column:
    """``<json key>\\t<value text>``, the line shape of a key/value text output."""
    return F.concat(json_quoted(key.cast("string")), F.lit("\t"), value)


def one_field(s: Column, sep: str) -> Column:
    """The text with separators and line breaks turned into spaces, so that it stays one field of a delimited line."""
    return F.translate(s, f"{sep}\r\n", "   ")


def truncate_chars(s: Column, n: int) -> Column:
    """First ``n`` characters (code points) of a text; shorter text and null unchanged."""
    return F.when(F.length(s) > n, F.substring(s, 1, n)).otherwise(s)
