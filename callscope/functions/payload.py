"""Turn a raw binary payload into text and fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = ";"

# Characters ignored at both ends of a field: space, tab, line feed, vertical tab, form feed
# and carriage return.
EDGE_WHITESPACE = " \t\n\u000b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str = "value") -> Column:
    """The payload decoded as UTF-8; invalid byte sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(_col(value).cast("string"))


def split_fields(text: Column | str, sep: str = FIELD_SEPARATOR) -> Column:
    """Every field of a delimited record, in order, empty and trailing fields kept."""
    return F.split(_col(text), re.escape(sep), -1)


def first_field(text: Column | str, sep: str = FIELD_SEPARATOR) -> Column:
    """The text before the first separator, or the whole text when there is none."""
    return F.substring_index(_col(text), sep, 1)


def field(text: Column | str, index: int = 0, sep: str = FIELD_SEPARATOR) -> Column:
    """Field ``index`` (zero-based) of a delimited record; NULL when the record is shorter."""
    if index == 0:
        return first_field(text, sep)
    return F.get(split_fields(text, sep), index)


def trim_edges(text: Column | str) -> Column:
    """The text without white space or carriage returns at either end."""
    return F.trim(_col(text), F.lit(EDGE_WHITESPACE))


def measure_text(value: Column | str = "value") -> Column:
    """Field 0 of the payload, trimmed: the text that carries a feed's measure.

    Only parsed as a number or compared with a header line, so the UTF-8 repair is skipped:
    a byte sequence it would replace can never form a number or a header either way.
    """
    return trim_edges(first_field(_col(value).cast("string")))
