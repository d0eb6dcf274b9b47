"""Text clean-up expressions: white space, markup and search tokens."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: the Unicode White_Space characters
# (tab, line feed, vertical tab, form feed, carriage return, space, U+0085, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000) plus the separators U+001C..U+001F.
# Spark's trim() removes only the ASCII space, so every trim below uses this class.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A search token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# A markup tag: '<', one or more characters other than '>', then '>'.
TAG_PATTERN = r"<[^>]+>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it.

    Spark shares repeated expressions only where they are computed in any case, which excludes
    the branches of a CASE and the bodies of higher-order functions.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blank_to_null(c: Column | str) -> Column:
    """NULL for the empty string, the value otherwise."""
    return computed_once(_col(c), lambda v: F.nullif(v, F.lit("")))


def trim_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space; the empty result stays ''."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def collapse_whitespace(c: Column | str) -> Column:
    """Trim, replace every inner white-space run by one space, and make a blank text NULL."""
    single = F.regexp_replace(_col(c), f"{WHITESPACE_CLASS}+", " ")
    return blank_to_null(F.regexp_replace(single, "^ | $", ""))


def strip_markup(c: Column | str) -> Column:
    """Delete markup tags (adjacent paragraphs fuse), then collapse white space.

    Entities such as ``&amp;`` are left as they are.
    """
    return collapse_whitespace(F.regexp_replace(_col(c), TAG_PATTERN, ""))


def tokens(text: Column | str) -> Column:
    """The search tokens of a text: letter-and-digit runs of its lower-cased form, in order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)
