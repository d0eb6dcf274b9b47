"""Field cleaners: DOIs, years, dates, date parts, abstracts, names and JSON extras.

All of them are NULL-safe and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from litspark.functions.text import WHITESPACE_CLASS as WS
from litspark.functions.text import _col, blank_to_null, computed_once, trim_whitespace

# Resolver and scheme prefixes removed from a DOI, matched case-insensitively, at most one.
# 'http://dx.doi.org/' is deliberately not among them.
DOI_PREFIXES = ("https://doi.org/", "http://doi.org/", "https://dx.doi.org/", "doi:")
_DOI_PREFIX_RE = "(?i)^(" + "|".join(p.replace(".", r"\.") for p in DOI_PREFIXES) + ")"

# ISO 8601 calendar date, optionally followed by a time of day and a zone:
# YYYY, YYYY-MM or YYYY-MM-DD; then 'T' or one space, HH:MM[:SS[.f{1,6}]], then 'Z' or +HH:MM.
_DATE_RE = (
    r"^(?!0000)[0-9]{4}(-[0-9]{2}(-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?)?)?$"
)
_OFFSET_RE = r"[+-][0-9]{2}:[0-9]{2}$"
# The full form every accepted shape is padded to before parsing; the parser is strict, so
# impossible dates and times (30 February, 24:00) give NULL.
_FULL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# A year written as optional '+', leading zeros, then 1..3000, with white space around.
_YEAR_RE = (r"^" + WS + r"*\+?0*([1-9][0-9]{0,2}|[12][0-9]{3}|3000)" + WS + r"*$")

# A trimmed non-negative decimal integer of at most four significant digits.
_SMALL_INT_RE = r"^" + WS + r"*\+?0*([0-9]{1,4})" + WS + r"*$"


def clean_doi(c: Column | str) -> Column:
    """Bare DOI: trim white space, drop one known prefix; empty gives NULL."""
    trimmed = trim_whitespace(_col(c))
    return blank_to_null(F.regexp_replace(trimmed, _DOI_PREFIX_RE, ""))


def parse_year(c: Column | str) -> Column:
    """Year from text: optional sign and ASCII digits after trimming, kept when in 1..3000.

    One anchored pattern does the trimming, the digit check and the range check, so the input
    expression is evaluated once.
    """
    return blank_to_null(F.regexp_extract(_col(c).cast("string"), _YEAR_RE, 1)).cast("int")


def parse_date(c: Column | str) -> Column:
    """UTC instant from an ISO date or date-time text; NULL for other shapes or impossible values.

    A missing month or day is 1 and a missing time is midnight. No zone means UTC; an offset
    of up to 23:59 gives the instant it denotes. The result does not depend on the session time zone.
    """
    t = trim_whitespace(_col(c))
    full = F.regexp_replace(t, _OFFSET_RE, "Z")
    full = F.regexp_replace(full, r"^([0-9]{4})$", "$1-01")
    full = F.regexp_replace(full, r"^([0-9]{4}-[0-9]{2})$", "$1-01")
    full = F.regexp_replace(full, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})$", "$1T00:00")
    full = F.regexp_replace(full, r"^([0-9-]{10})[T ]([0-9]{2}:[0-9]{2})(?=$|Z)", "$1T$2:00")
    full = F.regexp_replace(full, r"^([0-9-]{10}) ", "$1T")
    full = F.regexp_replace(full, r"(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)$", "$1Z")
    # Java's zone offsets end at 18:00, so the time is read as UTC and then moved.
    offset = F.regexp_extract(t, _OFFSET_RE, 0).try_cast("interval hour to minute")
    moved = F.try_to_timestamp(full, F.lit(_FULL_FORMAT)) - F.coalesce(offset, F.expr("INTERVAL '0:00' HOUR TO MINUTE"))
    return F.when(t.rlike(_DATE_RE), moved)


def written_year(c: Column | str) -> Column:
    """The year as written at the start of a date text (no zone conversion)."""
    return F.substring(trim_whitespace(_col(c)), 1, 4).try_cast("int")


def _small_ints(parts: Column) -> Column:
    """The first three parts as integers; a part that is NULL or not an integer gives NULL."""
    return F.transform(F.slice(parts, 1, 3), lambda x: blank_to_null(
        F.regexp_extract(x, _SMALL_INT_RE, 1)).cast("int"))


def date_from_parts(parts: Column | str) -> Column:
    """Midnight UTC from ``[year, month?, day?]`` text parts.

    An absent month or day is 1 and parts after the third are ignored. A present part that is
    NULL or not an integer, an empty list, or an impossible date gives NULL.
    """
    v = _small_ints(_col(parts))
    n = F.size(v)
    y = F.try_element_at(v, F.lit(1))
    mo = F.when(n >= 2, F.try_element_at(v, F.lit(2))).otherwise(F.lit(1))
    d = F.when(n >= 3, F.try_element_at(v, F.lit(3))).otherwise(F.lit(1))
    return F.when(y >= 1, F.try_make_timestamp(
        y, mo, d, F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"), F.lit("UTC")))


def year_from_parts(parts: Column | str) -> Column:
    """The year part when the whole date is valid, else NULL (no time-zone conversion)."""
    p = _col(parts)
    return F.when(date_from_parts(p).isNotNull(), F.try_element_at(_small_ints(p), F.lit(1)))


def rebuild_abstract(entries: Column | str) -> Column:
    """Text from an inverted index given as ``array<struct<token, positions>>``.

    Each token is emitted once per position; tokens are ordered by position, equal positions
    keeping the order of the entries, and joined with one space. No positions gives NULL.
    Use ``F.map_entries`` first for a map-shaped index; maps keep the payload's key order.
    """
    e = _col(entries)
    emitted = F.flatten(F.transform(
        e,
        lambda entry, i: F.transform(
            F.filter(F.coalesce(entry.getField(_SECOND), F.array()), lambda p: p.isNotNull()),
            lambda p: F.struct(p.alias("pos"), i.alias("entry"), entry.getField(_FIRST).alias("tok")),
        ),
    ))
    return computed_once(F.sort_array(emitted), lambda ordered: F.when(
        F.size(ordered) > 0, F.array_join(F.transform(ordered, lambda x: x["tok"]), " ")))


# Field names of an inverted-index entry; map_entries() produces (key, value) and the bulk
# records use (token, positions). The cleaner addresses them by position via these aliases.
_FIRST = "token"
_SECOND = "positions"


def index_entries(index: Column | str, from_map: bool = False) -> Column:
    """Normalise an inverted index to ``array<struct<token, positions>>``."""
    c = _col(index)
    if from_map:
        return F.transform(F.map_entries(c), lambda kv: F.struct(
            kv["key"].alias(_FIRST), kv["value"].alias(_SECOND)))
    return c


def clean_names(names: Column | str, trim: bool) -> Column:
    """Author names in order, NULLs and blanks dropped; trimmed when ``trim``; empty gives NULL."""
    arr = _col(names)
    if trim:
        arr = F.transform(arr, lambda x: trim_whitespace(x))
    return computed_once(F.filter(arr, lambda x: x.isNotNull() & (x != "")), nonempty_array)


def first_nonempty(*cols: Column) -> Column:
    """The first argument that is neither NULL nor '' (Python's ``a or b``), else the last."""
    *head, last = cols
    return F.coalesce(*[blank_to_null(c) for c in head], last)


def pack_json(**fields: Column) -> Column:
    """A compact JSON object of the non-NULL fields in ascending key order; NULL when none.

    Callers pass empty strings and empty arrays as NULL (see :func:`blank_to_null` and
    :func:`nonempty_array`) so that they are left out too.
    """
    parts = [fields[key].alias(key) for key in sorted(fields)]
    return F.nullif(F.to_json(F.struct(*parts)), F.lit("{}"))


def nonempty_array(arr: Column | str) -> Column:
    """The array when it has elements, else NULL."""
    a = _col(arr)
    return F.when(F.size(a) > 0, a)


def preprint_id(url: Column | str, marker: str) -> Column:
    """The text after the last '/abs/' of a URL that contains ``marker``, else NULL."""
    u = _col(url)
    return F.when(F.instr(u, marker) > 0, F.substring_index(u, "/abs/", -1))
